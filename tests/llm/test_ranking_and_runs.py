"""Ranked search and repeated runs of words against plain Python over made-up rows."""

import collections
import math
import random
import re

import pytest

from scorelens.llm.ranking import rank_documents
from scorelens.llm.runs import collapse_runs, run_digests

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {a: a + 32 for a in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    """Score every document for every item, one term at a time."""
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            size = 75 + (25 * sum(c.values()) * n) // total
            score = 0
            for term in terms(text):
                holding = sum(term in other for _, other in counted)
                if c[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1))) * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * size))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_ranking_equals_plain_scores(spark):
    draw = random.Random(1)
    vocabulary = ["ka", "LO", "mi-re", "é", "ß2", "x_y"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(vocabulary[int(66 * draw.random() ** 2)] for _ in range(draw.randint(1, 60))) for _ in range(90)]
    docs = list(enumerate(texts + [None, "", "--- !", texts[0], texts[0], "w1 " * 5000]))
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(30)] + [(40, None), (41, "never seen"), (42, texts[0])]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id int, text string, block string, score int").repartition(5)
    got = rank_documents(df, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 7)


@pytest.mark.parametrize("left", ["docs", "items"])
def test_ranking_of_empty_tables(spark, left):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rank_documents(docs.limit(0) if left == "docs" else docs, items.limit(0) if left == "items" else items).isEmpty()


def plain_runs(words):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_plain_search(spark):
    draw = random.Random(2)
    texts = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "é\x0bß " * 40, "x " * 30 + "y " * 30, "long " * 50_000]
    for n in range(150):
        words = [draw.choice("abcdef") * draw.randint(1, 3) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(1, 3)):
            turn = [draw.choice("abcdefgh") for _ in range(draw.choice((1, 2, 7, 8, 9, 12, 13, 30, 47, 100)))]
            words += (turn * 5)[:draw.randint(2 * len(turn), 5 * len(turn))] + [draw.choice("abc") for _ in range(draw.randint(0, 9))]
        texts.append(" ".join(words))
    df = spark.createDataFrame([(n % 50, t, n) for n, t in enumerate(texts)], "doc_id int, text string, runs int").repartition(3)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(df).collect())
    expected = []
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 9999 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((n % 50, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(expected)


def test_longest_run_comes_first_in_digests(spark):
    text = "a b " * 15 + "end " + "c " * 30 + "end " + "d " * 30
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 31, 30, 1, 30_000) and tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256
