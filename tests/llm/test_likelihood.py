"""Text probabilities against sums over all spellings, written out in plain Python."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.llm.likelihood import LONGEST, Lattice, _hashes, score_texts
from scorelens.llm.pieces import model_file


@pytest.fixture(scope="module")
def lattice():
    return Lattice(model_file())


def test_spelling_adds_up_all_ways(lattice):
    number = {int(h): i for i, h in enumerate(lattice.keys)}
    words = [b" the", b" ", b" a", " größer".encode(), " 漢字".encode(), b" internationalisation", b" " + b"ab" * 80]
    styles = np.array([0, 1, 0, 1, 0, 1, 1])
    scores = np.stack([lattice.start, np.roll(lattice.start, 5)])

    def ways(word, style):
        """Probability of the word and how often each piece is expected in it."""
        pieces = {(i, j): number[h] for i in range(len(word)) for j in range(i + 1, min(i + 16, len(word)) + 1) if (h := int(_hashes([word[i:j]])[0])) in number}
        before, after = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
        for (i, j), n in sorted(pieces.items(), key=lambda x: x[0][1]):
            before[j] += before[i] * math.exp(scores[style, n])
        for (i, j), n in sorted(pieces.items(), key=lambda x: -x[0][0]):
            after[i] += after[j] * math.exp(scores[style, n])
        expected = collections.Counter()
        for (i, j), n in pieces.items():
            expected[style, n] += before[i] * math.exp(scores[style, n]) * after[j] / before[-1]
        return before[-1], expected

    expected, logs = collections.Counter(), []
    for word, style in zip(words, styles):
        parts = [ways(word[a:a + LONGEST], style) for a in range(0, len(word), LONGEST)]
        logs.append(sum(math.log(p) for p, _ in parts))
        for _, counts in parts:
            expected.update(counts)
    counts = np.zeros(scores.shape)
    got = lattice.spell(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]), styles, scores, counts)
    assert np.allclose(got, logs)
    assert np.allclose(counts, [[expected[s, n] for n in range(scores.shape[1])] for s in range(2)])


def test_counts_and_base_equal_plain_sums(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(("The", "the", "é", "x\x0by", "w" * draw.randint(1, 9))) for _ in range(draw.randint(0, 80))) for _ in range(70)]
    rows = [(n % 60, t, n) for n, t in enumerate([*texts, None, "", " \n ", texts[3], texts[3], "long" * 40_000, "w " * 50_000])]
    df = spark.createDataFrame(rows, "doc_id int, text string, score int").repartition(3)
    got = score_texts(df, model_file(), F.col("doc_id") % 7 == 2).collect()
    tokens = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("T", "t")) + ["\n"]) for i, t, _ in rows]
    counts = collections.Counter(w for i, words in tokens if i % 7 != 2 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = [(i, i % 7 == 2, len(words), sum(w in counts for w in words), total, round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), 3)) for i, words in tokens]
    assert sorted((*r[:5], round(r.base_score, 3)) for r in got) == sorted(expected)
    assert all(-math.inf < r.score < 0 for r in got)


def test_equal_texts_score_alike_and_learned_words_score_higher(spark):
    rows = [(i, "kalo mitu zenre kalo") for i in range(20)] + [(100, "kalo mitu zenre kalo"), (101, "lomi tuka renze lomi")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id int, text string"), model_file(), F.col("doc_id") >= 100).collect()}
    assert got[0] == got[19] == got[100] > got[101]


@pytest.mark.parametrize("held_out", [True, None])
def test_nothing_to_learn_from(spark, held_out):
    df = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id int, text string")
    if held_out is None:
        assert score_texts(df.limit(0), model_file(), F.lit(None)).isEmpty()
    else:
        got = score_texts(df, model_file(), F.lit(True)).collect()
        assert {(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {(3, 0, 0, 0.0), (1, 0, 0, 0.0)} and all(r.score < 0 for r in got)
