"""Operators on texts against plain Python over small rows that the tests build."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from scorelens.llm import benchmarks, chunks, near_duplicates, pieces, private, repeats, tokens
from scorelens.llm.spans import cut_spans, remaining

SCHEMA = "doc_id long, text string, row int"


def prose(seed, n):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ka", "lo", "mi", "ré", "tu", "zen", "ß")) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated, very long and shared texts, with a column whose name the operators use themselves."""
    long, passage = prose(1, 30_000), prose(2, 90)
    rows = [(1, None), (2, ""), (3, "a"), (4, long), (5, long + " end"), (5, "same id, other text"), (6, prose(3, 50) + "\n" + passage),
            (7, prose(4, 60) + " " + passage + " " + prose(5, 9)), (7, prose(4, 60) + " " + passage + " " + prose(5, 9)), (None, "no id  two spaces"),
            (8, "x" * 3000), (9, "漢字 😀 \t tab"), (10, "idle " * 400)]
    return spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], SCHEMA).repartition(3)


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_token_shards_hold_every_document(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = tokens.write_shards(docs, open(path, encoding="utf-8").read(), f"file://{tmp_path}/ids", 1)
    got = sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in tokens.read_shards(shards).collect()), key=str)
    encode = Tokenizer.from_file(path).encode
    ids = [(i, encode(t, add_special_tokens=False).ids + [1]) for i, t in texts(docs)]
    assert got == sorted(((i, len(x), zlib.crc32(b"".join(v.to_bytes(4, "little") for v in x))) for i, x in ids), key=str)
    reader = tokens.ShardReader(shards.first().path)
    assert reader.documents(np.array([123456789]))[1].tolist() == [0]


def test_piece_ids_equal_the_library_and_decode_back(docs):
    import sentencepiece

    model = pieces.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_texts(docs, model)
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == sorted((str(i), library.encode(t)) for i, t in texts(docs))
    assert encoded.where("not round_trip").isEmpty()
    assert sorted(r.text for r in pieces.decode_ids(encoded, model).collect()) == sorted(t for _, t in texts(docs))


def test_near_duplicates(docs):
    groups = collections.defaultdict(set)
    for r in near_duplicates.near_duplicate_groups(docs).collect():
        groups[r.group_id].add(r.doc_id)
    assert groups[4] == {4, 5} and groups[1] == {1, 2} and groups[6] == {6}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 3, 4, 5, 6, 7, None, 8, 9, 10]))


def test_near_duplicates_in_a_crowd_of_variants_equal_brute_force(spark):
    draw, words = random.Random(5), prose(20, 150).split()
    variants = []
    for n in range(400):
        changed = list(words)
        for at in draw.sample(range(150), draw.randint(2, 7)):
            changed[at] = f"w{draw.randrange(3)}"
        variants.append(changed)
    runs = [{tuple(v[k:k + 5]) for k in range(146)} for v in variants]
    group = list(range(400))
    for a in range(400):
        for b in range(a):
            common = len(runs[a] & runs[b])
            if group[a] != group[b] and common >= 0.8 * (len(runs[a]) + len(runs[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(n, " ".join(v)) for n, v in enumerate(variants)], "doc_id int, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert 1 < len(set(group)) < 400 and [got[n] for n in range(400)] == group


@pytest.mark.parametrize("widest", [4000, 1])
def test_repeated_strings_equal_brute_force(docs, widest):
    raw, length = [(i, t.encode()) for i, t in texts(docs.where("doc_id not in (4, 5) or doc_id is null"))], 400
    seen = collections.Counter(t[k:k + length] for _, t in raw for k in range(len(t) - length + 1))
    expected = []
    for i, t in raw:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        expected.append((str(i), sum(gone), hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    given = docs.where("doc_id not in (4, 5) or doc_id is null")
    spans = repeats.repeated_spans(given, length, widest_group=widest)
    got = cut_spans(given, spans, "n long, sha string", lambda d, a, b: (int((b - a).sum()), hashlib.sha256(remaining(d, a, b)).hexdigest()))
    assert sorted((str(r.doc_id), r.n, r.sha) for r in got.collect()) == sorted(expected)


def test_repeated_passages_stay_once(docs):
    left = {(r.doc_id, r.n_bytes): r for r in chunks.drop_repeated_passages(docs.where("doc_id in (1, 2, 3, 6, 7)")).collect()}
    passage = prose(2, 90)
    assert passage in left[6, max(n for i, n in left if i == 6)].text
    later = next(r for (i, _), r in left.items() if i == 7)
    assert later.n_removed > len(passage) / 2 and later.text.startswith(prose(4, 50)) and later.text.endswith(prose(5, 9))
    assert left[3, 1].text == "a"


def test_short_repeated_passages_go_as_a_whole(spark):
    passages = [prose(200 + i, 51) for i in range(60)]
    rows = [(i + 60 * later, f"{prose(300 + i + 60 * later, 40)} | {p} | {prose(500 + i + 60 * later, 40)}") for i, p in enumerate(passages) for later in (0, 1)]
    left = {r.doc_id: r for r in chunks.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, passage in enumerate(passages):
        assert left[i].n_removed == 0 and left[i + 60].n_removed >= len(f" | {passage} | ".encode())


def test_surrogates_keep_format_and_links(spark):
    # Made-up people, numbers and keys.
    rows = [(1, "Mrs. Anna Miller and Mr. Miller; +1 (706) 555-3138 = 706-555-3138"), (2, None), (2, ""), (3, "order 1234567812345678, card 4539 1488 0343 6467"), (4, "a.b@c.example.org x")]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'kept' as row")
    out = private.replace_private(df, "key", count="n")
    got = {(r.doc_id, r.n): r.text for r in out.collect()}
    assert out.columns == ["doc_id", "text", "row", "n"] and got[2, 0] in (None, "")
    first = got[1, 4]
    assert "Miller" not in first and first.startswith("Mrs. ") and first.split()[2] == first.split()[5].rstrip(";")
    assert "".join(c for c in first.split("=")[0] if c.isdigit())[1:] == "".join(c for c in first.split("=")[1] if c.isdigit())
    assert got[3, 1].startswith("order 1234567812345678, card 4") and "6467" not in got[3, 1]
    assert "a.b@" not in got[4, 1] and got[4, 1].endswith(".example.net x")
    assert private.replace_private(df.limit(0), "key").count() == 0


def test_phone_numbers_are_found_however_they_are_grouped(spark):
    # Made-up numbers.
    numbers = ["+15551234567", "+33 1 23 45 67 89", "+33123456789", "+49 (30) 1234-5678", "+47 12 34 56 78", "+1 555 123 4567", "+44.20.7946.0123", "+33 (0)1 23 45 67 89"]
    df = spark.createDataFrame([(i, f"call {n}, room 12") for i, n in enumerate(numbers)] + [(99, "+12 points, +1 2024")], "doc_id int, text string")
    got = {r.doc_id: (r.text, r.n) for r in private.replace_private(df, "key", count="n").collect()}
    for i, number in enumerate(numbers):
        text, n = got[i]
        assert n == 1 and number not in text and text.endswith(", room 12") and len(text) == len(f"call {number}, room 12")
    new = ["".join(c for c in got[i][0].split(",")[0] if c.isdigit()) for i in range(len(numbers))]
    assert new[0] == new[5] and new[1] == new[2] and got[99] == ("+12 points, +1 2024", 0)


def test_benchmark_items_are_found_reworded_too(spark):
    items = [(i, prose(100 + i, 30)) for i in range(5)] + [(None, None), (9, "")]
    words = items[1][1].split()
    words[4] = words[11] = "other"
    rows = [(1, prose(7, 200) + " " + items[0][1].upper().replace("SS", "ß") + " " + prose(8, 50)), (2, prose(9, 40) + " " + " ".join(words)), (3, prose(10, 300)), (4, None), (None, "")]
    found = benchmarks.find_items(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1)}


def test_benchmark_items_of_any_length_are_found(spark):
    draw, vocabulary = random.Random(3), prose(50, 3000).split()
    def text(n):
        return " ".join(vocabulary[int(len(vocabulary) * draw.random() ** 2)] for _ in range(n))
    items = [(i, text((8, 20, 50, 150, 300)[i % 5])) for i in range(100)]
    rows = [(i, f"{text(90)} {item} {text(70)}") for i, item in items]
    found = benchmarks.find_items(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(i, i) for i in range(100)} <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_benchmark_items_of_common_words_and_with_several_ids_are_found(spark):
    words = prose(60, 12).split()
    items = [(i, " ".join(random.Random(i).sample(words, 12))) for i in range(6)] + [(10 + i, prose(61, 25)) for i in range(4)]
    rows = [(1, f"{prose(62, 40)} {items[0][1]} {prose(63, 40)}"), (2, f"{prose(64, 40)} {items[-1][1]}"), (3, prose(65, 90))]
    found = benchmarks.find_items(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert (1, 0) in pairs and {i for d, i in pairs if d == 2} == {10, 11, 12, 13} and 3 not in {d for d, _ in pairs}
