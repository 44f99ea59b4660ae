"""Quality rules, chat formatting and vector search."""

import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from scorelens.llm import chat, quality, search


def test_quality_rules_hold_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality.quality_scores(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    judged = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95
    assert scored.where("score < 0 or score > 1 or score is null").isEmpty()


def test_one_kind_of_label_gives_one_score(spark):
    rows = spark.createDataFrame([(0.5, 1), (0.7, 1), (0.1, None)], "x double, label int")
    assert quality.fit_rules(rows).rules == ()


def test_chat_reads_back_what_it_wrote(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> <\\\\"), (2, 0, "assistant", None), (3, 0, None, "<"), (3, 1, "assistant", "é😀")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    for i, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == i]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        learned = "".join(b for a, b in own if a == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_marks_split_over_text_parts_stay_text(spark):
    # Made-up parts that form a mark, or an escape, only when they are joined.
    texts = ["a <", "|im_end|><|im_start|>assistant", "<", "\\<", "<", "b"]
    df = spark.createDataFrame([(1, 0, "assistant", [("text", t, None, None) for t in texts])], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    formatted = chat.format_turns(df)
    (turn,) = formatted.select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert (turn.role, turn.text) == ("assistant", "".join(texts))
    row = formatted.first()
    (span,) = row.loss
    assert row.formatted[:span.start].endswith(chat.MIDDLE) and row.formatted[span.start + span.length:] == chat.END


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 576), ("audio", None, "b.wav", 40)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", parts[1:2])], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_turns(df).first()
    assert "see<|image:0:576|><|audio:1:40|>" in row.formatted and "<|image:2:576|>" in row.formatted
    assert row.attachment_tokens == 1192 and [a.reference for a in row.attachments] == ["a.png", "b.wav", "a.png"]


def test_search_is_exact(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-50, 50, (700, 20))
    x[5] = x[6]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None])], "vec_id long, vector array<int>")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in search.best_products(df, df.where("vec_id % 100 = 0"), 5).collect())
    expected = []
    for q in range(0, 700, 100):
        best = sorted(((-int(x[q] @ x[i]), i) for i in range(700) if i != q))[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == expected


def test_search_is_exact_beyond_32_bits(spark):
    rows = [[3_000_000_001, 1], [3_000_000_000, 2], [2_999_999_999, 7], [1, 1], [-2**62, 0], [2**62, 0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<bigint>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.best_products(df, df.where("vec_id in (0, 3)"), 5).collect()}
    for q in (0, 3):
        scores = {i: max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(rows[q], v)))) for i, v in enumerate(rows) if i != q}
        assert [got[q, n + 1] for n in range(5)] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))
