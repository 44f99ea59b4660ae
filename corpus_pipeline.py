"""Prepare a corpus for training: from raw documents to token ids.

Every stage takes the documents that the one before it left and returns a table
of the same columns; the last one returns ids. ``run`` writes each stage's result
to the shared folder and reads it back, so a lost executor never repeats a
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.benchmarks import without_items
from scorelens.llm.near_duplicates import keep_one_of_each
from scorelens.llm.pieces import encode_texts, model_file
from scorelens.llm.private import replace_private
from scorelens.llm.quality import keep_good_texts
from scorelens.llm.storage import kept, table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_texts(docs, table(spark, sf_dir, "labels"))


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, table(spark, sf_dir, "benchmark"))


def impersonal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates; the character count follows the text."""
    return replace_private(docs, "corpus").withColumn("n_chars", F.char_length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as piece ids."""
    return encode_texts(docs, model_file())


STAGES = [
    ("quality", good_texts),
    ("near duplicates", different_texts),
    ("benchmark items", unseen_texts),
    ("personal data", impersonal_texts),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), "corpus", name.replace(" ", "-"))
    return docs
