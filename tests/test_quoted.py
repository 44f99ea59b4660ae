"""Quoted text with line breaks inside values, read by several tasks per file."""

import random

import pytest

from scorelens.sources.text import read_delimited, write_tsv

SCHEMA = "n int, a string, b string, t timestamp"


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_every_row_comes_back_whichever_blocks_it_crosses(spark, scratch, small_blocks):
    draw = random.Random(1)
    # Made-up values with quotes, tabs and line breaks; some are longer than several blocks.
    texts = ['say "hi"', 'a\nb', '"', '\n', 'tab\there', '"\n"', "é\n\n", None, "plain", "x" * 50, '"quoted"\nnext', "long\n" * 1500]
    rows = [(n, draw.choice(texts[:11]), draw.choice(texts[:11]), None) for n in range(3000)]
    rows[700], rows[2000] = (700, texts[11], 'end"', None), (2000, None, texts[11] + '"', None)
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    write_tsv(df, f"file://{scratch}/t")
    back = read_delimited(spark, f"file://{scratch}/t", SCHEMA)
    assert spark.read.text(f"file://{scratch}/t").rdd.getNumPartitions() > 20
    assert sorted(map(tuple, back.collect())) == rows
    one_task_per_file = spark.read.schema(SCHEMA).options(sep="\t", header=True, multiLine=True, quote='"', escape='"', nullValue="").csv(f"file://{scratch}/t")
    assert back.count() == one_task_per_file.count()
