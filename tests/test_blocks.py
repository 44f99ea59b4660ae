"""Ratings packed into blocks of users, against plain sums over the same rows."""

import numpy as np
from pyspark.sql import functions as F

from scorelens.operators.blocks import UserBlocks


def _rated(spark):
    pairs = spark.range(60_000).select((F.col("id") % 300).alias("u"), (F.floor(F.col("id") / 300) * 7 - 500).alias("i"))
    return pairs.where("pmod(hash(u, i), 3) = 0").withColumn("r", F.expr("double(1 + pmod(hash(i, u), 9) / 2)"))


def test_blocks_are_small_and_meet_values_of_their_items(spark):
    rated = _rated(spark).cache()
    n = rated.count()
    blocks = UserBlocks(rated.union(spark.createDataFrame([(None, 1, 2.0), (1, None, 2.0)], "u long, i long, r double")), "u", "i", "r", n, block_rows=4000)
    assert blocks.blocks.count() > 2
    # A pass over the ratings moves a few bytes for each, not whole rows.
    assert blocks.blocks.agg(F.sum(F.octet_length("ratings"))).first()[0] < 6 * n
    known = rated.select("i").distinct().where("i > 0").withColumn("v", F.col("i") / 2)
    got = blocks.item_sums(lambda b: np.nan_to_num(b.known["v"][b.item]) + b.value, known, "test").collect()
    want = rated.groupBy("i").agg(F.count("r"), F.sum(F.greatest(F.col("i"), F.lit(0)) / 2 + F.col("r"))).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in want}
