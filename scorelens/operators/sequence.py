"""Running sums along an ordered sequence per key, safe for very large keys.

A plain window partitioned by the key sends all rows of a key to one task. Here
the rows are range-partitioned on (key, order...), so a key with a large share
of the rows spans several blocks. Each block computes its local running values;
a small table of per-block totals (at most one row per key and block) gives the
offsets carried in from earlier blocks of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.session import shared_dir


def prefix_sums(df: DataFrame, key: str, order: Sequence[str], sums: dict[str, Column],
                previous: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Add inclusive running sums per ``key`` in ``order`` (one output column per entry
    of ``sums``), the 1-based position ``_pos``, and ``prev_<c>``, the previous row's
    value of each column in ``previous`` (NULL for a key's first row).

    ``order`` must be unique within a key. The block assignment is checkpointed
    so that a recomputed task cannot move rows between blocks.
    """
    shared_dir(df.sparkSession)
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = df.select("*", *[F.coalesce(e, F.lit(0)).alias(f"_x_{name}") for name, e in sums.items()])
    ranged = (base.repartitionByRange(n, key, *order).withColumn("_blk", F.spark_partition_id())
              .checkpoint())
    w = Window.partitionBy(key, "_blk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        *df.columns, "_blk", F.row_number().over(w).alias("_rn"),
        *[F.sum(f"_x_{name}").over(upto).alias(f"_l_{name}") for name in sums],
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in previous])
    per_block = ranged.groupBy(key, "_blk").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(f"_x_{name}").alias(f"_b_{name}") for name in sums],
        *[F.max(F.struct(*order, F.col(c).alias("_v"))).alias(f"_last_{c}") for c in previous])
    wb = Window.partitionBy(key).orderBy("_blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        key, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_b_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
        *[F.lag(F.col(f"_last_{c}._v")).over(wb).alias(f"_plast_{c}") for c in previous])
    joined = local.join(offsets, [key, "_blk"], "inner")
    return joined.select(
        *df.columns, (F.col("_on") + F.col("_rn")).alias("_pos"),
        *[(F.col(f"_o_{name}") + F.col(f"_l_{name}")).alias(name) for name in sums],
        *[F.when(F.col("_rn") == 1, F.col(f"_plast_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in previous])


def running_stats(df: DataFrame, key: str, order: Sequence[str], value: str, blocks: int | None = None,
                  nth: str = "nth", running_mean: str = "running_mean", delta: str = "delta") -> DataFrame:
    """Add, per ``key`` in ``order``: 1-based position, running mean of the non-NULL
    ``value`` up to and including the row (NULL if none), and ``value`` minus the
    previous row's value (NULL for the first row or when either is NULL)."""
    v = F.col(value)
    sums = {"_s": v.cast("double"), "_c": F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))}
    out = prefix_sums(df, key, order, sums, previous=[value], blocks=blocks)
    return out.select(
        *df.columns, F.col("_pos").cast("int").alias(nth),
        F.try_divide(F.col("_s"), F.col("_c")).alias(running_mean),
        (v - F.col(f"prev_{value}")).alias(delta))
