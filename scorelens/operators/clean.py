"""Cleaning operators: first row per key, period filters, thin groups, text scores.

All of them are lazy transformations; nothing here triggers a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.numbers import parse_count, parse_number


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order_by``; NULL keys form one group.

    Written as ``row_number() == 1`` over a window, which Spark plans with a
    partial top-1 per key in every task before the shuffle (a key holding a
    large share of the rows sends one row per task), and through which column
    pruning reaches the scan. ``order_by`` must be unique within a key for the
    result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def filter_period(df: DataFrame, col: str = "year", start: int = 1930, end: int = 2009) -> DataFrame:
    """Keep rows with ``start <= col <= end``; NULL values drop."""
    return df.where(F.col(col).between(start, end))


def group_sizes(df: DataFrame, by: str, min_count: int) -> DataFrame:
    """Groups of ``by`` (NULL ignored) with at least ``min_count`` rows: (by, movies)."""
    return (df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("movies"))
            .where(F.col("movies") >= min_count))


def drop_thin_groups(df: DataFrame, by: str, min_count: int = 10) -> DataFrame:
    """Remove rows of groups with fewer than ``min_count`` rows.

    The group sizes are one row per group value; Spark broadcasts them when
    they are small and shuffles otherwise.
    """
    return df.join(group_sizes(df, by, min_count).select(by), on=by, how="left_semi")


def scores_to_numbers(df: DataFrame, double_cols: Sequence[str], count_cols: Sequence[str]) -> DataFrame:
    """Read text score columns as doubles and count columns as bigints, in place."""
    exprs: dict[str, Column] = {c: parse_number(c) for c in double_cols}
    exprs.update({c: parse_count(c) for c in count_cols})
    return df.withColumns(exprs)


def split_by_pattern(df: DataFrame, col: str, pattern: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected) by a regular expression on ``col``.

    NULL values are kept. Kept plus rejected rows equal the input as a multiset.
    """
    hit = F.coalesce(F.col(col).rlike(pattern), F.lit(False))
    return df.where(~hit), df.where(hit)


def filter_rated(df: DataFrame, *specs) -> DataFrame:
    """Keep rows every given scoring system has rated."""
    for spec in specs:
        df = df.where(spec.rated())
    return df
