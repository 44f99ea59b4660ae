"""Leaderboards and numbered top-k tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leaderboard(df: DataFrame, keys: Sequence[str], name_cols: Sequence[str], keep: Column,
                score_col: str, alias: str, min_count: int = 3, output: Sequence[str] | None = None) -> DataFrame:
    """Rank groups by the mean of ``score_col`` over the rows ``keep`` selects.

    Groups are ``keys`` (NULL keys group together). Each group reports the
    smallest value of every ``name_cols`` column that is not a key (code point
    order), the mean of the non-NULL scores as ``alias``, and ``count``, the
    kept rows (not distinct items). Only groups with at least ``min_count``
    kept rows remain, highest mean first. ``output`` names the key and name
    columns to return (default: the name columns).

    The rows are first reduced per (keys, names) with a hash aggregate (partial
    in every task, so prolific keys do not skew the shuffle); the smallest name
    is then taken over that much smaller table.
    """
    names = [c for c in name_cols if c not in keys]
    pre = (df.where(keep).groupBy(*keys, *names)
           .agg(F.sum(score_col).alias("_s"), F.count(score_col).alias("_c"), F.count(F.lit(1)).alias("_n")))
    board = (pre.groupBy(*keys)
             .agg(*[F.min(c).alias(c) for c in names],
                  F.try_divide(F.sum("_s"), F.sum("_c")).alias(alias), F.sum("_n").alias("count"))
             .where(F.col("count") >= min_count))
    cols = list(output) if output is not None else list(name_cols)
    return board.select(*cols, alias, "count").orderBy(F.col(alias).desc())


def top_k_numbered(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in a ``position`` column.

    The limit runs first (a top-k per task, then a final top-k), so the
    numbering window sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w)).orderBy(position)
