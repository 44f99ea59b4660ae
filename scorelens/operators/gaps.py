"""Score gaps between two systems and counts of the items with large gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_gap(df: DataFrame, left: str, right: str, keep: Sequence[str], gap: str = "gap") -> DataFrame:
    """Rows where both scores exist, with the signed ``left - right`` (unordered)."""
    both = df.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    return both.select(*keep, (F.col(left) - F.col(right)).alias(gap))


def at_least(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows with ``col >= threshold`` (one-sided, inclusive)."""
    return df.where(F.col(col) >= threshold)


def count_by(df: DataFrame, by: str, alias: str, count_name: str = "count") -> DataFrame:
    """Rows per value of ``by`` (unordered; jobs sort their final result)."""
    return df.groupBy(F.col(by).alias(alias)).agg(F.count(F.lit(1)).alias(count_name))


def gap_by_category(df: DataFrame, category: str, alias: str, gap: str = "gap", threshold: float | None = None,
                    weight: str | None = None) -> DataFrame:
    """Per category: rows, mean gap, and optionally rows at or over ``threshold``
    and the weight-weighted mean gap (NULL when the weights sum to 0)."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(gap).alias("mean_gap")]
    if threshold is not None:
        aggs.append(F.count_if(F.col(gap) >= threshold).alias("n_polarizing"))
    if weight is not None:
        aggs.append(F.try_divide(F.sum(F.col(weight) * F.col(gap)), F.sum(weight)).alias("weighted_gap"))
    return df.groupBy(F.col(category).alias(alias)).agg(*aggs)
