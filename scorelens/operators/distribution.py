"""Distribution summaries: box-plot numbers, differences, histograms, densities,
correlations and percentile ranks.

Exact quantiles are computed from per-value counts: rows are first reduced to
(group, value, count) with a partial aggregate, so a group holding a large
share of the rows costs as much as its number of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.operators.joins import join_same


def value_counts(df: DataFrame, by: Sequence[str], value: str, weight: str = "_w") -> DataFrame:
    """(by, value, weight) with the number of rows per distinct non-NULL value."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(weight))


def box_summary(df: DataFrame, by: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers and outlier count.

    Quartiles interpolate between sorted values at position p(n-1). ``low`` is
    the smallest value at or above ``q1 - coef*iqr`` and ``high`` the largest at
    or below ``q3 + coef*iqr``; ``n_outliers`` counts rows outside that range.
    """
    counts = value_counts(df, by, value)
    quart, fences = _box_fences(counts, by, value, coef)
    inside = F.col(value).between(F.col("_lo"), F.col("_hi"))
    whiskers = (join_same(counts, fences, list(by)).groupBy(*by)
                .agg(F.min(F.when(inside, F.col(value))).alias("low"),
                     F.max(F.when(inside, F.col(value))).alias("high"),
                     F.sum(F.when(~inside, F.col("_w")).otherwise(0)).cast("bigint").alias("n_outliers")))
    return (join_same(quart, whiskers, list(by))
            .select(*by, F.col("n").cast("bigint"), F.col("low").cast("double"), "q1", "median", "q3",
                    F.col("high").cast("double"), "n_outliers"))


def _box_fences(counts: DataFrame, by: Sequence[str], value: str, coef: float) -> tuple[DataFrame, DataFrame]:
    """Quartiles per group, and the limits ``coef`` quartile ranges beyond them."""
    quart = (counts.groupBy(*by)
             .agg(F.sum("_w").alias("n"),
                  F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_w"))
                  .alias("_q"))
             .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    fences = quart.select(*by, (F.col("q1") - coef * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + coef * (F.col("q3") - F.col("q1"))).alias("_hi"))
    return quart, fences


def box_outliers(df: DataFrame, by: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """The rows beyond the whiskers of their group's box plot, which ``box_summary`` counts."""
    _, fences = _box_fences(value_counts(df, by, value), by, value, coef)
    beyond = join_same(df, fences, list(by)).where((F.col(value) < F.col("_lo")) | (F.col(value) > F.col("_hi")))
    return beyond.select(*df.columns)


def approx_quartiles(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: exact n and quartiles from a mergeable quantile sketch.

    The rank error is at most n / ``accuracy``; the sketch is merged across
    tasks, so memory does not grow with the group.
    """
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def difference_summary(df: DataFrame, diffs: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Per named difference (name, expression, row filter): n, mean, sample variance, MAE.

    All differences are summarised in one pass with one global aggregate.
    """
    aggs = []
    for i, (_, expr, keep) in enumerate(diffs):
        d = F.when(keep & expr.isNotNull(), expr)
        aggs += [F.count(d).alias(f"n{i}"), F.avg(d).alias(f"m{i}"),
                 F.var_samp(d).alias(f"v{i}"), F.avg(F.abs(d)).alias(f"a{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("pair"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                        F.when(F.col(f"n{i}") >= 2, F.col(f"v{i}")).alias("variance"),
                        F.col(f"a{i}").alias("mae"))
               for i, (name, _, _) in enumerate(diffs)]
    return row.select(F.inline(F.array(*entries)))


def histogram(df: DataFrame, by: Sequence[str], value: str, width: float = 10.0) -> DataFrame:
    """Left-closed bins of ``width`` anchored at 0, one row per non-empty bin."""
    start = F.floor(F.col(value) / width) * width
    return (df.where(F.col(value).isNotNull()).groupBy(*by, start.cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(*by, "bin_start", (F.col("bin_start") + width).alias("bin_end"), "count"))


def gaussian_density(df: DataFrame, value: str, lo: int, hi: int, bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``value`` at the integer grid points lo..hi.

    Values are first reduced to (distinct value, count); each distinct value then
    contributes to every grid point through a generated array, and the
    contributions are summed per grid point. With no values every density is NULL.
    The grid has ``hi - lo + 1`` rows whatever the data size, so it is broadcast.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("d")).agg(
        F.count(F.lit(1)).alias("w"))
    total = counts.agg(F.sum("w").alias("n"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    contrib = counts.select(
        F.inline(F.transform(
            F.sequence(F.lit(lo), F.lit(hi)),
            lambda x: F.struct(x.cast("double").alias("x"),
                               (F.col("w") * F.lit(norm)
                                * F.exp(-F.pow((x - F.col("d")) / F.lit(bandwidth), 2) / 2)).alias("k")))))
    sums = contrib.groupBy("x").agg(F.sum("k").alias("k"))
    grid = F.broadcast(total.select(F.inline(F.transform(
        F.sequence(F.lit(lo), F.lit(hi)),
        lambda x: F.struct(x.cast("double").alias("x"), F.col("n").alias("n"))))))
    return (grid.join(sums, "x", "left")
            .select("x", F.when(F.col("n") > 0, F.coalesce("k", F.lit(0.0)) / (F.lit(bandwidth) * F.col("n")))
                    .alias("density")))


def pairwise_agreement(df: DataFrame, systems: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """For each unordered pair of systems (label, score, rated): n, Pearson r, mean difference.

    One global aggregate computes every pair; r is NULL when n < 2 or a
    variance is zero.
    """
    aggs, pairs = [], []
    for i in range(len(systems)):
        for j in range(i + 1, len(systems)):
            (li, si, ri), (lj, sj, rj) = systems[i], systems[j]
            both = ri & rj
            a, b = F.when(both, si), F.when(both, sj)
            k = f"{i}_{j}"
            aggs += [F.count_if(both).alias(f"n{k}"), F.corr(a, b).alias(f"r{k}"),
                     F.var_samp(a).alias(f"va{k}"), F.var_samp(b).alias(f"vb{k}"),
                     F.avg(a - b).alias(f"m{k}")]
            pairs.append((li, lj, k))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(li).alias("left"), F.lit(lj).alias("right"), F.col(f"n{k}").alias("n"),
                        F.when((F.col(f"n{k}") >= 2) & (F.col(f"va{k}") > 0) & (F.col(f"vb{k}") > 0),
                               F.col(f"r{k}")).alias("pearson"),
                        F.col(f"m{k}").alias("mean_diff"))
               for li, lj, k in pairs]
    return row.select(F.inline(F.array(*entries)))


def percentile_ranks(df: DataFrame, by: str, value: str) -> DataFrame:
    """(by, value, pct): per distinct value, (r - 1) / (n - 1) with r one plus the
    number of rows of the group with a strictly smaller value; 0 when n = 1.

    Rows are first reduced to per-value counts; the counts below each value come
    from a range-partitioned prefix sum, so no group is held by a single task.
    """
    from scorelens.operators.sequence import prefix_sums
    counts = value_counts(df, [by], value)
    totals = counts.groupBy(by).agg(F.sum("_w").alias("_n"))
    cum = prefix_sums(counts, by, [value], {"_cum": F.col("_w")})
    ranked = cum.join(totals, by, "inner")
    below = F.col("_cum") - F.col("_w")
    return ranked.select(by, value, F.when(F.col("_n") == 1, F.lit(0.0))
                         .otherwise(below / (F.col("_n") - 1)).alias("pct"))
