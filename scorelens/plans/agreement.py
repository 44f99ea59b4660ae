"""How far the scoring systems agree: differences, their distributions,
correlations, the effect of few reviews, and a common percentile scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.distribution import (difference_summary, gaussian_density, histogram,
                                              pairwise_agreement, percentile_ranks)
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue
from scorelens.plans.gaps import score_gap_from
from scorelens.scores import SYSTEMS

DENSITY_GRID = (-100, 100)
DENSITY_BANDWIDTH = 5.0
BIN_WIDTH = 10.0
# Review-count bands: label, lowest count, highest count (None: no upper end).
REVIEW_BANDS = [("1-4", 1, 4), ("5-19", 5, 19), ("20-99", 20, 99), ("100+", 100, None)]


def _critic_differences():
    reviewed = F.coalesce(F.col("rtAllCriticsNumReviews") > 0, F.lit(False))
    rating10 = F.col("rtAllCriticsRating") * 10
    return [
        ("rating_vs_tomatometer", rating10 - F.col("rtAllCriticsScore"), reviewed),
        ("metascore_vs_rating", F.col("Metascore") - rating10, reviewed),
        ("metascore_vs_tomatometer", F.col("Metascore") - F.col("rtAllCriticsScore"), reviewed),
    ]


def difference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and mean absolute value of three critic-score differences."""
    return difference_summary(catalogue(spark, data_dir), _critic_differences())


def difference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-point bins of the three critic differences and the IMDb-Metascore gap."""
    cat = catalogue(spark, data_dir)
    entries = [F.struct(F.lit(name).alias("pair"), F.when(keep, expr).alias("d"))
               for name, expr, keep in _critic_differences()]
    long = cat.select(F.inline(F.array(*entries))).where(F.col("d").isNotNull())
    gaps = score_gap_from(cat).select(F.lit("imdb_vs_metascore").alias("pair"), F.col("gap").alias("d"))
    return histogram(long.unionByName(gaps), ["pair"], "d", BIN_WIDTH)


def difference_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density (bandwidth 5) of the gap on the grid -100..100."""
    lo, hi = DENSITY_GRID
    return gaussian_density(score_gap_from(catalogue(spark, data_dir)), "gap", lo, hi, DENSITY_BANDWIDTH)


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation, count and mean difference for each pair of systems."""
    systems = [(s.label, F.col(s.column), s.rated_with_score()) for s in SYSTEMS]
    return pairwise_agreement(catalogue(spark, data_dir), systems)


def tomatometer_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How extreme the Tomatometer is per band of critic review counts."""
    cat = catalogue(spark, data_dir).where(
        (F.col("rtAllCriticsNumReviews") > 0) & F.col("rtAllCriticsScore").isNotNull())
    band = None
    for label, low, high in REVIEW_BANDS:
        cond = F.col("rtAllCriticsNumReviews") >= low
        if high is not None:
            cond = cond & (F.col("rtAllCriticsNumReviews") <= high)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    score = F.col("rtAllCriticsScore")
    return (cat.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
                 F.avg(F.when(score.isin(0.0, 100.0), 1.0).otherwise(0.0)).alias("share_extreme"),
                 F.avg(F.abs(score - F.col("Metascore"))).alias("mean_abs_gap")))


_PCT_COLUMNS = ["metascore_pct", "imdb_pct", "tomatometer_pct", "audience_pct"]


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's percentile per system among that system's rated films, and their spread.

    Percentiles are computed per distinct score value; each system's value table
    is then joined back to the films on the score (Spark broadcasts these small
    tables when their measured size allows).
    """
    cat = catalogue(spark, data_dir)
    rated = cat.select(F.inline(F.array(*[
        F.struct(F.lit(s.label).alias("system"), F.when(s.rated_with_score(), F.col(s.column)).alias("score"))
        for s in SYSTEMS])))
    ranks = percentile_ranks(rated.where(F.col("score").isNotNull()), "system", "score")
    out = cat.select("id", *[F.when(s.rated_with_score(), F.col(s.column)).alias(f"_s{i}")
                             for i, s in enumerate(SYSTEMS)])
    for i, (s, name) in enumerate(zip(SYSTEMS, _PCT_COLUMNS)):
        table = ranks.where(F.col("system") == s.label).select(F.col("score").alias(f"_v{i}"),
                                                               F.col("pct").alias(name))
        out = out.join(table, out[f"_s{i}"] == table[f"_v{i}"], "left").drop(f"_v{i}")
    pcts = F.filter(F.array(*[F.col(c) for c in _PCT_COLUMNS]), lambda x: x.isNotNull())
    spread = F.when(F.size(pcts) >= 2, F.array_max(pcts) - F.array_min(pcts))
    return out.select("id", *_PCT_COLUMNS, spread.alias("spread"))


# ---------------------------------------------------------------- DuckDB texts

_DIFFS = f"""{CATALOGUE_CTE_SQL},
diffs AS (
  SELECT 'rating_vs_tomatometer' AS pair, rtAllCriticsRating * 10 - rtAllCriticsScore AS d
  FROM catalogue WHERE rtAllCriticsNumReviews > 0
  UNION ALL SELECT 'metascore_vs_rating', Metascore - rtAllCriticsRating * 10
  FROM catalogue WHERE rtAllCriticsNumReviews > 0
  UNION ALL SELECT 'metascore_vs_tomatometer', Metascore - rtAllCriticsScore
  FROM catalogue WHERE rtAllCriticsNumReviews > 0),
names AS (SELECT * FROM (VALUES ('rating_vs_tomatometer'), ('metascore_vs_rating'),
                                ('metascore_vs_tomatometer')) v(pair))"""

DIFFERENCE_STATS_SQL = f"""WITH {_DIFFS}
SELECT n.pair, count(d.d) AS n, avg(d.d) AS mean, var_samp(d.d) AS variance, avg(abs(d.d)) AS mae
FROM names n LEFT JOIN diffs d ON d.pair = n.pair AND d.d IS NOT NULL GROUP BY n.pair"""

DIFFERENCE_HISTOGRAM_SQL = f"""WITH {_DIFFS},
all_d AS (SELECT pair, d FROM diffs WHERE d IS NOT NULL
          UNION ALL SELECT 'imdb_vs_metascore', imdbRating - Metascore FROM catalogue
          WHERE imdbRating IS NOT NULL AND Metascore IS NOT NULL)
SELECT pair, CAST(floor(d / 10) * 10 AS DOUBLE) AS bin_start, CAST(floor(d / 10) * 10 + 10 AS DOUBLE) AS bin_end,
       count(*) AS count
FROM all_d GROUP BY pair, floor(d / 10)"""

DIFFERENCE_DENSITY_SQL = f"""WITH {CATALOGUE_CTE_SQL},
g AS (SELECT imdbRating - Metascore AS d FROM catalogue WHERE imdbRating IS NOT NULL AND Metascore IS NOT NULL),
grid AS (SELECT CAST(x AS DOUBLE) AS x FROM range(-100, 101) t(x)),
n AS (SELECT count(*) AS n FROM g)
SELECT grid.x, CASE WHEN (SELECT n FROM n) > 0 THEN
         (SELECT sum(exp(-((grid.x - d) / 5) * ((grid.x - d) / 5) / 2) / sqrt(2 * pi())) FROM g)
         / (5 * (SELECT n FROM n)) END AS density
FROM grid"""

SCORE_CORRELATIONS_SQL = f"""WITH {CATALOGUE_CTE_SQL},
s AS (SELECT Metascore AS s1, imdbRating AS s2,
             CASE WHEN rtAllCriticsNumReviews > 0 THEN rtAllCriticsScore END AS s3,
             CASE WHEN rtAudienceNumRatings > 0 THEN rtAudienceScore END AS s4 FROM catalogue),
p AS (
  SELECT 'Metascore' AS "left", 'IMDb Score' AS "right", s1 AS a, s2 AS b, 1 AS k FROM s
  UNION ALL SELECT 'Metascore', 'Tomatometer', s1, s3, 2 FROM s
  UNION ALL SELECT 'Metascore', 'RT Audience', s1, s4, 3 FROM s
  UNION ALL SELECT 'IMDb Score', 'Tomatometer', s2, s3, 4 FROM s
  UNION ALL SELECT 'IMDb Score', 'RT Audience', s2, s4, 5 FROM s
  UNION ALL SELECT 'Tomatometer', 'RT Audience', s3, s4, 6 FROM s),
b AS (SELECT * FROM p WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT "left", "right", count(a) AS n,
       CASE WHEN count(a) >= 2 AND var_samp(a) > 0 AND var_samp(b) > 0 THEN corr(a, b) END AS pearson,
       avg(a - b) AS mean_diff
FROM (SELECT DISTINCT "left", "right", k FROM p) names LEFT JOIN b USING ("left", "right", k)
GROUP BY "left", "right", k"""

TOMATOMETER_BY_REVIEW_COUNT_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT CASE WHEN rtAllCriticsNumReviews <= 4 THEN '1-4' WHEN rtAllCriticsNumReviews <= 19 THEN '5-19'
            WHEN rtAllCriticsNumReviews <= 99 THEN '20-99' ELSE '100+' END AS band,
       count(*) AS n, avg(rtAllCriticsScore) AS mean_score,
       avg(CASE WHEN rtAllCriticsScore IN (0, 100) THEN 1.0 ELSE 0.0 END) AS share_extreme,
       avg(abs(rtAllCriticsScore - Metascore)) AS mean_abs_gap
FROM catalogue WHERE rtAllCriticsNumReviews > 0 AND rtAllCriticsScore IS NOT NULL GROUP BY 1"""

SCORE_PERCENTILES_SQL = f"""WITH {CATALOGUE_CTE_SQL},
s AS (SELECT id, Metascore AS s1, imdbRating AS s2,
             CASE WHEN rtAllCriticsNumReviews > 0 THEN rtAllCriticsScore END AS s3,
             CASE WHEN rtAudienceNumRatings > 0 THEN rtAudienceScore END AS s4 FROM catalogue),
r AS (SELECT id,
        CASE WHEN s1 IS NOT NULL THEN coalesce((rank() OVER (PARTITION BY s1 IS NULL ORDER BY s1) - 1)
             / nullif(count(s1) OVER () - 1, 0), 0.0) END AS metascore_pct,
        CASE WHEN s2 IS NOT NULL THEN coalesce((rank() OVER (PARTITION BY s2 IS NULL ORDER BY s2) - 1)
             / nullif(count(s2) OVER () - 1, 0), 0.0) END AS imdb_pct,
        CASE WHEN s3 IS NOT NULL THEN coalesce((rank() OVER (PARTITION BY s3 IS NULL ORDER BY s3) - 1)
             / nullif(count(s3) OVER () - 1, 0), 0.0) END AS tomatometer_pct,
        CASE WHEN s4 IS NOT NULL THEN coalesce((rank() OVER (PARTITION BY s4 IS NULL ORDER BY s4) - 1)
             / nullif(count(s4) OVER () - 1, 0), 0.0) END AS audience_pct
      FROM s)
SELECT id, metascore_pct, imdb_pct, tomatometer_pct, audience_pct,
       CASE WHEN (metascore_pct IS NOT NULL)::INT + (imdb_pct IS NOT NULL)::INT + (tomatometer_pct IS NOT NULL)::INT
                 + (audience_pct IS NOT NULL)::INT >= 2
            THEN greatest(metascore_pct, imdb_pct, tomatometer_pct, audience_pct)
                 - least(metascore_pct, imdb_pct, tomatometer_pct, audience_pct) END AS spread
FROM r"""
