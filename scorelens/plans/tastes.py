"""What users' ratings say about films and about the users: similar films and groups of tastes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.operators.blocks import Block, UserBlocks
from scorelens.operators.joins import with_at_least
from scorelens.operators.pairs import common_sums
from scorelens.operators.ratings import fit_offsets, user_offsets
from scorelens.plans.catalogue import catalogue
from scorelens.plans.ratings import BIAS_REG, LATEST_CTE_SQL, MIN_RATERS, current_ratings, ratings

SIMILAR = 10
CLUSTERS, STARTS = 4, 6


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films that common users rate most like each film.

    Ratings count by their distance from the user's mean. Films with too few
    raters leave before films are paired, and only pairs with enough common users
    leave the task that counted them.
    """
    current = current_ratings(spark, data_dir).select("userID", "movieID", "rating")
    means = current.groupBy("userID").agg(F.avg("rating").alias("_mean"))
    rated = current.join(means, "userID").select("userID", "movieID", (F.col("rating") - F.col("_mean")).alias("x"))
    films = with_at_least(rated, "movieID", MIN_RATERS)
    pairs = common_sums(films, None, "userID", "x", MIN_RATERS, lambda x, y: [x * y, x * x, y * y], ["_xy", "_xx", "_yy"]).withColumnsRenamed({"left_id": "movieID", "right_id": "other_id"})
    similar = pairs.where(F.col("_xx") * F.col("_yy") > 0).withColumn("similarity", F.round(F.expr("_xy / sqrt(_xx * _yy)"), 6))
    sides = [F.struct(F.col(a).alias("movieID"), F.col(b).alias("other_id")) for a, b in (("movieID", "other_id"), ("other_id", "movieID"))]
    from_each = similar.select(F.explode(F.array(*sides)).alias("_pair"), "common", "similarity").select("_pair.*", "common", "similarity")
    rank = F.row_number().over(Window.partitionBy("movieID").orderBy(F.desc("similarity"), "other_id"))
    return from_each.withColumn("rank", rank).where(F.col("rank") <= SIMILAR).select("movieID", "rank", "other_id", "common", "similarity")


def cluster_points(df: DataFrame, columns: list[str], k: int, starts: int = STARTS) -> DataFrame:
    """Add ``cluster``, one of ``k`` groups with a small sum of squared distances to the group means.

    Each column is divided by its standard deviation; one without spread is left
    out. Of several random starts the best result counts. Groups are numbered from
    1 by ascending mean of the first column. Rows with a null have a null group.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    whole = df.where(" AND ".join(f"{c} IS NOT NULL" for c in columns))
    spread = whole.agg(*(F.stddev(c).alias(c) for c in columns)).first()
    used = [c for c in columns if spread[c]]
    if not used:
        return df.withColumn("cluster", F.when(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in columns)), 1))
    points = whole.withColumn("_point", array_to_vector(F.array(*(F.col(c) / spread[c] for c in used)))).checkpoint()
    fits = [KMeans(k=k, seed=seed, maxIter=50, tol=1e-4, solver="row", featuresCol="_point", predictionCol="_group").fit(points) for seed in range(starts)]
    grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    order = [r[0] for r in grouped.groupBy("_group").agg(F.avg(columns[0]).alias("_mean")).orderBy("_mean", "_group").collect()]
    number = F.array_position(F.array(*(F.lit(g) for g in order)), F.col("_group")).cast("int")
    return grouped.select(*df.columns, number.alias("cluster")).unionByName(df.where(" OR ".join(f"{c} IS NULL" for c in columns)).withColumn("cluster", F.lit(None).cast("int")))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by how generously they rate and how far they stand from the critics.

    A user's level is their offset from the joint fit of users and films, so it
    doesn't depend on which films they chose.
    """
    blocks = UserBlocks(current_ratings(spark, data_dir), "userID", "movieID", "rating", rows=ratings(spark, data_dir).count())
    mu, films = fit_offsets(blocks, BIAS_REG)
    critics = catalogue(spark, data_dir).where("Metascore IS NOT NULL").select(F.col("id").alias("movieID"), "Metascore")

    def levels_in(block: Block) -> dict:
        offset = user_offsets(block, mu, BIAS_REG)
        distance = np.abs(20 * (block.value - np.repeat(offset, block.counts)) - block.known["Metascore"][block.item])
        judged = ~np.isnan(distance)
        n = block.by_user(judged.astype(np.int64))
        mean = block.by_user(np.where(judged, distance, 0.0)) / np.maximum(n, 1)
        return {"userID": block.users, "ratings": block.counts, "level": mu + offset, "critic_distance": pa.array(mean, mask=n == 0)}

    known = films.select("movieID", "b").join(critics, "movieID", "left")
    levels = blocks.user_rows(levels_in, known, "userID long, ratings long, level double, critic_distance double")
    return cluster_points(levels.checkpoint(), ["level", "critic_distance"], CLUSTERS)


SIMILAR_MOVIES_SQL = f"""WITH {LATEST_CTE_SQL},
x AS (SELECT userID, movieID, rating - avg(rating) OVER (PARTITION BY userID) AS x FROM latest),
p AS (SELECT a.movieID, b.movieID AS other_id, count(*) AS common, sum(a.x * b.x) AS xy, sum(a.x * a.x) * sum(b.x * b.x) AS xxyy
  FROM x a JOIN x b ON a.userID = b.userID AND a.movieID <> b.movieID GROUP BY ALL HAVING count(*) >= 20),
s AS (SELECT movieID, other_id, common, round(xy / sqrt(xxyy), 6) AS similarity FROM p WHERE xxyy > 0),
r AS (SELECT movieID, row_number() OVER (PARTITION BY movieID ORDER BY similarity DESC, other_id) AS rank, other_id, common, similarity FROM s)
SELECT * FROM r WHERE rank <= 10"""
