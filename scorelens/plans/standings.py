"""What a score is worth: a film's standing among its peers, and how well each system foresees users' preferences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.operators.joins import dealt
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue
from scorelens.plans.ratings import LATEST_CTE_SQL, current_ratings, ratings
from scorelens.scores import SYSTEMS
from scorelens.sources.tables import read_table

PEER_YEARS = 2
# Each rating becomes a row per scoring system and level of rating.
RATINGS_PER_TASK = 200_000


def _scores(name: str):
    """Each film's (name, score) for all systems; the score is null where a system has not rated it."""
    return F.array(*(F.struct(F.lit(s.label).alias(name), F.when(s.rated_with_score(), F.col(s.column)).alias("score")) for s in SYSTEMS))


def peer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each film's scores stand among films of its own genres and years.

    No two films are paired. Films are counted by genre set, year and score, and
    for every combination of a film's genres the films that have all of it are
    added or taken away by turns, so that one sharing several genres counts once.
    These counts compress well but are many, so no join copies them to every task.
    """
    genres = read_table(spark, data_dir, "genres").select("movieID", F.lower(F.trim("genre")).alias("genre")).where("genre IS NOT NULL")
    sets = genres.groupBy("movieID").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    films = catalogue(spark, data_dir).join(sets.hint("merge"), F.col("id") == F.col("movieID")).select("id", "year", "genres", F.inline(_scores("Rating"))).where("score IS NOT NULL")
    kind = ["genres", "year", "Rating", "score"]
    combination = F.explode(F.expr("transform(sequence(1L, shiftleft(1L, size(genres)) - 1), m -> filter(genres, (g, i) -> getbit(m, i) = 1))")).alias("all_of")
    combined = films.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).select(*kind, "n", combination)
    near = combined.select("all_of", F.explode(F.expr(f"sequence(year - {PEER_YEARS}, year + {PEER_YEARS})")).alias("year"), "Rating", "score", "n")
    counts = near.groupBy("all_of", "year", "Rating", "score").agg(F.sum("n").alias("equal"))
    peers = Window.partitionBy("all_of", "year", "Rating")
    counts = counts.withColumn("upto", F.sum("equal").over(peers.orderBy("score"))).withColumn("peers", F.sum("equal").over(peers))
    sign = F.when(F.size("all_of") % 2 == 1, 1).otherwise(-1)
    totals = combined.drop("n").join(counts.hint("merge"), ["all_of", "year", "Rating", "score"]).groupBy(*kind).agg(*(F.sum(sign * F.col(c)).alias(c) for c in ("equal", "upto", "peers")))
    # The film itself is among those with an equal score.
    lower_and_half = F.col("upto") - F.col("equal") + (F.col("equal") - 1) / 2
    return films.join(totals.hint("merge"), kind).select("id", "Rating", (F.col("peers") - 1).alias("peers"), F.try_divide(lower_and_half, F.col("peers") - 1).alias("standing"))


def preference_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each system gives the higher score to the film that a user prefers of two.

    A user's films are counted by rating and score. For each rating, running
    counts over the scores tell how many films with a lower rating have a lower
    score, so the pairs are counted without being made. Users are dealt out once,
    to tasks of bounded size, and each one's films are counted in place.
    """
    by_all = reduce(lambda a, b: a & b, (s.rated_with_score() for s in SYSTEMS))
    films = catalogue(spark, data_dir).where(by_all).select(F.col("id").alias("movieID"), _scores("system").alias("_scores"))
    judged = current_ratings(spark, data_dir).where("rating IS NOT NULL").join(films, "movieID").select("userID", "rating", "_scores")
    rated = dealt(judged, "userID", rows=ratings(spark, data_dir).count(), most=RATINGS_PER_TASK).select("userID", "rating", F.inline("_scores"))
    counts = rated.groupBy("userID", "system", "rating", "score").agg(F.count(F.lit(1)).alias("n"))
    own = ["userID", "system"]
    levels = F.collect_set("rating").over(Window.partitionBy(*own))
    against = counts.withColumn("_levels", levels).select(*own, "rating", "score", "n", F.explode("_levels").alias("level")).where("level >= rating")
    split = against.groupBy(*own, "level", "score").agg(
        F.sum(F.expr("if(level = rating, n, 0L)")).alias("higher"), F.sum(F.expr("if(level > rating, n, 0L)")).alias("lower"))
    level = Window.partitionBy(*own, "level")
    split = split.withColumn("upto", F.sum("lower").over(level.orderBy("score"))).withColumn("all", F.sum("lower").over(level))
    users = split.groupBy(*own).agg(F.sum(F.expr("higher * all")).alias("pairs"), F.sum(F.expr("higher * (upto - lower)")).alias("agree"), F.sum(F.expr("higher * lower")).alias("ties")).where("pairs > 0")
    systems = users.groupBy("system").agg(F.count(F.lit(1)).alias("users"), *(F.sum(c).alias(c) for c in ("pairs", "agree", "ties")),
                                          F.avg(F.expr("(agree + ties / 2) / pairs")).alias("agreement"))
    names = spark.createDataFrame([(s.label,) for s in SYSTEMS], "system string")
    return names.join(systems, "system", "left").select("system", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("users", "pairs", "agree", "ties")), "agreement")


_SCORES_SQL = """scores AS (
  SELECT id, year, 'Metascore' AS system, Metascore AS score FROM catalogue
  UNION ALL SELECT id, year, 'IMDb Score', imdbRating FROM catalogue
  UNION ALL SELECT id, year, 'Tomatometer', CASE WHEN rtAllCriticsNumReviews > 0 THEN rtAllCriticsScore END FROM catalogue
  UNION ALL SELECT id, year, 'RT Audience', CASE WHEN rtAudienceNumRatings > 0 THEN rtAudienceScore END FROM catalogue)"""

PEER_STANDING_SQL = f"""WITH {CATALOGUE_CTE_SQL}, {_SCORES_SQL},
g AS (SELECT DISTINCT movieID, lower(trim(genre)) AS genre FROM genres WHERE genre IS NOT NULL),
r AS (SELECT * FROM scores WHERE score IS NOT NULL AND id IN (SELECT movieID FROM g)),
p AS (SELECT DISTINCT a.movieID AS id, b.movieID AS other FROM g a JOIN g b ON a.genre = b.genre AND a.movieID <> b.movieID),
c AS (SELECT r.id, r.system, o.score < r.score AS lower, o.score = r.score AS same
  FROM r JOIN p ON r.id = p.id JOIN r o ON o.id = p.other AND o.system = r.system AND abs(o.year - r.year) <= 2)
SELECT r.id, r.system AS Rating, count(lower) AS peers,
       CASE WHEN count(lower) > 0 THEN (count(*) FILTER (lower) + count(*) FILTER (same) / 2) / count(lower) END AS standing
FROM r LEFT JOIN c ON r.id = c.id AND r.system = c.system GROUP BY r.id, r.system"""

PREFERENCE_AGREEMENT_SQL = f"""WITH {CATALOGUE_CTE_SQL}, {LATEST_CTE_SQL}, {_SCORES_SQL},
f AS (SELECT id FROM scores GROUP BY id HAVING count(score) = 4),
p AS (SELECT h.userID, h.movieID AS high, l.movieID AS low FROM latest h JOIN latest l ON h.userID = l.userID AND h.rating > l.rating
  WHERE h.movieID IN (FROM f) AND l.movieID IN (FROM f)),
u AS (SELECT a.system, userID, count(*) AS pairs, count(*) FILTER (a.score > b.score) AS agree, count(*) FILTER (a.score = b.score) AS ties
  FROM p JOIN scores a ON high = a.id JOIN scores b ON low = b.id AND a.system = b.system GROUP BY ALL)
SELECT s.system, count(pairs) AS users, coalesce(sum(pairs), 0)::BIGINT AS pairs, coalesce(sum(agree), 0)::BIGINT AS agree,
       coalesce(sum(ties), 0)::BIGINT AS ties, avg((agree + ties / 2) / pairs) AS agreement
FROM (SELECT DISTINCT system FROM scores) s LEFT JOIN u ON s.system = u.system GROUP BY s.system"""
