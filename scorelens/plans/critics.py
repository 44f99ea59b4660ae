"""Single critics: rebuilt Tomatometers, how critics agree, and whom each user should follow.

A critic's current review of a film is the latest one. Among reviews of one day
the highest rating counts, then a positive verdict before a negative one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.operators.joins import dealt, with_at_least
from scorelens.operators.pairs import common_sums
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue
from scorelens.plans.ratings import LATEST_CTE_SQL, current_ratings, movie_rating_summary
from scorelens.schemas import CRITIC_REVIEWS
from scorelens.scores import TOMATOMETER
from scorelens.sources.tables import read_table

MATCHES, MIN_COMMON = 3, 10
SETTLED_WITHIN = 10


def daily_reviews(reviews: DataFrame) -> DataFrame:
    """One review per critic, film and day: its ``rating``, and ``_verdict`` (2 positive, 1 negative, 0 none).

    The rows are shuffled once, by critic and film, into tasks of bounded size; hash aggregates then narrow
    them down to the highest rating and the best verdict of each day.
    """
    keys = ["criticID", "movieID"]
    verdict = F.when(F.col("fresh"), 2).when(~F.col("fresh"), 1).otherwise(0)
    rows = dealt(reviews.select(*keys, "reviewed_on", "rating", verdict.alias("_verdict")), *keys, rows=reviews.count())
    per_rating = rows.groupBy(*keys, "reviewed_on", "rating").agg(F.max("_verdict").alias("_verdict"))
    lowest = F.coalesce("rating", F.lit(float("-inf")))
    return per_rating.groupBy(*keys, "reviewed_on").agg(F.max_by("_verdict", lowest).alias("_verdict"), F.max("rating").alias("rating"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """(criticID, movieID, rating, fresh) of the current reviews."""
    keys = ["criticID", "movieID"]
    latest = daily_reviews(reviews).groupBy(*keys).agg(F.max_by("rating", "reviewed_on").alias("rating"), F.max_by("_verdict", "reviewed_on").alias("_verdict"))
    return latest.select(*keys, "rating", F.when(F.col("_verdict") > 0, F.col("_verdict") == 2).alias("fresh"))


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reviews(read_table(spark, data_dir, "critic_reviews", CRITIC_REVIEWS))


def tomatometer_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's share of positive reviews, and how far the stored Tomatometer is from it."""
    counts = current_reviews(spark, data_dir).groupBy(F.col("movieID").alias("id")).agg(F.count("fresh").alias("reviews"), F.count_if("fresh").alias("fresh"))
    stored = F.when(TOMATOMETER.rated(), F.col(TOMATOMETER.column))
    films = catalogue(spark, data_dir).select("id", "title", stored.alias("stored_score")).join(counts, "id", "left")
    score = F.bround(F.try_divide(100 * F.col("fresh"), F.col("reviews")), 0)
    return films.select("id", "title", F.coalesce("reviews", F.lit(0)).alias("reviews"), F.coalesce("fresh", F.lit(0)).alias("fresh"), score.alias("score"), "stored_score", (score - F.col("stored_score")).alias("shift"))


def tomatometer_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """After how many reviews each film's Tomatometer stayed within ten points of its latest value.

    A revision replaces the critic's earlier review from its own day on, so each
    review counts as a change against the one before it. Running sums of the
    daily changes then give every day's score without reading any review twice.
    """
    reviews = read_table(spark, data_dir, "critic_reviews", CRITIC_REVIEWS)
    before = F.lag("_verdict", 1, 0).over(Window.partitionBy("criticID", "movieID").orderBy("reviewed_on"))
    days = daily_reviews(reviews).select("movieID", "reviewed_on", "_verdict", before.alias("_before"))
    # Films are dealt out once, to tasks of bounded size, and stay there for all that follows.
    changes = dealt(days, "movieID", rows=reviews.count()).groupBy("movieID", "reviewed_on").agg(*(
        F.sum(F.expr(f"int(_verdict >= {least}) - int(_before >= {least})")).alias(name) for name, least in (("_reviews", 1), ("_fresh", 2))))
    film = Window.partitionBy("movieID").orderBy("reviewed_on")
    whole = film.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scores = changes.select("movieID", "reviewed_on", F.sum("_reviews").over(film).alias("reviews"), F.sum("_fresh").over(film).alias("_fresh")).withColumn(
        "score", F.bround(F.try_divide(100 * F.col("_fresh"), F.col("reviews")), 0))
    latest = scores.withColumn("_latest", F.last("score").over(whole)).where("_latest IS NOT NULL")
    away = F.coalesce(F.abs(F.col("score") - F.col("_latest")) > SETTLED_WITHIN, F.lit(True))
    settled = latest.withColumn("_away", F.max(F.when(away, F.col("reviewed_on"))).over(whole)).where("_away IS NULL OR reviewed_on > _away")
    return settled.groupBy("movieID").agg(
        F.max_by("reviews", "reviewed_on").alias("reviews"), F.max_by("score", "reviewed_on").alias("score"),
        F.min("reviewed_on").alias("settled_on"), F.min_by("reviews", "reviewed_on").alias("settled_reviews"))


def critic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per critic, the distance of their ratings from fellow critics' and from the users' scores.

    The mean of a film's other critics comes from the film's sum and count less the
    critic's own rating, so no two reviews are ever paired.
    """
    rows = read_table(spark, data_dir, "critic_reviews", CRITIC_REVIEWS).count()
    scored = dealt(current_reviews(spark, data_dir).where("rating IS NOT NULL").select("criticID", "movieID", (10 * F.col("rating")).alias("score")), "movieID", rows=rows)
    films = scored.groupBy("movieID").agg(F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    users = movie_rating_summary(spark, data_dir).select("movieID", "user_score")
    others = F.try_divide(F.col("_sum") - F.col("score"), F.col("_n") - 1)
    lean = F.col("score") - F.col("user_score")
    return scored.join(films.join(users, "movieID", "left"), "movieID").groupBy("criticID").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.abs(F.col("score") - others)).alias("peer_gap"),
        F.count("user_score").alias("user_films"), F.avg(F.abs(lean)).alias("user_gap"), F.avg(lean).alias("user_lean"))


def critic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three critics whose ratings of common films lie closest to each user's own.

    Blocks of users meet blocks of critics, and only pairs with enough common
    films leave them.
    """
    users = with_at_least(current_ratings(spark, data_dir).select("movieID", "userID", (20 * F.col("rating")).alias("score")), "userID", MIN_COMMON)
    reviews = current_reviews(spark, data_dir).where("rating IS NOT NULL").select("movieID", "criticID", (10 * F.col("rating")).alias("score"))
    common = common_sums(users, with_at_least(reviews, "criticID", MIN_COMMON), "movieID", "score", MIN_COMMON, lambda own, theirs: [abs(own - theirs)], ["apart"])
    pairs = common.select(F.col("left_id").alias("userID"), F.col("right_id").alias("criticID"), F.col("common").alias("films"), F.round(F.col("apart") / F.col("common"), 6).alias("distance"))
    rank = F.row_number().over(Window.partitionBy("userID").orderBy("distance", F.desc("films"), "criticID"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= MATCHES).select("userID", "rank", "criticID", "films", "distance")


_REVIEWS = """reviews AS (SELECT * FROM critic_reviews QUALIFY row_number() OVER (PARTITION BY criticID, movieID
  ORDER BY reviewed_on DESC, rating DESC NULLS LAST, fresh DESC NULLS LAST) = 1)"""

TOMATOMETER_REBUILD_SQL = f"""WITH {CATALOGUE_CTE_SQL}, {_REVIEWS},
n AS (SELECT movieID, count(fresh) AS reviews, count(*) FILTER (fresh) AS fresh FROM reviews GROUP BY movieID),
s AS (SELECT id, title, coalesce(reviews, 0) AS reviews, coalesce(fresh, 0) AS fresh,
  CASE WHEN reviews > 0 THEN round_even(100 * fresh / reviews, 0) END AS score,
  CASE WHEN rtAllCriticsNumReviews > 0 THEN rtAllCriticsScore END AS stored_score
  FROM catalogue LEFT JOIN n ON id = movieID)
SELECT *, score - stored_score AS shift FROM s"""

TOMATOMETER_SETTLING_SQL = """WITH days AS (SELECT DISTINCT movieID, reviewed_on AS day FROM critic_reviews),
r AS (SELECT d.movieID, day, fresh FROM days d JOIN critic_reviews c ON d.movieID = c.movieID AND reviewed_on <= day
  QUALIFY row_number() OVER (PARTITION BY d.movieID, day, criticID ORDER BY reviewed_on DESC, rating DESC NULLS LAST, fresh DESC NULLS LAST) = 1),
n AS (SELECT movieID, day, count(fresh) AS reviews, CASE WHEN count(fresh) > 0 THEN round_even(100 * count(*) FILTER (fresh) / count(fresh), 0) END AS score
  FROM r GROUP BY ALL),
l AS (SELECT movieID, reviews, score FROM n QUALIFY row_number() OVER (PARTITION BY movieID ORDER BY day DESC) = 1),
a AS (SELECT n.movieID, max(day) AS away FROM n JOIN l ON n.movieID = l.movieID WHERE n.score IS NULL OR abs(n.score - l.score) > 10 GROUP BY ALL)
SELECT l.movieID, l.reviews, l.score, min(day) AS settled_on, arg_min(n.reviews, day) AS settled_reviews
FROM l JOIN n ON l.movieID = n.movieID LEFT JOIN a ON l.movieID = a.movieID
WHERE l.score IS NOT NULL AND (away IS NULL OR day > away) GROUP BY ALL"""

CRITIC_AGREEMENT_SQL = f"""WITH {_REVIEWS}, {LATEST_CTE_SQL},
u AS (SELECT movieID, avg(rating) * 20 AS user_score FROM latest GROUP BY movieID),
r AS (SELECT criticID, movieID, 10 * rating AS score FROM reviews WHERE rating IS NOT NULL),
p AS (SELECT a.criticID, a.movieID, avg(b.score) AS peers FROM r a JOIN r b ON a.movieID = b.movieID AND a.criticID <> b.criticID GROUP BY ALL)
SELECT r.criticID, count(*) AS reviews, avg(abs(score - peers)) AS peer_gap, count(user_score) AS user_films,
       avg(abs(score - user_score)) AS user_gap, avg(score - user_score) AS user_lean
FROM r LEFT JOIN p ON r.criticID = p.criticID AND r.movieID = p.movieID LEFT JOIN u ON r.movieID = u.movieID GROUP BY r.criticID"""

CRITIC_MATCHES_SQL = f"""WITH {_REVIEWS}, {LATEST_CTE_SQL},
d AS (SELECT userID, criticID, count(*) AS films, round(avg(abs(20 * l.rating - 10 * r.rating)), 6) AS distance
  FROM latest l JOIN reviews r ON l.movieID = r.movieID WHERE r.rating IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
n AS (SELECT userID, row_number() OVER (PARTITION BY userID ORDER BY distance, films DESC, criticID) AS rank, criticID, films, distance FROM d)
SELECT * FROM n WHERE rank <= 3"""
