"""People queries: director, actor and director/actor duo leaderboards, and credit checks.

A leaderboard ranks a group by the mean score of its films under one scoring
system, over the joined rows that system has rated, for groups with at least
three such rows. Directors are grouped by name (namesakes merge), actors by id,
and duos by the two ids, named by the smallest name seen in the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.joins import pair_credits, with_links
from scorelens.operators.rank import leaderboard, top_k_numbered
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue, credits
from scorelens.session import shared_dir
from scorelens.sources.tables import read_table

MIN_ROWS = 3
MAX_BILLING = 10
TOP_DUOS = 20

# Per scoring system: rows kept, score averaged, output column name.
BOARDS: dict[str, tuple[str, str, str]] = {
    "metascore": ("Metascore IS NOT NULL", "Metascore", "Metascore"),
    "imdb": ("imdbRating IS NOT NULL", "imdbRating", "imdbRating"),
    "tomatometer": ("coalesce(rtAllCriticsNumReviews > 0, false)", "rtAllCriticsScore", "Tomatometer"),
    "audience": ("coalesce(rtAudienceNumRatings > 0, false)", "rtAudienceScore", "rtAudScore"),
}

DUO_BASE_COLUMNS = ["id", "directorID", "directorName", "actorID", "actorName", "ranking",
                    "imdbRating", "Metascore", "rtAllCriticsScore", "rtAllCriticsNumReviews",
                    "rtAudienceScore", "rtAudienceNumRatings"]
_SCORE_COLUMNS = DUO_BASE_COLUMNS[6:]


def _keep(system: str) -> Column:
    return F.expr(BOARDS[system][0])


def directors_board_from(catalogue_df: DataFrame, directors: DataFrame, system: str) -> DataFrame:
    """Directors grouped by name, ranked by their films' mean score under ``system``."""
    joined = with_links(catalogue_df.select("id", *_SCORE_COLUMNS), directors, columns=["directorName"])
    _, score, alias = BOARDS[system]
    return leaderboard(joined, ["directorName"], ["directorName"], _keep(system), score, alias, MIN_ROWS)


def actors_board_from(catalogue_df: DataFrame, credits_df: DataFrame, system: str) -> DataFrame:
    """Actors grouped by id (any billing), ranked by their films' mean score under ``system``."""
    joined = with_links(catalogue_df.select("id", *_SCORE_COLUMNS), credits_df,
                        columns=["actorID", "actorName"])
    _, score, alias = BOARDS[system]
    return leaderboard(joined, ["actorID"], ["actorID", "actorName"], _keep(system), score, alias,
                       MIN_ROWS, output=["actorID", "actorName"])


def duo_base_from(catalogue_df: DataFrame, credits_df: DataFrame, directors: DataFrame) -> DataFrame:
    """Each film's directors paired with its credits billed at most 10th (NULL ranks drop)."""
    billed = credits_df.where(F.col("ranking") <= MAX_BILLING).select("movieID", "actorID", "actorName", "ranking")
    dirs = directors.select("movieID", "directorID", "directorName")
    paired = pair_credits(catalogue_df.select("id", *_SCORE_COLUMNS), dirs, billed)
    return paired.select(*DUO_BASE_COLUMNS)


def duos_board_from(duo_base_df: DataFrame, system: str) -> DataFrame:
    """Director/actor id pairs ranked by their joint films' mean score under ``system``."""
    _, score, alias = BOARDS[system]
    return leaderboard(duo_base_df, ["directorID", "actorID"], ["directorName", "actorName"],
                       _keep(system), score, alias, MIN_ROWS)


def top_duos_from(board: DataFrame, score_alias: str, k: int = TOP_DUOS) -> DataFrame:
    """The report's table: first ``k`` duos, numbered, mean rounded half-even to 2 decimals."""
    order = [F.col(score_alias).desc(), F.col("directorName").asc(), F.col("actorName").asc()]
    top = top_k_numbered(board, order, k)
    return top.select(F.col("position").cast("int"), F.col("directorName").alias("Director"),
                      F.col("actorName").alias("Actor"), F.bround(score_alias, 2).alias("score"),
                      F.col("count").alias("n_movies"))


def _duo_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return duo_base_from(catalogue(spark, data_dir), credits(spark, data_dir),
                         read_table(spark, data_dir, "directors"))


def _directors(spark, data_dir, system):
    return directors_board_from(catalogue(spark, data_dir), read_table(spark, data_dir, "directors"), system)


def _actors(spark, data_dir, system):
    return actors_board_from(catalogue(spark, data_dir), credits(spark, data_dir), system)


def directors_by_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors (by name) ranked by mean Metascore, at least three rated films."""
    return _directors(spark, data_dir, "metascore")


def directors_by_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors (by name) ranked by mean IMDb score, at least three rated films."""
    return _directors(spark, data_dir, "imdb")


def directors_by_tomatometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors (by name) ranked by mean Tomatometer over reviewed films, at least three."""
    return _directors(spark, data_dir, "tomatometer")


def directors_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors (by name) ranked by mean RT audience score over rated films, at least three."""
    return _directors(spark, data_dir, "audience")


def actors_by_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors (by id, any billing) ranked by mean Metascore, at least three rated credits."""
    return _actors(spark, data_dir, "metascore")


def actors_by_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors (by id, any billing) ranked by mean IMDb score, at least three rated credits."""
    return _actors(spark, data_dir, "imdb")


def actors_by_tomatometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors (by id, any billing) ranked by mean Tomatometer over reviewed films, at least three."""
    return _actors(spark, data_dir, "tomatometer")


def actors_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors (by id, any billing) ranked by mean RT audience score over rated films, at least three."""
    return _actors(spark, data_dir, "audience")


def duo_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors paired with the top-billed cast of the same film."""
    return _duo_base(spark, data_dir)


def duos_by_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director/actor duos ranked by mean Metascore, at least three rated rows."""
    return duos_board_from(_duo_base(spark, data_dir), "metascore")


def duos_by_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director/actor duos ranked by mean IMDb score, at least three rated rows."""
    return duos_board_from(_duo_base(spark, data_dir), "imdb")


def duos_by_tomatometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director/actor duos ranked by mean Tomatometer, at least three reviewed rows."""
    return duos_board_from(_duo_base(spark, data_dir), "tomatometer")


def duos_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director/actor duos ranked by mean RT audience score, at least three rated rows."""
    return duos_board_from(_duo_base(spark, data_dir), "audience")


def top_duos_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best duos by mean Metascore, numbered and rounded."""
    return top_duos_from(duos_by_metascore(spark, data_dir), "Metascore")


def top_duos_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best duos by mean IMDb score, numbered and rounded."""
    return top_duos_from(duos_by_imdb(spark, data_dir), "imdbRating")


def people_both_roles_from(catalogue_df: DataFrame, directors: DataFrame, credits_df: DataFrame) -> DataFrame:
    """People who directed and acted in the same catalogue film.

    Directors and credits are joined on (film, person), so the join key spreads
    over films and people alike.
    """
    dirs = (directors.where(F.col("directorID").isNotNull())
            .select("movieID", F.col("directorID").alias("person_id"), "directorName"))
    acts = credits_df.select("movieID", F.col("actorID").alias("person_id"), "ranking")
    films = catalogue_df.select(F.col("id").alias("movieID"))
    both = dirs.join(acts, ["movieID", "person_id"], "inner").join(films, "movieID", "left_semi")
    return (both.groupBy("person_id")
            .agg(F.min("directorName").alias("name"),
                 F.count_distinct("movieID").alias("films"),
                 F.min("ranking").alias("best_rank")))


def people_both_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who both directed and acted in the same film."""
    return people_both_roles_from(catalogue(spark, data_dir), read_table(spark, data_dir, "directors"),
                                  credits(spark, data_dir))


def movies_without_credits_from(catalogue_df: DataFrame, directors: DataFrame, credits_df: DataFrame) -> DataFrame:
    """Catalogue films lacking a director row or a cast credit, with both flags."""
    has_dir = directors.select(F.col("movieID").alias("id")).distinct().withColumn("has_director", F.lit(True))
    has_cast = credits_df.select(F.col("movieID").alias("id")).distinct().withColumn("has_cast", F.lit(True))
    flagged = (catalogue_df.select("id", "title")
               .join(has_dir, "id", "left").join(has_cast, "id", "left")
               .select("id", "title",
                       F.coalesce("has_director", F.lit(False)).alias("has_director"),
                       F.coalesce("has_cast", F.lit(False)).alias("has_cast")))
    return flagged.where(~(F.col("has_director") & F.col("has_cast")))


def movies_without_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films that lack a director credit or a cast credit."""
    return movies_without_credits_from(catalogue(spark, data_dir), read_table(spark, data_dir, "directors"),
                                       credits(spark, data_dir))


def director_career_path_from(catalogue_df: DataFrame, directors: DataFrame) -> DataFrame:
    """Per director, films by (year, id): position, running mean Metascore and change.

    The running values come from a range-partitioned scan, so a director with a
    very large share of all films is spread over several tasks.
    """
    from scorelens.operators.sequence import running_stats
    pairs = (directors.where(F.col("directorID").isNotNull()).select("movieID", "directorID").distinct()
             .join(catalogue_df.select("id", "year", "Metascore"), F.col("movieID") == F.col("id"), "inner")
             .select("directorID", "id", "year", "Metascore"))
    return running_stats(pairs, "directorID", ["year", "id"], "Metascore")


def director_career_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each director's Metascore film by film: position, running mean, change."""
    return director_career_path_from(catalogue(spark, data_dir), read_table(spark, data_dir, "directors"))


# ---------------------------------------------------------------- DuckDB texts

def _directors_sql(system: str) -> str:
    keep, score, alias = BOARDS[system]
    return f"""WITH {CATALOGUE_CTE_SQL}
SELECT d.directorName, avg(m.{score}) AS {alias}, count(*) AS count
FROM catalogue m JOIN directors d ON m.id = d.movieID
WHERE {keep}
GROUP BY d.directorName HAVING count(*) >= 3 ORDER BY {alias} DESC"""


def _actors_sql(system: str) -> str:
    keep, score, alias = BOARDS[system]
    return f"""WITH {CATALOGUE_CTE_SQL}
SELECT a.actorID, min(a.actorName) AS actorName, avg(m.{score}) AS {alias}, count(*) AS count
FROM catalogue m JOIN credits a ON m.id = a.movieID
WHERE {keep}
GROUP BY a.actorID HAVING count(*) >= 3 ORDER BY {alias} DESC"""


DUO_BASE_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT m.id, d.directorID, d.directorName, a.actorID, a.actorName, a.ranking,
       m.imdbRating, m.Metascore, m.rtAllCriticsScore, m.rtAllCriticsNumReviews,
       m.rtAudienceScore, m.rtAudienceNumRatings
FROM catalogue m JOIN credits a ON m.id = a.movieID JOIN directors d ON m.id = d.movieID
WHERE a.ranking <= 10"""


def _duos_sql(system: str) -> str:
    keep, score, alias = BOARDS[system]
    return f"""WITH duo AS ({DUO_BASE_SQL})
SELECT min(directorName) AS directorName, min(actorName) AS actorName, avg({score}) AS {alias},
       count(*) AS count
FROM duo WHERE {keep}
GROUP BY directorID, actorID HAVING count(*) >= 3 ORDER BY {alias} DESC"""


def _top_duos_sql(system: str) -> str:
    alias = BOARDS[system][2]
    return f"""WITH board AS ({_duos_sql(system)})
SELECT CAST(row_number() OVER (ORDER BY {alias} DESC, directorName, actorName) AS INTEGER) AS position,
       directorName AS Director, actorName AS Actor,
       CAST(round_even(CAST({alias} AS DECIMAL(38, 10)), 2) AS DOUBLE) AS score, count AS n_movies
FROM board ORDER BY {alias} DESC, directorName, actorName LIMIT 20"""


DIRECTORS_BY_METASCORE_SQL = _directors_sql("metascore")
DIRECTORS_BY_IMDB_SQL = _directors_sql("imdb")
DIRECTORS_BY_TOMATOMETER_SQL = _directors_sql("tomatometer")
DIRECTORS_BY_AUDIENCE_SQL = _directors_sql("audience")
ACTORS_BY_METASCORE_SQL = _actors_sql("metascore")
ACTORS_BY_IMDB_SQL = _actors_sql("imdb")
ACTORS_BY_TOMATOMETER_SQL = _actors_sql("tomatometer")
ACTORS_BY_AUDIENCE_SQL = _actors_sql("audience")
DUOS_BY_METASCORE_SQL = _duos_sql("metascore")
DUOS_BY_IMDB_SQL = _duos_sql("imdb")
DUOS_BY_TOMATOMETER_SQL = _duos_sql("tomatometer")
DUOS_BY_AUDIENCE_SQL = _duos_sql("audience")
TOP_DUOS_METASCORE_SQL = _top_duos_sql("metascore")
TOP_DUOS_IMDB_SQL = _top_duos_sql("imdb")

PEOPLE_BOTH_ROLES_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT d.directorID AS person_id, min(d.directorName) AS name, count(DISTINCT d.movieID) AS films,
       min(a.ranking) AS best_rank
FROM directors d JOIN credits a ON d.movieID = a.movieID AND d.directorID = a.actorID
WHERE d.directorID IS NOT NULL AND d.movieID IN (SELECT id FROM catalogue)
GROUP BY d.directorID"""

MOVIES_WITHOUT_CREDITS_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT * FROM (
  SELECT id, title,
         EXISTS (SELECT 1 FROM directors d WHERE d.movieID = m.id) AS has_director,
         EXISTS (SELECT 1 FROM credits a WHERE a.movieID = m.id) AS has_cast
  FROM catalogue m)
WHERE NOT (has_director AND has_cast)"""

DIRECTOR_CAREER_PATH_SQL = f"""WITH {CATALOGUE_CTE_SQL},
pairs AS (
  SELECT DISTINCT d.directorID, m.id, m.year, m.Metascore
  FROM catalogue m JOIN directors d ON m.id = d.movieID WHERE d.directorID IS NOT NULL)
SELECT directorID, id, year, Metascore,
       CAST(row_number() OVER w AS INTEGER) AS nth,
       avg(Metascore) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean,
       Metascore - lag(Metascore) OVER w AS delta
FROM pairs WINDOW w AS (PARTITION BY directorID ORDER BY year, id)"""


def collaboration_components_from(duo_base_df: DataFrame) -> DataFrame:
    """Connected circles of people linked by directing a top-billed actor."""
    from scorelens.operators.graph import connected_components
    nodes = (duo_base_df.select(F.col("directorID").alias("node"))
             .unionByName(duo_base_df.select(F.col("actorID").alias("node"))))
    edges = (duo_base_df.where(F.col("directorID").isNotNull() & F.col("actorID").isNotNull())
             .select(F.col("directorID").alias("a"), F.col("actorID").alias("b")))
    return connected_components(nodes, edges).select(F.col("node").alias("person_id"), "component", "size")


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's circle of collaboration (smallest id in it) and the circle's size."""
    return collaboration_components_from(_duo_base(spark, data_dir))


def component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per circle of collaboration: its people, the catalogue films its directors made with
    their top-billed cast, and those films' mean Metascore and IMDb score (each film once).

    The duo base feeds both the graph and the film table, so it is checkpointed once.
    """
    shared_dir(spark)
    base = _duo_base(spark, data_dir).checkpoint()
    circles = collaboration_components_from(base)
    films = (base.where(F.col("directorID").isNotNull())
             .select(F.col("directorID").alias("person_id"), "id", "Metascore", "imdbRating").distinct()
             .join(circles.select("person_id", "component"), "person_id")
             .select("component", "id", "Metascore", "imdbRating").distinct())
    per_circle = films.groupBy("component").agg(
        F.count(F.lit(1)).alias("films"), F.avg("Metascore").alias("Metascore"),
        F.avg("imdbRating").alias("imdbRating"))
    sizes = circles.select("component", "size").distinct()
    return sizes.join(per_circle, "component", "left").select(
        "component", F.col("size").alias("people"), F.coalesce("films", F.lit(0)).alias("films"),
        "Metascore", "imdbRating")
