"""The curated catalogue and the curated cast credits, the base of every score query.

The raw catalogue lists some films under several ids and holds scores as text.
Curation keeps, per ``imdbID``, the row with the smallest id (rows without an
``imdbID`` form one group), keeps the analysis period 1930-2009, and reads the
score and count text as numbers. Cast credits whose names were truncated in the
dump (they contain ``...``) are set aside, because such a name once broke the
parsing of the rows after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.numbers import parse_count, parse_number
from scorelens.operators.clean import filter_period, group_sizes, keep_first_per_key, split_by_pattern
from scorelens.schemas import CATALOGUE_SCHEMA, MOVIE_COUNT_COLUMNS, MOVIE_SCORE_COLUMNS
from scorelens.session import run_dir
from scorelens.sources.tables import read_table

PERIOD_START, PERIOD_END = 1930, 2009
TRUNCATED_NAME = r"\.\.\."
MIN_FILMS_PER_YEAR = 10


def dedup_movies(movies: DataFrame) -> DataFrame:
    """One row per imdbID: the smallest id; rows without imdbID are one group."""
    return keep_first_per_key(movies, ["imdbID"], "id")


def curate_movies(movies: DataFrame) -> DataFrame:
    """Raw catalogue -> catalogue (lazy): dedup, analysis period, numbers, in one projection."""
    kept = filter_period(dedup_movies(movies), "year", PERIOD_START, PERIOD_END)
    return kept.select(*typed_catalogue_columns())


def typed_catalogue_columns() -> list:
    """The catalogue's columns: score text as doubles, count text as bigints, the rest cast."""
    cols = []
    for f in CATALOGUE_SCHEMA.fields:
        if f.name in MOVIE_SCORE_COLUMNS:
            cols.append(parse_number(f.name).alias(f.name))
        elif f.name in MOVIE_COUNT_COLUMNS:
            cols.append(parse_count(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return cols


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as a lazy plan over the raw table."""
    return curate_movies(read_table(spark, data_dir, "movies"))


def split_credits(actors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) cast credits; NULL names are kept, nothing is trimmed."""
    return split_by_pattern(actors, "actorName", TRUNCATED_NAME)


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept cast credits as a lazy plan over the raw table."""
    return split_credits(read_table(spark, data_dir, "actors"))[0]


def curation_report(movies: DataFrame) -> DataFrame:
    """Rows dropped by each curation step: (step, rows), from one pass over the raw table."""
    per_key = (movies.groupBy("imdbID")
               .agg(F.count(F.lit(1)).alias("n"), F.min_by("year", "id").alias("year")))
    totals = per_key.agg(
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_imdbID"),
        F.count_if(~F.coalesce(F.col("year").between(PERIOD_START, PERIOD_END), F.lit(False)))
        .alias("out_of_period"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("repeated_imdbID").alias("step"), F.col("repeated_imdbID").alias("rows")),
        F.struct(F.lit("out_of_period").alias("step"), F.col("out_of_period").alias("rows")))))


def curated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated catalogue as a table and return it read back.

    The run also writes a small report of the rows each step dropped.
    """
    movies = read_table(spark, data_dir, "movies")
    out = run_dir(spark, "curated_movies")
    curate_movies(movies).write.parquet(f"{out}/catalogue")
    curation_report(movies).write.parquet(f"{out}/report")
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{out}/catalogue")


def curated_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write kept credits as a table and truncated ones to a quarantine table; return the kept ones."""
    actors = read_table(spark, data_dir, "actors")
    kept, rejected = split_credits(actors)
    out = run_dir(spark, "curated_actors")
    kept.write.parquet(f"{out}/credits")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.schema(actors.schema).parquet(f"{out}/credits")


def thin_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years with at least ten films after dedup (before the period filter)."""
    deduped = dedup_movies(read_table(spark, data_dir, "movies").select("id", "imdbID", "year"))
    return group_sizes(deduped, "year", MIN_FILMS_PER_YEAR).select("year", "movies")


def _catalogue_sql() -> str:
    doubles = ",\n    ".join(f"TRY_CAST(trim({c}) AS DOUBLE) AS {c}" for c in MOVIE_SCORE_COLUMNS)
    counts = ",\n    ".join(
        f"CASE WHEN TRY_CAST(trim({c}) AS DOUBLE) = floor(TRY_CAST(trim({c}) AS DOUBLE)) "
        f"THEN TRY_CAST(TRY_CAST(trim({c}) AS DOUBLE) AS BIGINT) END AS {c}" for c in MOVIE_COUNT_COLUMNS)
    return f"""catalogue AS (
  SELECT id, title, imdbID, year,
    {doubles},
    {counts}
  FROM (SELECT *, row_number() OVER (PARTITION BY imdbID ORDER BY id) AS rn_ FROM movies)
  WHERE rn_ = 1 AND year BETWEEN 1930 AND 2009
), credits AS (
  SELECT * FROM actors WHERE actorName IS NULL OR strpos(actorName, '...') = 0
)"""


# DuckDB text of the catalogue and the kept credits, as common table expressions.
CATALOGUE_CTE_SQL = _catalogue_sql()

CURATED_MOVIES_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT {", ".join(f.name for f in CATALOGUE_SCHEMA.fields)} FROM catalogue"""

CURATED_ACTORS_SQL = f"""WITH {CATALOGUE_CTE_SQL}
SELECT movieID, actorID, actorName, ranking FROM credits"""

THIN_YEAR_FILTER_SQL = """SELECT year, count(*) AS movies
FROM (SELECT *, row_number() OVER (PARTITION BY imdbID ORDER BY id) AS rn_ FROM movies)
WHERE rn_ = 1 AND year IS NOT NULL GROUP BY year HAVING count(*) >= 10"""
