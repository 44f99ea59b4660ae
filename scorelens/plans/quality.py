"""Data checks: table profiles, repeated listings, rule violations, orphan links
and tag dictionary variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.numbers import parse_number
from scorelens.functions.text import canonical_text
from scorelens.schemas import MOVIE_COUNT_COLUMNS, MOVIE_MEASURE_ORDER
from scorelens.session import run_dir
from scorelens.sources.tables import load_tables, read_table, register_tables

# Link columns checked against their parent keys: (link label, table, column, parent table, parent key).
LINKS = [
    ("genres.movieID", "genres", "movieID", "movies", "id"),
    ("actors.movieID", "actors", "movieID", "movies", "id"),
    ("directors.movieID", "directors", "movieID", "movies", "id"),
    ("tags.movieID", "tags", "movieID", "movies", "id"),
    ("countries.movieID", "countries", "movieID", "movies", "id"),
    ("locations.movieID", "locations", "movieID", "movies", "id"),
    ("user_ratings.movieID", "user_ratings", "movieID", "movies", "id"),
    ("tags.tagID", "tags", "tagID", "tag_map", "id"),
]
# Scores that must lie on the 0-100 scale.
RANGED_SCORES = ["imdbRating", "Metascore", "rtAllCriticsScore", "rtTopCriticsScore", "rtAudienceScore"]
# Text that marks a missing value rather than bad data.
MISSING_MARKERS = ["N/A", "\\N"]


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """(table, rows, null_keys, repeats) of one table.

    Rows are first grouped by every column (partial aggregation collapses
    repeats in each task), so one pass gives rows, distinct rows and null keys.
    """
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(first).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats"),
    ).select(F.lit(name).alias("table"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
             F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
             F.coalesce(F.col("repeats"), F.lit(0)).cast("bigint").alias("repeats"))


def load_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ten tables with declared schemas, register a view per table, profile them.

    A missing column or unreadable type fails with the table's name.
    """
    tables = load_tables(spark, data_dir)
    register_tables(tables)
    return reduce(DataFrame.unionByName, [table_profile(n, df) for n, df in tables.items()])


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listed under several ids: the ids, the kept (smallest) id, and how the copies differ."""
    movies = read_table(spark, data_dir, "movies").where(F.col("imdbID").isNotNull())
    meta = parse_number("Metascore")
    groups = movies.groupBy("imdbID").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("kept_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.min("title").alias("_tmin"), F.max("title").alias("_tmax"), F.count("title").alias("_tn"),
        F.min(meta).alias("_mmin"), F.max(meta).alias("_mmax"), F.count(meta).alias("_mn"))
    differ = ((F.col("_tmin") != F.col("_tmax"))
              | ((F.col("_tn") > 0) & (F.col("_tn") < F.col("n"))))
    return groups.where(F.col("n") >= 2).select(
        "imdbID", "ids", "kept_id", "n", F.coalesce(differ, F.lit(False)).alias("titles_differ"),
        F.when(F.col("_mn") >= 2, F.col("_mmax") - F.col("_mmin")).alias("meta_range"))


def movie_problems(movies: DataFrame) -> DataFrame:
    """Raw catalogue rows with a ``reasons`` array of rule codes (empty when clean)."""
    first_ids = (movies.where(F.col("imdbID").isNotNull()).groupBy("imdbID")
                 .agg(F.min("id").alias("_first")))
    with_first = movies.join(first_ids, "imdbID", "left")

    def bad_text(c):
        raw = F.col(c)
        return raw.isNotNull() & ~raw.isin(MISSING_MARKERS) & parse_number(c).isNull()

    def bad_count(c):
        d = parse_number(c)
        return d.isNotNull() & ((d < 0) | (d != F.floor(d)))

    def out_of_range(c):
        d = parse_number(c)
        return d.isNotNull() & ((d < 0) | (d > 100))

    def any_of(preds):
        return reduce(lambda a, b: a | b, preds)

    codes = [
        ("bad_count", any_of([bad_count(c) for c in MOVIE_COUNT_COLUMNS])),
        ("bad_text", any_of([bad_text(c) for c in MOVIE_MEASURE_ORDER])),
        ("null_imdbid", F.col("imdbID").isNull()),
        ("null_year", F.col("year").isNull()),
        ("repeat_imdbid", F.col("_first").isNotNull() & (F.col("id") > F.col("_first"))),
        ("score_range", any_of([out_of_range(c) for c in RANGED_SCORES])),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]), lambda x: x.isNotNull())
    return with_first.select(*movies.columns, reasons.alias("reasons"))


def validate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw catalogue rows that break its rules; write them, raw columns and reasons, to quarantine."""
    flagged = movie_problems(read_table(spark, data_dir, "movies")).where(F.size("reasons") > 0)
    out = run_dir(spark, "validate_movies")
    flagged.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("id", "reasons")


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows whose movie or tag id is missing from its parent table, counted per value.

    Each link column is first reduced to (value, rows); only the distinct values
    meet the parent keys in the anti-join, so a hot id does not skew the join.
    """
    parts = []
    for label, table, column, parent, key in LINKS:
        counts = (read_table(spark, data_dir, table).groupBy(F.col(column).alias("ref_id"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        keys = read_table(spark, data_dir, parent).select(F.col(key).alias("ref_id"))
        orphans = counts.join(keys, "ref_id", "left_anti")
        parts.append(orphans.select(F.lit(label).alias("link"), "ref_id", "rows"))
    return reduce(DataFrame.unionByName, parts)


def tag_canonical_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tag dictionary entries that differ only in case, spacing or Unicode form."""
    tags = read_table(spark, data_dir, "tag_map").select("id", "value").withColumn(
        "canonical", canonical_text("value"))
    groups = tags.groupBy("canonical").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("n_variants"))
    return tags.join(groups, "canonical", "inner").select("id", "value", "canonical", "group_id", "n_variants")


# ---------------------------------------------------------------- DuckDB texts

def _profile_sql(table: str, first: str) -> str:
    return (f"SELECT '{table}' AS \"table\", count(*) AS rows, count(*) FILTER (WHERE {first} IS NULL) AS null_keys, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeats FROM {table}")


LOAD_STUDY_TABLES_SQL = "\nUNION ALL ".join(
    _profile_sql(t, f) for t, f in [("movies", "id"), ("genres", "movieID"), ("actors", "movieID"),
                                    ("directors", "movieID"), ("tags", "movieID"), ("tag_map", "id"),
                                    ("countries", "movieID"), ("locations", "movieID"),
                                    ("user_ratings", "userID"), ("title_lookups", "title_key")])

DUPLICATE_LISTINGS_SQL = """SELECT imdbID, list_sort(list(id)) AS ids, min(id) AS kept_id, count(*) AS n,
       count(DISTINCT coalesce(title, chr(0) || 'null')) > 1 AS titles_differ,
       CASE WHEN count(TRY_CAST(trim(Metascore) AS DOUBLE)) >= 2
            THEN max(TRY_CAST(trim(Metascore) AS DOUBLE)) - min(TRY_CAST(trim(Metascore) AS DOUBLE)) END AS meta_range
FROM movies WHERE imdbID IS NOT NULL GROUP BY imdbID HAVING count(*) >= 2"""

ORPHAN_LINKS_SQL = "\nUNION ALL ".join(
    f"SELECT '{label}' AS link, {column} AS ref_id, count(*) AS rows FROM {table} "
    f"WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {column}"
    for label, table, column, parent, key in LINKS)

TAG_CANONICAL_MAP_SQL = """WITH c AS (
  SELECT id, value, trim(regexp_replace(lower(nfc_normalize(value)), '\\s+', ' ', 'g')) AS canonical FROM tag_map)
SELECT id, value, canonical, min(id) OVER (PARTITION BY canonical) AS group_id,
       count(*) OVER (PARTITION BY canonical) AS n_variants FROM c"""

VALIDATE_MOVIES_SQL = """WITH f AS (SELECT imdbID, min(id) AS first_id FROM movies WHERE imdbID IS NOT NULL GROUP BY imdbID),
v AS (
  SELECT m.id, list_sort(list_filter([
    CASE WHEN """ + " OR ".join(
        f"(TRY_CAST(trim({c}) AS DOUBLE) < 0 OR TRY_CAST(trim({c}) AS DOUBLE) <> floor(TRY_CAST(trim({c}) AS DOUBLE)))"
        for c in MOVIE_COUNT_COLUMNS) + """ THEN 'bad_count' END,
    CASE WHEN """ + " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN ('N/A', chr(92) || 'N') AND TRY_CAST(trim({c}) AS DOUBLE) IS NULL)"
        for c in MOVIE_MEASURE_ORDER) + """ THEN 'bad_text' END,
    CASE WHEN m.imdbID IS NULL THEN 'null_imdbid' END,
    CASE WHEN m.year IS NULL THEN 'null_year' END,
    CASE WHEN m.id > f.first_id THEN 'repeat_imdbid' END,
    CASE WHEN """ + " OR ".join(
        f"(TRY_CAST(trim({c}) AS DOUBLE) < 0 OR TRY_CAST(trim({c}) AS DOUBLE) > 100)" for c in RANGED_SCORES) + """
         THEN 'score_range' END], lambda x: x IS NOT NULL)) AS reasons
  FROM movies m LEFT JOIN f ON m.imdbID = f.imdbID)
SELECT id, reasons FROM v WHERE len(reasons) > 0"""
