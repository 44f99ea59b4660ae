"""What the title score service has ever answered: a lasting cache, and how each title's scores changed.

Both live in a folder that the next run finds again, so answers can arrive over
many runs, late, repeated and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.numbers import rescale_tenths, whole_number
from scorelens.operators.lookups import RESPONSE_SCHEMA, fetch_plan, is_usable, response_fields
from scorelens.plans.catalogue import catalogue
from scorelens.plans.lookups import catalogue_keys
from scorelens.session import run_dir
from scorelens.sources.parts import GrowingTable
from scorelens.sources.tables import read_table

STORE_SETTING = "spark.scorelens.titleHistory"
PERIODS = "title_key string, imdbRating int, Metascore int, valid_from timestamp, valid_to timestamp, fetches bigint"


def cached_answers(answers: DataFrame) -> DataFrame:
    """Per title the newest usable answer, how many different answers came, and when the last did."""
    newest = F.max(F.when(is_usable("body"), F.struct("fetched_at", "body"))).alias("_best")
    per_title = answers.select("title_key", "body", "fetched_at").distinct().groupBy("title_key").agg(newest, F.count(F.lit(1)).alias("answers"), F.max("fetched_at").alias("last_try"))
    return per_title.select("title_key", "_best.body", "_best.fetched_at", "answers", "last_try")


def score_periods(answers: DataFrame) -> DataFrame:
    """Periods in which a title's scores stayed the same, from its usable answers in order of time."""
    # One answer per time: the greatest text.
    each = answers.where(is_usable("body")).groupBy("title_key", "fetched_at").agg(F.max("body").alias("body"))
    fields = response_fields("body")
    scores = each.select("title_key", "fetched_at", rescale_tenths(fields["imdbRating"]).alias("imdbRating"), whole_number(fields["Metascore"]).alias("Metascore"))
    in_time = Window.partitionBy("title_key").orderBy("fetched_at")
    same = F.lag(F.lit(True), 1, False).over(in_time)
    for score in ("imdbRating", "Metascore"):
        same = same & F.col(score).eqNullSafe(F.lag(score).over(in_time))
    numbered = scores.withColumn("_new", (~same).cast("int")).withColumn("_period", F.sum("_new").over(in_time))
    periods = numbered.groupBy("title_key", "_period").agg(
        F.first("imdbRating").alias("imdbRating"), F.first("Metascore").alias("Metascore"), F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"))
    return periods.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("title_key").orderBy("_period"))).drop("_period")


class TitleStore:
    """Answers and score periods in one folder.

    ``add`` keeps the answers that are new and works out again the periods of their
    titles alone, so a late answer splits, moves or joins the periods around it.
    Adding known answers changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._answers = GrowingTable(spark, f"{path}/answers", RESPONSE_SCHEMA, lambda rows: rows.drop("part").distinct())
        self._periods = GrowingTable(spark, f"{path}/periods", PERIODS, self._newest)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """A part holds all periods of the titles it names; the latest part of a title counts."""
        latest = F.max("part").over(Window.partitionBy("title_key"))
        return rows.withColumn("_latest", latest).where(F.col("part") == F.col("_latest")).drop("_latest")

    def add(self, answers: DataFrame) -> bool:
        """Take up answers; returns whether any was new."""
        known = self._answers.read().drop("part")
        new = self._answers.add(answers.select(*RESPONSE_SCHEMA.names).subtract(known))
        # Titles whose last run was cut off between the two tables are made up for as well.
        current, seen = self.answers(), self._periods.read()
        stale = current.where(is_usable("body")).join(seen.select("title_key").distinct(), "title_key", "left_anti").select("title_key")
        touched = new.select("title_key").union(stale).distinct()
        if touched.isEmpty():
            return False
        self._periods.add(score_periods(current.join(touched, "title_key", "left_semi")))
        return True

    def answers(self) -> DataFrame:
        return self._answers.read().drop("part").distinct()

    def periods(self) -> DataFrame:
        return self._newest(self._periods.read()).drop("part")

    def titles_to_ask(self, keys: DataFrame) -> DataFrame:
        """Of the given keys those without a usable answer, with the number of failed tries."""
        return fetch_plan(keys, self.answers())


def title_store(spark: SparkSession, data_dir: str) -> TitleStore:
    """The store that the setting ``spark.scorelens.titleHistory`` names, or one for this run,
    with the folder's answers taken up."""
    store = TitleStore(spark, spark.conf.get(STORE_SETTING, None) or run_dir(spark, "title_history"))
    store.add(read_table(spark, data_dir, "title_lookups"))
    return store


def title_response_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting cache of the score service's answers, one row per title.

    The catalogue's titles that still need a call are written beside it for the next fetch.
    """
    store = title_store(spark, data_dir)
    store.titles_to_ask(catalogue_keys(catalogue(spark, data_dir))).write.parquet(f"{run_dir(spark, 'titles_to_ask')}/keys")
    return cached_answers(store.answers())


def title_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each title's scores changed between fetches, as periods without gaps or overlaps."""
    return title_store(spark, data_dir).periods().select("title_key", "imdbRating", "Metascore", "valid_from", "valid_to", "fetches")


_GOOD = "coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AND json_extract(TRY_CAST(body AS JSON), '$.Error') IS NULL, false)"

TITLE_RESPONSE_CACHE_SQL = f"""WITH a AS (SELECT DISTINCT title_key, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM title_lookups),
g AS (SELECT title_key, max({{'at': fetched_at, 'body': body}}) AS best FROM a WHERE {_GOOD} GROUP BY title_key)
SELECT a.title_key, any_value(best.body) AS body, any_value(best.at) AS fetched_at, count(*) AS answers, max(a.fetched_at) AS last_try
FROM a LEFT JOIN g ON a.title_key = g.title_key GROUP BY a.title_key"""

TITLE_SCORE_HISTORY_SQL = f"""WITH a AS (SELECT title_key, fetched_at AT TIME ZONE 'UTC' AS t, max(body) AS body FROM title_lookups WHERE {_GOOD} GROUP BY ALL),
s AS (SELECT title_key, t,
  TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(TRY_CAST(body AS JSON), '$.imdbRating')) AS DECIMAL(20,6)) * 10) AS INTEGER) AS i,
  TRY_CAST(trim(json_extract_string(TRY_CAST(body AS JSON), '$.Metascore')) AS INTEGER) AS m FROM a),
n AS (SELECT *, row_number() OVER w = 1 OR i IS DISTINCT FROM lag(i) OVER w OR m IS DISTINCT FROM lag(m) OVER w AS new
  FROM s WINDOW w AS (PARTITION BY title_key ORDER BY t)),
p AS (SELECT *, sum(new::INT) OVER (PARTITION BY title_key ORDER BY t) AS p FROM n),
q AS (SELECT title_key, p, any_value(i) AS imdbRating, any_value(m) AS Metascore, min(t) AS valid_from, count(*) AS fetches FROM p GROUP BY ALL)
SELECT title_key, imdbRating, Metascore, valid_from, lead(valid_from) OVER (PARTITION BY title_key ORDER BY p) AS valid_to, fetches FROM q"""
