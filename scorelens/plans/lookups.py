"""Enrichment from the title score service through its response cache.

Catalogue films are keyed for the service as 'tt' plus the imdbID zero-padded
to at least seven digits. ``title_fetch_plan`` lists keys that still need a
call, ``fetch_title_scores`` calls the service for them and appends the answers
to the cache, and ``refresh_title_scores`` merges the newest usable answer of
each film into the catalogue.

The answers last between runs in the folder that the session setting
``spark.scorelens.titleCache`` names: all three jobs then read it beside the
``title_lookups`` table, and a rerun asks only for what is still missing. Without
the setting each fetch writes to a folder of its own.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.text import title_key
from scorelens.operators.lookups import RESPONSE_SCHEMA, fetch_plan, fetch_responses, latest_usable
from scorelens.plans.catalogue import CATALOGUE_CTE_SQL, catalogue
from scorelens.session import read_if_written, run_dir
from scorelens.sources.tables import read_table

FETCH_PARTITIONS = 8
CACHE_SETTING = "spark.scorelens.titleCache"
SERVICE_SETTING = "spark.scorelens.titleService"


def catalogue_keys(catalogue_df: DataFrame) -> DataFrame:
    return catalogue_df.select("id", title_key("imdbID").alias("title_key"))


def response_cache(spark: SparkSession, data_dir: str, appended: str | None = None) -> DataFrame:
    """The cached responses: the lookup table plus the answers appended under ``appended``
    (by default the session's lasting cache, if it has one)."""
    appended = appended or spark.conf.get(CACHE_SETTING, None)
    base = read_table(spark, data_dir, "title_lookups").select("title_key", "body", "fetched_at")
    if appended is None:
        return base
    extra = read_if_written(spark, appended, RESPONSE_SCHEMA)
    return base.unionByName(extra.select("title_key", "body", "fetched_at"))


def title_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue title keys without a usable cached response, with their failed fetch count."""
    return fetch_plan(catalogue_keys(catalogue(spark, data_dir)), response_cache(spark, data_dir))


def refresh_scores_from(catalogue_df: DataFrame, parsed: DataFrame) -> DataFrame:
    """(id, imdbRating, Metascore, source): the lookup's scores where a usable answer exists,
    else the catalogue's, truncated to integers."""
    keyed = catalogue_df.select("id", "imdbRating", "Metascore", title_key("imdbID").alias("title_key"))
    joined = keyed.join(parsed.select("title_key", F.col("imdbRating").alias("_li"),
                                      F.col("Metascore").alias("_lm"), F.lit(True).alias("_hit")),
                        "title_key", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "id",
        F.when(hit, F.col("_li")).otherwise(F.col("imdbRating").try_cast("int")).alias("imdbRating"),
        F.when(hit, F.col("_lm")).otherwise(F.col("Metascore").try_cast("int")).alias("Metascore"),
        F.when(hit, F.lit("lookup")).otherwise(F.lit("catalogue")).alias("source"))


def refresh_title_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each film's IMDb score and Metascore from its newest usable cached response.

    Parsed responses are stored keyed by title key first; the refreshed
    catalogue (other columns untouched) is then written from them. The result is
    a pure function of the cache, so a rerun with no new cache rows changes nothing.
    """
    out = run_dir(spark, "refresh_title_scores")
    latest_usable(response_cache(spark, data_dir)).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    cat = catalogue(spark, data_dir)
    scores = refresh_scores_from(cat, parsed)
    merged = (cat.drop("imdbRating", "Metascore")
              .join(scores.select("id", F.col("imdbRating").cast("double").alias("imdbRating"),
                                  F.col("Metascore").cast("double").alias("Metascore")), "id")
              .select(*cat.columns))
    merged.write.parquet(f"{out}/catalogue")
    return scores


def http_fetcher(base_url: str, timeout: float = 10.0):
    """A fetch function that GETs ``base_url`` with ``i=<key>`` and returns the body text
    (a closure, so it travels to the Python workers by value)."""
    def fetch(key: str) -> str:
        url = f"{base_url}{'&' if '?' in base_url else '?'}{urllib.parse.urlencode({'i': key})}"
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read().decode("utf-8", errors="replace")
    return fetch


def unconfigured_fetcher():
    """A fetch function that answers every key with an error body: no service address was given.

    Built as a closure so that it travels to the Python workers by value.
    """
    body = json.dumps({"Response": "False", "Error": "no title score service configured"})

    def fetch(key: str) -> str:
        return body
    return fetch


def fetch_title_scores_into(spark: SparkSession, data_dir: str, cache_dir: str, fetch,
                            partitions: int = FETCH_PARTITIONS) -> DataFrame:
    """Fetch every planned key and append the answers to ``cache_dir``; return the new rows."""
    plan = fetch_plan(catalogue_keys(catalogue(spark, data_dir)), response_cache(spark, data_dir, cache_dir))
    batch = f"{cache_dir}/batch={uuid.uuid4().hex[:12]}"
    fetch_responses(plan, fetch, partitions).write.parquet(batch)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(batch).select("title_key", "body", "fetched_at")


def fetch_title_scores(spark: SparkSession, data_dir: str, base_url: str | None = None,
                       partitions: int = FETCH_PARTITIONS) -> DataFrame:
    """Call the title score service for every planned key, ``partitions`` calls at a time, and
    append the answers, errors included, to the response cache.

    The service address is ``base_url`` or the setting ``spark.scorelens.titleService``. Without
    one every key is answered with an error body, so the keys stay planned for the next run."""
    base_url = base_url or spark.conf.get(SERVICE_SETTING, None)
    fetch = http_fetcher(base_url) if base_url else unconfigured_fetcher()
    cache_dir = spark.conf.get(CACHE_SETTING, None) or run_dir(spark, "title_cache")
    return fetch_title_scores_into(spark, data_dir, cache_dir, fetch, partitions)


# ---------------------------------------------------------------- DuckDB texts

_USABLE = ("(json_type(TRY_CAST(body AS JSON)) = 'OBJECT' "
           "AND json_extract(TRY_CAST(body AS JSON), '$.Error') IS NULL)")

TITLE_FETCH_PLAN_SQL = f"""WITH {CATALOGUE_CTE_SQL},
keys AS (SELECT DISTINCT printf('tt%07d', imdbID) AS title_key FROM catalogue WHERE imdbID IS NOT NULL),
per AS (SELECT title_key, count(*) FILTER (WHERE coalesce({_USABLE}, false)) AS good, count(*) AS rows
        FROM title_lookups GROUP BY title_key)
SELECT k.title_key, coalesce(p.rows, 0) AS failed FROM keys k LEFT JOIN per p USING (title_key)
WHERE coalesce(p.good, 0) = 0"""

REFRESH_TITLE_SCORES_SQL = f"""WITH {CATALOGUE_CTE_SQL},
u AS (SELECT title_key, body, fetched_at FROM title_lookups WHERE coalesce({_USABLE}, false)),
newest AS (SELECT title_key, arg_max(body, (fetched_at, body)) AS body FROM u GROUP BY title_key),
parsed AS (SELECT title_key,
                  TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(TRY_CAST(body AS JSON), '$.imdbRating')) AS DECIMAL(20,6)) * 10) AS INTEGER) AS li,
                  TRY_CAST(trim(json_extract_string(TRY_CAST(body AS JSON), '$.Metascore')) AS INTEGER) AS lm
           FROM newest)
SELECT m.id,
       CASE WHEN p.title_key IS NOT NULL THEN p.li ELSE CAST(trunc(m.imdbRating) AS INTEGER) END AS imdbRating,
       CASE WHEN p.title_key IS NOT NULL THEN p.lm ELSE CAST(trunc(m.Metascore) AS INTEGER) END AS Metascore,
       CASE WHEN p.title_key IS NOT NULL THEN 'lookup' ELSE 'catalogue' END AS source
FROM catalogue m LEFT JOIN parsed p ON p.title_key = printf('tt%07d', m.imdbID)"""
