"""Cached lookups against an external title score service.

The cache is a table of responses (title_key, body, fetched_at), one row per
fetch. A response is usable when its body is a JSON object without an
``Error`` field. Keys without a usable response form the fetch plan; fetching
appends every answer, errors included, so a rerun only asks for what is still
missing.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.functions.numbers import rescale_tenths, whole_number

RESPONSE_SCHEMA = T.StructType([
    T.StructField("title_key", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])


def response_fields(body: Column | str) -> Column:
    """The body parsed as a JSON object of text fields (NULL when it is anything else).

    The parser stops after the first value it finds. Inside brackets it has to
    read on, so text after the object makes the body invalid.
    """
    c = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", strict)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def is_usable(body: Column | str) -> Column:
    m = response_fields(body)
    return F.coalesce(m.isNotNull() & ~F.map_contains_key(m, "Error"), F.lit(False))


def fetch_plan(keys: DataFrame, responses: DataFrame, key: str = "title_key") -> DataFrame:
    """Distinct keys with no usable response: (key, failed), failed = unusable responses."""
    per_key = (responses.groupBy(key)
               .agg(F.count_if(is_usable("body")).alias("_good"), F.count(F.lit(1)).alias("_rows")))
    wanted = keys.where(F.col(key).isNotNull()).select(key).distinct()
    return (wanted.join(per_key, key, "left").where(F.coalesce(F.col("_good"), F.lit(0)) == 0)
            .select(key, F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("failed")))


def latest_usable(responses: DataFrame, key: str = "title_key") -> DataFrame:
    """Per key, the usable response with the latest fetch time (ties: greatest body text),
    parsed into ``imdbRating`` (0-10 text times 10, truncated) and ``Metascore`` (whole number)."""
    usable = responses.where(is_usable("body"))
    newest = usable.groupBy(key).agg(F.max(F.struct("fetched_at", "body")).alias("_r"))
    fields = response_fields(F.col("_r.body"))
    return newest.select(key, rescale_tenths(fields["imdbRating"]).alias("imdbRating"),
                         whole_number(fields["Metascore"]).alias("Metascore"),
                         F.col("_r.fetched_at").alias("fetched_at"))


def fetch_responses(plan: DataFrame, fetch: Callable[[str], str | None], partitions: int,
                    key: str = "title_key") -> DataFrame:
    """Call ``fetch(key) -> body`` once per planned key, spread over ``partitions`` tasks.

    ``fetch`` must be idempotent: a retried task may call it again, and it must
    be importable on the workers or defined as a closure (pickled by value). A
    raised error is stored as an error body so that the key is retried on a
    later run.
    """
    def run(batches):
        for pdf in batches:
            bodies, times = [], []
            for k in pdf[key]:
                try:
                    body = fetch(k)
                except Exception as exc:  # the error is the answer for this key
                    body = json.dumps({"Response": "False", "Error": f"{type(exc).__name__}: {exc}"})
                bodies.append(body)
                times.append(_dt.datetime.now(_dt.timezone.utc))
            yield pd.DataFrame({"title_key": pdf[key].astype(object), "body": bodies,
                                "fetched_at": pd.to_datetime(times, utc=True)})
    return plan.select(key).repartition(partitions, key).mapInPandas(run, RESPONSE_SCHEMA)
