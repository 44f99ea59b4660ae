"""Ingest a raw tab-separated dump into the study's Parquet tables.

A raw dump is one text file (or folder of part files) per table, tab-separated
with a header line and no quoting, named as the dump names them
(``movie_actors.dat`` for the cast, ``movie_tags.dat`` for the tag bridge,
``tags.dat`` for the tag dictionary). Cast lines that contain ``...`` are set
aside before parsing: a truncated name with a lone quote once corrupted the rows
after it. Columns are matched by the header's names and read as the declared
types; a value that does not parse becomes NULL. Repeated listings are kept here
and resolved when the catalogue is curated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.clean import filter_period
from scorelens.plans.catalogue import PERIOD_END, PERIOD_START, dedup_movies
from scorelens.schemas import RAW_SCHEMAS
from scorelens.session import run_concurrently
from scorelens.sources.text import read_delimited, read_lines, register_directory, reject_lines, table_files, write_jsonl

TRUNCATED = r"\.\.\."


def parse_with_header(lines: DataFrame, table: str, header: list[str], sep: str = "\t") -> DataFrame:
    """Parse unquoted delimited lines whose first line is ``header`` into the table's declared columns.

    Header lines (one per part file) are dropped; declared columns missing from
    the header are NULL, extra header columns pass through as text.
    """
    ddl = ", ".join(f"`{c}` string" for c in header)
    body = lines.where(F.col("value") != F.lit(sep.join(header)))
    opts = {"sep": sep, "quote": "\u0000", "escape": "\u0000", "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw = body.select(F.from_csv("value", ddl, opts).alias("r")).select("r.*")
    declared = RAW_SCHEMAS[table]
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in declared.fields]
    extra = [F.col(c) for c in header if c not in {f.name for f in declared.fields}]
    return raw.select(*cols, *extra)


def ingest_raw_dump(spark: SparkSession, raw_dir: str, out_dir: str, suffix: str = ".dat",
                    encoding: str = "UTF-8", sep: str = "\t") -> DataFrame:
    """Write each raw table of ``raw_dir`` to ``out_dir/<table>.parquet``.

    Returns one row per table: table; lines, the data lines read; rejected,
    lines set aside before parsing; rows, the rows written (read back).
    """
    tables = {t: p for t, p in table_files(spark, raw_dir, suffix).items() if t in RAW_SCHEMAS}

    def convert(table: str, path: str) -> DataFrame:
        lines = read_lines(spark, path, encoding)
        header = lines.first().value.split(sep)
        data = lines.where(F.col("value") != F.lit(sep.join(header)))
        kept, rejected = reject_lines(data, TRUNCATED) if table == "actors" else (data, data.limit(0))
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        parse_with_header(kept, table, header, sep).write.parquet(target)
        counts = (data.select(F.lit(1).alias("l"), F.lit(0).alias("j"), F.lit(0).alias("w"))
                  .unionByName(rejected.select(F.lit(0).alias("l"), F.lit(1).alias("j"), F.lit(0).alias("w")))
                  .unionByName(spark.read.parquet(target).select(F.lit(0).alias("l"), F.lit(0).alias("j"),
                                                                 F.lit(1).alias("w"))))
        return (counts.agg(F.sum("l").alias("lines"), F.sum("j").alias("rejected"), F.sum("w").alias("rows"))
                .select(F.lit(table).alias("table"),
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "rejected", "rows")]))

    parts = run_concurrently([lambda t=t, p=p: convert(t, p) for t, p in tables.items()])
    return reduce(DataFrame.unionByName, parts)


def field_profile(table: str, df: DataFrame) -> DataFrame:
    """Per column: the table's rows, the values that are not null, and how many of them differ."""
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns))
    counts = df.select(F.inline(fields)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("field").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values"))
    # An empty table has no value to count, but its columns are listed too.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "field string")
    return names.join(counts, "field", "left").select(
        F.lit(table).alias("table"), "field", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled", "distinct_values")))


def import_table_directory(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Turn a directory of tab-separated tables into JSON Lines, load them back and register each for SQL.

    Every ``.tsv`` file, or folder of part files, becomes ``out_dir/<stem>.json``, a folder
    of gzip files, since field names in every line make plain ones twice as large as the text; of
    the catalogue only the first listing of each film in the analysis period is kept.
    Views are named by the stem without ``movie_``, and two files for one view fail.
    Returns per registered table and column its rows, filled and distinct values.
    """
    sources = table_files(spark, folder, ".tsv")

    def convert(table: str, path: str) -> None:
        df = read_delimited(spark, path, RAW_SCHEMAS.get(table))
        if table == "movies":
            df = filter_period(dedup_movies(df), "year", PERIOD_START, PERIOD_END)
        write_jsonl(df, f"{out_dir}/{path.rsplit('/', 1)[-1].removesuffix('.tsv')}.json", compression="gzip")

    run_concurrently([lambda t=t, p=p: convert(t, p) for t, p in sources.items()])
    tables = register_directory(spark, out_dir, ".json", RAW_SCHEMAS)
    return reduce(DataFrame.unionByName, [field_profile(name, df) for name, df in tables.items()])
