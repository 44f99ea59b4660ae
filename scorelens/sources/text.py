"""Delimited text and JSON Lines readers and writers.

Tab-separated output has one header line, NULL as an empty field, and quotes
around any text holding a tab, quote or line break (quotes are doubled). Spaces
around values are kept, so text survives a round trip unchanged; an empty
string reads back as NULL. JSON Lines output writes one object per row with
every field present, NULL as null and timestamps as ISO-8601 text in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.sources.quoted import read_records
from scorelens.sources.tables import folder_entries, largest_file

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _encoding(name: str) -> str:
    """Java's name for an encoding ('latin1' is not accepted by Spark)."""
    return {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "utf8": "UTF-8"}.get(name.lower(), name)


def tsv_options(encoding: str = "UTF-8", quoted: bool = True) -> dict[str, str]:
    opts = {"sep": "\t", "header": "true", "encoding": _encoding(encoding), "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
    if quoted:
        opts.update({"quote": '"', "escape": '"'})
    else:
        opts.update({"quote": "\u0000", "escape": "\u0000"})
    return opts


def write_tsv(df: DataFrame, path: str, encoding: str = "UTF-8", quoted: bool = True, mode: str = "errorifexists") -> None:
    """Write tab-separated text with a header line; each task writes its own part file."""
    df.write.mode(mode).options(**tsv_options(encoding, quoted), timestampFormat=ISO_TIMESTAMP).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = "\t",
                   encoding: str = "UTF-8", quoted: bool = True) -> DataFrame:
    """Read delimited text with a header line; declared ``schema`` when given, else inferred types.

    Quoted values may span lines. With ``quoted=False`` quote characters are
    ordinary text (raw dumps where a lone quote must not swallow later rows).
    Quoted UTF-8 files beyond ``spark.sql.files.maxPartitionBytes`` are read by
    several tasks each if the schema is declared, in no fixed order.
    """
    if quoted and schema is not None and _encoding(encoding) == "UTF-8" and largest_file(spark, path) > _partition_bytes(spark):
        return _parse_records(spark, path, schema, sep)
    opts = tsv_options(encoding, quoted)
    opts.update({"sep": sep, "mode": "FAILFAST" if schema is not None else "PERMISSIVE"})
    if quoted:
        opts["multiLine"] = "true"
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _partition_bytes(spark: SparkSession) -> int:
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _parse_records(spark: SparkSession, path: str, schema: T.StructType | str, sep: str) -> DataFrame:
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields)
    opts = {k: v for k, v in tsv_options().items() if k not in ("header", "lineSep", "encoding")}
    parsed = read_records(spark, path).select(F.from_csv("value", ddl, {**opts, "sep": sep, "mode": "FAILFAST"}).alias("r"))
    return parsed.select("r.*")


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """One JSON object per line, NULL fields kept, timestamps in UTC ISO-8601; ``compression`` may be gzip."""
    (df.write.mode(mode).option("ignoreNullFields", "false").option("timestampFormat", ISO_TIMESTAMP)
     .option("timeZone", "UTC").option("encoding", "UTF-8").option("compression", compression).json(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON Lines with a declared schema (inferred when none is given)."""
    reader = spark.read.option("timestampFormat", ISO_TIMESTAMP).option("timeZone", "UTC")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Raw text lines (column ``value``), decoded from ``encoding``."""
    if _encoding(encoding) == "UTF-8":
        return spark.read.text(path)
    raw = spark.read.text(path)
    return raw.select(F.decode(F.col("value").cast("binary"), _encoding(encoding)).alias("value"))


def reject_lines(lines: DataFrame, pattern: str = r"\.\.\.") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (kept, rejected): a line matching ``pattern`` anywhere is rejected
    before parsing, so one broken line cannot corrupt the rows after it."""
    hit = F.col("value").rlike(pattern)
    return lines.where(~hit), lines.where(hit)


def parse_lines(lines: DataFrame, schema: T.StructType, sep: str = "\t", header: bool = True) -> DataFrame:
    """Parse already-filtered raw lines into typed columns (quotes are ordinary text)."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    names = [f.name for f in schema.fields]
    body = lines
    if header:
        body = lines.where(F.col("value") != F.lit(sep.join(names)))
    parsed = body.select(F.from_csv("value", ddl, {"sep": sep, "quote": "\u0000", "escape": "\u0000",
                                                   "nullValue": "", "ignoreLeadingWhiteSpace": "false",
                                                   "ignoreTrailingWhiteSpace": "false"}).alias("r"))
    return parsed.select("r.*")


# File stems renamed so that the tag bridge and the tag dictionary get their own view names.
TABLE_RENAMES = {"movie_tags": "tags", "tags": "tag_map"}


def table_files(spark: SparkSession, folder: str, suffix: str, strip_prefix: str = "movie_",
                renames: dict[str, str] | None = None) -> dict[str, str]:
    """Table name -> path for the files, or folders of part files, in ``folder`` ending in ``suffix``.

    A stem listed in ``renames`` takes that name; otherwise ``strip_prefix`` is
    removed from it. Two files mapping to one name fail instead of one silently
    replacing the other.
    """
    renames = TABLE_RENAMES if renames is None else renames
    out: dict[str, str] = {}
    for name in folder_entries(spark, folder):
        if not name.endswith(suffix):
            continue
        stem = name[: -len(suffix)]
        table = renames.get(stem, stem[len(strip_prefix):] if strip_prefix and stem.startswith(strip_prefix)
                            else stem)
        if table in out:
            raise ValueError(f"files {out[table].rsplit('/', 1)[-1]} and {name} both map to table {table}")
        out[table] = f"{folder.rstrip('/')}/{name}"
    return out


def register_directory(spark: SparkSession, folder: str, suffix: str = ".json",
                       schemas: dict[str, T.StructType] | None = None, strip_prefix: str = "movie_",
                       renames: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read every table file of ``folder`` (JSON Lines, tab-separated or Parquet by suffix)
    and register each as a temporary view named by ``table_files``."""
    tables: dict[str, DataFrame] = {}
    for table, path in table_files(spark, folder, suffix, strip_prefix, renames).items():
        schema = (schemas or {}).get(table)
        if suffix in (".json", ".jsonl"):
            df = read_jsonl(spark, path, schema)
        elif suffix in (".tsv", ".dat"):
            df = read_delimited(spark, path, schema, quoted=suffix == ".tsv")
        else:
            df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
        df.createOrReplaceTempView(table)
        tables[table] = df
    return tables


def convert_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "jsonl",
                   transforms: dict[str, object] | None = None, mode: str = "errorifexists") -> dict[str, str]:
    """Write each table (optionally transformed) to ``out_dir/<name>`` as jsonl, tsv or parquet.

    ``transforms`` maps a table name to a ``DataFrame -> DataFrame`` function,
    as the raw catalogue gets its first-row-per-film step before export.
    Returns the written folder per table.
    """
    written = {}
    for name, df in tables.items():
        fn = (transforms or {}).get(name)
        out = df.transform(fn) if fn else df
        path = f"{out_dir.rstrip('/')}/{name}"
        if fmt == "jsonl":
            write_jsonl(out, path, mode)
        elif fmt == "tsv":
            write_tsv(out, path, mode=mode)
        elif fmt == "parquet":
            out.write.mode(mode).parquet(path)
        else:
            raise ValueError(f"unknown format {fmt}")
        written[name] = path
    return written
