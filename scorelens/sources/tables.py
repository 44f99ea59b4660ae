"""Read the study's tables with declared schemas.

A table is one Parquet dataset per name inside a data folder. Its declared
columns must be present with a type that can be read as declared; extra
columns pass through untouched. A mismatch fails with the table's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorelens.schemas import RAW_SCHEMAS

# Narrower physical types that are read losslessly as the declared type.
_WIDENINGS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType()),
    T.TimestampType(): (T.TimestampNTZType(),),
}


# Footer schemas already read, keyed by (path, modification time).
_FILE_SCHEMAS: dict[tuple[str, int], T.StructType] = {}


def _located(spark: SparkSession, path: str):
    """A path and its filesystem, whichever kind the path names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _modification_time(spark: SparkSession, path: str) -> int:
    jvm_path, fs = _located(spark, path)
    return int(fs.getFileStatus(jvm_path).getModificationTime())


def folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly inside ``folder``, sorted."""
    jvm_path, fs = _located(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file that ``path`` names or holds directly."""
    jvm_path, fs = _located(spark, path)
    return max((int(status.getLen()) for status in fs.listStatus(jvm_path)), default=0)


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a Parquet dataset's footer, read once per version of the path."""
    key = (path, _modification_time(spark, path))
    if key not in _FILE_SCHEMAS:
        _FILE_SCHEMAS[key] = spark.read.parquet(path).schema
    return _FILE_SCHEMAS[key]


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with an unreadable type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    fields = {f.name: f.dataType for f in actual.fields}
    for want in declared.fields:
        got = fields.get(want.name)
        if got is None:
            raise SchemaMismatch(f"table {name}: missing column {want.name}")
        if got != want.dataType and got not in _WIDENINGS.get(want.dataType, ()):
            raise SchemaMismatch(
                f"table {name}: column {want.name} is {got.simpleString()}, "
                f"expected {want.dataType.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table, checking it against its declared schema.

    The footer schema is read (once per version of the path) to check the
    declared columns; the data is then scanned with the declared types, so
    filters and column pruning reach the Parquet reader.
    """
    declared = schema if schema is not None else RAW_SCHEMAS[name]
    path = table_path(data_dir, name)
    actual = file_schema(spark, path)
    check_schema(name, actual, declared)
    declared_names = {f.name for f in declared.fields}
    read_schema = T.StructType(
        [f for f in declared.fields]
        + [f for f in actual.fields if f.name not in declared_names])
    narrower = any(
        {f.name: f.dataType for f in actual.fields}[f.name] != f.dataType for f in declared.fields)
    if not narrower:
        return spark.read.schema(read_schema).parquet(path)
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields]
                     + [df[f.name] for f in actual.fields if f.name not in declared_names])


def load_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables; all study tables when ``names`` is None."""
    return {n: read_table(spark, data_dir, n) for n in (names or list(RAW_SCHEMAS))}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary SQL view under its own name.

    Two inputs never share a view name: the tag bridge is ``tags`` and the
    dictionary ``tag_map``.
    """
    seen: set[str] = set()
    for name, df in tables.items():
        if name in seen:
            raise ValueError(f"two inputs would share the view name {name}")
        seen.add(name)
        df.createOrReplaceTempView(name)
