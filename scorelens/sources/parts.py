"""A lasting table that grows by parts: each run adds what is new, and nothing is overwritten."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.sources.tables import _located, folder_entries


class GrowingTable:
    """Rows in ``path``, one folder per finished write; one writer at a time.

    ``read`` returns all rows with the number of their part. Once more than
    ``most_parts`` parts have come together, ``add`` also writes one whole copy, from
    which later reads start; ``compact`` says what of all rows the copy keeps. A
    write that was cut off has no success mark and counts as never made.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, compact=None, most_parts: int = 8):
        self.spark, self.path, self.most_parts = spark, path.rstrip("/"), most_parts
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact = compact or (lambda rows: rows)

    def parts(self) -> list[str]:
        """Names of the parts to read: the last whole copy and what came after it."""
        folder, fs = _located(self.spark, self.path)
        if not fs.exists(folder):
            return []
        done = [n for n in folder_entries(self.spark, self.path) if n.count("-") == 2 and fs.exists(_located(self.spark, f"{self.path}/{n}/_SUCCESS")[0])]
        whole = [i for i, name in enumerate(done) if name.split("-")[1] == "whole"]
        return done[whole[-1]:] if whole else done

    def read(self) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}").withColumn("part", F.lit(int(name.split("-")[0]))) for name in self.parts()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema).withColumn("part", F.lit(0))

    def _write(self, rows: DataFrame, kind: str) -> str:
        last = max((int(name.split("-")[0]) for name in self.parts()), default=0)
        name = f"{last + 1:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{name}")
        return name

    def add(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next part and return them read back."""
        written = self.spark.read.schema(self.schema).parquet(f"{self.path}/{self._write(rows, 'part')}")
        if len(self.parts()) > self.most_parts:
            self._write(self.compact(self.read()), "whole")
        return written
