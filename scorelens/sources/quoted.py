"""Read large delimited files whose quoted values may hold line breaks, several tasks per file.

A line break ends a record only where an even number of quotes came before it, so
only lines with an odd number of quotes open or close a value that spans lines. One
light pass counts these lines per block of each file. Running sums of the counts
tell every block where it stands, and its lines can then be told apart without
looking at other blocks: lines that are whole records, and pieces of longer ones.
Only the pieces have to meet, one group per record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out header lines; number the others, and the records that span lines."""
    last, carried, seen = None, 0, 0
    for batch in batches:
        if not len(batch):
            continue
        block, start, before, odd = (batch.column(i).to_numpy() for i in range(4))
        new = np.append(block[0] != last, block[1:] != block[:-1])
        total = np.cumsum(odd)
        # Odd lines so far in the file; the batch may begin inside a block or hold several.
        earlier = np.append(-carried, (total - odd)[new])
        count = before + total - earlier[np.cumsum(new)]
        inside = (count % 2 == 1) | (odd == 1)
        keep = np.flatnonzero(~(new & (start == 0)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(start[keep]), pa.array(seen + keep), pa.array(((count + 1) // 2)[keep], mask=~inside[keep]), *(batch.column(i).take(pa.array(keep)) for i in (4, 5))],
            ["start", "line", "record", "file", "value"])
        last, carried, seen = block[-1], int(count[-1] - before[-1]), seen + len(batch)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records (column ``value``) of quoted text files with a header line each, in no fixed order.

    Quotes inside a value are doubled. Every task reads one block of a file, however
    large the file is.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"), F.col("_metadata.file_block_start").alias("start"),
        (quotes % 2).cast("long").alias("odd"), F.col("_metadata.file_path").alias("file"), "value")
    counts = lines.groupBy("file", "start", "block").agg(F.sum("odd").alias("odd"))
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("start")) - F.col("odd")
    # One row per block of some 100 MB stays small for any input, and the lines must keep their order.
    blocks = F.broadcast(counts.select("block", before.alias("before")))
    numbered = lines.join(blocks, "block").select("block", "start", "before", "odd", "file", "value").mapInArrow(_numbered, "start long, line long, record long, file string, value string")
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "value")))
    joined = numbered.where("record IS NOT NULL").groupBy("file", "record").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    return numbered.where("record IS NULL AND value <> ''").select("value").unionByName(joined.select("value"))
