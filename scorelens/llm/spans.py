"""Cut byte spans out of texts: what the operators on repeated passages have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.arrays import text_slices
from scorelens.llm.storage import text_or_empty


def row_key(key: str, text: str) -> Column:
    """Names a document by its id and text; rows that repeat both count as one document when spans are looked up."""
    return F.xxhash64(F.col(key), text_or_empty(text))


def union(starts: np.ndarray, ends: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that touch or overlap; keep results of at least ``least`` bytes."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    starts, ends = starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
    long = ends - starts >= least
    return starts[long], ends[long]


def cut_spans(docs: DataFrame, spans: DataFrame, out: str, each, key: str = "doc_id", text: str = "text", least: int = 1) -> DataFrame:
    """Join each document with its spans (``row``, ``start``, ``end``) and report what is left.

    ``each`` gets the text's bytes and the joined spans' starts and ends, and
    returns a tuple for the columns that ``out`` lists after the key.
    """
    lists = spans.groupBy("row").agg(F.collect_list(F.struct(F.col("start").cast("int"), F.col("end").cast("int"))).alias("spans"))
    rows = docs.select(row_key(key, text).alias("row"), F.col(key).alias("key"), text_or_empty(text).alias("text"))
    joined = rows.join(lists, "row", "left").select("key", "text", "spans")
    names = [c.split()[0] for c in out.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                lists, results = part.column(2), []
                values = lists.flatten()
                begin, end = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)) if len(values) else (np.zeros(0, int),) * 2
                counts = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else np.array([len(x) if x.is_valid else 0 for x in lists])
                at = np.concatenate(([0], np.cumsum(counts)))
                for i in range(len(part)):
                    starts, ends = union(begin[at[i]:at[i + 1]], end[at[i]:at[i + 1]], least)
                    results.append(each(data[offsets[i]:offsets[i + 1]], starts, ends))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c) for c in zip(*results))], ["key", *names])

    kind = dict(docs.dtypes)[key]
    return joined.mapInArrow(cut, f"key {kind}, {out}").withColumnRenamed("key", key)


def remaining(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The bytes outside the spans, joined."""
    at = [0, *np.column_stack((starts, ends)).ravel().tolist(), len(data)]
    return b"".join(data[a:b].tobytes() for a, b in zip(at[::2], at[1::2]))
