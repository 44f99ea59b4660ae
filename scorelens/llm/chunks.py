"""Remove passages that repeat across documents, by content-defined chunks.

A rolling hash over the last 32 bytes decides where chunks end: at the positions
where it is larger than anywhere nearby. The same passage is therefore cut the
same way wherever it stands, whatever was inserted before it. Chunks are compared
by digest, and the first of equal ones stays. The cuts next to a passage's edges
depend on the text around it, so repeated chunks are then extended byte by byte as
far as the text around them equals that around the first one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.arrays import mixed, text_slices
from scorelens.llm.spans import cut_spans, remaining, row_key
from scorelens.llm.storage import kept, table, text_or_empty

REACH = 32  # a chunk ends where the hash is the largest within so many bytes on either side
LONGEST = 1024
_GEAR = mixed(np.arange(256, dtype=np.uint64), 32).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the last 32 bytes' codes, each shifted left by its distance."""
    total, width = _GEAR[data], 1
    while width < 32:
        longer = total.copy()
        longer[width:] += total[:-width] << np.uint32(width)
        total, width = longer, 2 * width
    return total


def _largest_around(values: np.ndarray, reach: int) -> np.ndarray:
    """Largest value within ``reach`` positions on either side."""
    def ahead(x: np.ndarray) -> np.ndarray:
        best, width = x.copy(), 1
        while width <= reach:
            step = min(width, reach + 1 - width)
            best[:-step] = np.maximum(best[:-step], best[step:])
            width += step
        return best
    return np.maximum(ahead(values), ahead(values[::-1])[::-1])


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all chunks, and the text of each. Texts don't influence each other."""
    gap, n = 2 * REACH, np.diff(offsets)
    shift = np.repeat(np.arange(1, len(n) + 1) * gap, n)
    at = np.arange(len(data)) + shift
    spaced = np.zeros(len(data) + gap * (len(n) + 1), np.uint8)
    spaced[at] = data
    rolled = gear_hash(spaced)
    inner = np.flatnonzero((rolled == _largest_around(rolled, REACH))[at]) + 1
    edges = np.unique(np.concatenate((inner, offsets)))
    edges = edges[edges < len(data)]
    lengths = np.diff(np.append(edges, len(data)))
    parts = -(-lengths // LONGEST)
    within = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(edges, parts) + within * LONGEST
    return starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(offsets, starts, "right") - 1


def repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every chunk that also stands earlier, in a document with a smaller key or before in the same one, with the equal text around it."""
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                starts, ends, owner = chunk_spans(data, offsets)
                raw = data.tobytes()
                # Equal text that went on for longer than the next chunk and what decides its end would have been cut alike.
                before = np.minimum(np.append(0, np.diff(starts)) + 3 * REACH, starts - offsets[owner])
                after = np.minimum(np.append(np.diff(ends), 0) + 3 * REACH, offsets[owner + 1] - ends)
                digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(digests, np.int64)), rows.column(0).take(pa.array(owner)), rows.column(1).take(pa.array(owner)),
                    pa.array((starts - offsets[owner]).astype(np.int32)), pa.array((ends - offsets[owner]).astype(np.int32)),
                    pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32))], ["digest", "row", "key", "start", "end", "before", "after"])

    rows = docs.select(row_key(key, text).alias("row"), F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    chunks = rows.mapInArrow(chunk, "digest long, row long, key long, start int, end int, before int, after int")
    chunks = kept(chunks, "chunks", "chunks")
    place = F.struct("key", "row", "start", "end", "before", "after")
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(~F.col("first").eqNullSafe(F.col("last"))).select("digest", "first")
    first = kept(first, "chunks", "first")  # read as files, so that the rows of a very common chunk can be split in the join
    again = chunks.join(first, "digest").where(~place.eqNullSafe(F.col("first"))).select("digest", "row", "start", "end", "before", "after")
    # Only the ends of a run of repeated chunks can go on.
    run = Window.partitionBy("row").orderBy("start")
    opens, closes = (~F.col(a).eqNullSafe(b.over(run)) for a, b in (("start", F.lag("end")), ("end", F.lead("start"))))
    again = kept(again.select("digest", "row", "start", "end", F.when(opens, F.col("before")).otherwise(0).alias("before"), F.when(closes, F.col("after")).otherwise(0).alias("after")), "chunks", "again")
    edges = again.where("before + after > 0")
    texts = rows.select("row", "text").dropDuplicates(["row"])
    used = first.join(edges.select("digest").distinct(), "digest", "left_semi").select("digest", "first.*")
    source = kept(_surrounded(used, texts).select("digest", F.col("left").alias("first_left"), F.col("right").alias("first_right")), "chunks", "source")
    own = kept(_surrounded(edges, texts), "chunks", "own")
    longer = own.join(source, "digest").select("row", "start", "end", "left", "first_left", "right", "first_right").mapInArrow(_extended, "row long, start int, end int")
    return again.where("before + after = 0").select("row", "start", "end").union(longer)


def _surrounded(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes that stand ``before`` and ``after`` each span."""
    def part(start: Column, length: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), start + 1, length)
    return spans.join(texts, "row").withColumn("left", part(F.col("start") - F.col("before"), F.col("before"))).withColumn("right", part(F.col("end"), F.col("after"))).drop("text")


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move the edges of (row, start, end) outwards over the bytes that are equal on both sides of a comparison."""
    def equal(a: bytes, b: bytes) -> int:
        n = min(len(a), len(b))
        different = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
        return int(different[0]) if len(different) else n

    for batch in batches:
        left, first_left, right, first_right = (batch.column(i).to_pylist() for i in range(3, 7))
        less = np.array([equal(a[::-1], b[::-1]) for a, b in zip(left, first_left)], np.int32)
        more = np.array([equal(a, b) for a, b in zip(right, first_right)], np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(batch.column(1).to_numpy() - less), pa.array(batch.column(2).to_numpy() + more)], ["row", "start", "end"])


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 128) -> DataFrame:
    """Each document without the passages that stand elsewhere before.

    Returns the key, the text's length in bytes, how many bytes and passages were
    removed, and the remaining text. Only repeated text of at least ``least`` bytes in
    a row counts as a passage, so common phrases stay.
    A null text counts as empty; rows that repeat both key and text are one
    document and all stay; a passage cut inside a character drops the character.
    """
    def left(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        return len(data), int((ends - starts).sum()), len(starts), remaining(data, starts, ends).decode("utf-8", "ignore")

    return cut_spans(docs, repeated_chunks(docs, key, text), "n_bytes long, n_removed long, n_passages long, text string", left, key, text, least)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_repeated_passages(table(spark, data_dir, "documents"))
