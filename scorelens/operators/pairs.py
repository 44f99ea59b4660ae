"""Sums over what two things have in common, for all pairs that share enough.

Most pairs share one or two keys only, and there are far more pairs than rows. So
pairs are never shuffled: compact blocks of rows meet each other, and only the pairs
with enough in common leave the task that counted them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.session import shared_dir

# The functions below run in Python workers, which may not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS, SPLIT_ROWS, STEP_PAIRS = 4_000_000, 1_000_000, 1 << 18
_TYPES = {"key": np.int64, "id": np.int64, "value": np.float64, "split": np.bool_}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of a partition, by key, as one row of compressed columns."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    order = np.argsort(rows["key"].to_numpy(), kind="stable")
    columns = {name: pa.array([pa.compress(np.ascontiguousarray(rows[name].to_numpy()[order]), "zstd", asbytes=True)], pa.binary()) for name in _TYPES}
    yield pa.RecordBatch.from_pydict({"block": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": pa.array([len(rows)], pa.int64()), **columns})


def _unpack(row: dict, side: str) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(row[side + name], int(row[side + "n"]) * np.dtype(kind).itemsize, "zstd"), kind) for name, kind in _TYPES.items()]


def _common(left: list[np.ndarray], right: list[np.ndarray], least: int, within: bool, same_block: bool, sums: Callable) -> Iterator[list[np.ndarray]]:
    """The sums of all pairs of two blocks with ``least`` common keys, and partial sums of ids that several blocks hold."""
    order = np.argsort(left[1], kind="stable")
    key, a, x, a_split = (column[order] for column in left)
    other, b, y, b_split = right
    first = np.searchsorted(other, key)
    meets = np.searchsorted(other, key, "right") - first
    a, x, a_split, first, meets = (column[meets > 0] for column in (a, x, a_split, first, meets))
    if not len(a):
        return
    ends = np.cumsum(meets)
    code = np.unique(b, return_inverse=True)[1]
    starts = np.flatnonzero(np.diff(a, prepend=a[0] - 1))
    number = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(a)))
    width, begin = int(code.max()) + 1, 0
    while begin < len(starts):
        # A step takes whole ids of the left block, so that it sees all they have in common with the right one.
        low = starts[begin]
        done = ends[low] - meets[low]
        stop = max(begin + 1, int(np.searchsorted(ends[np.append(starts[1:], len(a)) - 1], done + STEP_PAIRS, "right")))
        high = starts[stop] if stop < len(starts) else len(a)
        n = meets[low:high]
        at = np.repeat(np.arange(low, high), n)
        to = np.arange(len(at)) + np.repeat(first[low:high] - (ends[low:high] - n - done), n)
        pair = number[at] * width + code[to]
        # Rows of a rare pair mostly fall into slots that few rows share; they leave before anything is sorted.
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)
        kept = (np.bincount(slot, minlength=1 << 19) >= least)[slot] | a_split[at] | b_split[to]
        if same_block:
            kept &= a[at] < b[to]
        at, to, pair = at[kept], to[kept], pair[kept]
        begin = stop
        if not len(pair):
            continue
        _, example, group, common = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
        i, j, u, v = a[at], b[to], x[at], y[to]
        if within:
            turn = i > j
            i, j, u, v = np.where(turn, j, i), np.where(turn, i, j), np.where(turn, v, u), np.where(turn, u, v)
        enough = (common >= least) | a_split[at[example]] | b_split[to[example]]
        yield [column[enough] for column in (i[example], j[example], common, *(np.bincount(group, part) for part in sums(u, v)))]


def common_sums(left: DataFrame, right: DataFrame | None, key: str, value: str, least: int, sums: Callable, names: list[str],
                block_rows: int = BLOCK_ROWS, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """For each pair of ids with at least ``least`` common keys: ``common``, their number, and sums over these keys.

    Each side has the columns ``key``, ``value`` and an id, all numbers; a key and an
    id meet in one row at most. ``sums`` takes the values of both sides as arrays and
    gives an array for each of ``names``. Without ``right``, the ids of ``left`` are
    paired with each other, the smaller one first, as ``left_id`` and ``right_id``.

    A task holds two blocks of about ``block_rows`` rows. An id with more than
    ``split_rows`` is split by key over several blocks, and its sums are added up at
    the end.
    """
    shared_dir(left.sparkSession)

    def packed(df: DataFrame, side: str) -> DataFrame:
        own = next(c for c in df.columns if c not in (key, value))
        rows = df.select(F.col(key).cast("long").alias("key"), F.col(own).cast("long").alias("id"), F.col(value).cast("double").alias("value")).dropna().checkpoint()
        large = rows.groupBy("id").agg(F.ceil(F.count(F.lit(1)) / split_rows).alias("parts")).where("parts > 1")
        part = F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1)))
        dealt = rows.join(large, "id", "left").select("key", "id", "value", F.col("parts").isNotNull().alias("split"), part.alias("part"))
        n = rows.count()
        # Few rows make smaller blocks, so that several tasks share the work.
        blocks = dealt.repartition(max(1, ceil(n / block_rows), min(8, n * 16 // block_rows)), "id", "part").drop("part").mapInArrow(
            _pack, "block int, n long, key binary, id binary, value binary, split binary").checkpoint()
        return blocks.select(*(F.col(c).alias(side + c) for c in blocks.columns))

    within = right is None
    lefts = packed(left, "left_")
    rights = lefts.select(*(F.col(c).alias(c.replace("left_", "right_")) for c in lefts.columns)) if within else packed(right, "right_")
    schema = ", ".join(["left_id long", "right_id long", "common long", *(f"{name} double" for name in names)])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = {name: batch.column(name)[n].as_buffer() if pa.types.is_binary(batch.schema.field(name).type) else batch.column(name)[n].as_py() for name in batch.schema.names}
                same_block = within and row["left_block"] == row["right_block"]
                for columns in _common(_unpack(row, "left_"), _unpack(row, "right_"), least, within, same_block, sums):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["left_id", "right_id", "common", *names])

    tiles = lefts.hint("shuffle_replicate_nl").join(rights, F.col("left_block") <= F.col("right_block") if within else F.lit(True))
    found = tiles.mapInArrow(met, schema)
    return found.groupBy("left_id", "right_id").agg(*(F.sum(c).alias(c) for c in ("common", *names))).where(F.col("common") >= least)
