"""Ratings packed into blocks of users, for work that goes over all of them many times.

The ratings are shuffled by user and packed once. After that only the compact blocks
move, and, per block and item, one value to the block and one sum from it. So a pass
costs a few bytes a rating, and no task holds more than a block.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.session import run_dir

# The functions below run in Python workers, which may not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 8_000_000


class Block(NamedTuple):
    """All ratings of some users, by user: ``counts`` of them each, and ``item`` as a place in the arrays of ``known``."""

    users: np.ndarray
    counts: np.ndarray
    item: np.ndarray
    value: np.ndarray
    known: dict[str, np.ndarray]

    def by_user(self, x: np.ndarray) -> np.ndarray:
        """Sums per user of a value per rating."""
        return np.add.reduceat(x, np.cumsum(self.counts) - self.counts)


def _packed(**columns: np.ndarray) -> bytes:
    batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> dict[str, np.ndarray]:
    table = pa.ipc.open_stream(data.as_buffer()).read_all()
    return {name: table[name].to_numpy() for name in table.column_names}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition as one row for its ratings, and one row for its items in each part of all items."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    del held
    user, part = rows["user"].to_numpy(), rows["part"].to_numpy()
    items, first, place = np.unique(rows["item"].to_numpy(), return_index=True, return_inverse=True)
    parts = part[first]
    by_part = np.argsort(parts, kind="stable")
    new_place = np.empty(len(items), np.int32)
    new_place[by_part] = np.arange(len(items), dtype=np.int32)
    by_user = np.argsort(user, kind="stable")
    users, counts = np.unique(user, return_counts=True)
    value = rows["value"].to_numpy()
    out = [(-1, _packed(user=users, count=counts), _packed(item=new_place[place[by_user]], value=value[by_user]))]
    items, parts = items[by_part], parts[by_part]
    for number in np.unique(parts):
        low, high = np.searchsorted(parts, (number, number + 1))
        out.append((int(number), _packed(item=items[low:high]), None))
    block = TaskContext.get().partitionId()
    for part_number, head, ratings in out:
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([part_number], pa.int32()), pa.array([head], pa.binary()), pa.array([ratings], pa.binary()),
             pa.array([float(value.sum()) if ratings else None], pa.float64()), pa.array([len(value) if ratings else None], pa.int64())],
            ["block", "part", "head", "ratings", "total", "n"])


class UserBlocks:
    """Ratings by number of user and item; each user and item meet once. Rows with a null take no part.

    ``rows`` is about their number, at least. A block holds some ``block_rows``, and all ratings of a user.
    """

    def __init__(self, ratings: DataFrame, user: str, item: str, value: str, rows: int, block_rows: int = BLOCK_ROWS):
        self.spark, self.item = ratings.sparkSession, item
        # Few rows make smaller blocks, so that several tasks share the work.
        self.count = max(1, ceil(rows / block_rows), min(8, rows * 16 // block_rows))
        self.folder = run_dir(self.spark, "rating_blocks")
        numbers = ratings.select(F.col(user).cast("long").alias("user"), F.col(item).cast("long").alias("item"), F.col(value).cast("double").alias("value")).dropna()
        packed = numbers.repartition(self.count, "user").withColumn("part", self._part("item")).mapInArrow(
            _pack, "block int, part int, head binary, ratings binary, total double, n long")
        self.blocks = self._stored(packed, "blocks").where("part < 0").drop("part")
        # Read anew, since the two are grouped together and must not share columns.
        self.items = self._read("blocks", packed).where("part >= 0").select("part", "block", "head")

    def _part(self, item: str):
        return F.pmod(F.xxhash64(item), F.lit(self.count)).cast("int")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self._read(name, df)

    def _read(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(f"{self.folder}/{name}")

    def mean(self) -> float | None:
        """The mean of all values."""
        return self.blocks.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]

    def _met(self, known: DataFrame | None, work: Callable, schema: str) -> DataFrame:
        """``work`` on each block and the parts of its items, with the columns of ``known`` for its items (missing: NaN)."""
        given = self.items
        if known is not None:
            names = [c for c in known.columns if c != self.item]

            def look_up(asked: pa.Table, have: pa.Table) -> pa.Table:
                if not len(asked):
                    return pa.table({"part": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "head": pa.array([], pa.binary())})
                # A NaN at the end stands for what isn't there.
                ids, columns = np.zeros(0, np.int64), {c: np.array([np.nan]) for c in names}
                if len(have):
                    order = np.argsort(have["item"].to_numpy())
                    ids, columns = have["item"].to_numpy()[order], {c: np.append(have[c].to_numpy()[order], np.nan) for c in names}
                heads = []
                for head in asked["head"]:
                    item = _unpacked(head)["item"]
                    place = np.searchsorted(ids, item)
                    place[np.append(ids, -1)[place] != item] = len(ids)
                    heads.append(_packed(item=item, **{c: columns[c][place] for c in names}))
                return pa.table({"part": asked["part"], "block": asked["block"], "head": pa.array(heads, pa.binary())})

            dealt = known.select(F.col(self.item).cast("long").alias("item"), *(F.col(c).cast("double").alias(c) for c in names)).dropna(subset=["item"]).withColumn("part", self._part("item"))
            given = self.items.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(look_up, "part int, block int, head binary")

        def meet(block: pa.Table, heads: pa.Table) -> pa.Table:
            heads = heads.sort_by("part")
            items = [_unpacked(head) for head in heads["head"]]
            users, ratings = _unpacked(block["head"][0]), _unpacked(block["ratings"][0])
            columns = {c: np.concatenate([i[c] for i in items]) for c in items[0]}
            return work(Block(users["user"], users["count"], ratings["item"], ratings["value"], columns), heads["part"].to_pylist(), [len(i["item"]) for i in items])

        return self.blocks.select("block", "head", "ratings").groupBy("block").cogroup(given.groupBy("block")).applyInArrow(meet, schema)

    def item_sums(self, step: Callable[[Block], np.ndarray], known: DataFrame | None, name: str) -> DataFrame:
        """Per item its number of ratings ``n`` and the sum ``total`` of what ``step`` gives for each of them, stored as ``name``."""
        def sums(block: Block, parts: list[int], sizes: list[int]) -> pa.Table:
            item, ends = block.known["item"], np.cumsum(sizes)
            total, n = np.bincount(block.item, step(block), len(item)), np.bincount(block.item, minlength=len(item))
            cuts = [slice(end - size, end) for end, size in zip(ends, sizes)]
            return pa.table({"part": pa.array(parts, pa.int32()), "sums": pa.array([_packed(item=item[c], total=total[c], n=n[c]) for c in cuts], pa.binary())})

        def add_up(rows: pa.Table) -> pa.Table:
            found = [_unpacked(s) for s in rows["sums"]]
            item, place = np.unique(np.concatenate([f["item"] for f in found]), return_inverse=True)
            n, total = (np.bincount(place, np.concatenate([f[c] for f in found])) for c in ("n", "total"))
            return pa.table({"item": item, "n": n.astype(np.int64), "total": total})

        added = self._met(known, sums, "part int, sums binary").groupBy("part").applyInArrow(add_up, "item long, n long, total double")
        return self._stored(added.withColumnRenamed("item", self.item), name)

    def user_rows(self, step: Callable[[Block], dict], known: DataFrame, schema: str) -> DataFrame:
        """The columns that ``step`` gives for the users of each block."""
        return self._met(known, lambda block, parts, sizes: pa.table(step(block)), schema)
