"""Token ids as raw binary shards with a constant-time index from document key to ids.

A shard is one file: the ids of its documents one after the other, then the
index, then a short footer that says where each part lies. The index is a
minimal perfect hash: every different key gets its own slot in 0..n-1 without
the keys being searched, and the slot holds a fingerprint that tells a stored
key from any other. Keys ascend within a shard and from shard to shard.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, WordCodes, kept_in_worker, mixed, prefix_hash, span_hash, text_slices, word_spans
from scorelens.llm.storage import kept, table, text_or_empty
from scorelens.session import run_dir

SHARDS = "shard int, path string, n_docs long, n_tokens long"
READ_TOKENS = 1 << 20


class PerfectHash:
    """Minimal perfect hash over different 64-bit keys.

    Level by level, keys are thrown at a bit array twice their number; a key
    alone on its bit stays there, the others go to the next level. A key's slot
    is the number of set bits before its own.
    """

    def __init__(self, bits: np.ndarray, ranks: np.ndarray, sizes: list[int]):
        self.bits, self.ranks, self.sizes = bits, ranks, sizes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(at, minlength=size)
            levels.append(hits == 1)
            sizes.append(size)
            left = left[hits[at] > 1]
        flags = np.concatenate(levels) if levels else np.zeros(0, bool)
        bits = np.packbits(flags, bitorder="little").view("<u8")
        return cls(bits, np.cumsum(np.bitwise_count(bits)) - np.bitwise_count(bits), sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for a key that was not built in."""
        out, base, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = base + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            there = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[there]] = (self.ranks[at >> 6] + before)[there]
            open_, base = open_[~there], base + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1001) >> np.uint64(32)).astype("<u4")


class ShardWriter:
    """Writes one shard; documents must come in ascending key order, those without a key first."""

    def __init__(self, folder: str, shard: int, width: int):
        self.fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.fs.create_dir(root)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
        self.path, self.type = f"{folder}/{name}", f"<u{width}"
        self.out = self.fs.open_output_stream(f"{root}/{name}")
        self.keys: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.keyless = 0

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.keyless += keys.null_count
        self.keys.append(keys.drop_null().cast(pa.int64()).to_numpy(zero_copy_only=False))
        self.lengths.append(lengths)
        self.out.write(ids.astype(self.type).tobytes())

    def close(self) -> tuple[int, int]:
        keys, ends = np.concatenate(self.keys), np.cumsum(np.concatenate(self.lengths))
        different, first, count = np.unique(keys, return_index=True, return_counts=True)
        mph = PerfectHash.build(different)
        slot = mph.slots(different)
        parts = {"keys": keys.astype("<i8"), "ends": ends.astype("<i8"), "bits": mph.bits, "ranks": mph.ranks.astype("<i8")}
        for name, values, kind in (("fingerprints", _fingerprints(different), "<u4"), ("first", first + self.keyless, "<i8"), ("count", count, "<i8")):
            parts[name] = np.zeros(len(different), kind)
            parts[name][slot] = values
        footer, at = {"ids": self.type, "levels": mph.sizes, "keyless": self.keyless, "parts": {}}, self.out.tell()
        for name, values in parts.items():
            footer["parts"][name] = [at, len(values), values.dtype.str]
            at += self.out.write(values.tobytes())
        raw = json.dumps(footer).encode()
        self.out.write(raw + len(raw).to_bytes(8, "little"))
        self.out.close()
        return len(ends), int(ends[-1]) if len(ends) else 0


class ShardReader:
    """Random access to one shard: ``documents`` finds keys, ``ids`` reads a span of the payload."""

    def __init__(self, path: str):
        fs, name = pyarrow.fs.FileSystem.from_uri(path)
        self.file = fs.open_input_file(name)
        size = self.file.size()
        tail = int.from_bytes(self.file.read_at(8, size - 8), "little")
        footer = json.loads(self.file.read_at(tail, size - 8 - tail))
        for part, (at, n, kind) in footer["parts"].items():
            setattr(self, part, np.frombuffer(self.file.read_at(n * np.dtype(kind).itemsize, at), kind))
        self.type, self.keyless = np.dtype(footer["ids"]), footer["keyless"]
        self.mph = PerfectHash(self.bits, self.ranks, footer["levels"])

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key's first document and how many documents have it (0: the key is not stored)."""
        slot = self.mph.slots(keys)
        found = slot >= 0
        found[found] = self.fingerprints[slot[found]] == _fingerprints(keys[found])
        first, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[found], count[found] = self.first[slot[found]], self.count[slot[found]]
        return first, count

    def ids(self, start: int, end: int) -> np.ndarray:
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.type)


def write_shards(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the shards; returns the table of shards.

    ``key`` is an integer column. Rows are dealt to shards by ranges of the key;
    rows that share a key are ordered by a hash of their text, so a frequent key
    can fill several shards. A null text has no ids but ``end_id``; a row with a
    null key comes before all others and is not in the index. An empty table has
    no shards. A failed task leaves an unlisted file and its retry writes another.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        def load() -> tuple[Tokenizer, WordCodes]:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(tokenizer_json)
            # No token of this tokenizer family spans white space, so words can be encoded apart.
            return tokenizer, WordCodes(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], most_ids=8 << 20)

        tokenizer, codes = kept_in_worker(f"tokenizer_{zlib.crc32(tokenizer_json.encode())}", load)
        width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        powers, shard, writer = Powers(), TaskContext.get().partitionId(), None
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                writer = writer or ShardWriter(folder, shard, width)
                starts, ends, bounds = word_spans(data, offsets)
                ids, lengths = codes(data, starts, ends, span_hash(prefix_hash(data, powers), starts, ends, powers))
                closing = np.concatenate(([0], np.cumsum(lengths)))[bounds]
                writer.add(rows.column(0), np.insert(ids, closing[1:], end_id), np.diff(closing) + 1)
        if writer:
            n_docs, n_tokens = writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [writer.path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    rows = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")
    return kept(ordered.mapInArrow(write, SHARDS), "token-shards", "manifest")


def read_shards(shards: DataFrame) -> DataFrame:
    """One row per stored document: its key, where its ids start among all ids, their number and their CRC-32.

    Documents are looked up by key through each shard's index. The CRC is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardReader(row["path"])
                keys = np.unique(shard.keys)
                first, count = shard.documents(keys)
                assert int(count.sum()) + shard.keyless == len(shard.ends), "the index does not cover its shard"
                keys = np.concatenate((np.zeros(min(1, shard.keyless), np.int64), keys))
                first = np.concatenate((np.zeros(min(1, shard.keyless), np.int64), first))
                number = np.concatenate((np.full(min(1, shard.keyless), shard.keyless), count))
                docs = np.repeat(first, number) + np.arange(int(number.sum())) - np.repeat(np.cumsum(number) - number, number)
                owner, ends = np.repeat(keys, number), shard.ends
                starts = np.concatenate(([0], ends[:-1]))
                at = 0
                while at < len(docs):
                    stop = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_TOKENS, "right")))
                    ids, base = shard.ids(int(starts[at]), int(ends[stop - 1])).astype("<u4"), starts[at]
                    crc = [zlib.crc32(ids[starts[d] - base:ends[d] - base]) for d in docs[at:stop]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(owner[at:stop], mask=docs[at:stop] < shard.keyless), pa.array(starts[at:stop] + row["base"]),
                        pa.array(ends[at:stop] - starts[at:stop]), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    at = stop

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return placed.repartition("shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shards(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Write the ids of all documents as binary shards and report each document from the files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        model = file.read()
    folder = f"{run_dir(spark, 'token-shards')}/ids"
    return read_shards(write_shards(table(spark, data_dir, "documents"), model, folder, end_id))
