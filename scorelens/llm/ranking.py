"""Rank all documents for each of many queries, term owner by term owner.

The documents' postings are cut into blocks of documents, and within a block into
owners: the rarest terms have the first owner, the most common ones the last.
Queries travel in bundles. A bundle visits one owner after another, meets the
owner's postings of each block, and takes along the scores so far of the documents
that its queries have met there. Rare terms come first, so few documents travel
until the last owner, which picks the best. Scores are whole numbers and so don't
depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, byte_set, prefix_hash, ragged, span_hash, text_slices, word_spans
from scorelens.llm.storage import kept, table, text_or_empty

SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SLOT_BITS = 20  # terms are looked up by so many bits of their hash; the table's size never depends on the data
SHARES = (1 / 1000, 1 / 30, 1.0)  # the largest share of documents that hold a term of each owner
BLOCK_ROWS, BLOCK_POSTINGS, BUNDLE = 4096, 4 << 20, 256
MOST = 1_000_000  # no term adds more than this times its weight

_BLOCK = "doc_ids binary, lengths binary, terms binary, counts binary, docs binary, times binary"
_STATE = "block long, bundle long, items binary, q_items binary, q_terms binary, q_weights binary, q_owners binary, places binary, scores binary"


def text_terms(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and where each text's terms begin (n + 1 bounds)."""
    lower = _LOWER[data]
    starts, ends, bounds = word_spans(lower, offsets, SEPARATORS)
    return span_hash(prefix_hash(lower, powers), starts, ends, powers), bounds


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _counted(terms: np.ndarray, docs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up repeated (term, document) pairs; the result is sorted by both."""
    order = np.lexsort((docs, terms))
    terms, docs, times = terms[order], docs[order], times[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1]))) if len(terms) else np.zeros(0, np.int64)
    return terms[first], docs[first], np.add.reduceat(times, first) if len(first) else times


def _query_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """One row per item and term with how often the item repeats it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                terms, bounds = text_terms(data, offsets, powers)
                owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
                terms, owner, times = _counted(terms, owner, np.ones(len(terms), np.int64))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner)), pa.array(terms.view(np.int64)), pa.array(times)], ["item", "term", "repeats"])

    rows = items.select(F.col(key).cast("long").alias("item"), text_or_empty(text).alias("text")).where("item is not null").distinct()
    return rows.mapInArrow(cut, "item long, term long, repeats long").groupBy("item", "term").agg(F.sum("repeats").alias("repeats"))


def _posting_blocks(docs: DataFrame, key: str, text: str, wanted: np.ndarray) -> DataFrame:
    """Blocks of documents with the postings of the wanted slots, and what the statistics need of all terms."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, parts, rows_held, postings = Powers(), [], 0, 0

        def block() -> pa.RecordBatch:
            ids, lengths, terms, places, times = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(terms, kind="stable")
            terms, first = np.unique(terms[order], return_index=True)
            values = [ids, lengths, terms, np.diff(np.append(first, len(order))).astype(np.int32), places[order], times[order]]
            return pa.RecordBatch.from_arrays(
                [*(pa.array([v.tobytes()]) for v in values), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])],
                [*(c.split()[0] for c in _BLOCK.split(", ")), "with_terms", "all_terms"])

        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                terms, bounds = text_terms(data, offsets, powers)
                for a in range(0, len(rows), BLOCK_ROWS):
                    b = min(a + BLOCK_ROWS, len(rows))
                    if rows_held + b - a > BLOCK_ROWS or postings > BLOCK_POSTINGS:
                        yield block()
                        parts, rows_held, postings = [], 0, 0
                    lengths, some = np.diff(bounds[a:b + 1]), terms[bounds[a]:bounds[b]]
                    owner = np.repeat(np.arange(rows_held, rows_held + b - a), lengths)
                    use = wanted[_slots(some)]
                    found, places, times = _counted(some[use], owner[use], np.ones(int(use.sum()), np.int32))
                    parts.append((rows.column(0)[a:b].to_numpy(zero_copy_only=False), lengths.astype(np.int64), found, places.astype(np.uint16), times.astype(np.int32)))
                    rows_held, postings = rows_held + b - a, postings + len(found)
        if parts:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text")).where("id is not null")
    return rows.mapInArrow(cut, f"{_BLOCK}, with_terms long, all_terms long").withColumn("block", F.monotonically_increasing_id())


def _block_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, counts in zip(*(c.to_pylist() for c in batch.columns)):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int64)), pa.array(np.frombuffer(counts, np.int32).astype(np.int64))], ["term", "holding"])


def _owned(owners: np.ndarray, owner: int):
    """Take one owner's postings out of each block; a block without any keeps its row."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                terms, counts, docs, times = (np.frombuffer(batch.column(c)[i].as_py(), kind) for c, kind in ((3, np.uint64), (4, np.int32), (5, np.uint16), (6, np.int32)))
                mine = owners[_slots(terms)] == owner
                at = ragged((np.cumsum(counts) - counts)[mine], counts[mine])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c)[i:i + 1] for c in range(3)] + [pa.array([v.tobytes()]) for v in (terms[mine], counts[mine], docs[at], times[at])], batch.schema.names)
    return cut


def _bundled(owners: np.ndarray):
    """Pack the terms of a bundle's items, each with its owner."""
    def pack(key, rows):
        items, places = np.unique(rows["item"].to_numpy(), return_inverse=True)
        terms = rows["term"].to_numpy().view(np.uint64)
        values = [items, places.astype(np.int32), terms, rows["weight"].to_numpy(), owners[_slots(terms)]]
        return pa.table([pa.array([key[0].as_py()]), *(pa.array([v.tobytes()]) for v in values)], ["bundle", "items", "q_items", "q_terms", "q_weights", "q_owners"])
    return pack


def _visit(owner: int, last: int, documents: int, terms_in_all: int, k: int):
    """A bundle's visit to one owner in one block: add this owner's terms, then go on or pick the best ``k``."""
    def visit(bundle: pa.Table, block: pa.Table) -> pa.Table:
        if not len(bundle):  # no item of this bundle has a term that any document holds
            return bundle if owner < last else pa.table({n: pa.array([], pa.int64()) for n in ("item_id", "doc_id", "score")})

        def read(of: pa.Table, name: str, kind) -> np.ndarray:
            return np.frombuffer(of[name][0].as_py(), kind)

        items, ids, lengths = read(bundle, "items", np.int64), read(block, "doc_ids", np.int64), read(block, "lengths", np.int64)
        scores = np.zeros((len(items), len(ids)), np.int64)
        scores.reshape(-1)[read(bundle, "places", np.int32)] = read(bundle, "scores", np.int64)
        terms, counts, docs, times = (read(block, n, t) for n, t in (("terms", np.uint64), ("counts", np.int32), ("docs", np.uint16), ("times", np.int32)))
        size = 75 + 25 * lengths * documents // max(terms_in_all, 1)
        times = times.astype(np.int64)
        impact = 1_000_000_000 * times // (1000 * times + 12 * size[docs])
        q_items, q_terms, q_weights, q_owners = (read(bundle, n, t) for n, t in (("q_items", np.int32), ("q_terms", np.uint64), ("q_weights", np.int64), ("q_owners", np.int8)))
        mine = np.flatnonzero(q_owners == owner)
        if len(terms):
            at = np.minimum(np.searchsorted(terms, q_terms[mine]), len(terms) - 1)
            hit = terms[at] == q_terms[mine]
            ends = np.cumsum(counts)
            for item, weight, a, b in zip(q_items[mine[hit]].tolist(), q_weights[mine[hit]].tolist(), (ends - counts)[at[hit]].tolist(), ends[at[hit]].tolist()):
                scores[item, docs[a:b]] += weight * impact[a:b]
        # What k documents have reached, a document that can't reach it any more needn't beat.
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.zeros(len(items), np.int64)
        later = q_owners > owner
        rest = np.zeros(len(items), np.int64)
        np.add.at(rest, q_items[later], q_weights[later] * MOST)
        item, doc = np.nonzero((scores > 0) & (scores + rest[:, None] >= least[:, None]))
        value = scores[item, doc]
        if owner < last:
            places = (item * len(ids) + doc).astype(np.int32)
            return bundle.drop_columns(["places", "scores"]).append_column("places", pa.array([places.tobytes()])).append_column("scores", pa.array([value.tobytes()]))
        order = np.lexsort((ids[doc], -value, item))
        item, doc, value = item[order], doc[order], value[order]
        best = np.arange(len(item)) - np.searchsorted(item, item) < k
        return pa.table([pa.array(items[item[best]]), pa.array(ids[doc[best]]), pa.array(value[best])], ["item_id", "doc_id", "score"])
    return visit


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and all characters beyond ASCII; only A-Z
    lose their case. A term counts for more the fewer documents hold it, and for
    more, but ever less so, the more often a document repeats it; long documents
    count for less. Equal scores go by document id, and documents without a common
    term are left out. Both keys are integers; rows without one take no part. A
    null text has no terms. Rows that repeat an item's id are one item with the
    terms of all its different texts, while rows that repeat a document's id are
    ranked each by itself. Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    queries = kept(_query_terms(items, item_key, text), "ranking", "queries")

    def slot(term: str):
        return F.shiftrightunsigned(F.col(term), 64 - SLOT_BITS).cast("int")

    # One byte per slot: both tables have a fixed size, whatever the data.
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[queries.select(slot("term").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    blocks = kept(_posting_blocks(docs, key, text, wanted), "ranking", "blocks")
    documents, terms_in_all = (int(x or 0) for x in blocks.agg(F.sum("with_terms"), F.sum("all_terms")).first())
    holding = kept(blocks.select("terms", "counts").mapInArrow(_block_terms, "term long, holding long").groupBy("term").agg(F.sum("holding").alias("holding")), "ranking", "terms")
    share = F.col("holding") / F.lit(float(max(documents, 1)))
    owner = sum((F.when(share > s, 1).otherwise(0) for s in SHARES[:-1]), F.lit(0))
    slots = holding.groupBy(slot("term").alias("slot")).agg(F.sum("holding").alias("holding")).select("slot", owner.alias("owner")).toArrow()
    owners = np.zeros(1 << SLOT_BITS, np.int8)
    owners[slots["slot"].to_numpy()] = slots["owner"].to_numpy()

    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("holding") + 1))).cast("long")
    bundles = max(1, -(-queries.select("item").distinct().count() // BUNDLE))
    weighted = queries.join(holding, "term").select(F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), "item", "term", (F.col("repeats") * weight).alias("weight"))
    packed = weighted.groupBy("bundle").applyInArrow(_bundled(owners), "bundle long, items binary, q_items binary, q_terms binary, q_weights binary, q_owners binary")

    # Every block meets every bundle; copies of the bundles are dealt out so that no task serves all blocks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    state = blocks.select("block", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part")).join(copies, "part").withColumn("places", F.lit(b"")).withColumn("scores", F.lit(b""))
    state = state.select(*(c.split()[0] for c in _STATE.split(", ")))
    names = ["block", *(c.split()[0] for c in _BLOCK.split(", "))]
    last = len(SHARES) - 1
    for n in range(last + 1):
        owned = blocks.select(names).mapInArrow(_owned(owners, n), f"block long, {_BLOCK}")
        owned = owned.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))))
        visit = _visit(n, last, documents, terms_in_all, k)
        state = state.groupBy("block", "bundle").cogroup(owned.groupBy("block", "bundle")).applyInArrow(visit, _STATE if n < last else "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return state.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item by their common terms."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
