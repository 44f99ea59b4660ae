"""Find documents that hold benchmark items, reworded ones included.

Passages of the documents and benchmark items become TF-IDF vectors over the
items' words. A randomised singular value decomposition, summed up over all
passages by the tasks, gives the latent space in which passages are compared by
cosine with items, long ones piece by piece. Near ones are then read word by word:
the longest common subsequence with the whole item and, for reworded items, whether the answer is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, byte_set, prefix_hash, span_hash, text_slices, word_spans
from scorelens.llm.spans import row_key
from scorelens.llm.storage import kept, table, text_or_empty

STEP = 16  # a passage is two steps of words, and the next one begins a step later
RANK = 256
LEAST_TERMS = 8  # words of each piece of an item that count, however common they are
ITEMS = 1000  # benchmark items searched for at once
SPLITS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between punctuation and spaces, and where each text's words begin."""
    starts, ends, bounds = word_spans(data, offsets, SPLITS)
    return span_hash(prefix_hash(data, powers), starts, ends, powers), bounds


@dataclass
class Items:
    """Benchmark items as word hashes, with the words that tell them apart."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    pieces: list[np.ndarray]  # the items cut into parts no longer than a passage
    piece_of: np.ndarray  # the item of each piece
    terms: np.ndarray  # sorted hashes

    @classmethod
    def read(cls, rows: list[tuple]) -> Items:
        powers = Powers()

        def hashed(texts: list[str]) -> list[np.ndarray]:
            data = [t.encode() for t in texts]
            words, bounds = word_hashes(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), powers)
            return np.split(words, bounds[1:-1])

        words = hashed([t for _, t in rows])
        answers = hashed([re.split(r"[.?!\n]\s+", t.strip())[-1] for _, t in rows])
        cut = [np.array_split(w, -(-len(w) // (2 * STEP))) for w in words]
        terms, items = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
        pieces = [p for c in cut for p in c]
        # Words of many items tell little apart. Of these, only the least common of each piece count, so that every piece has a vector.
        telling = items <= max(2, len(rows) // 100)
        for piece in pieces:
            at = np.searchsorted(terms, np.unique(piece))
            telling[at[np.argsort(items[at], kind="stable")[:LEAST_TERMS]]] = True
        return cls([i for i, _ in rows], words, answers, pieces, np.repeat(np.arange(len(cut)), [len(c) for c in cut]), terms[telling])

    def find(self, words: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are terms, and which terms."""
        at = np.flatnonzero(likely[words >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        same = self.terms[term] == words[at]
        return at[same], term[same]

    def likely(self) -> np.ndarray:
        table_ = np.zeros(1 << 20, bool)
        table_[self.terms >> np.uint64(44)] = True
        return table_


def _steps(at: np.ndarray, term: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of each step, in order; steps of different texts are never neighbours."""
    owner = np.searchsorted(bounds, at, "right") - 1
    base = np.concatenate(([0], np.cumsum(np.diff(bounds) // STEP + 3)))
    pairs = np.unique(((base[owner] + 1 + (at - bounds[owner]) // STEP) << 32) | term)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _passages(steps: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the values of each passage; passage p is made of steps p and p + 1."""
    new = np.flatnonzero(np.append(True, steps[1:] != steps[:-1]))
    counts, having = np.diff(np.append(new, len(steps))), steps[new]
    sums = values[new]
    for k in range(1, int(counts.max())):  # a step has few words, so few rounds add up all of them
        more = np.flatnonzero(counts > k)
        sums[more] += values[new[more] + k]
    passages = np.unique(np.concatenate((having - 1, having)))
    out = np.zeros((len(passages), values.shape[1]), values.dtype)
    out[np.searchsorted(passages, having)] += sums
    out[np.searchsorted(passages, having - 1)] += sums
    return passages, out


def latent_terms(docs: DataFrame, items: Items, rank: int = RANK) -> np.ndarray:
    """A vector for each term, such that TF-IDF vectors of passages become sums of them.

    Each task multiplies its passages' term matrix T with random numbers R and
    back, and only the product T'TR, as large as terms times rank, leaves it. The
    items are added once more, so that each has its place in the latent space.
    """
    n, likely = len(items.terms), items.likely()
    rank = min(rank, n)
    random = np.random.default_rng(11).standard_normal((n, rank)).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, product, found, steps = Powers(), np.zeros((n, rank)), np.zeros(n), 0
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                words, bounds = word_hashes(data, offsets, powers)
                steps += int((-(-np.diff(bounds) // STEP)).sum())
                at, term = items.find(words, likely)
                if len(at):
                    step, term = _steps(at, term, bounds)
                    passages, sums = _passages(step, random[term])
                    found += np.bincount(term, minlength=n)
                    order = np.argsort(term, kind="stable")
                    step, term = step[order], term[order]
                    both = np.searchsorted(passages, np.column_stack((step - 1, step)))
                    first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
                    for of, rows in zip(term[first], np.split(both, first[1:])):  # a term's passages stay in the processor's cache
                        product[of] += sums[rows.ravel()].sum(0)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId() % 64], pa.int32()), "sums": [np.column_stack((product, found, np.full(n, steps))).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(1):
                more = np.frombuffer(value.as_buffer(), np.float64)
                total = more.copy() if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([0], pa.int32()), "sums": [total.tobytes()]})

    schema = "part int, sums binary"
    parts = docs.select("text").mapInArrow(sketch, schema).repartition(8, "part").mapInArrow(add, schema)
    total = np.zeros((n, rank + 2))
    for row in parts.toLocalIterator():
        total += np.frombuffer(row["sums"], np.float64).reshape(n, rank + 2)
    product, found, steps = total[:, :rank], total[:, rank], total[0, rank + 1]
    for words in items.pieces:
        term = items.find(words, likely)[1]
        np.add.at(product, term, (1 + steps / max(1, len(items.terms))) * random[term].sum(0))
    idf = np.log((steps + 1) / (found + 1)) + 1
    core = random.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    usable = values > values.max() * 1e-9
    basis = np.linalg.svd(idf[:, None] * (product @ (vectors[:, usable] / np.sqrt(values[usable]))), full_matrices=False)[0]
    return (idf[:, None] * basis).astype(np.float32)


def common_words(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    best = np.zeros(len(words) + 1, np.int32)
    for word in item:
        best[1:] = np.maximum(best[1:], best[:-1] + (words == word))
        np.maximum.accumulate(best, out=best)
    return int(best[-1])


def find_items(docs: DataFrame, benchmark: DataFrame, nearness: float = 0.5, same: float = 0.8, reworded: float = 0.6,
               key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each document and benchmark item that it holds: (row, key, item_id, cosine, common).

    ``common`` is the share of the item's words that stand in the document in
    their order, close together. A document holds an item if that share reaches
    ``same``, or ``reworded`` with the same share of the item's last sentence, the
    answer. Null and empty texts hold nothing; items without words are skipped.
    """
    given = docs.select(row_key(key, text).alias("row"), F.col(key).cast("long").alias("key"), F.lower(text_or_empty(text)).alias("text"))
    asked = benchmark.select(F.col(item).cast("long").alias("item"), F.lower(item_text).alias("text")).where(r"text rlike '[\\p{L}\\p{N}]'").distinct()
    # Each different text is searched for once, under its hash, and stands for all ids that have it.
    asked = asked.withColumn("name", F.xxhash64("text"))
    different = asked.select("name", "text").distinct()
    blocks, out = -(-different.count() // ITEMS), None
    for block in range(blocks):
        rows = different.where(F.pmod("name", F.lit(blocks)) == block).orderBy("text").collect()
        found = _search(given, Items.read([tuple(r) for r in rows]), nearness, same, reworded) if rows else None
        out = found if out is None or found is None else out.union(found)
    if out is None:
        out = docs.sparkSession.createDataFrame([], "row long, key long, name long, cosine double, common double")
    return out.join(asked, "name").select("row", F.col("key").alias(key), F.col("item").alias("item_id"), "cosine", "common")


def _search(given: DataFrame, items: Items, nearness: float, same: float, reworded: float) -> DataFrame:
    terms, likely = latent_terms(given, items), items.likely()
    found = [items.find(w, likely)[1] for w in items.pieces]
    short = np.array([len(w) < 2 * STEP for w in items.pieces])
    wanted = np.array([terms[t].sum(0) for t in found])
    weight = np.maximum(np.linalg.norm(wanted, axis=1), 1e-9)
    wanted /= weight[:, None]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words, bounds = word_hashes(data, offsets, powers)
                at, term = items.find(words, likely)
                if not len(at):
                    continue
                step, term = _steps(at, term, bounds)
                passages, vectors = _passages(step, terms[term])
                along = vectors @ wanted.T
                cosine = along / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                # A passage may hold only a part of a piece, but it must carry a good part of its weight.
                # For a piece shorter than the passage the words around it don't count.
                near, which = np.nonzero((along >= 0.3 * weight) & ((cosine >= nearness) | short & (along >= nearness * weight)))
                base = np.concatenate(([0], np.cumsum(np.diff(bounds) // STEP + 3)))
                owner = np.searchsorted(base, passages[near] + 1, "right") - 1
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for p, piece, i, d in zip(near.tolist(), which.tolist(), items.piece_of[which].tolist(), owner.tolist()):
                    size = len(items.words[i])
                    middle = int(bounds[d] + (passages[p] - base[d] - 1) * STEP)
                    near_by = words[max(int(bounds[d]), middle - size):min(int(bounds[d + 1]), middle + 2 * STEP + size)]
                    if np.isin(items.words[i], near_by).mean() < min(same, reworded):
                        continue
                    share = common_words(items.words[i], near_by) / size
                    answer = items.answers[i]
                    if share >= same or share >= reworded and common_words(answer, near_by) >= same * len(answer):
                        best[d, i] = max(best.get((d, i), (0.0, 0.0)), (share, float(cosine[p, piece])))
                if best:
                    docs = pa.array([d for d, _ in best])
                    yield pa.RecordBatch.from_arrays([
                        rows.column(0).take(docs), rows.column(1).take(docs), pa.array([items.ids[i] for _, i in best], pa.int64()),
                        pa.array([c for _, c in best.values()]), pa.array([s for s, _ in best.values()])], ["row", "key", "name", "cosine", "common"])

    return given.mapInArrow(search, "row long, key long, name long, cosine double, common double")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("row")


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    found = kept(find_items(docs, benchmark).select("row").distinct(), "benchmarks", "found")
    return docs.join(found, row_key("doc_id", "text") == found["row"], "left_anti")
