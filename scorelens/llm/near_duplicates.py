"""Groups of near-duplicate texts: weighted MinHash, banding, and exact verification.

A text is its runs of five words, weighted by how often they occur. Every run
sends out arrivals of a Poisson process whose rate is its weight, each aimed at
one of the signature's places, and a place keeps the run that arrives first
(ProbMinHash). Runs stop as soon as none of their arrivals can come first any
more. Two signatures agree at a place with the probability Jaccard similarity of
the texts. Texts that agree in a whole band of places meet in a bucket, and all
pairs of a bucket are verified on the full sets of runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, mixed, prefix_hash, shingles, span_hash, text_slices, word_spans
from scorelens.llm.spans import row_key
from scorelens.llm.storage import kept, table, text_or_empty
from scorelens.operators.graph import connected_components

WIDTH = 5
BANDS, ROWS = 16, 4
SMALL_BUCKET = 12
BLOCK_BYTES = 16 << 20


def signatures(runs: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, places: int) -> np.ndarray:
    """ProbMinHash signatures (one row per text) of different runs with positive weights."""
    earliest, winner = np.full(texts * places, np.inf), np.zeros(texts * places, np.uint64)
    now, turn = np.zeros(len(runs)), 0
    while len(runs):
        drawn = mixed(runs, turn)
        now = now - np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / weights
        place = owner * places + ((drawn & np.uint64(4095)) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, now)
        first = earliest[place] == now
        winner[place[first]] = runs[first]
        going = now < earliest.reshape(texts, places).max(1)[owner]
        runs, owner, weights, now, turn = runs[going], owner[going], weights[going], now[going], turn + 1
    return winner.reshape(texts, places)


def word_runs(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different five-word runs of each text, their text, how often each occurs, and a hash of all words of a text."""
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hash(prefix_hash(data, powers), starts, ends, powers)
    up, down = powers(len(words) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1])))
    whole = mixed((total[bounds[1:]] - total[bounds[:-1]]) * down[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    runs, owner = shingles(words, bounds, WIDTH)
    # 40 bits of hash behind the number of the text: one plain sort groups equal runs of a text.
    packed, counts = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (runs >> np.uint64(24)), return_counts=True)
    return packed & np.uint64((1 << 40) - 1), (packed >> np.uint64(40)).astype(np.int64), counts, whole


def _signed(docs: DataFrame) -> DataFrame:
    """(row, key, words, buckets) of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                runs, owner, counts, whole = word_runs(data, offsets, powers)
                found = signatures(runs, owner, 1 + np.log(counts), len(rows), BANDS * ROWS).reshape(-1, BANDS, ROWS)
                buckets = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
                for i in range(ROWS):
                    buckets = mixed(buckets * np.uint64(31) + found[:, :, i])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(buckets.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(whole.view(np.int64)), lists], ["row", "key", "words", "buckets"])

    return docs.select("row", "key", "text").mapInArrow(sign, "row long, key long, words long, buckets array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """(words, runs) of each document: its different runs as sorted 32-bit hashes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                runs, owner, _, whole = word_runs(data, offsets, powers)
                values, bounds = (runs >> np.uint64(8)).astype("<u4"), np.searchsorted(owner, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["words", "runs"])

    return docs.select("text").mapInArrow(collect, "words long, runs binary")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets of runs reach the Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= similarity * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("words").alias(c), F.col("runs").alias(f"runs_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "runs_a", "runs_b").mapInArrow(compare, "a long, b long")


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs of texts in the same bucket."""
    pairs = members.select("bucket", "words").join(members.select("bucket", F.col("words").alias("other")), "bucket").where("words < other")
    return pairs.select(F.col("words").alias("a"), F.col("other").alias("b")).distinct()


def shared_runs(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two sets have in common, by matrix products over the values that stand in more than one."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    again = counts[value] > 1
    owner, value = owner[again], number[value[again]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, columns):
        a, b = np.searchsorted(value, (first, first + columns))
        holds = np.zeros((len(sets), min(columns, int(value[-1]) + 1 - first)), np.float32)
        holds[owner[a:b], value[a:b] - first] = 1
        common += holds @ holds.T
    return common


def connecting_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between sets of that Jaccard similarity, as few as connect all that any links connect."""
    common, sizes = shared_runs(sets), np.array([len(s) for s in sets], float)
    waiting, links = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            both = common[at].astype(float)
            new = np.flatnonzero(waiting & (both >= similarity * (sizes[at] + sizes - both))).tolist()
            waiting[new] = False
            links += [(at, other) for other in new]
            reached += new
    return links


def _crowd_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the texts of crowded buckets, after comparing all pairs.

    Buckets that share texts make up one crowd. It is dealt into blocks, and each
    two blocks are compared in one go, so every pair of the crowd meets once or
    more, in work that spreads over tasks. Only connecting links leave a task.
    """
    first = members.groupBy("bucket").agg(F.min("words").alias("a"))
    crowds = connected_components(members.select(F.col("words").alias("node")), members.join(first, "bucket").select("a", F.col("words").alias("b")))
    crowded = kept(sets.join(crowds.select(F.col("node").alias("words"), "component", "size"), "words"), "near-duplicates", "crowded")
    # More blocks mean more copies of each text, fewer mean larger tasks; long texts need smaller blocks.
    blocks = F.when(F.col("size") <= 256, 1).otherwise(F.greatest(F.sqrt("size") / 4, F.col("size") / 2000))
    dealt = crowded.groupBy("component").agg(F.ceil(F.greatest(F.first(blocks), F.sum(F.octet_length("runs")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("words"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block")))
    met = crowded.join(F.broadcast(dealt), "component").withColumn("block", block).withColumn("other", F.explode(others))

    def compare(texts: pa.Table) -> pa.Table:
        words = texts.column("words").to_numpy()
        links = np.array(connecting_links([np.frombuffer(x.as_buffer(), "<u4") for x in texts.column("runs")], similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": words[links[:, 0]], "b": words[links[:, 1]]})

    pairs = met.select("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "words", "runs")
    return pairs.groupBy("component", "one", "two").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, similarity: float, key: str, text: str) -> DataFrame:
    """(row, key, group, n_texts) of each document.

    All pairs of texts that meet in a bucket are compared: one by one in small
    buckets, and by blocks in crowded ones.
    """
    given = docs.select(row_key(key, text).alias("row"), F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    signed = kept(_signed(given), "near-duplicates", "signed")
    texts = signed.groupBy("words").agg(F.min("row").alias("row"), F.first("buckets").alias("buckets"))
    met = texts.select("words", "row", F.explode("buckets").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = kept(met.join(shared, "bucket"), "near-duplicates", "members")
    sets = kept(_sets(given.join(members.select("row").distinct(), "row", "left_semi")).dropDuplicates(["words"]), "near-duplicates", "sets")
    few, many = members.where(F.col("size") <= SMALL_BUCKET), members.where(F.col("size") > SMALL_BUCKET)
    links = kept(_verified(_bucket_pairs(few), sets, similarity).union(_crowd_links(many, sets, similarity)), "near-duplicates", "links")
    groups = connected_components(links.select(F.col("a").alias("node")), links).select(F.col("node").alias("words"), "component", "size")
    return signed.select("row", "key", "words").join(groups, "words", "left").select(
        "row", "key", F.coalesce("component", "words").alias("group"), F.coalesce("size", F.lit(1)).cast("long").alias("n_texts"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, its group, and how many different texts the group has.

    The group is the smallest key in it. Texts with the same words are always
    together, texts without words among them (a null text is empty). Different
    texts are linked if their sets of five-word runs have a Jaccard similarity of
    ``similarity`` or more; a text of fewer words is one run. Groups are what
    links connect. Rows with a null key are grouped too, and a group without any
    key has a null name.

    """
    named = kept(_grouped(docs, similarity, key, text), "near-duplicates", "named")
    smallest = named.groupBy("group").agg(F.min("key").alias("group_id"))
    return named.join(smallest, "group").select(F.col("key").alias(key), "group_id", "n_texts")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest key, all columns unchanged.

    Of rows that repeat both key and text one stays.
    """
    named = _grouped(docs, similarity, key, text)
    first = named.groupBy("group").agg(F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "row")).alias("first")).select(F.col("first.row").alias("kept row"))
    chosen = docs.withColumn("row of text", row_key(key, text)).join(first, F.col("row of text") == F.col("kept row"), "left_semi")
    return chosen.dropDuplicates(["row of text"]).drop("row of text")
