"""Find and remove every byte string of a given length that stands more than once, exactly.

Equal strings of 400 bytes hold the same smallest hash among their runs of 64
bytes. Texts are cut into segments whose windows share that smallest hash, and
segments meet only under it. Equal segments are settled by counting. Where
different segments share a hash, suffix arrays decide: each shard of segments is
sorted by prefix doubling that only touches groups still tied, common prefixes
come from Kasai's bound, and shards of one group are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, prefix_hash, ragged, span_hash, text_slices
from scorelens.llm.spans import cut_spans, remaining, row_key, union
from scorelens.llm.storage import kept, table, text_or_empty

GRAM = 64
SHARD_BYTES = 2 << 20


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` values."""
    best, have = values, 1
    while have < width:
        step = min(have, width - have)
        best, have = np.minimum(best[:-step], best[step:]), have + step
    return best


def segments(data: np.ndarray, offsets: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest hash: the text, first window, number of windows, hash and digest of each.

    The last result tells where the smallest hash stands more than once, since
    such a run can repeat within itself.
    """
    total = prefix_hash(data, powers)
    at = np.arange(max(0, len(data) - GRAM + 1))
    grams = span_hash(total, at, at + GRAM, powers)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    low = smallest_ahead(grams, length - GRAM + 1)
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = ragged(offsets[:-1], windows)  # windows that stay within their text
    owner = np.repeat(np.arange(len(windows)), windows)
    new = np.flatnonzero(np.append(True, (low[starts[1:]] != low[starts[:-1]]) | (owner[1:] != owner[:-1]))) if len(starts) else starts
    count = np.diff(np.append(new, len(starts)))
    first = starts[new]
    # A run of bytes holds the smallest hash of some window if no window over it has a larger smallest one.
    reach = length - GRAM
    lows = np.zeros(len(grams) + reach, np.uint64)
    lows[starts + reach] = low[starts]
    holders = np.flatnonzero(~smallest_ahead(~lows, reach + 1) == grams)
    begin = np.searchsorted(holders, first)
    inside = np.searchsorted(holders, first + count + reach) - begin
    equal = grams[holders[ragged(begin, inside)]] == np.repeat(low[first], inside)
    times = np.bincount(np.repeat(np.arange(len(first)), inside)[equal], minlength=len(first))
    return owner[new], first, count, low[first], span_hash(total, first, first + count + length - 1, powers), times > 1


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array: starts of all suffixes in byte order.

    Larsson and Sadakane's refinement: once suffixes are grouped by their first h
    bytes, the group of the suffix h further on sorts them by 2h, and groups of
    one are never touched again.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    heads = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(heads)
    sorted_ = heads[order]
    new = np.append(True, sorted_[1:] != sorted_[:-1])
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order], rank[n] = group + 1, 0
    h = 8
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in groups of two or more
        if not len(tied):
            return order
        suffix = order[tied]
        # A suffix that ends before h bytes comes first, shorter ones before longer ones.
        key = (rank[suffix] << 32) | np.where(suffix + h < n, rank[np.minimum(suffix + h, n)] + h, n - suffix)
        by = np.argsort(key)
        order[tied], key = suffix[by], key[by]
        new[tied] = np.append(True, key[1:] != key[:-1])
        group = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[order[tied]] = group + 1
        h *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``, up to ``most``.

    By Kasai's bound a suffix shares at least as much as the one g positions
    earlier, less g. Positions are filled in at halving distances, each starting
    from the bound of its left neighbour, so all of a distance advance together.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(most + 16, np.uint8)))
    heads = np.ndarray((n + most + 8,), "<u8", padded, strides=(1,))
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared, gap = np.zeros(n, np.int64), 512
    while gap:
        at = np.arange(0, n, gap) if gap == 512 else np.arange(gap, n, 2 * gap)
        have = np.maximum(shared[at - gap] - gap, 0) if gap < 512 else np.zeros(len(at), np.int64)
        have[before[at] < 0] = 0
        going = np.flatnonzero((before[at] >= 0) & (have < most))
        while len(going):
            i, j = at[going], before[at[going]]
            differ = heads[i + have[going]] ^ heads[np.minimum(j + have[going], n + most)]
            low = differ & (~differ + np.uint64(1))
            have[going] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)).astype(np.int64) // 8)
            going = going[(differ == 0) & (have[going] < most)]
        shared[at] = np.minimum(have, np.minimum(most, n - at))
        gap //= 2
    return shared


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one shard: text and start of each window, and a number that equal windows share."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    bases = np.cumsum(sizes) - sizes
    windows = np.maximum(sizes - length + 1, 0)
    starts, owner = ragged(bases, windows), np.repeat(np.arange(len(texts)), windows)
    order = suffix_order(data)
    shared = common_prefixes(data, order, length)[order]
    classes = np.empty(len(data), np.int64)
    classes[order] = np.cumsum(shared < length)
    return owner, starts - bases[owner], classes[starts]


def _matches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of each window that stands more than once among the texts.

    Texts beyond one shard's size make several shards. Each keeps the sorted
    hashes of its different windows, and the others look theirs up by binary search.
    """
    shards, held, size = [], [], 0
    for number, text in enumerate(texts):
        held.append(number)
        size += len(text)
        if size >= SHARD_BYTES or number == len(texts) - 1:
            shards.append(held)
            held, size = [], 0
    found, different = [], []
    for numbers in shards:
        owner, start, classes = repeated_windows([texts[i] for i in numbers], length)
        found.append([np.array(numbers)[owner], start, np.bincount(classes, minlength=1)[classes] > 1, classes])
        if len(shards) > 1:
            data = np.frombuffer(b"".join(texts[i] for i in numbers), np.uint8)
            sizes = np.array([len(texts[i]) for i in numbers])
            at, powers = (np.cumsum(sizes) - sizes)[owner] + start, Powers()
            hashes = span_hash(prefix_hash(data, powers), at, at + length, powers)
            found[-1][3] = hashes
            different.append(np.unique(hashes))
    for i in range(len(different)):
        for j in range(len(different)):
            if i != j and len(different[j]):
                place = np.minimum(np.searchsorted(different[j], found[i][3]), len(different[j]) - 1)
                found[i][2] |= different[j][place] == found[i][3]
    return np.concatenate([f[0][f[2]] for f in found]), np.concatenate([f[1][f[2]] for f in found])


def _repeated_in_group(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of segments that hold a repeated window; rows arrive sorted by ``low``.

    Whole groups are worked on together until they fill a shard.
    """
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        number, start = _matches([r[5] for r in rows], length)
        out: tuple[list, list, list] = ([], [], [])
        bounds = np.searchsorted(number, np.arange(len(rows) + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            if rows[i][3] == 1:  # segments with equal copies are covered as a whole already
                begins, ends = union(start[bounds[i]:bounds[i + 1]], start[bounds[i]:bounds[i + 1]] + length)
                for values, more in zip(out, ([rows[i][1]] * len(begins), (begins + rows[i][2]).tolist(), (ends + rows[i][2]).tolist())):
                    values += more
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32())], ["row", "start", "end"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and row[0] != held[-1][0]:
                yield flush(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
    if held:
        yield flush(held)


def repeated_spans(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", widest_group: int = 4000) -> DataFrame:
    """Spans (row, start, end) that together cover every byte of a string that stands more than once.

    Groups of more than ``widest_group`` different segments would overload one
    task; their windows are counted one by one by hash instead, spread over all
    tasks, with the same result.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                owner, first, count, low, digest, inner = segments(data, offsets, length, powers)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(owner)), pa.array((first - offsets[owner]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(low.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(inner)], ["row", "start", "windows", "low", "digest", "inner"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, powers = ["low", "row", "start", "copies", "wide", "bytes"], Powers()
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                out = []
                for row, parts, base, stop in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    total = prefix_hash(data[base:stop], powers) if any(p["members"] > widest_group for p in parts) else None
                    for p in parts:
                        first = p["start"]
                        if p["members"] <= widest_group:
                            out.append((p["low"], row, first, p["copies"], False, data[base + first:base + first + p["windows"] + length - 1].tobytes()))
                        else:
                            at = np.arange(first, first + p["windows"])
                            hashes = span_hash(total, at, at + length, powers).view(np.int64).tolist()
                            out += [(h, row, s, p["copies"], True, None) for h, s in zip(hashes, at.tolist())]
                    if len(out) > 20_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    rows = docs.select(row_key(key, text).alias("row"), text_or_empty(text).alias("text")).where(F.octet_length("text") >= length)
    parts = kept(rows.mapInArrow(cut, "row long, start int, windows int, low long, digest long, inner boolean"), "repeats", "segments")
    different = kept(parts.groupBy("low", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "windows", "inner")).alias("one")), "repeats", "different")
    equal = parts.join(different.where("copies > 1").select("low", "digest"), ["low", "digest"]).select(
        "row", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    groups = different.groupBy("low").agg(F.count(F.lit(1)).alias("members"), F.min("copies").alias("fewest"), F.max("one.inner").alias("inner")).where(
        "fewest = 1 and (members > 1 or inner)").select("low", "members")
    lists = different.join(groups, "low").select("low", "members", "copies", "one.*").groupBy("row").agg(
        F.collect_list(F.struct("low", "members", "copies", "start", "windows")).alias("parts"))
    fetched = kept(rows.join(lists, "row").select("row", "text", "parts").mapInArrow(
        fetch, "low long, row long, start int, copies long, wide boolean, bytes binary"), "repeats", "open")
    grouped = fetched.where("not wide").drop("wide").withColumn("size", F.octet_length("bytes")).select("low", "row", "start", "copies", "size", "bytes")
    some = grouped.repartition("low").sortWithinPartitions("low").mapInArrow(lambda b: _repeated_in_group(b, length), "row long, start int, end int")
    wide = fetched.where("wide").select("low", "row", "start", "copies")
    often = wide.groupBy("low").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("low")
    single = wide.join(often, "low").where("copies = 1").select("row", "start", (F.col("start") + length).alias("end"))
    return equal.union(some).union(single)


def drop_repeated_strings(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes of any string of ``length`` bytes that stands elsewhere too.

    All places of a repeated string lose it, the first one included, and strings
    are judged on the input. Returns the key, the length in bytes, the bytes and
    runs removed, the SHA-256 of what remains, and what remains as ``text``; a
    character that a removed string cuts in two leaves a replacement mark there. A
    null text counts as empty and repeated rows count as repeated text.
    """
    def left(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        rest = remaining(data, starts, ends)
        return len(data), int((ends - starts).sum()), len(starts), hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "replace")

    return cut_spans(docs, repeated_spans(docs, length, key, text), "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string", left, key, text)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_repeated_strings(table(spark, data_dir, "documents"))
