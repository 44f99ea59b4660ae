"""Find stretches of text that repeat themselves over and over, and keep one turn of each.

A run is a stretch of words in which each word equals the one a period before it.
Short periods are found by comparing the words with themselves at every lag. For
longer ones, strings of words are hashed at a scale of about the period, and only
the smallest hash of each window counts. Inside a run the windows repeat, so the
same smallest hash returns exactly one period later; such pairs are then extended
word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, byte_set, mixed, prefix_hash, ragged, span_hash, text_slices, word_spans
from scorelens.llm.spans import union
from scorelens.llm.storage import text_or_empty

SEPARATORS = byte_set(b" \t\n\x0b\x0c\r")
LEAST_WORDS, LEAST_TURNS = 24, 3
SHORT = LEAST_WORDS // LEAST_TURNS  # up to this period every lag is scanned
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _windowed(values: np.ndarray, width: int, best) -> np.ndarray:
    """The smallest or largest value of each window of ``width``."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _lag_runs(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches of at least the least length that repeat at ``lag``."""
    breaks = np.concatenate(([-1], np.flatnonzero(words[lag:] != words[:-lag]), [max(len(words) - lag, 0)]))
    long = np.flatnonzero(np.diff(breaks) - 1 >= LEAST_WORDS - lag)
    return breaks[long] + 1, breaks[long + 1] + lag


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal from the start on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        different = a[at:at + step][:n - at] != b[at:at + step][:n - at]
        if different.any():
            return at + int(different.argmax())
        at, step = at + step, step * 4
    return n


def _minimizer_runs(words: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods beyond ``SHORT``: start, end and period. ``owner`` tells the text of each word."""
    hashes, width, first = words, 1, SHORT + 1
    at = np.arange(len(words))
    while True:
        whole = lengths >= max(LEAST_WORDS, LEAST_TURNS * first)  # texts that can hold a run at this scale
        if not whole.any():
            return
        longest = first * 3 // 2  # this scale finds the periods from first to longest
        keep = whole[owner[at]]
        if not keep.all():
            at, hashes = at[keep], hashes[keep]
        while 2 * width <= longest and len(hashes) > width:
            hashes = mixed(hashes[:-width] * _ODD + hashes[width:])
            at, width = at[:len(hashes)], 2 * width
        more = longest - width
        window = 2 * first - longest + 1
        if len(hashes) < more + window:
            return
        strings = mixed(hashes[:len(hashes) - more] * _ODD + hashes[more:])
        edge = np.zeros(window - 1, np.uint64)
        smallest = np.concatenate((edge, _windowed(strings, window, np.minimum), edge))
        chosen = np.flatnonzero(_windowed(smallest, window, np.maximum) == strings)
        order = np.argsort(strings[chosen], kind="stable")
        chosen = chosen[order]
        values = strings[chosen]
        a, b = at[chosen[:-1]], at[chosen[1:]]
        period = b - a
        seed = np.flatnonzero((values[1:] == values[:-1]) & (period >= first) & (period <= longest))
        a, period = a[seed], period[seed]
        order = np.lexsort((a, period))
        a, period = a[order], period[order]
        # Seeds of one period that touch belong to one run.
        new = np.append(True, (np.diff(period) != 0) | (np.diff(a) > longest))[:len(a)]
        for start, lag in zip(a[new].tolist(), period[new].tolist()):
            end = start + lag + _equal_words(words[start:], words[start + lag:])
            start -= _equal_words(words[:start][::-1], words[:start + lag][::-1])
            if end - start >= LEAST_TURNS * lag:
                yield start, end, lag
        first = longest + 1


def word_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of many texts: the text, first word, length and smallest period of each, sorted by these.

    ``words`` holds one number per word, ``bounds`` where each text's words begin.
    """
    texts, lengths = len(bounds) - 1, np.diff(bounds)
    owner = np.repeat(np.arange(texts), lengths + 1)
    # A number of its own after each text keeps runs from crossing into the next one.
    joined = mixed(np.arange(len(words) + texts, dtype=np.uint64), 12)
    joined[np.arange(len(words)) + np.repeat(np.arange(texts), lengths)] = words
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, SHORT + 1):
        if len(joined) > lag:
            starts, ends = _lag_runs(joined, lag)
            found.append(np.column_stack((starts, ends, np.full(len(starts), lag))))
    found.append(np.array(list(_minimizer_runs(joined, lengths, owner)), np.int64).reshape(-1, 3))
    start, end, period = np.concatenate(found).T
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch also repeats at multiples of its period; the smallest counts.
    new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    text = owner[start]
    order = np.lexsort((period, start))
    return text[order], (start - bounds[text] - text)[order], (end - start)[order], period[order]


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of the given words with one space between them."""
    spaces = np.ones(len(starts), np.int64)
    spaces[bounds[1:][np.diff(bounds) > 0] - 1] = 0  # none after a text's last word
    lengths = ends - starts + spaces
    out = np.append(data, np.uint8(32))[ragged(starts, lengths)]
    stops = np.cumsum(lengths)
    out[stops[spaces == 1] - 1] = 32
    offsets = np.append(0, stops)[bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with one turn left of every run, and where the runs were.

    Returns the key, ``runs`` (first word's number from 0, length and smallest
    period in words, sorted by first word and period) and the remaining ``text``,
    its words joined by single spaces. A run has at least 24 words and three turns,
    the last of which may break off. Words lie between ASCII white space and are
    compared exactly, by 64-bit hashes. Every row is a document of its own,
    whatever its key; a null text counts as empty, and an empty one has no runs.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                starts, ends, bounds = word_spans(data, offsets, SEPARATORS)
                owner, first, length, period = word_runs(span_hash(prefix_hash(data, powers), starts, ends, powers), bounds)
                again = union(bounds[owner] + first + period, bounds[owner] + first + length)
                keep = np.ones(len(starts), bool)
                keep[ragged(again[0], again[1] - again[0])] = False
                left = np.append(0, np.cumsum(keep))[bounds]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(v) for v in (first, length, period)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists, _joined_words(data, starts[keep], ends[keep], left)], ["key", "runs", "text"])

    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    out = rows.mapInArrow(collapse, f"key {dict(docs.dtypes)[key]}, runs array<struct<start long, length long, period long>>, text string")
    return out.withColumnRenamed("key", key)


def _most_turns(runs: Column) -> Column:
    """The run with the most turns; of equal ones the first."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the one with the most turns, and digests of all runs and of the remaining text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = collapse_runs(docs, key, text).select(key, F.size("runs").cast("long").alias("n_runs"), _most_turns(F.col("runs")).alias("best"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select(
        key, "n_runs", "best.start", "best.length", "best.period", F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
