"""Whole batches of text as numpy arrays: slices of bounded size, words and their hashes.

Tasks receive text as Arrow batches. The helpers here look at the UTF-8 bytes
of many documents at once, so no Python object is made per word.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15 | 1, -1, 1 << 64))


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of the splitmix generator)."""
    x = x.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(256, dtype=np.uint64), 7)


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``most`` text bytes (a longer text stands alone).

    Yields the rows, their UTF-8 bytes joined, and the offsets of each text in
    them. A null text counts as empty.
    """
    text = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    if not len(text):
        return
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Powers:
    """Powers of the hash multiplier and of its inverse, grown as longer texts arrive."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


def prefix_hash(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads the hash of any span from it."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data) + 1)[0][:-1], out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end): equal bytes give equal hashes anywhere."""
    return mixed((total[ends] - total[starts]) * powers(len(total))[1][starts] + (ends - starts).astype(np.uint64))


def byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f")


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between separators, and where each text's words begin (n + 1 bounds)."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: starts[0], starts[0] + 1, ..., starts[1], ..."""
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(starts) else starts
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` word hashes and the text of each; a shorter text makes one run of all its words."""
    n = np.diff(bounds)
    counts = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(n)), counts)
    at, stop = ragged(bounds[:-1], counts), bounds[1:][owner]
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.uint64(0))
    for k in range(width):
        out = out * _MULTIPLIER + np.where(at + k < stop, padded[np.minimum(at + k, len(words))], np.uint64(k + 1))
    return mixed(out), owner


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once per Python worker and used by all tasks that it runs."""
    store = sys.modules.setdefault("_kept_in_worker", types.ModuleType("_kept_in_worker"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


class WordCodes:
    """Encodes each different word once and remembers its ids.

    ``encode`` turns a list of strings into a list of id lists. Words live in a
    table of fixed size: a new word may push out an older one, which is then
    encoded again when it returns, so memory stays bounded and results never
    depend on what is remembered.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], slots_log2: int = 21, most_ids: int = 16 << 20):
        self.encode, self.bits, self.most_ids = encode, slots_log2, most_ids
        self._clear()

    def _clear(self) -> None:
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.hashes, self.starts, self.lengths = np.zeros(1024, np.uint64), np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.words, self.used = np.zeros(1 << 14, np.int32), 1, 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        entry = self.slots[hashes >> np.uint64(64 - self.bits)]
        wrong = np.flatnonzero(self.hashes[entry] != hashes)
        other = self.slots[hashes[wrong] & np.uint64((1 << self.bits) - 1)]
        entry[wrong] = np.where(self.hashes[other] == hashes[wrong], other, 0)
        return entry

    def _append(self, name: str, used: int, values: np.ndarray) -> None:
        old = getattr(self, name)
        if used + len(values) > len(old):
            old = np.concatenate((old, np.zeros(used + 2 * len(values), old.dtype)))
            setattr(self, name, old)
        old[used:used + len(values)] = values

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if self.used > self.most_ids or self.words > 4 << self.bits:
            self._clear()
        entry = self._find(hashes)
        new = np.flatnonzero(entry == 0)
        if len(new):
            fresh, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, first = data.tobytes(), new[at]
            coded = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            flat = np.fromiter((i for ids in coded for i in ids), np.int32, int(lengths.sum()))
            numbers = np.arange(self.words, self.words + len(fresh), dtype=np.int32)
            self._append("hashes", self.words, fresh)
            self._append("starts", self.words, self.used + np.cumsum(lengths) - lengths)
            self._append("lengths", self.words, lengths)
            self._append("ids", self.used, flat)
            self.words, self.used = self.words + len(fresh), self.used + len(flat)
            high, low = fresh >> np.uint64(64 - self.bits), fresh & np.uint64((1 << self.bits) - 1)
            self.slots[np.where(self.slots[high] == 0, high, low)] = numbers
            entry[new] = numbers[back]
        lengths = self.lengths[entry]
        return self.ids[ragged(self.starts[entry], lengths)], lengths
