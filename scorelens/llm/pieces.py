"""SentencePiece ids of texts and back, by batched dynamic programming in numpy.

Words of equal length advance together, one character at a time. At every
position the substrings that end there are looked up by hash among the sorted
piece keys, the best one is chosen, and a backpointer is kept.

The model's pieces come from byte-pair merges, where the right segmentation is
the one the merges would produce, not the one with the largest sum of scores.
Such a segmentation is the only one in which every two neighbours could also
stand next to each other if they were merged alone. So a candidate scores 1 if
it may follow the piece before it and 0 otherwise, and exactly one path scores 1
throughout.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorelens.llm.arrays import Powers, WordCodes, mixed, prefix_hash, ragged, span_hash, text_slices
from scorelens.llm.storage import table, text_or_empty

SPACE = "▁"
_RUNS = re.compile(f"({SPACE}*)([^{SPACE}]*)")
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _merged(parts: list[str], rank: dict[str, float]) -> list[str]:
    """Merge neighbours, best rank first and leftmost among equals, until none can be merged."""
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: (rank.get(parts[i] + parts[i + 1], np.inf), i))
        if parts[best] + parts[best + 1] not in rank:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts


@dataclass
class PieceTable:
    """The pieces of a model as arrays; the entry after the last stands for a character without a piece."""

    keys: np.ndarray      # sorted hashes of pieces that merges can produce
    key_ids: np.ndarray
    rank: np.ndarray      # order of the merge that makes a piece; 0 for single characters
    left: np.ndarray      # the two parts of that merge; the piece itself for single characters
    right: np.ndarray
    joins: np.ndarray     # sorted left * size + right of all pairs that merge
    join_rank: np.ndarray
    byte_ids: np.ndarray
    runs: list[list[int]]  # ids of 0, 1, 2, ... spaces in a row
    widest: int
    spelled: np.ndarray   # bytes of all pieces joined, and where each begins
    spelled_at: np.ndarray

    def __post_init__(self):
        self.likely = np.zeros(1 << 22, bool)  # most substrings are no piece: one look tells, without a search
        self.likely[self.keys >> np.uint64(42)] = True
        self.known_pairs, self.known_answers = np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    @classmethod
    def load(cls, model: bytes) -> PieceTable:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "Å ﬁ  x\t"
        if processor.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that leave texts as they are and add a leading space are supported")
        n = len(processor)
        names = [processor.id_to_piece(i) for i in range(n)]
        special = {i for i in range(n) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        ids = {p: i for i, p in enumerate(names) if i not in special}
        order = sorted((p for p in ids if len(p) > 1), key=lambda p: -processor.get_score(ids[p]))
        runs = {p: -processor.get_score(ids[p]) for p in order if set(p) == {SPACE}}
        rank_of = {p: k + 1 for k, p in enumerate(p for p in order if p not in runs)}
        rank, left, right = np.zeros(n + 1, np.int64), np.arange(n + 1), np.arange(n + 1)
        usable, joins = [p for p in ids if len(p) == 1], []
        for piece, k in rank_of.items():
            halves = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
            joins += [(ids[a] * (n + 1) + ids[b], k) for a, b in halves]
            # The last merge inside a piece is the only one whose parts are both whole before it.
            parts = _merged(list(piece), {p: r for p, r in ((piece[i:j], rank_of.get(piece[i:j])) for i in range(len(piece)) for j in range(i + 2, len(piece) + 1)) if r and r < k})
            if len(parts) == 2:
                usable.append(piece)
                rank[ids[piece]], left[ids[piece]], right[ids[piece]] = k, ids[parts[0]], ids[parts[1]]
        joins.sort()
        hashes = np.array([_hash_one(p) for p in usable], np.uint64)
        sort = np.argsort(hashes)
        spelled = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        space_runs = [[ids[p] for p in _merged([SPACE] * k, runs)] for k in range(65)]
        return cls(hashes[sort], np.array([ids[p] for p in usable])[sort], rank, left, right,
                   np.array([j for j, _ in joins]), np.array([k for _, k in joins]),
                   np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), space_runs, max(map(len, usable)),
                   np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]))

    def spaces(self, count: int) -> list[int]:
        """Ids of spaces in a row; beyond the table, runs of the widest piece come first, as in the merges."""
        whole = max(0, count - len(self.runs) // 2) // 16 * 16
        return self.runs[16] * (whole // 16) + self.runs[count - whole]

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_follows`` with a table of fixed size that remembers recent answers."""
        pair = a * len(self.rank) + b
        slot = (mixed(pair) >> np.uint64(44)).astype(np.int64)
        out, new = self.known_answers[slot], np.flatnonzero(self.known_pairs[slot] != pair)
        if len(new):
            _, at, back = np.unique(pair[new], return_index=True, return_inverse=True)
            answers = self._follows(a[new[at]], b[new[at]])
            out[new] = answers[back]
            # Written in one order, so that a slot's pair and answer belong together.
            self.known_pairs[slot[new[at]]], self.known_answers[slot[new[at]]] = pair[new[at]], answers
        return out

    def _follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of a and b together leaves exactly a and b.

        Takes the merges of both back, latest first, and looks for a merge across
        the border that would have come earlier.
        """
        out = np.ones(len(a), bool)
        open_, limit, size = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max), len(self.rank)
        while len(open_):
            pair = a * size + b
            at = np.minimum(np.searchsorted(self.joins, pair), len(self.joins) - 1)
            blocked = (self.joins[at] == pair) & (self.join_rank[at] < limit)
            out[open_[blocked]] = False
            first, second = self.rank[a], self.rank[b]
            going = ~blocked & ((first > 0) | (second > 0))
            undo_a = first > second
            limit = np.where(undo_a, first, second + 1)[going]
            a, b = np.where(undo_a, self.right[a], a)[going], np.where(undo_a, b, self.left[b])[going]
            open_ = open_[going]
        return out

    def _segment(self, chars: np.ndarray) -> np.ndarray:
        """Piece ids of words of one length (rows of code points); -1 where no piece ends."""
        n, length = chars.shape
        unknown = len(self.rank) - 1
        last = np.full((n, length + 1), -1)
        back = np.zeros((n, length + 1), np.int64)
        totals = np.zeros((n, length + 1), np.uint64)
        for i in range(length):
            totals[:, i + 1] = totals[:, i] * _STEP + mixed(chars[:, i])
        powers = np.multiply.accumulate(np.full(self.widest + 1, _STEP, np.uint64)) if length else None
        for end in range(1, length + 1):
            widths = np.arange(1, min(self.widest, end) + 1)
            hashes = totals[:, end, None] - totals[:, end - widths] * powers[widths - 1]
            piece = np.full(hashes.shape, -1)
            row, col = np.nonzero(self.likely[hashes >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.keys, hashes[row, col]), len(self.keys) - 1)
            piece[row, col] = np.where(self.keys[at] == hashes[row, col], self.key_ids[at], -1)
            piece[:, 0] = np.where(piece[:, 0] < 0, unknown, piece[:, 0])
            before = last[:, end - widths]
            score = (piece >= 0).astype(np.int8)
            row, col = np.nonzero((piece >= 0) & (end > widths))
            score[row, col] = self.follows(before[row, col], piece[row, col])
            best = score.argmax(1)
            last[:, end], back[:, end] = piece[np.arange(n), best], best + 1
        out, at, rows = np.full((n, length), -1), np.full(n, length), np.arange(n)
        while (at > 0).any():
            rows = rows[at[rows] > 0]
            step = back[rows, at[rows]]
            out[rows, at[rows] - step] = last[rows, at[rows]]
            at[rows] -= step
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each string as it stands, without an added leading space."""
        units: list[tuple[int, int, str]] = []
        for number, word in enumerate(words):
            word = word.replace(" ", SPACE)
            if SPACE not in word[1:]:
                units.append((number, 0, word))
                continue
            for spaces, rest in _RUNS.findall(word):
                if spaces or rest:
                    units.append((number, max(0, len(spaces) - 1) if rest else len(spaces), (spaces[:1] + rest) if rest else ""))
        out: list[list[int]] = [[] for _ in words]
        coded: list[list[int]] = [[]] * len(units)
        lengths = np.fromiter((len(u[2]) for u in units), np.int64, len(units))
        unknown = len(self.rank) - 1
        for length in np.unique(lengths[lengths > 0]).tolist():
            same = np.flatnonzero(lengths == length)
            block = max(1, (1 << 18) // length)
            for at in range(0, len(same), block):
                rows = same[at:at + block].tolist()
                chars = np.frombuffer("".join(units[r][2] for r in rows).encode("utf-32-le"), np.uint32).reshape(-1, length)
                for r, ids in zip(rows, self._segment(chars).tolist()):
                    coded[r] = [i for i in ids if i >= 0] if unknown not in ids else [
                        j for i, c in zip(ids, units[r][2]) if i >= 0 for j in ([i] if i != unknown else self.byte_ids[list(c.encode())].tolist())]
        alone = self.runs[1]
        for (number, spaces, _), ids in zip(units, coded):
            if not spaces:
                out[number] += ids
                continue
            if ids[:1] == alone:  # a space that no word took joins the run before it
                spaces, ids = spaces + 1, ids[1:]
            out[number] += self.spaces(spaces) + ids
        return out

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts joined and their offsets; the added leading space is gone."""
        lengths = np.diff(self.spelled_at)[ids]
        data = self.spelled[ragged(self.spelled_at[ids], lengths)]
        offsets = np.concatenate(([0], np.cumsum(lengths)))[bounds]
        full = np.diff(offsets) > 0
        return np.delete(data, offsets[:-1][full]), offsets - np.concatenate(([0], np.cumsum(full)))


def _hash_one(piece: str) -> int:
    total = np.zeros(1, np.uint64)
    for code in mixed(np.array([ord(c) for c in piece], np.uint64)):
        total = total * _STEP + code
    return int(total[0])


def _space_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of spaces with the text up to the next space; every text that isn't empty begins with a space."""
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, offsets)


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The piece ids of every text, and whether decoding them gives the text back byte for byte.

    One row per input row, repeated rows included: the key column (null stays
    null), ``n_ids``, ``ids`` and ``round_trip``. A null or empty text has no
    ids. A text that holds the piece marker U+2581 itself decodes with a space
    in its place and reports false. Other columns don't take part.
    """
    pieces = PieceTable.load(model)
    kind = dict(docs.dtypes)[key]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, powers = WordCodes(pieces.encode), Powers()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                full = np.diff(offsets) > 0
                spaced, at = np.insert(data, offsets[:-1][full], 32), offsets + np.concatenate(([0], np.cumsum(full)))
                starts, ends, words = _space_spans(spaced, at)
                ids, lengths = codes(spaced, starts, ends, span_hash(prefix_hash(spaced, powers), starts, ends, powers))
                bounds = np.concatenate(([0], np.cumsum(lengths)))[words]
                back, back_at = pieces.decode(ids, bounds)
                raw, decoded = data.tobytes(), back.tobytes()
                same = [raw[a:b] == decoded[c:d] for a, b, c, d in zip(offsets[:-1].tolist(), offsets[1:].tolist(), back_at[:-1].tolist(), back_at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.diff(bounds).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))), pa.array(same)],
                    ["key", "n_ids", "ids", "round_trip"])

    rows = docs.select(docs[key].alias("key"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, n_ids int, ids array<int>, round_trip boolean").withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace the column of ids by the text they spell; null ids give an empty text."""
    pieces = PieceTable.load(model)
    others = [c for c in rows.columns if c != ids]
    schema = rows.select(*others).schema.add(text, "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others)).to_pylist()
            flat = np.array([i for x in lists for i in x or ()], np.int64)
            data, at = pieces.decode(flat, np.cumsum([0, *(len(x or ()) for x in lists)]))
            raw = data.tobytes()
            texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], texts], [*others, text])

    return rows.select(*others, ids).mapInArrow(decode, schema)


def model_file(name: str = "piece_bpe_32k.model") -> bytes:
    """A model from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and check that decoding restores them."""
    return encode_texts(table(spark, data_dir, "documents"), model_file())
