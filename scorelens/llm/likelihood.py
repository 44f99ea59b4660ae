"""How probable texts are under a model of words and pieces learned from the corpus.

A document is a row of words and one end mark. Each word is drawn as a whole, by
how often the corpus holds it, or spelled with the pieces of an existing subword
vocabulary. All ways to spell it count: a forward pass over the lattice of pieces
adds up their probabilities. The vocabulary's own scores are the start, and
expected counts over all different words of the corpus refine them.

Languages, code and tables use other words and pieces, so documents are first put
into a few styles by their pairs of neighbouring bytes, and each style has its own
counts and piece scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.arrays import Powers, byte_set, mixed, prefix_hash, ragged, span_hash, text_slices, word_spans
from scorelens.llm.pieces import SPACE, model_file
from scorelens.llm.storage import kept, table, text_or_empty

SEPARATORS = byte_set(b" \t\n\x0b\x0c\r")
STYLES, PAIRS = 8, 64
ROUNDS = 2  # how often expected counts refine the piece scores
PRIOR = 100  # how many pieces of a new style's words the scores so far count as
WIDEST = 16  # bytes of the longest piece in use
LONGEST = 64  # words are spelled in stretches of so many bytes, which no piece crosses
BLOCK_BYTES, CELLS = 8 << 20, 1 << 17
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_END = b"\n"  # no word holds a line break
_CODES = mixed(np.arange(256, dtype=np.uint64), 3)
_STEP = np.uint64(0xDA942042E4DD58B5)


def _pair_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Roots of the shares of byte pairs in each text, as bytes; their squares add up to the same for all texts."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    pair = (mixed(data[:-1].astype(np.uint64) * np.uint64(256) + data[1:]) % np.uint64(PAIRS)).astype(np.int64)
    within = owner[1:] == owner[:-1]
    counts = np.bincount((owner[:-1] * PAIRS + pair)[within], minlength=n * PAIRS).reshape(n, PAIRS)
    return np.rint(255 * np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))).astype(np.uint8)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones: small numbers compress well so."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _joined(parts: list[tuple]) -> pa.RecordBatch:
    """One block from parts that number their words each for itself; common words get small numbers."""
    rows, lengths, words, hashes, sizes, spelled, pairs = zip(*parts)
    firsts = np.cumsum([0, *map(len, hashes)])
    together, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    words = np.concatenate([np.append(number[a:b], len(together))[w] for a, b, w in zip(firsts[:-1], firsts[1:], words)])
    order = np.argsort(-np.bincount(words, minlength=len(together) + 1)[:-1], kind="stable")
    rank = np.append(order, len(order))
    rank[order] = np.arange(len(order))
    sizes, first = np.concatenate(sizes), first[order]
    spelled = np.concatenate(spelled)[ragged((np.cumsum(sizes) - sizes)[first], sizes[first])].tobytes() + _END
    values = [_packed(np.concatenate(lengths)), _packed(rank[words]), _packed(np.append(sizes[first], 1)), np.concatenate(pairs).tobytes(), spelled]
    columns = [pa.concat_arrays([r.column(i) for r in rows]) for i in (0, 1)]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.RecordBatch.from_arrays([*lists, *(pa.array([v]) for v in values)], ["keys", "held_out", "lengths", "words", "sizes", "pairs", "spelled"])


def _blocks(docs: DataFrame, held_out: Column, key: str, text: str) -> DataFrame:
    """Texts as numbers of words: each block lists its different words once."""
    kind = dict(docs.dtypes)[key]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, parts, size = Powers(), [], 0
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                if parts and size + len(data) > BLOCK_BYTES:
                    yield _joined(parts)
                    parts, size = [], 0
                data, size = _LOWER[data], size + len(data)
                starts, ends, bounds = word_spans(data, offsets, SEPARATORS)
                hashes, first, words = np.unique(span_hash(prefix_hash(data, powers), starts, ends, powers), return_index=True, return_inverse=True)
                lengths = ends[first] - starts[first]
                # Each text ends with number -1, the end mark.
                rows = rows.select([0, 1]).take(pa.array(np.arange(len(rows))))  # lets go of the batch's texts
                parts.append((rows, np.diff(bounds) + 1, np.insert(words, bounds[1:], -1), hashes, lengths, data[ragged(starts[first], lengths)], _pair_shares(data, offsets)))
        if parts:
            yield _joined(parts)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_or_empty(text).alias("text"))
    blocks = rows.mapInArrow(cut, f"keys array<{kind}>, held_out array<boolean>, lengths binary, words binary, sizes binary, pairs binary, spelled binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _learned_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for held_out, pairs in zip(*batch.columns):
            use = ~held_out.values.to_numpy(zero_copy_only=False)
            rows = np.frombuffer(pairs.as_py(), np.uint8).reshape(-1, PAIRS)[use] / 255
            yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), PAIRS).cast(pa.list_(pa.float64()))], ["pairs"])


def _find_styles(blocks: DataFrame) -> np.ndarray:
    """Centres of the styles among the documents to learn from."""
    rows = blocks.select("held_out", "pairs").mapInArrow(_learned_pairs, "pairs array<double>")
    if rows.isEmpty():
        return np.zeros((1, PAIRS))
    return np.array(KMeans(k=STYLES, seed=1, maxIter=10, solver="row").fit(rows.select(array_to_vector("pairs").alias("features"))).clusterCenters())


def _style(pairs: bytes, centres: np.ndarray) -> np.ndarray:
    rows = np.frombuffer(pairs, np.uint8).reshape(-1, PAIRS) / 255
    return np.argmax(rows @ centres.T - (centres ** 2).sum(1) / 2, axis=1)


def _words_by_style(centres: np.ndarray):
    """The different words of each block and style, with how often the learned texts hold them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i in range(len(batch)):
                # Views, not copies: a batch holds several large blocks.
                row = {c: batch.column(c)[i].as_buffer() for c in ("lengths", "words", "sizes", "pairs", "spelled")}
                lengths, words, ends = _unpacked(row["lengths"]), _unpacked(row["words"]), np.cumsum(_unpacked(row["sizes"]), dtype=np.int64)
                data, starts = np.frombuffer(row["spelled"], np.uint8), np.append(0, ends[:-1])
                hashes = span_hash(prefix_hash(data, powers), starts, ends, powers).view(np.int64)
                learned, style = (np.repeat(v, lengths) for v in (~batch.column("held_out")[i].values.to_numpy(zero_copy_only=False), _style(row["pairs"], centres)))
                seen, counts = (np.bincount(style[use] * len(ends) + words[use], minlength=len(centres) * len(ends)) for use in (slice(None), learned))
                at = np.flatnonzero(seen)
                place = at % len(ends)
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends)), row["spelled"]])
                columns = [hashes[place], (at // len(ends)).astype(np.int32), text.take(pa.array(place)).cast(pa.binary()), counts[at], np.full(len(at), batch.column("block")[i].as_py()), place.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["hash", "style", "word", "learned", "block", "place"])
    return cut


def _hashes(pieces: list[bytes]) -> np.ndarray:
    sizes, data = np.array([len(p) for p in pieces]), np.zeros((len(pieces), WIDEST), np.uint8)
    data[np.arange(WIDEST) < sizes[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
    out = np.zeros(len(pieces), np.uint64)
    for n in range(WIDEST):
        out = np.where(n < sizes, out * _STEP + _CODES[data[:, n]], out)
    return out


class Lattice:
    """All ways to spell words with a vocabulary's pieces; every single byte is a piece too."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(len(processor)) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        score = np.array([processor.get_score(i) for i in usable])
        if np.all(score == np.rint(score)):  # merge models number their pieces, most common first
            score = -np.log(50 - score)
        pieces = {bytes([b]): score.min() - 5 for b in range(256)}
        pieces |= {p: s for p, s in zip((processor.id_to_piece(i).replace(SPACE, " ").encode() for i in usable), score) if len(p) <= WIDEST}
        hashes = _hashes(list(pieces))
        order = np.argsort(hashes)
        self.keys, self.start = hashes[order], self.scaled(np.exp(np.array(list(pieces.values()))[order]))
        self.likely = np.zeros(1 << 20, bool)  # most spans are no piece: one look tells
        self.likely[self.keys >> np.uint64(44)] = True
        # Two tables by different bits of the hash; a piece that loses its place in one is found in the other or by search.
        self.places = np.zeros((2, 1 << 20), np.int32)
        for slots, shift in zip(self.places, (0, 20)):
            slots[(self.keys >> np.uint64(shift)) & np.uint64((1 << 20) - 1)] = np.arange(len(self.keys))

    @staticmethod
    def scaled(weights: np.ndarray) -> np.ndarray:
        return np.log(weights / weights.sum(-1, keepdims=True))

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        number = self.places[0][hashes & np.uint64((1 << 20) - 1)]
        for find in (lambda h: self.places[1][(h >> np.uint64(20)) & np.uint64((1 << 20) - 1)], lambda h: np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)):
            wrong = np.flatnonzero(self.keys[number] != hashes)
            number[wrong] = find(hashes[wrong])
        return number

    def _pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of the piece that ends after byte j and has w + 1 bytes, for each (j, w, word); the last number means none."""
        most = int(lengths.max())
        at = np.minimum(starts + np.arange(most)[:, None], len(data) - 1)
        codes, hashes = _CODES[data[at]], np.zeros((most, len(starts)), np.uint64)
        out = np.full((most + 1, min(WIDEST, most), len(starts)), len(self.keys), np.int32)
        for w in range(out.shape[1]):
            hashes = hashes[:most - w] * _STEP + codes[w:]
            end, word = np.nonzero(self.likely[hashes >> np.uint64(44)])
            found = hashes[end, word]
            number = self._look_up(found)
            hit = self.keys[number] == found
            out[end[hit] + w + 1, w, word[hit]] = number[hit]
        return out

    def spell(self, data: np.ndarray, offsets: np.ndarray, style: np.ndarray, scores: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word over all its spellings; ``expected`` takes up how often each piece occurs in them."""
        scores = np.pad(scores, ((0, 0), (0, 1)), constant_values=-np.inf)
        parts = -(-np.diff(offsets) // LONGEST)
        owner = np.repeat(np.arange(len(parts)), parts)
        starts = offsets[:-1][owner] + LONGEST * ragged(np.zeros(len(parts), np.int64), parts)
        lengths, total = np.minimum(LONGEST, offsets[1:][owner] - starts), np.zeros(len(parts))
        order = np.argsort(lengths, kind="stable")
        while len(order):
            # Parts of about equal length advance together, one byte at a time.
            group = order[-max(1, CELLS // int(lengths[order[-1]])):]
            order = order[:-len(group)]
            size, styles, n = lengths[group], style[owner[group]], np.arange(len(group))
            number = self._pieces(data, starts[group], size)
            number += (styles * scores.shape[1]).astype(np.int32)
            score, most = scores.ravel()[number], int(size.max())
            forward = np.full((most + 1, len(group)), -np.inf)
            forward[0] = 0
            for j in range(1, most + 1):
                w = min(j, score.shape[1])
                forward[j] = _log_sum(forward[j - w:j][::-1] + score[j, :w])
            whole = forward[size, n]
            np.add.at(total, owner[group], whole)
            if expected is None:
                continue
            pieces, shares = [], []
            backward = np.full((most + 1, len(group)), -np.inf)
            backward[size, n] = 0
            for j in range(most, 0, -1):  # hands on what follows byte j to where its pieces begin
                w = min(j, score.shape[1])
                through = score[j, :w] + backward[j]
                share = np.exp(forward[j - w:j][::-1] + through - whole)
                piece, word = np.nonzero(share)
                pieces.append(number[j, piece, word])
                shares.append(share[piece, word])
                backward[j - w:j] = np.logaddexp(backward[j - w:j], through[::-1])
            expected += np.bincount(np.concatenate(pieces), np.concatenate(shares), scores.size).reshape(scores.shape)[:, :-1]
        return total


def _log_sum(terms: np.ndarray) -> np.ndarray:
    top = terms.max(0)
    return top + np.log(np.exp(terms - top).sum(0))


def _piece_scores(words: DataFrame, lattice: Lattice, styles: int) -> np.ndarray:
    """Piece scores of each style, refined over all different words to learn from."""
    scores = np.tile(lattice.start, (styles, 1))
    for _ in range(ROUNDS):
        def count(batches: Iterator[pa.RecordBatch], scores=scores) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(scores.shape)
            for batch in batches:
                for rows, data, offsets in text_slices(batch, "word"):
                    lattice.spell(data, offsets, rows.column(1).to_numpy(), scores, expected)
            place = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(expected.ravel()[place])], ["place", "expected"])

        spelled = words.where("new and learned > 0").select("word", "style")
        counts = spelled.mapInArrow(count, "place long, expected double").groupBy("place").agg(F.sum("expected").alias("expected")).toArrow()
        weights = PRIOR * np.exp(scores)
        weights.reshape(-1)[counts["place"].to_numpy()] += counts["expected"].to_numpy()
        scores = lattice.scaled(weights)
    return scores


def score_texts(docs: DataFrame, model: bytes, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under a model learned from the rows not held out.

    ``model`` is a SentencePiece model, whose pieces spell words. Returns the key,
    ``held_out``, ``n_tokens`` (words between ASCII white space and one end mark),
    ``n_known`` (those that the learned texts hold), ``train_tokens`` (all tokens
    of these texts), ``base_score`` (each token by its count plus one, any unknown
    one like a single further word) and ``score``. Only A-Z lose their case. The
    score depends on the text alone, so equal texts have equal scores. A null text
    counts as empty and has the end mark only; each row is scored by itself,
    whatever its key. Without any row to learn from, the vocabulary's own scores
    decide. Words are told apart by 64-bit hashes.
    """
    blocks = kept(_blocks(docs, held_out, key, text), "likelihood", "blocks")
    centres = _find_styles(blocks)
    # Words travel once, with the places that ask for their scores; equal ones end up next to each other.
    found = blocks.drop("keys").mapInArrow(_words_by_style(centres), "hash long, style int, word binary, learned long, block long, place int").repartition("hash")
    alike, same = Window.partitionBy("hash", "style"), Window.partitionBy("hash")
    words = found.select(
        F.concat(F.lit(" "), F.col("word").cast("string")).alias("word"), "style", F.sum("learned").over(alike).alias("learned"), F.sum("learned").over(same).alias("everywhere"),
        (F.row_number().over(alike.orderBy("block")) == 1).alias("new"), (F.row_number().over(same.orderBy("style", "block")) == 1).alias("first"), "block", "place")
    words = kept(words, "likelihood", "words")

    # Tokens, different words, and words that occur once or twice: for each style, then for all texts together.
    sums = np.zeros((4, len(centres) + 1), np.int64)
    for column, group in (("learned", F.when(F.col("new"), F.col("style"))), ("everywhere", F.when(F.col("first"), len(centres)))):
        counts = words.groupBy(group.alias("group")).agg(F.sum(column), *(F.count_if(F.col(column).between(*x)) for x in ((1, 1 << 62), (1, 1), (2, 2))))
        for row in counts.where("group is not null").collect():
            sums[:, row[0]] = row[1:]
    in_style, different, once, twice = sums
    tokens, types = int(in_style[-1]), int(different[-1])
    # Each known word gives up part of one occurrence to words yet unseen: more where many words occur once.
    part = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
    unseen = np.where(in_style > 0, part * different / np.maximum(in_style, 1), 1.0)
    lattice = Lattice(model)
    scores = _piece_scores(words, lattice, len(centres))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "word"):
                style, learned, new = (rows.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
                new = np.append(True, new[1:])
                lengths = np.diff(offsets)[new]
                spelled = lattice.spell(data[ragged(offsets[:-1][new], lengths)], np.append(0, np.cumsum(lengths)), style[new], scores)[np.cumsum(new) - 1]
                with np.errstate(divide="ignore"):
                    whole = np.log(np.maximum(learned - part[style], 0) / np.maximum(in_style[style], 1))
                score = np.logaddexp(whole, np.log(unseen[style]) + spelled) / np.log(10)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in (4, 1, 5, 6)), pa.array(score.astype(np.float32))], ["block", "style", "place", "everywhere", "score"])

    weighed = words.select("word", "style", "learned", "new", "block", "place", "everywhere").mapInArrow(weigh, "block long, style int, place int, everywhere long, score float")
    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def add_up(block: pa.Table, words: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        style, place = words["style"].to_numpy(), words["place"].to_numpy()
        lengths, tokens_of = _unpacked(row["lengths"]).astype(np.int64), _unpacked(row["words"])
        score, count = np.zeros((len(centres), place.max() + 1)), np.zeros(place.max() + 1, np.int64)
        score[style, place], count[place] = words["score"].to_numpy(), words["everywhere"].to_numpy()
        first = np.cumsum(lengths) - lengths
        own = np.repeat(_style(row["pairs"], centres), lengths)
        base = np.log10((count + 1) / (tokens + types + 1))
        sums = [np.add.reduceat(v, first) for v in ((count > 0).astype(np.int64)[tokens_of], base[tokens_of], score[own, tokens_of])]
        keys, held = (block[c].chunk(0).flatten() for c in ("keys", "held_out"))
        return pa.table([keys, held, pa.array(lengths), pa.array(sums[0]), pa.array(np.full(len(lengths), tokens)), *map(pa.array, sums[1:])], names)

    sums = blocks.select("block", "keys", "held_out", "lengths", "words", "pairs").groupBy("block").cogroup(weighed.groupBy("block"))
    return sums.applyInArrow(add_up, f"`{key}` {dict(docs.dtypes)[key]}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them is held out by id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(table(spark, data_dir, "documents"), model_file(), held_out)
