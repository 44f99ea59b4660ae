"""Exact nearest vectors by integer inner product, pruned by segment statistics.

A vector is cut into equal segments, and each segment is summed up by its mean
and its deviation. For two vectors these give an upper bound of the inner
product (a lower bound of the distance): within a segment the means multiply
exactly, and the rest is at most the product of the deviations. Bounds are taken
with one segment first, then with more, and only pairs that can still reach the
best k found so far are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.storage import kept, table

LEVELS = (1, 4, 16)
QUERY_ROWS, ROWS = 1024, 8192
_BLOCK = "block_width int, block_ids binary, block_values binary"


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the root of its length times its mean, then the norm of what is left.

    The dot product of two such rows bounds the inner product of their vectors from above.
    """
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    sums = np.add.reduceat(x, edges[:-1], axis=1)
    squares = np.add.reduceat(x * x, edges[:-1], axis=1)
    return np.hstack([sums / np.sqrt(lengths), np.sqrt(np.maximum(squares - sums * sums / lengths, 0))])


def best_of_block(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query, vector, score) of the k best of each query within the block, ties to the smaller vector.

    ``q`` and ``x`` are 64-bit integers. Bounds are taken in floating point, scores exactly;
    those beyond 64 bits count as the largest or smallest number.
    """
    k_here, exact_q, exact_x = min(k, x.shape[0]), q, x
    q, x, at = q.astype(np.float64), x.astype(np.float64), np.arange(len(x))
    open_ = q_ids[:, None] != x_ids[None, :]
    least = np.full(len(q), -np.inf)  # a score that k vectors reach for certain
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1).max())  # rounding of the bounds
    for segments in LEVELS:
        bound = np.where(open_, segment_statistics(q, segments) @ segment_statistics(x, segments).T + slack, -np.inf)
        first = np.argpartition(-bound, k_here - 1, axis=1)[:, :k_here]
        reached = np.einsum("qd,qkd->qk", q, x[first]).min(1)
        least = np.maximum(least, np.where(np.take_along_axis(open_, first, 1).all(1), reached, -np.inf))
        open_ &= bound >= least[:, None]
        some = open_.any(0)  # vectors that no query needs any more are not looked at again
        some[:k_here] = True
        x, x_ids, open_, at = x[some], x_ids[some], open_[:, some], at[some]
    row, col = np.nonzero(open_)
    exact_x = exact_x[at]
    score = np.concatenate([np.einsum("nd,nd->n", exact_q[r], exact_x[c]) for r, c in _parts(row, col)] or [np.zeros(0, np.int64)])
    if np.linalg.norm(q, axis=1).max() * np.linalg.norm(x, axis=1).max() >= 2.0 ** 62:
        size = np.concatenate([np.einsum("nd,nd->n", q[r], x[c]) for r, c in _parts(row, col)] or [np.zeros(0)])
        score = np.where(np.abs(size) < 2.0 ** 63, score, np.where(size > 0, np.iinfo(np.int64).max, np.iinfo(np.int64).min))
    order = np.lexsort((x_ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < k
    return q_ids[row[keep]], x_ids[col[keep]], score[keep]


def _parts(row: np.ndarray, col: np.ndarray, size: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(row), size):
        yield row[at:at + size], col[at:at + size]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows (id, values) into blocks of up to ``rows`` vectors of one width."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def full(width: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*held.pop(width)))
            if values.min() >= -2**31 and values.max() < 2**31:
                values = values.astype("<i4")
            return pa.RecordBatch.from_pydict({"block_width": pa.array([width], pa.int32()), "block_ids": [ids.tobytes()], "block_values": [values.tobytes()]})

        for batch in batches:
            lists, ids = batch.column(1), batch.column(0).to_numpy(zero_copy_only=False)
            at = lists.offsets.to_numpy()
            flat, widths = lists.values.to_numpy(zero_copy_only=False), np.diff(at)
            for width in np.unique(widths).tolist():
                same = np.flatnonzero(widths == width)
                for part in np.array_split(same, -(-len(same) // rows)):
                    held.setdefault(width, []).append((ids[part], flat[at[part][:, None] + np.arange(width)].astype("<i8")))
                    if sum(len(i) for i, _ in held[width]) >= rows:
                        yield full(width)
        for width in list(held):
            yield full(width)

    return vectors.mapInArrow(pack, _BLOCK)


def best_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", values: str = "vector") -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product; ties go to the smaller key.

    Both tables have an integer key and an array of integers. A
    query meets all vectors of its own width but those with its own key. Rows
    whose key or values are null don't take part; repeated queries answer once,
    while repeated vectors each take a rank. Queries and vectors meet block by
    block, so memory doesn't depend on the size of either table.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, q_ids, q, block_width, x_ids, x in zip(*(c.to_pylist() for c in batch.columns)):
                if width != block_width:
                    continue
                q_ids, x_ids = np.frombuffer(q_ids, np.int64), np.frombuffer(x_ids, np.int64)
                # Blocks of small numbers hold 4 bytes each, others 8.
                q, x = (np.frombuffer(v, f"<i{len(v) // (width * len(ids))}").reshape(-1, width).astype(np.int64) for v, ids in ((q, q_ids), (x, x_ids)))
                found = best_of_block(q, q_ids, x, x_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in found], ["query_id", "vec_id", "score"])

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(values).cast("array<bigint>").alias("v")).where(
            "id is not null and v is not null and size(v) > 0 and not exists(v, c -> c is null)")

    # Every part of the vectors gets all blocks of queries, and a task works on one part.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = _blocks(clean(vectors), ROWS).withColumn("part", F.pmod(F.xxhash64("block_ids"), F.lit(parts)))
    asked = _blocks(clean(queries).dropDuplicates(["id"]), QUERY_ROWS).select(
        F.col("block_width").alias("width"), F.col("block_ids").alias("q_ids"), F.col("block_values").alias("q"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    pairs = asked.repartition(parts, "part").join(held.repartition(parts, "part"), "part").select("width", "q_ids", "q", "block_width", "block_ids", "block_values")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The best matches, among all embeddings, of each embedding whose id is divisible by ``every``.

    Components become integers, floor(scale * x), so that scores are exact.
    Vectors that are null or hold a null or non-finite component are left out.
    """
    whole = table(spark, data_dir, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = kept(whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "nearest", "vectors")
    return best_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
