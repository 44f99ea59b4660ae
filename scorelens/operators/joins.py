"""Equi-joins of the catalogue with its link tables.

Every join is an inner equi-join on the film key. Spark picks the strategy:
at run time adaptive execution broadcasts a side whose measured size is under
the broadcast threshold and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_links(items: DataFrame, links: DataFrame, item_key: str = "id", link_key: str = "movieID",
               columns: list[str] | None = None) -> DataFrame:
    """Join items with a link table on ``item_key = link_key``, matches only.

    The link key is dropped so that each key appears once; repeated link rows
    repeat output rows.
    """
    cols = columns if columns is not None else [c for c in links.columns if c != link_key]
    right = links.select(F.col(link_key).alias("_k"), *cols)
    return items.join(right, items[item_key] == right["_k"], "inner").drop("_k")


def pair_credits(items: DataFrame, first: DataFrame, second: DataFrame, key: str = "id",
                 link_key: str = "movieID") -> DataFrame:
    """Every row of ``first`` paired with every row of ``second`` for the same item.

    Both link tables are joined to the items on the item key, so the pairs are
    made per item (bounded by that item's credits), never across items.
    """
    a = first.withColumnRenamed(link_key, "_ka")
    b = second.withColumnRenamed(link_key, "_kb")
    return (items.join(a, items[key] == a["_ka"], "inner")
            .join(b, items[key] == b["_kb"], "inner")
            .drop("_ka", "_kb"))


def join_same(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Inner join on the columns ``by``, in which NULL equals NULL."""
    renamed = right.withColumnsRenamed({c: f"_same_{c}" for c in by})
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_same_{c}")) for c in by))
    return left.join(renamed, same).drop(*(f"_same_{c}" for c in by))


def join_in_parts(left: DataFrame, right: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Inner join on ``key`` in which no task meets a whole large group.

    A group with more than ``most`` rows on a side is cut into parts by a hash of
    its rows, and each part of one side meets each part of the other exactly once.
    The sides share no column but ``key``; the result has the columns of both.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    large = counted(left, "_lefts").join(counted(right, "_rights"), key).where("_lefts > 1 OR _rights > 1")

    def dealt(df: DataFrame, own: str, others: str, own_part: str, other_part: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*df.columns), F.coalesce(own, F.lit(1))).cast("int")
        meets = F.explode(F.sequence(F.lit(0), F.coalesce(others, F.lit(1)) - 1))
        return df.join(large, key, "left").select(*df.columns, part.alias(own_part), meets.alias(other_part))

    met = dealt(left, "_lefts", "_rights", "_left", "_right").join(dealt(right, "_rights", "_lefts", "_right", "_left"), [key, "_left", "_right"])
    return met.drop("_left", "_right")


def with_at_least(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows whose ``key`` occurs in at least ``n`` rows."""
    enough = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select(key)
    return df.join(enough, key, "left_semi")


def dealt(df: DataFrame, *keys: str, rows: int | None = None, most: int = 500_000) -> DataFrame:
    """Rows dealt out by ``keys``, about ``most`` to a task at the most, however many there are.

    The session's number of shuffle partitions holds while it is enough. ``rows`` is
    the number of rows, counted here if not given (stored tables know theirs).
    """
    tasks = ceil((df.count() if rows is None else rows) / most)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
