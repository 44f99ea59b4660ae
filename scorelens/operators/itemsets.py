"""Sets of items: those that often go together, and groups whose sets are nearly equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.joins import join_in_parts
from scorelens.session import shared_dir


def frequent_sets(items: DataFrame, group: str, item: str, hit: str, least: int, largest: int = 3) -> DataFrame:
    """Sets of up to ``largest`` items that at least ``least`` groups with ``hit`` have all of.

    ``items`` holds (group, item, hit) without repeats. Returns ``items`` in
    ascending order, ``groups`` that have all of them, and ``hits`` among these. A
    larger set can only be frequent if all smaller ones in it are, so each level
    joins the frequent sets of the level before within their group, two that
    differ in the last item only, and drops those with a rare subset before it
    counts.
    """
    rows = items.select(group, hit, F.array(item).alias("items")).checkpoint()
    levels = []
    for size in range(1, largest + 1):
        counts = rows.groupBy("items").agg(F.count(F.lit(1)).alias("groups"), F.count_if(hit).alias("hits"))
        frequent = counts.where(F.col("hits") >= least).checkpoint()
        levels.append(frequent)
        if size == largest or frequent.isEmpty():
            break
        kept = rows.join(frequent.select("items"), "items", "left_semi")
        first, last = F.slice("items", 1, size - 1).alias("first"), F.get("items", F.lit(size - 1))
        pairs = kept.select(group, hit, first, last.alias("a")).join(kept.select(group, first, last.alias("b")), [group, "first"])
        rows = pairs.where("a < b").select(group, hit, F.concat("first", F.array("a", "b")).alias("items"))
        for left_out in range(size - 1):  # the two subsets without the last items are known to be frequent
            subset = F.concat(F.slice("items", 1, left_out), F.slice("items", left_out + 2, size - left_out))
            rows = rows.withColumn("_subset", subset).join(frequent.select(F.col("items").alias("_subset")), "_subset", "left_semi").drop("_subset")
    return reduce(DataFrame.unionByName, levels)


def similar_sets(items: DataFrame, group: str, item: str, percent: int, least: int = 1) -> DataFrame:
    """Pairs of groups that share at least ``percent`` of the items that either has.

    Returns (``group``, ``other``, ``shared``, ``united``), the smaller group first.
    Repeated rows and nulls don't count, and groups with under ``least`` items are
    left out. Sets that are this similar share one of their rarest items, so only
    groups that meet there, and whose sizes allow it, are compared in full.
    """
    shared_dir(items.sparkSession)
    rows = items.select(F.col(group).alias("group"), F.col(item).alias("item")).where("group IS NOT NULL AND item IS NOT NULL").distinct()
    # Whole sets travel with each of their rarest items, so items get short numbers, which are stored to stay the same.
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    sets = rows.join(counts, "item").groupBy("group").agg(F.array_sort(F.collect_list(F.struct("n", "number"))).alias("_items")).where(F.size("_items") >= least)
    rarest = F.slice("_items", F.lit(1), F.expr(f"int(size(_items) * {100 - percent} div 100 + 1)"))
    stored = sets.select("group", F.col("_items.number").alias("items"), F.filter(rarest, lambda i: i["n"] > 1)["number"].alias("_rarest")).checkpoint()
    keyed = stored.select(F.explode("_rarest").alias("item"), "group", "items")
    met = join_in_parts(keyed, keyed.select("item", F.col("group").alias("other"), F.col("items").alias("others")), "item").where(
        f"group < other AND 100 * least(size(items), size(others)) >= {percent} * greatest(size(items), size(others))")
    shared = met.withColumn("shared", F.size(F.array_intersect("items", "others")).cast("long")).withColumn("united", F.expr("size(items) + size(others) - shared"))
    return shared.where(f"100 * shared >= {percent} * united").select(F.col("group").alias(group), "other", "shared", "united").distinct()
