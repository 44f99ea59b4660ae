"""Joins in parts, frequent sets and clusters against plain Python over made-up rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.operators.itemsets import frequent_sets
from scorelens.operators.joins import dealt, join_in_parts
from scorelens.operators.pairs import common_sums
from scorelens.plans import critics, tastes
from scorelens.streaming import ratings as streams


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_join_in_parts_meets_every_pair_once(spark, most):
    draw = random.Random(most)
    left, right = ([(draw.choice((None, 1, 1, 1, 2, 3 + side)), n // 2) for n in range(60)] for side in (0, 1))
    got = join_in_parts(spark.createDataFrame(left, "k int, a int"), spark.createDataFrame(right, "k int, b int"), "k", most)
    assert sorted(map(tuple, got.collect())) == sorted((k, a, b) for k, a in left for j, b in right if k == j and k is not None)


def test_frequent_sets_equal_counting_all_sets(spark):
    draw = random.Random(2)
    groups = [(n, sorted(draw.sample("abcdefgh", draw.randint(0, 6))), draw.random() < 0.5) for n in range(80)]
    df = spark.createDataFrame([(n, item, hit) for n, items, hit in groups for item in items], "g int, item string, hit boolean")
    got = {tuple(r["items"]): (r.groups, r.hits) for r in frequent_sets(df, "g", "item", "hit", 5, largest=4).collect()}
    expected = {}
    for size in range(1, 5):
        for items in itertools.combinations("abcdefgh", size):
            having = [hit for _, own, hit in groups if set(items) <= set(own)]
            if sum(having) >= 5:
                expected[items] = (len(having), sum(having))
    assert got == expected and max(map(len, got)) >= 3


def test_clusters_are_close_to_the_best(spark):
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.normal(c, (0.3, 9), (60, 2)) for c in ((1, 10), (2, 90), (4, 30), (4.5, 80))])
    rows = [(n, float(a), float(b)) for n, (a, b) in enumerate(points)] + [(999, 3.0, None)]
    got = {r.n: r.cluster for r in tastes.cluster_points(spark.createDataFrame(rows, "n int, x double, y double"), ["x", "y"], 4).collect()}
    assert got.pop(999) is None
    scaled, group = points / points.std(0), np.array([got[n] for n in range(240)])
    means = [points[group == g, 0].mean() for g in range(1, 5)]
    assert means == sorted(means)

    def cost(labels):
        return sum(((scaled[labels == g] - scaled[labels == g].mean(0)) ** 2).sum() for g in np.unique(labels))

    best = np.inf
    for _ in range(40):
        centres = scaled[draw.choice(240, 4, replace=False)]
        for _ in range(40):
            labels = ((scaled[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([scaled[labels == g].mean(0) if (labels == g).any() else centres[g] for g in range(4)])
        best = min(best, cost(labels))
    assert cost(group) <= 1.1 * best


def test_clusters_without_spread(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0), (2, 2.0, 5.0)], "n int, x double, y double")
    assert {r.cluster for r in tastes.cluster_points(df, ["x", "y"], 4).collect()} == {1}
    assert tastes.cluster_points(df.limit(0), ["x", "y"], 4).isEmpty()


@pytest.mark.parametrize("block_rows, split_rows", [(10_000, 10_000), (60, 10_000), (60, 9)])
def test_common_sums_equal_comparing_all_pairs(spark, block_rows, split_rows):
    draw = random.Random(block_rows + split_rows)
    sides = [{(draw.randint(1, 25), draw.randint(1, 12)): float(draw.randint(-3, 6)) for _ in range(250)} for _ in range(2)]
    left, right = (spark.createDataFrame([(k, i, v) for (k, i), v in side.items()], "k long, id int, v double") for side in sides)

    def sums(x, y):
        return [x * y, abs(x - y), x]

    for other in (None, right):
        second = sides[0 if other is None else 1]
        expected = {}
        for i, j in itertools.product(range(1, 13), repeat=2):
            both = [(sides[0][k, i], second[k, j]) for k in range(1, 26) if (k, i) in sides[0] and (k, j) in second]
            if len(both) >= 8 and (other is not None or i < j):
                expected[i, j] = (len(both), sum(x * y for x, y in both), sum(abs(x - y) for x, y in both), sum(x for x, _ in both))
        got = common_sums(left, other, "k", "v", 8, sums, ["xy", "apart", "x"], block_rows, split_rows)
        assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == expected and expected


def test_rows_are_dealt_to_more_tasks_as_they_grow(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS k", "id")
    parts = dealt(rows, "k", most=50).groupBy(F.spark_partition_id()).agg(F.count_distinct("k").alias("keys"), F.count("id").alias("n")).collect()
    assert len(parts) > 10 and sum(p["keys"] for p in parts) == 100 and sum(p["n"] for p in parts) == 1000


@pytest.mark.parametrize("module, job, keys", [
    (streams, "latest_user_ratings", ("userID", "movieID")), (critics, "tomatometer_settling", ("movieID",)), (critics, "critic_agreement", ("movieID",))])
def test_jobs_deal_their_rows_to_tasks_of_bounded_size(spark, sf_small, monkeypatch, module, job, keys):
    def rows():
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in getattr(module, job)(spark, sf_small).collect()), key=repr)

    want, asked = rows(), []
    monkeypatch.setattr(module, "dealt", lambda df, *by, rows: asked.append(by) or dealt(df, *by, rows=rows, most=300))
    assert rows() == want and keys in asked
