"""Randomised checks of operators against plain-Python brute force on small invented rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelens.operators.clean import keep_first_per_key
from scorelens.operators.rank import leaderboard
from scorelens.operators.reshape import top_n_with_other

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", "Z", "é"]),
                             st.one_of(st.none(), st.integers(0, 100).map(float)), st.booleans()),
                   min_size=0, max_size=30)


@SETTINGS
@given(rows=rows_st, min_count=st.integers(1, 4))
def test_leaderboard_matches_brute_force(spark, rows, min_count):
    df = spark.createDataFrame(rows, "k string, name string, score double, keep boolean")
    got = {r.k: (r.name, r.m, r["count"]) for r in
           leaderboard(df, ["k"], ["k", "name"], F.col("keep"), "score", "m", min_count, ["k", "name"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        kept = [r for r in rows if r[0] == k and r[3]]
        if len(kept) >= min_count:
            scores = [r[2] for r in kept if r[2] is not None]
            want[k] = (min(r[1] for r in kept), sum(scores) / len(scores) if scores else None, len(kept))
    assert set(got) == set(want)
    for k, (name, m, n) in want.items():
        assert got[k][0] == name and got[k][2] == n
        assert (m is None and got[k][1] is None) or math.isclose(got[k][1], m)


@SETTINGS
@given(counts=st.dictionaries(st.text("abcde", min_size=1, max_size=3), st.integers(0, 50), max_size=15),
       n=st.integers(1, 6))
def test_top_n_with_other_matches_brute_force(spark, counts, n):
    df = spark.createDataFrame(list(counts.items()), "Genre string, Count long")
    got = [(r.position, r.Genre, r.Count) for r in top_n_with_other(df, "Genre", "Count", n).orderBy("position").collect()]
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    want = [(i + 1, g, c) for i, (g, c) in enumerate(ordered[:n])]
    want.append((len(want) + 1, "Other", sum(c for _, c in ordered[n:])))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 60), st.one_of(st.none(), st.integers(1, 6))), max_size=40,
                     unique_by=lambda r: r[0]))
def test_keep_first_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id long, imdbID long")
    got = sorted(r.id for r in keep_first_per_key(df, ["imdbID"], "id").collect())
    firsts = {}
    for i, k in rows:
        firsts[k] = min(i, firsts.get(k, i))
    assert got == sorted(firsts.values())


values_st = st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.integers(-50, 150).map(float)), min_size=1,
                     max_size=40)


@SETTINGS
@given(rows=values_st)
def test_box_summary_matches_numpy(spark, rows):
    import numpy as np

    from scorelens.operators.distribution import box_summary
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in box_summary(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = np.array(sorted(v for k, v in rows if k == g))
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = vals[(vals >= lo) & (vals <= hi)]
        r = got[g]
        assert r.n == len(vals) and r.n_outliers == len(vals) - len(inside)
        for a, b in ((r.q1, q1), (r.median, med), (r.q3, q3), (r.low, inside.min()), (r.high, inside.max())):
            assert math.isclose(a, b, abs_tol=1e-9)


@SETTINGS
@given(values=st.lists(st.integers(-100, 100).map(float), max_size=30))
def test_density_matches_direct_sum(spark, values):
    from scorelens.operators.distribution import gaussian_density
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = {r.x: r.density for r in gaussian_density(df, "d", -10, 10, 5.0).collect()}
    for x in range(-10, 11):
        if not values:
            assert got[float(x)] is None
            continue
        want = sum(math.exp(-((x - d) / 5.0) ** 2 / 2) / math.sqrt(2 * math.pi) for d in values) / (5.0 * len(values))
        assert math.isclose(got[float(x)], want, rel_tol=1e-9, abs_tol=1e-15)


@SETTINGS
@given(rows=values_st)
def test_percentile_ranks_and_histogram_match_brute_force(spark, rows):
    from scorelens.operators.distribution import histogram, percentile_ranks
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): r.pct for r in percentile_ranks(df, "g", "v").collect()}
    for (g, v), pct in got.items():
        vals = [x for k, x in rows if k == g]
        n = len(vals)
        want = 0.0 if n == 1 else sum(1 for x in vals if x < v) / (n - 1)
        assert math.isclose(pct, want, abs_tol=1e-12)
    bins = {(r.g, r.bin_start): r["count"] for r in histogram(df, ["g"], "v", 10.0).collect()}
    want_bins = {}
    for g, v in rows:
        key = (g, math.floor(v / 10) * 10.0)
        want_bins[key] = want_bins.get(key, 0) + 1
    assert bins == want_bins


ratings_st = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3),
                                st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 5.0])),
                                st.integers(0, 4)), max_size=40)
