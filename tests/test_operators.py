"""Hand-made boundary cases for the operators. All rows are invented for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from scorelens.functions.numbers import parse_count, parse_number, percent_label, rescale_tenths
from scorelens.functions.text import canonical_text, title_key, words
from scorelens.operators.clean import (drop_thin_groups, filter_period, keep_first_per_key, split_by_pattern)
from scorelens.operators.distribution import (box_summary, difference_summary, gaussian_density, histogram,
                                              percentile_ranks)
from scorelens.operators.gaps import at_least, score_gap
from scorelens.operators.graph import connected_components
from scorelens.operators.lookups import fetch_plan, latest_usable
from scorelens.operators.rank import leaderboard
from scorelens.operators.reshape import (fold_into_buckets, scores_long, share, top_n_with_other,
                                         weighted_word_counts)
from scorelens.plans.people import BOARDS, duo_base_from, duos_board_from


def test_truncated_names_are_split_off(spark):
    df = spark.createDataFrame([("Ann Lee",), ("J. R. Roe",), ('Al "Long...',), (None,)], "actorName string")
    kept, rejected = split_by_pattern(df, "actorName", r"\.\.\.")
    assert sorted(r.actorName or "" for r in kept.collect()) == ["", "Ann Lee", "J. R. Roe"]
    assert [r.actorName for r in rejected.collect()] == ['Al "Long...']


def test_keep_first_per_key_takes_smallest_order_and_groups_nulls(spark):
    df = spark.createDataFrame([(5, 10), (2, 10), (3, 11), (7, None), (6, None)], "id long, imdbID long")
    kept = sorted(r.id for r in keep_first_per_key(df, ["imdbID"], "id").collect())
    assert kept == [2, 3, 6]
    again = sorted(r.id for r in keep_first_per_key(keep_first_per_key(df, ["imdbID"], "id"), ["imdbID"], "id")
                   .collect())
    assert again == kept


def test_keep_first_does_not_depend_on_partitioning(spark):
    rows = [(i, i % 17 if i % 5 else None) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, imdbID long")
    a = sorted(r.id for r in keep_first_per_key(df, ["imdbID"], "id").collect())
    b = sorted(r.id for r in keep_first_per_key(df.repartition(7).orderBy(F.rand(3)), ["imdbID"], "id").collect())
    assert a == b


def test_number_parsing(spark):
    df = spark.createDataFrame([("70",), ("N/A",), ("\\N",), ("",), (None,), (" 12 ",), ("12.5",)], "v string")
    got = [(r.d, r.c) for r in df.select(parse_number("v").alias("d"), parse_count("v").alias("c")).collect()]
    assert got == [(70.0, 70), (None, None), (None, None), (None, None), (None, None), (12.0, 12), (12.5, None)]


def test_rescale_tenths_truncates_exact_decimals(spark):
    df = spark.createDataFrame([("7.2",), ("10.0",), ("7.25",), ("N/A",), ("7.3",)], "v string")
    assert [r.s for r in df.select(rescale_tenths("v").alias("s")).collect()] == [72, 100, 72, None, 73]


def test_period_filter_is_inclusive_and_drops_null(spark):
    df = spark.createDataFrame([(1929,), (1930,), (2009,), (2010,), (None,)], "year int")
    assert sorted(r.year for r in filter_period(df, "year", 1930, 2009).collect()) == [1930, 2009]


def test_thin_groups(spark):
    df = spark.createDataFrame([(1990,)] * 9 + [(1991,)] * 10, "year int")
    assert {r.year for r in drop_thin_groups(df, "year", 10).collect()} == {1991}


def test_title_key_pads_to_seven_and_never_cuts(spark):
    df = spark.createDataFrame([(31381,), (12345678,), (None,)], "imdbID long")
    assert [r.k for r in df.select(title_key("imdbID").alias("k")).collect()] == ["tt0031381", "tt12345678", None]


def test_response_parsing_and_plan(spark):
    # made-up service answers: a good one, an error object, truncated JSON and no answer
    rows = [("tt1", '{"imdbRating":"7.2","Metascore":"N/A"}', "2017-03-01 00:00:00"),
            ("tt2", '{"Response":"False","Error":"x"}', "2017-03-01 00:00:00"),
            ("tt3", '{"imdbRating":"7.', "2017-03-01 00:00:00"),
            ("tt3", None, "2017-03-02 00:00:00"),
            ("tt1", '{"imdbRating":"6.1","Metascore":"55"}', "2017-02-01 00:00:00")]
    resp = spark.createDataFrame(rows, "title_key string, body string, fetched_at string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    parsed = {r.title_key: (r.imdbRating, r.Metascore) for r in latest_usable(resp).collect()}
    assert parsed == {"tt1": (72, None)}
    keys = spark.createDataFrame([("tt1",), ("tt2",), ("tt3",), ("tt4",), ("tt4",), (None,)], "title_key string")
    plan = {r.title_key: r.failed for r in fetch_plan(keys, resp).collect()}
    assert plan == {"tt2": 1, "tt3": 2, "tt4": 0}


def _movies(spark, rows):
    return spark.createDataFrame(rows, "id long, imdbID long, year int, Metascore double, "
                                       "rtAllCriticsNumReviews long, rtAllCriticsScore double, imdbRating double, "
                                       "rtAudienceScore double")


def test_director_board_merges_namesakes_by_name(spark):
    rows = [(1, "Kim", 80.0), (2, "Kim", 60.0), (3, "Kim", 70.0)]
    df = spark.createDataFrame(rows, "id long, directorName string, Metascore double")
    board = leaderboard(df, ["directorName"], ["directorName"], F.col("Metascore").isNotNull(), "Metascore",
                        "Metascore", 3).collect()
    assert [(r.directorName, r.Metascore, r["count"]) for r in board] == [("Kim", 70.0, 3)]
    by_id = leaderboard(df.withColumn("k", F.col("id")), ["k"], ["directorName"], F.lit(True), "Metascore", "m", 3)
    assert by_id.count() == 0


def test_duo_needs_three_rows_billed_at_most_tenth(spark):
    cat = spark.createDataFrame([(i, 70.0 + i, 60.0, 50.0, 5, 40.0, 3) for i in (1, 2, 3)],
                                "id long, imdbRating double, Metascore double, rtAllCriticsScore double, "
                                "rtAllCriticsNumReviews long, rtAudienceScore double, rtAudienceNumRatings long")
    dirs = spark.createDataFrame([(i, "d1", "Dee") for i in (1, 2, 3)], "movieID long, directorID string, "
                                                                       "directorName string")
    for last_rank, expected in ((11, 0), (10, 1)):
        acts = spark.createDataFrame([(1, "a1", "Ace", 1), (2, "a1", "Ace", 10), (3, "a1", "Ace", last_rank)],
                                     "movieID long, actorID string, actorName string, ranking int")
        board = duos_board_from(duo_base_from(cat, acts, dirs), "metascore")
        assert board.count() == expected


def test_gap_and_polarizing_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(1, 72.0, 28.0), (2, 60.0, 30.0), (3, 59.0, 30.0), (4, 40.0, 80.0), (5, 70.0, None)],
                               "id long, imdbRating double, Metascore double")
    gaps = score_gap(df, "imdbRating", "Metascore", ["id"])
    assert [r.gap for r in gaps.collect()] == [44.0, 30.0, 29.0, -40.0]
    assert [r.id for r in at_least(gaps, "gap", 30).collect()] == [1, 2]


def test_scores_long_keeps_nulls(spark):
    df = spark.createDataFrame([("G", 60.0, None, 0.0, 80.0)], "Genre string, a double, b double, c double, d double")
    long = scores_long(df, ["Genre"], [("a", "A"), ("b", "B"), ("c", "C"), ("d", "D")])
    assert long.count() == 4
    assert sorted(r.Score for r in long.where(F.col("Score") > 0).collect()) == [60.0, 80.0]


def test_box_summary_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 4, 10, 100)], "k string, v double")
    r = box_summary(df, ["k"], "v").collect()[0]
    assert (r.q1, r.median, r.q3, r.low, r.high, r.n_outliers, r.n) == (2.0, 4.0, 10.0, 1.0, 10.0, 1, 5)


def test_top_n_with_other_fold_and_share(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 1)], "Genre string, Count long")
    top = top_n_with_other(counts, "Genre", "Count", n=2)
    assert [(r.position, r.Genre, r.Count) for r in top.orderBy("position").collect()] == [(1, "a", 5), (2, "b", 3), (3, "Other", 1)]
    totals = spark.createDataFrame([("a", 50), ("b", 10), ("c", 20), ("d", 20)], "Genre string, count long")
    folded = fold_into_buckets(totals, "Genre", "count", top.select("Genre"), out_value="totalCount")
    assert {r.Genre: r.totalCount for r in folded.collect()} == {"a": 50, "b": 10, "Other": 40}
    shares = {r.Genre: (r.pct, r.label) for r in share(top, folded, "Genre", "Count", "totalCount").collect()}
    assert shares == {"a": (10.0, "10%"), "b": (30.0, "30%"), "Other": (2.5, "2.5%")}


def test_top_n_with_other_is_present_when_nothing_remains(spark):
    counts = spark.createDataFrame([("a", 5)], "Genre string, Count long")
    rows = [(r.position, r.Genre, r.Count) for r in
            top_n_with_other(counts, "Genre", "Count", 10).orderBy("position").collect()]
    assert rows == [(1, "a", 5), (2, "Other", 0)]


def test_weighted_tag_words(spark):
    df = spark.createDataFrame([("The dark comedy", 3), ("dark", 4), ("rare", 2)], "tag string, count long")
    got = {r.word: r.freq for r in weighted_word_counts(df.where("count > 2"), "tag", "count", words,
                                                         ["the"]).collect()}
    assert got == {"dark": 7, "comedy": 3}


def test_words_keep_accented_letters(spark):
    df = spark.createDataFrame([("Café-au-lait, NOIR!",)], "t string")
    assert df.select(words("t").alias("w")).collect()[0].w == ["café", "au", "lait", "noir"]


def test_difference_summary(spark):
    df = spark.createDataFrame([(10.0,), (-10.0,), (30.0,)], "d double")
    r = difference_summary(df, [("p", F.col("d"), F.lit(True))]).collect()[0]
    assert r.n == 3 and math.isclose(r.mean, 10.0) and math.isclose(r.variance, 400.0)
    assert math.isclose(r.mae, 50.0 / 3)


def test_histogram_bins_are_left_closed(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.0,), (10.0,)], "d double")
    got = {r.bin_start: r["count"] for r in histogram(df, [], "d", 10.0).collect()}
    assert got == {-10.0: 1, 0.0: 2, 10.0: 1}


def test_gaussian_density_single_point(spark):
    df = spark.createDataFrame([(0.0,)], "d double")
    got = {r.x: r.density for r in gaussian_density(df, "d", -1, 1, 1.0).collect()}
    assert math.isclose(got[0.0], 0.3989422804, rel_tol=1e-9)
    empty = gaussian_density(df.where("d > 5"), "d", -1, 1, 1.0).collect()
    assert len(empty) == 3 and all(r.density is None for r in empty)


def test_percentile_ranks_share_ties(spark):
    df = spark.createDataFrame([("s", v) for v in (10.0, 20.0, 20.0, 30.0)] + [("t", 5.0)], "sys string, v double")
    got = {(r.sys, r.v): r.pct for r in percentile_ranks(df, "sys", "v").collect()}
    assert got == {("s", 10.0): 0.0, ("s", 20.0): 1 / 3, ("s", 30.0): 1.0, ("t", 5.0): 0.0}


def test_canonical_tag_text(spark):
    # the same word written with a composed and a decomposed accent, in other case and spacing
    df = spark.createDataFrame([("Café  Noir",), (" café noir ",), ("CAFÉ\tNOIR",)], "v string")
    assert {r.c for r in df.select(canonical_text("v").alias("c")).collect()} == {"café noir"}


def test_percent_label(spark):
    df = spark.createDataFrame([(10.0,), (2.5,), (0.0,)], "p double")
    assert [r.l for r in df.select(percent_label("p").alias("l")).collect()] == ["10%", "2.5%", "0%"]


def test_connected_components_against_union_find(spark):
    edges = [("b", "a"), ("c", "b"), ("d", "e"), ("f", "f"), ("h", "g"), ("g", "c")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefghz"], "node string")
    got = {r.node: (r.component, r["size"]) for r in
           connected_components(nodes, spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "g": ("a", 5), "h": ("a", 5),
                   "d": ("d", 2), "e": ("d", 2), "f": ("f", 1), "z": ("z", 1)}


@pytest.mark.parametrize("system", sorted(BOARDS))
def test_board_definitions_name_real_columns(system):
    keep, score, alias = BOARDS[system]
    assert score in keep or "NumReviews" in keep or "NumRatings" in keep


def test_running_stats_spread_over_blocks_equals_one_window(spark):
    from pyspark.sql import Window

    from scorelens.operators.sequence import running_stats
    # one key holds most rows, so it spans several range blocks; some values are NULL
    rows = [("hot", y, i, None if i % 7 == 0 else float(i % 13)) for i, y in enumerate(range(300))]
    rows += [(f"k{j}", 2000 + j % 3, 1000 + j, float(j)) for j in range(40)]
    df = spark.createDataFrame(rows, "k string, year int, id long, v double")
    got = {(r.k, r.id): (r.nth, r.running_mean, r.delta) for r in running_stats(df, "k", ["year", "id"], "v", 6).collect()}
    w = Window.partitionBy("k").orderBy("year", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "id", F.row_number().over(w).alias("n"), F.avg("v").over(upto).alias("m"),
                     (F.col("v") - F.lag("v").over(w)).alias("d"))
    for r in want.collect():
        n, m, d = got[(r.k, r.id)]
        assert n == r.n and d == r.d
        assert (m is None and r.m is None) or math.isclose(m, r.m)


def test_accents_stay_with_their_letter(spark):
    from scorelens.functions.text import words
    # the same made-up tag with one character per accented letter, and with the accents as characters of their own
    for tag in ("Café-Été 2", "Cafe\u0301-E\u0301te\u0301 2"):
        assert len(spark.createDataFrame([(tag,)], "t string").select(words("t")).first()[0]) == 2
