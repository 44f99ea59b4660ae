"""Odd values by hand: white space around numbers, films without a genre, weights of zero, ratings without a time."""

import datetime

from scorelens.functions.numbers import parse_count, parse_number, rescale_tenths, whole_number
from scorelens.operators.gaps import gap_by_category


def test_white_space_around_numbers_is_ignored(spark):
    row = spark.createDataFrame([("\t 73\r\n", "7.3\t")], "a string, b string").select(parse_number("a"), parse_count("a"), whole_number("a"), rescale_tenths("b")).first()
    assert tuple(row) == (73.0, 73, 73, 73)


def test_weights_that_sum_to_zero_give_no_weighted_gap(spark):
    df = spark.createDataFrame([("a", 10.0, 0), ("b", 10.0, 2), ("b", 40.0, 1)], "tag string, gap double, w int")
    assert {tuple(r) for r in gap_by_category(df, "tag", "tag", weight="w").collect()} == {("a", 1, 10.0, None), ("b", 2, 25.0, 20.0)}
