"""Folder-shaped tables, unfinished loops, unreadable files and number text."""

import pytest
from pyspark.sql import functions as F

from scorelens.functions.numbers import parse_count, parse_number, rescale_tenths
from scorelens.operators.graph import connected_components
from scorelens.session import read_if_written
from scorelens.streaming import ratings as streams


@pytest.mark.parametrize("job", [streams.stream_movie_rating_stats, streams.stream_daily_rating_counts, streams.stream_dedup_ratings, streams.latest_user_ratings])
def test_streams_read_a_folder_of_part_files(spark, sf_small, scratch, job):
    spark.read.parquet(f"{sf_small}/user_ratings.parquet").repartition(5).write.parquet(f"{scratch}/user_ratings.parquet")
    one, parts = job(spark, sf_small), job(spark, scratch)
    assert one.count() == parts.count() > 0
    columns = [c for c, kind in one.dtypes if kind != "double"]
    assert one.select(columns).exceptAll(parts.select(columns)).isEmpty()


def test_windows_drop_rows_that_arrive_too_late(spark, scratch):
    schema = "userID long, movieID long, rating double, rated_at timestamp"
    for n, day in enumerate(("2001-01-01", "2001-02-01", "2001-02-02", "2001-01-02", "2001-03-01", "2001-03-02")):
        row = spark.createDataFrame([(n, 1, 3.0, None)], schema).withColumn("rated_at", F.to_timestamp(F.lit(day)))
        row.coalesce(1).write.mode("append").parquet(f"{scratch}/user_ratings.parquet")
    out = streams.watermarked_windows_job(spark, streams.ratings_table(scratch), f"{scratch}/state", max_files_per_trigger=1)
    days = {r[0] for r in out.select(F.date_format("window_start", "MM-dd")).collect()}
    assert "01-01" in days and "01-02" not in days


def test_unfinished_components_raise(spark):
    path = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with pytest.raises(RuntimeError):
        connected_components(path.select(F.col("a").alias("node")), path, max_rounds=1)


def test_only_a_missing_folder_counts_as_empty(spark, scratch):
    schema = spark.range(1).schema
    assert read_if_written(spark, f"{scratch}/none", schema).isEmpty()
    with open(f"{scratch}/bad.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, f"{scratch}/bad.parquet", schema).collect()


def test_number_text(spark):
    rows = spark.createDataFrame([(t,) for t in ("5d", "NaN", "Infinity", " 7.5 ", "9007199254740993", "7.2999999", None)], "t string")
    got = rows.select(parse_number("t"), parse_count("t"), rescale_tenths("t")).collect()
    assert [r[0] for r in got] == [None, None, None, 7.5, 9007199254740992.0, 7.2999999, None]
    assert got[4][1] == 9007199254740993 and got[3][1] is None and got[5][2] == 72
