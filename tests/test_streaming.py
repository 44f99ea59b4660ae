"""Streaming jobs: resuming from a checkpoint neither loses nor doubles rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from scorelens.streaming import ratings as streams
from tests.compare import assert_same_rows, rows_of_spark


def _split(src, folder, parts):
    """Write the ratings table as ``parts`` arrival-ordered files; return their paths."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arrival(data_root, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split(f"{data_root}/odd/user_ratings.parquet", staged, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    return files, source


def _arrive(files, source):
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))


def _batch_ratings(spark, files):
    return spark.read.parquet(*files).select("userID", "movieID", "rating", "rated_at")


def test_merging_a_batch_twice_changes_nothing(spark, data_root, scratch):
    batch = spark.read.parquet(f"{data_root}/odd/user_ratings.parquet").select("userID", "movieID", "rating",
                                                                               "rated_at")
    store = os.path.join(scratch, "store")
    streams.merge_rating_batch(spark, store, batch, 0)
    once = rows_of_spark(streams.current_from_store(spark, store))
    streams.merge_rating_batch(spark, store, batch, 1)
    streams.merge_rating_batch(spark, store, batch, 1)
    assert_same_rows(rows_of_spark(streams.current_from_store(spark, store)), once, label="twice")


def test_movie_stats_and_daily_counts_resume(spark, arrival, scratch):
    files, source = arrival
    _arrive(files[:1], source)
    streams.movie_rating_stats_job(spark, source, os.path.join(scratch, "stats"), max_files_per_trigger=1)
    streams.daily_rating_counts_job(spark, source, os.path.join(scratch, "daily"), max_files_per_trigger=1)
    _arrive(files[1:], source)
    stats = streams.movie_rating_stats_job(spark, source, os.path.join(scratch, "stats"), max_files_per_trigger=1)
    daily = streams.daily_rating_counts_job(spark, source, os.path.join(scratch, "daily"), max_files_per_trigger=1)
    rows = _batch_ratings(spark, files)
    want_stats = rows.groupBy("movieID").agg(
        F.count("rating").alias("ratings"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
        (F.sum("rating") / F.count("rating")).alias("mean_rating"), F.count(F.lit(1)).alias("rows"))
    assert_same_rows(rows_of_spark(stats), rows_of_spark(want_stats), label="stats")
    day = F.to_date(F.from_utc_timestamp("rated_at", "UTC"))
    want_daily = rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("userID").alias("raters"),
        F.avg("rating").alias("mean_rating"))
    assert_same_rows(rows_of_spark(daily), rows_of_spark(want_daily), label="daily")


def test_dedup_resume_emits_each_row_once(spark, arrival, scratch):
    files, source = arrival
    out = os.path.join(scratch, "dedup")
    _arrive(files[:3], source)
    streams.dedup_ratings_job(spark, source, out, max_files_per_trigger=1)
    _arrive(files[3:], source)
    got = streams.dedup_ratings_job(spark, source, out, max_files_per_trigger=1)
    want = _batch_ratings(spark, files).distinct()
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), label="dedup")


def test_watermarked_windows_count_only_on_time_rows(spark, arrival, scratch):
    files, source = arrival
    _arrive(files, source)
    got = streams.watermarked_windows_job(spark, source, os.path.join(scratch, "win"), max_files_per_trigger=1)
    total = _batch_ratings(spark, files).count()
    counted = got.agg(F.sum("ratings")).first()[0] or 0
    assert 0 < counted <= total
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_watermark_drops_rows_that_arrive_too_late(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # invented ratings: batch 1 sets the watermark, batch 2 holds one row beyond it and one within it
    t0 = dt.datetime(2005, 6, 10, 12, 30, tzinfo=dt.timezone.utc)

    def table(rows):
        return pa.table({"userID": pa.array([r[0] for r in rows], pa.int64()),
                         "movieID": pa.array([r[1] for r in rows], pa.int64()),
                         "rating": pa.array([r[2] for r in rows], pa.float64()),
                         "rated_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC"))})
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out = os.path.join(scratch, "win")
    pq.write_table(table([(1, 1, 4.0, t0 - dt.timedelta(days=10)), (2, 1, 3.0, t0)]),
                   os.path.join(source, "part-000.parquet"))
    streams.watermarked_windows_job(spark, source, out, max_files_per_trigger=1)
    pq.write_table(table([(3, 2, 5.0, t0 - dt.timedelta(days=5)), (4, 2, 2.0, t0 - dt.timedelta(days=1)),
                          (5, 3, 1.0, t0 + dt.timedelta(days=4))]),
                   os.path.join(source, "part-001.parquet"))
    got = streams.watermarked_windows_job(spark, source, out, max_files_per_trigger=1)
    starts = {r.window_start.replace(tzinfo=None): r.ratings for r in got.collect()}

    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0, tzinfo=None)

    assert starts.get(hour(t0 - dt.timedelta(days=10))) == 1
    assert starts.get(hour(t0 - dt.timedelta(days=1))) == 1
    assert hour(t0 - dt.timedelta(days=5)) not in starts
