"""Streaming jobs over user ratings arriving as Parquet files.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off. Keyed results are kept as an update log: each attempt at a
micro-batch writes the keys it changed to its own folder under ``batch_id=N``,
and the current table is the newest update per key. A replayed batch rebuilds
the same rows from the same state, so a second attempt's rows are identical and
the update log neither loses nor doubles anything; nothing is deleted. Aggregation state lives in Spark's state
store; no watermark is used where every row must count however late it arrives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.operators.joins import dealt
from scorelens.operators.ratings import latest_versions, utc_day
from scorelens.schemas import RAW_SCHEMAS
from scorelens.session import read_if_written, run_dir

RATING_SCHEMA = RAW_SCHEMAS["user_ratings"]
RATING_COLUMNS = [f.name for f in RATING_SCHEMA.fields]


def rating_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating rows of the Parquet files arriving in ``folder`` that match ``file_glob``."""
    reader = spark.readStream.schema(RATING_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*RATING_COLUMNS)


def ratings_table(data_dir: str) -> str:
    """The ratings table as a stream source, whether it is one file or a folder of part files.

    A stream takes no single file, but it takes a pattern that only this file or folder matches.
    """
    return f"{data_dir}/user_ratings.parque[t]"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _attempt_dir(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at a micro-batch; earlier attempts are left in place."""
    return f"{folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"


def _log_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(_attempt_dir(log_dir, batch_id))
    return write


def read_update_log(spark: SparkSession, log_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest update per key of an update log (empty if nothing was written)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True),
                                         T.StructField("attempt", T.StringType(), True)])
    log = read_if_written(spark, log_dir, full)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# ------------------------------------------------------------- running stats

_MOVIE_STATS = T.StructType([T.StructField("movieID", T.LongType()), T.StructField("ratings", T.LongType()),
                             T.StructField("rating_sum", T.DoubleType()), T.StructField("rows", T.LongType())])


def movie_rating_stats_job(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) running per-film counts and sums; return the current table."""
    stream = rating_stream(spark, source, file_glob, max_files_per_trigger)
    stats = stream.groupBy("movieID").agg(F.count("rating").alias("ratings"), F.sum("rating").alias("rating_sum"),
                                          F.count(F.lit(1)).alias("rows"))
    _run(stats.writeStream.outputMode("update").foreachBatch(_log_writer(f"{out_dir}/log")),
         f"{out_dir}/checkpoint")
    table = read_update_log(spark, f"{out_dir}/log", ["movieID"], _MOVIE_STATS)
    return table.select("movieID", "ratings", F.coalesce("rating_sum", F.lit(0.0)).alias("rating_sum"),
                        F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
                        "rows")


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rating count, sum and mean per film over the streamed ratings table."""
    return movie_rating_stats_job(spark, ratings_table(data_dir), run_dir(spark, "movie_rating_stats"))


# --------------------------------------------------------------- daily counts

_DAY_USER = T.StructType([T.StructField("day", T.DateType()), T.StructField("userID", T.LongType()),
                          T.StructField("n", T.LongType()), T.StructField("s", T.DoubleType()),
                          T.StructField("c", T.LongType())])


def daily_rating_counts_job(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) per-day counts by event time; late rows fold into their own day.

    The state is kept per (day, user), which makes distinct raters per day
    exact; the day table is summed from the newest state of each pair.
    """
    stream = rating_stream(spark, source, file_glob, max_files_per_trigger).withColumn("day", utc_day("rated_at"))
    per_user = stream.groupBy("day", "userID").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                                                   F.count("rating").alias("c"))
    _run(per_user.writeStream.outputMode("update").foreachBatch(_log_writer(f"{out_dir}/log")),
         f"{out_dir}/checkpoint")
    pairs = read_update_log(spark, f"{out_dir}/log", ["day", "userID"], _DAY_USER)
    return pairs.groupBy("day").agg(F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("raters"),
                                    (F.sum("s") / F.sum("c")).alias("mean_rating"))


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per UTC day of rating time, late rows included."""
    return daily_rating_counts_job(spark, ratings_table(data_dir), run_dir(spark, "daily_rating_counts"))


# ------------------------------------------------------------------- dedup

def dedup_ratings_job(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) exact dedup of arriving rows; the file sink commits each batch once."""
    stream = rating_stream(spark, source, file_glob, max_files_per_trigger)
    _run(stream.dropDuplicates(RATING_COLUMNS).writeStream.format("parquet").option("path", f"{out_dir}/rows"),
         f"{out_dir}/checkpoint")
    return spark.read.schema(RATING_SCHEMA).parquet(f"{out_dir}/rows")


def stream_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rating row once; exact repeats that arrive later are dropped."""
    return dedup_ratings_job(spark, ratings_table(data_dir), run_dir(spark, "dedup_ratings"))


# ------------------------------------------------------- watermarked windows

WINDOW = "1 hour"
WATERMARK = "2 days"


def watermarked_windows_job(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None, window: str = WINDOW,
                            watermark: str = WATERMARK) -> DataFrame:
    """Run (or resume) event-time window counts under a watermark.

    A window is written once the watermark passes its end; rows older than the
    watermark when they arrive are dropped, so the state stays bounded.
    """
    stream = rating_stream(spark, source, file_glob, max_files_per_trigger).withWatermark("rated_at", watermark)
    counts = stream.groupBy(F.window("rated_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "ratings", "mean_rating")
    _run(out.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/rows"),
         f"{out_dir}/checkpoint")
    schema = "window_start timestamp, window_end timestamp, ratings bigint, mean_rating double"
    return spark.read.schema(schema).parquet(f"{out_dir}/rows")


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time rating counts under a two-day watermark."""
    return watermarked_windows_job(spark, ratings_table(data_dir), run_dir(spark, "watermarked_windows"))


# ---------------------------------------------------- current ratings upsert

def merge_rating_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of ratings into the version store keyed by user and film.

    Each attempt at a batch writes its distinct (user, film, rating, time)
    versions to a folder of its own; a merge costs the size of the batch, not
    of the store, and nothing is deleted. Reading the store counts each version
    once, so a replayed batch or rows applied again change nothing.
    """
    versions = dealt(batch.where(F.col("rating").isNotNull()).select(*RATING_COLUMNS), "userID", "movieID", rows=batch.count()).distinct()
    versions.write.parquet(_attempt_dir(store, batch_id))


def current_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The current rating per (user, film) from the version store, with its version count."""
    versions = read_if_written(spark, store, T.StructType(RATING_SCHEMA.fields))
    return latest_versions(versions)


def latest_ratings_job(spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the merge of arriving rating batches; return the current table."""
    stream = rating_stream(spark, source, file_glob, max_files_per_trigger)
    store = f"{out_dir}/versions"
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_rating_batch(spark, store, df, bid))
    _run(writer, f"{out_dir}/checkpoint")
    return current_from_store(spark, store)


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current (newest) rating of each film, merged batch by batch into a keyed table."""
    return latest_ratings_job(spark, ratings_table(data_dir), run_dir(spark, "latest_user_ratings"))
