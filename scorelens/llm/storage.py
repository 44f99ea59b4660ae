"""Where the corpus jobs put their files, and how tables are read and kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, job: str, step: str = "step") -> DataFrame:
    """Write a result used several times to the shared folder and read it back.

    The files outlive lost executors, and nothing above them runs again.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/{step}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
