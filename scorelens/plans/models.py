"""Learned views of the study: predicting the Metascore from audience signals, and
predicting which films split audiences and critics.

Films with ``id % 5 == 0`` are held out: models train on the rest and report
their predictions for the held-out films, so accuracy is measured on films the
model never saw. Missing numeric features are filled with the training mean
plus a missing-value indicator. Tag texts enter the classifier through target
encodings learned from training films only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.gaps import score_gap
from scorelens.plans.catalogue import catalogue
from scorelens.plans.gaps import POLARIZING_GAP
from scorelens.session import shared_dir
from scorelens.sources.tables import read_table

HOLDOUT_MOD = 5
TAG_PRIOR_WEIGHT = 20.0


def is_holdout(col: str = "id"):
    return F.pmod(F.col(col), F.lit(HOLDOUT_MOD)) == 0


def genre_sets(genres: DataFrame) -> DataFrame:
    """(movieID, genres): each film's set of genre labels, lower-cased and trimmed."""
    return (genres.select("movieID", F.lower(F.trim("genre")).alias("g")).where(F.col("g") != "")
            .groupBy("movieID").agg(F.array_sort(F.collect_set("g")).alias("genres")))


def _with_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    sets = genre_sets(genres)
    return (films.join(sets, films["id"] == sets["movieID"], "left").drop("movieID")
            .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>"))))


def _numeric_stage(cols: list[str]):
    """Imputer over ``cols`` plus 0/1 missing indicators computed beforehand."""
    return Imputer(inputCols=cols, outputCols=[f"{c}_f" for c in cols], strategy="mean")


def _indicators(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in cols}) \
             .withColumns({c: F.col(c).cast("double") for c in cols})


def _materialise(spark: SparkSession, data: DataFrame) -> DataFrame:
    """Checkpoint the feature table so each fitted stage reads it instead of recomputing its joins."""
    shared_dir(spark)
    return data.checkpoint()


METASCORE_FEATURES = ["imdbRating", "rtAudienceScore", "rtAllCriticsNumReviews", "rtAudienceNumRatings", "year"]


def metascore_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out films' Metascore and a ridge linear-regression prediction from audience
    scores, review counts, year and genres."""
    films = catalogue(spark, data_dir).where(F.col("Metascore").isNotNull()).select(
        "id", "Metascore", *METASCORE_FEATURES)
    data = _materialise(spark, _indicators(_with_genres(films, read_table(spark, data_dir, "genres")), METASCORE_FEATURES))
    train, test = data.where(~is_holdout()), data.where(is_holdout())
    features = [f"{c}_f" for c in METASCORE_FEATURES] + [f"{c}_missing" for c in METASCORE_FEATURES] + ["genre_vec"]
    pipeline = Pipeline(stages=[
        _numeric_stage(METASCORE_FEATURES),
        CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LinearRegression(labelCol="Metascore", featuresCol="features", regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("id", "Metascore", F.col("prediction").alias("predicted"))


def tag_encodings(tagged_train: DataFrame, label: str, prior: float, weight: float = TAG_PRIOR_WEIGHT) -> DataFrame:
    """(value, enc): per tag text, the label rate of training films carrying it, shrunk to ``prior``."""
    return (tagged_train.groupBy("value")
            .agg(((F.sum(label) + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias("enc")))


CLASSIFIER_NUMERIC = ["year", "rtAudienceNumRatings", "tag_mean_enc", "tag_max_enc", "tag_weight", "tag_count"]


def polarizing_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out films' polarizing label and a logistic-regression probability from genres,
    weighted tag texts, year and audience rating count (never the two scores themselves)."""
    kept = ["id", "year", "rtAudienceNumRatings"]
    films = score_gap(catalogue(spark, data_dir), "imdbRating", "Metascore", kept).select(
        "id", (F.col("gap") >= POLARIZING_GAP).cast("int").alias("label"), *kept[1:])
    tags = read_table(spark, data_dir, "tags")
    tag_map = read_table(spark, data_dir, "tag_map").select(F.col("id").alias("tagID"), "value")
    tagged = (tags.join(tag_map, "tagID").join(films.select(F.col("id").alias("movieID"), "label"), "movieID")
              .select("movieID", "value", "tagWeight", "label"))
    prior = films.where(~is_holdout()).agg(F.avg("label")).first()[0] or 0.0
    enc = tag_encodings(tagged.where(~is_holdout("movieID")), "label", prior)
    per_film = (tagged.join(enc, "value", "left").withColumn("enc", F.coalesce("enc", F.lit(prior)))
                .groupBy("movieID")
                .agg(F.try_divide(F.sum(F.col("enc") * F.col("tagWeight")), F.sum("tagWeight")).alias("tag_mean_enc"),
                     F.max("enc").alias("tag_max_enc"), F.log1p(F.sum("tagWeight")).alias("tag_weight"),
                     F.count(F.lit(1)).alias("tag_count")))
    data = (_with_genres(films, read_table(spark, data_dir, "genres"))
            .join(per_film, F.col("id") == F.col("movieID"), "left").drop("movieID")
            .withColumn("rtAudienceNumRatings", F.log1p("rtAudienceNumRatings")))
    data = _materialise(spark, _indicators(data, CLASSIFIER_NUMERIC))
    train, test = data.where(~is_holdout()), data.where(is_holdout())
    features = [f"{c}_f" for c in CLASSIFIER_NUMERIC] + [f"{c}_missing" for c in CLASSIFIER_NUMERIC] + ["genre_vec"]
    pipeline = Pipeline(stages=[
        _numeric_stage(CLASSIFIER_NUMERIC),
        CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("id", "label", vector_to_array("probability")[1].alias("probability"))
