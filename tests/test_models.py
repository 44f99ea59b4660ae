"""The learned jobs beat simple predictors on held-out films."""

import numpy as np
from pyspark.sql import functions as F

from scorelens.plans import models


def test_metascore_predictor_beats_the_mean(spark, data_root):
    d = f"{data_root}/sf0.01"
    pred = models.metascore_predictor(spark, d).toPandas()
    assert (pred["id"] % 5 == 0).all()
    mean = (models.catalogue(spark, d).where(F.col("Metascore").isNotNull() & ~models.is_holdout())
            .agg(F.avg("Metascore")).first()[0])
    rmse = np.sqrt(((pred.Metascore - pred.predicted) ** 2).mean())
    base = np.sqrt(((pred.Metascore - mean) ** 2).mean())
    assert rmse <= 0.9 * base


def test_polarizing_classifier_ranks_better_than_chance(spark, data_root):
    d = f"{data_root}/sf0.1"
    out = models.polarizing_classifier(spark, d).toPandas()
    assert out.probability.between(0, 1).all()
    ranks = out.probability.rank()
    pos = out.label == 1
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.55
