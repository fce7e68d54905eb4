"""Customer models beat simple baselines on customers held out of training."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tillroll.plans import customer_models
from tillroll.sources.tables import read_invoice_lines

from stored_tables import folder


@pytest.fixture(scope="module")
def lines(spark):
    cached = read_invoice_lines(spark, folder("sf0.1")).cache()
    yield cached
    cached.unpersist()


def test_return_model_ranks_held_out_customers(lines):
    data = customer_models.return_training_set(lines).cache()
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = customer_models.fit_return_model(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    data.unpersist()
    assert auc > 0.6


def test_spend_model_beats_the_mean(lines):
    data = customer_models.spend_training_set(lines).cache()
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = customer_models.fit_spend_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    errors = scored.agg(
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("label")) ** 2).alias("mean"),
    ).first()
    data.unpersist()
    assert errors.model < errors.mean


def test_scores_cover_customers(lines):
    scores = customer_models.return_propensity(lines).collect()
    assert scores and all(0.0 <= r.return_probability <= 1.0 for r in scores)
    values = customer_models.customer_lifetime_value(lines).collect()
    assert len({r.customer_id for r in values}) == len(values) and all(r.predicted_spend >= 0 for r in values)
