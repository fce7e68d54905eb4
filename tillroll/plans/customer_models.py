"""Customer-level models: return propensity and next-year spend.

Both follow the same time split.  Features describe a customer's lines
before a cutoff; the label is what the customer did in the period after it.
A model is fitted with the cutoff one horizon before ``as_of`` (so the label
period is known) and then applied to features computed up to ``as_of`` to
score the coming period.  Features are grouped aggregates per customer and
the models are Spark ML estimators, so both steps run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import RETURN_PREFIX, is_return, is_sale, line_revenue
from tillroll.plans.analytics import AS_OF

FEATURES = ["_log_spend", "_log_lines", "_log_invoices", "_log_products", "_recency", "_tenure", "_return_share"]


def _known(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())


def _return_line(prefix: str) -> Column:
    return is_return(prefix=prefix) & (F.col("quantity") < 0)


def customer_features(lines: DataFrame, cutoff: dt.date, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Per known customer with a line before ``cutoff``: behaviour features up to it."""
    before = _known(lines).filter(F.col("invoice_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    sale, ret = is_sale(), _return_line(prefix)
    per = before.groupBy("customer_id").agg(
        F.sum(F.when(sale, line_revenue())).alias("_spend"),
        F.count_if(sale).alias("_sale_lines"),
        F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("_invoices"),
        F.count_distinct(F.when(sale, F.col("stock_code"))).alias("_products"),
        F.count_if(ret).alias("_return_lines"),
        F.max(F.when(sale, F.to_date("invoice_ts"))).alias("_last"),
        F.min(F.to_date("invoice_ts")).alias("_first"),
    )
    day = F.lit(cutoff)
    return per.select(
        "customer_id",
        "_sale_lines",
        "_return_lines",
        F.log1p(F.coalesce(F.col("_spend"), F.lit(0)).cast("double")).alias("_log_spend"),
        F.log1p(F.col("_sale_lines").cast("double")).alias("_log_lines"),
        F.log1p(F.col("_invoices").cast("double")).alias("_log_invoices"),
        F.log1p(F.col("_products").cast("double")).alias("_log_products"),
        F.coalesce(F.datediff(day, F.col("_last")), F.datediff(day, F.col("_first"))).cast("double").alias(
            "_recency"
        ),
        F.datediff(day, F.col("_first")).cast("double").alias("_tenure"),
        F.coalesce(
            F.try_divide(F.col("_return_lines"), F.col("_return_lines") + F.col("_sale_lines")), F.lit(0.0)
        ).cast("double").alias("_return_share"),
    )


def _between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    ts = F.col("invoice_ts")
    return _known(lines).filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def _scaled(estimator) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            estimator,
        ]
    )


def return_training_set(
    lines: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 180, prefix: str = RETURN_PREFIX
) -> DataFrame:
    """Features before ``as_of - horizon`` and whether the customer returned goods after it."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    returned = (
        _between(lines, cutoff, as_of).filter(_return_line(prefix)).select("customer_id").distinct()
        .withColumn("label", F.lit(1.0))
    )
    return customer_features(lines, cutoff, prefix).join(returned, "customer_id", "left").fillna({"label": 0.0})


def fit_return_model(training: DataFrame) -> PipelineModel:
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50)
    return _scaled(model).fit(training)


def return_propensity(
    lines: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 180, prefix: str = RETURN_PREFIX
) -> DataFrame:
    """Probability that each known customer returns goods in the next ``horizon_days``."""
    model = fit_return_model(return_training_set(lines, as_of, horizon_days, prefix))
    scored = model.transform(customer_features(lines, as_of, prefix))
    return scored.select(
        "customer_id",
        F.round(vector_to_array("probability")[1], 6).alias("return_probability"),
        F.col("_sale_lines").alias("sale_lines"),
        F.col("_return_lines").alias("return_lines"),
    )


def spend_training_set(lines: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 365) -> DataFrame:
    """Features before ``as_of - horizon`` and log spend in the horizon after it."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    spend = (
        _between(lines, cutoff, as_of)
        .filter(is_sale())
        .groupBy("customer_id")
        .agg(F.sum(line_revenue()).alias("_future"))
    )
    joined = customer_features(lines, cutoff).join(spend, "customer_id", "left")
    return joined.withColumn("label", F.log1p(F.coalesce(F.col("_future"), F.lit(0)).cast("double")))


def fit_spend_model(training: DataFrame) -> PipelineModel:
    model = LinearRegression(featuresCol="_features", labelCol="label", regParam=0.01, elasticNetParam=0.0)
    return _scaled(model).fit(training)


def customer_lifetime_value(lines: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 365) -> DataFrame:
    """Predicted sale spend of each known customer over the next ``horizon_days``."""
    model = fit_spend_model(spend_training_set(lines, as_of, horizon_days))
    scored = model.transform(customer_features(lines, as_of))
    predicted = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return scored.select(
        "customer_id",
        F.round(predicted, 2).alias("predicted_spend"),
        F.round(F.expm1("_log_spend"), 2).alias("spend_to_date"),
    )
