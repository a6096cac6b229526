"""Predict at order time how many days a delivery will take."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    percentile_approx,
    weekday,
    when,
)

from tillhouse.defaults import HOLDOUT_DAY
from tillhouse.functions.dates import to_calendar_date, days_between, timestamp_literal
from tillhouse.models.store import save_model
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_target

MODEL_NAME = "delivery_days_model"


def delivery_days_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    holdout_day: date = HOLDOUT_DAY,
) -> DataFrame:
    """Train on deliveries before ``holdout_day`` and return actual and predicted lead times for holdout orders.

    ``actual_days`` is null for undelivered orders. The model is saved so that ``score`` can apply it to new orders.
    """
    warehouse = open_target(spark, source, target)
    model = train(
        warehouse.read(
            "order_fact", where=col("delivery_date") < timestamp_literal(holdout_day)
        )
    )
    save_model(warehouse, MODEL_NAME, model)
    predictions = score(
        model, warehouse.read("order_fact", where=col("order_day") >= holdout_day)
    )
    return predictions.select(
        "order_fact_id",
        "order_id",
        _lead_time_days().alias("actual_days"),
        "predicted_days",
    )


def train(orders: DataFrame) -> PipelineModel:
    """Fit a linear regression with an additive effect for each shipping method, payment method and weekday.

    The label is the median lead time of each combination, weighted by order count. This takes a single pass over the
    orders and is robust to outliers, such as parcels lost for weeks.
    """
    medians = (
        orders.filter(_lead_time_days().isNotNull())
        .groupBy(_categorical_features().alias("traits"))
        .agg(
            percentile_approx(_lead_time_days(), 0.5).alias("label"),
            count("*").cast("double").alias("weight"),
        )
    )
    # A synthetic example with negligible weight makes the model predict 0 days when there is no training data.
    prior = orders.sparkSession.range(1, numPartitions=1).select(
        lit(["none"]), lit(0), lit(1e-6)
    )
    stages = [
        CountVectorizer(inputCol="traits", outputCol="features"),
        LinearRegression(
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            predictionCol="predicted_days",
        ),
    ]
    with Scratch(orders.sparkSession) as scratch:
        return Pipeline(stages=stages).fit(scratch.save(medians.union(prior)))


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to the orders. Shipping or payment methods unseen in training have no effect."""
    predictions = model.transform(orders.withColumn("traits", _categorical_features()))
    return predictions.select(
        *orders.columns, greatest("predicted_days", lit(0.0)).alias("predicted_days")
    )


def _categorical_features() -> Column:
    features = {
        "shipping": "shipping_method_id",
        "payment": "payment_method_id",
        "day": weekday(to_calendar_date("order_date")),
    }
    return array(
        *[concat_ws("=", lit(name), value) for name, value in features.items()]
    )


def _lead_time_days() -> Column:
    days = days_between("order_date", "delivery_date")
    return when(days >= 0, days)
