"""Predict which customers will order again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.defaults import REPEAT_CUTOFF_DAY
from tillhouse.functions.dates import days_between, timestamp_literal
from tillhouse.models.store import save_model
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_target

MODEL = "repeat_purchase_model"
HORIZON_DAYS = 90


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = REPEAT_CUTOFF_DAY,
) -> DataFrame:
    """Predict each customer's probability of ordering within 90 days of the cutoff, alongside the actual outcome.

    Predictions use only order dates before the cutoff. The trained model is saved so that ``score`` can apply it to
    later dates.
    """
    warehouse = open_target(spark, source, target)
    orders = warehouse.read("order_fact")
    model = train(orders, cutoff)
    save_model(warehouse, MODEL, model)
    return score(model, orders, cutoff)


def train(order_fact: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on a customer snapshot taken one horizon before the cutoff, so labels are known."""
    examples = _build_customer_snapshot(
        order_fact, cutoff - timedelta(HORIZON_DAYS)
    ).select(
        "features",
        col("ordered_again").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # Two synthetic examples with negligible weight make the model predict 0.5 when there is no training data.
    prior = order_fact.sparkSession.range(2, numPartitions=1).select(
        _to_vector([lit(0)] * len(_feature_columns())).alias("features"),
        col("id").cast("double").alias("label"),
        lit(0.01).alias("weight"),
    )
    with Scratch(order_fact.sparkSession) as scratch:
        regression = LogisticRegression(weightCol="weight", regParam=0.003, tol=1e-4)
        return Pipeline(stages=[regression]).fit(
            scratch.save(examples.unionByName(prior))
        )


def score(model: PipelineModel, order_fact: DataFrame, day: date) -> DataFrame:
    """Predict the ``probability`` of a repeat order within the horizon for each customer who ordered before ``day``."""
    predictions = model.transform(_build_customer_snapshot(order_fact, day))
    return predictions.select(
        "customer_id",
        vector_to_array("probability")[1].alias("probability"),
        "ordered_again",
    )


def _build_customer_snapshot(order_fact: DataFrame, day: date) -> DataFrame:
    """Build customer ``features`` from orders before ``day`` and the ``ordered_again`` label over the horizon."""
    order_age = days_between("order_date", timestamp_literal(day))
    past_order_age = when(order_age > 0, order_age)
    return (
        order_fact.filter(
            isnotnull("customer_id")
            & (col("order_date") < timestamp_literal(day + timedelta(HORIZON_DAYS)))
        )
        .groupBy("customer_id")
        .agg(
            count(past_order_age).alias("orders"),
            count_if(past_order_age <= HORIZON_DAYS).alias("recent_orders"),
            F.min(past_order_age).alias("silent_days"),
            F.max(past_order_age).alias("known_days"),
            bool_or(order_age <= 0).alias("ordered_again"),
        )
        .filter(col("orders") > 0)
        .select(
            "customer_id",
            _to_vector(_feature_columns()).alias("features"),
            "ordered_again",
        )
    )


def _feature_columns() -> list[Column]:
    # Smooth with an extra 30 days so that a single recent order doesn't inflate the order rate.
    order_rate = col("orders") / (col("known_days") - col("silent_days") + 30)
    missed_orders = order_rate * col("silent_days")
    return [
        log1p("recent_orders"),
        log1p("orders"),
        log1p("silent_days"),
        log(order_rate),
        log1p(missed_orders),
    ]


def _to_vector(values: list[Column]) -> Column:
    return array_to_vector(array(*values).cast("array<double>"))
