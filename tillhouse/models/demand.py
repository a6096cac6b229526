"""Forecast how many units of each product category will be ordered per day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
)

from tillhouse.defaults import HOLDOUT_DAY
from tillhouse.functions.dates import days_between, timestamp_literal
from tillhouse.functions.numbers import zero_if_null, sum_if
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.lookups import get_order_dates, get_product_categories
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_source

# Windows span whole weeks so that all weekdays are weighted equally.
_LEVEL_WINDOW_DAYS = 28
_SHARE_WINDOW_DAYS = 91
_WEEKDAY_WINDOW_DAYS = 182


def demand_forecast(
    spark: SparkSession, source: str, holdout_day: date = HOLDOUT_DAY, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units per category, starting on ``holdout_day``.

    The forecast is the product of recent total weekly units, the category share and the weekday share. The shares
    change slowly and are noisy, so they use longer lookback windows than the level.
    """
    warehouse = open_source(spark, source)
    sales = Scratch(spark).save(_aggregate_daily_sales(warehouse, holdout_day, days))
    history = sales.filter(col("day_no") < 0)
    weekday = pmod("day_no", lit(7))
    # Add-one smoothing gives all weekdays an equal share when there are no sales.
    weekday_shares = [
        (_sum_recent_units(_WEEKDAY_WINDOW_DAYS, weekday == day) + 1)
        / (_sum_recent_units(_WEEKDAY_WINDOW_DAYS) + 7)
        for day in range(7)
    ]
    weekly_scale = zero_if_null(
        try_divide(
            _sum_recent_units(_LEVEL_WINDOW_DAYS) * 7 / _LEVEL_WINDOW_DAYS,
            _sum_recent_units(_SHARE_WINDOW_DAYS),
        )
    )
    factors = history.agg(
        array(*[weekly_scale * share for share in weekday_shares])
    ).scalar()
    forecasts = (
        history.groupBy("product_category")
        .agg(_sum_recent_units(_SHARE_WINDOW_DAYS).alias("weight"))
        .withColumn("day_no", explode(sequence(lit(0), lit(days - 1))))
    )
    return lookup_join(forecasts, sales, ["product_category", "day_no"]).select(
        "product_category",
        date_add(lit(holdout_day), "day_no").alias("forecast_day"),
        zero_if_null("units").alias("actual_units"),
        (col("weight") * factors[weekday]).alias("forecast_units"),
    )


def _aggregate_daily_sales(
    warehouse: Warehouse, forecast_start: date, days: int
) -> DataFrame:
    """Sum ``units`` by category and ``day_no``, where day 0 is the first forecast day."""
    orders = get_order_dates(
        warehouse.read(
            "order_fact", where=col("order_day") < forecast_start + timedelta(days)
        )
    )
    order_items = lookup_join(
        warehouse.read("order_items_fact").filter(col("order_quantity") > 0),
        orders,
        "order_id",
        "inner",
    )
    return (
        lookup_join(
            order_items,
            get_product_categories(warehouse.read("product_dim")),
            "product_id",
            "inner",
        )
        .groupBy(
            "product_category",
            days_between(timestamp_literal(forecast_start), "order_date").alias(
                "day_no"
            ),
        )
        .agg(F.sum("order_quantity").alias("units"))
    )


def _sum_recent_units(window_days: int, condition: Column | bool = True) -> Column:
    return sum_if((col("day_no") >= -window_days) & condition, "units")
