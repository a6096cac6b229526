"""Data quality checks for staged rows before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    isnan,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from tillhouse.functions.contacts import comparable_name
from tillhouse.functions.dates import to_calendar_date, parse_feed_date
from tillhouse.functions.missing import NAN_TEXT, is_present
from tillhouse.functions.numbers import sum_if
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.orders import cast_order_columns
from tillhouse.plans.staged import (
    find_key_conflicts,
    get_latest_records,
    normalize_nulls,
)
from tillhouse.plans.values import read_value_dims, with_dimension_values
from tillhouse.schema import (
    FEEDS,
    LOAD_TIME,
    ORDER,
    ORDER_DATES,
    ORDER_FACT_DIMENSIONS,
    PRICE,
    STRICT_ORDER_DATES,
    TEXT,
    VALUE_DIMENSIONS,
    Feed,
)
from tillhouse.sources.warehouse import open_source, open_target

DATE_VERDICTS_TABLE = "order_date_verdicts"


def staging_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every staged column per load day: nulls, ``nan`` placeholders, distinct values and maximum text length.

    All columns are profiled in a single aggregation keyed by column index, then mapped back to their names.
    """
    warehouse = open_source(spark, source)
    table_columns = [
        (feed.staging_table, name) for feed in FEEDS for name in feed.columns
    ]

    def unpivot_feed(feed: Feed) -> DataFrame:
        cells = [
            _typed_cell(table_columns.index((feed.staging_table, field.name)), field)
            for field in feed.schema
        ]
        return warehouse.read(feed.staging_table).select(
            to_calendar_date(LOAD_TIME).alias("load_day"), inline(array(*cells))
        )

    text = col("text")
    is_null = isnull("text") & isnull("price")
    is_nan = text.eqNullSafe(NAN_TEXT) | isnan("price")
    metrics = {
        "row_count": F.sum("count"),
        "null_count": sum_if(is_null, "count"),
        "nan_count": sum_if(is_nan, "count"),
        "distinct_count": count_if(~is_null & ~is_nan),
        "max_length": F.max(when(col("is_text") & ~is_nan, length(text))),
    }
    cells = union_all(map(unpivot_feed, FEEDS))
    value_counts = cells.groupBy(*cells.columns).count()
    profile = value_counts.groupBy("load_day", "column_no").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    table_name, column_name = (
        lit(list(names))[col("column_no")] for names in zip(*table_columns)
    )
    return profile.select(
        table_name.alias("table_name"),
        "load_day",
        column_name.alias("column_name"),
        *metrics,
    )


def _typed_cell(column_index: int, field: StructField) -> Column:
    """Build a struct that holds the field's value in ``price`` if it is a double, otherwise in ``text``."""
    value, null_value = col(field.name), lit(None)
    text, price = (
        (null_value, value) if field.dataType == PRICE else (value, null_value)
    )
    return struct(
        lit(column_index).alias("column_no"),
        lit(field.dataType == TEXT).alias("is_text"),
        text.cast(TEXT).alias("text"),
        price.cast(PRICE).alias("price"),
    )


def staging_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find keys with conflicting values within a single load, where a tiebreaker determines which row is stored."""
    warehouse = open_source(spark, source)
    return union_all(
        find_key_conflicts(warehouse.read(feed.staging_table), feed) for feed in FEEDS
    )


def value_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find methods and statuses that differ only in case or whitespace and so create separate dimension rows.

    Each group's ``suggested_value`` prefers a spelling that is already stored, then the most frequent one.
    """
    warehouse = open_source(spark, source)
    dimension_columns = [
        col(dimension.staged_column).alias(dimension.name)
        for dimension in VALUE_DIMENSIONS
    ]
    staged = (
        warehouse.read(ORDER.staging_table)
        .select(*dimension_columns)
        .unpivot([], None, "dim_name", "dim_value")
    )
    spellings = (
        union_all([staged, read_value_dims(warehouse)])
        .groupBy("dim_name", "dim_value")
        .agg(
            (count("value_id") > 0).alias("is_stored"),
            count_if(isnull("value_id")).alias("staged_rows"),
        )
        .withColumn("meaning", comparable_name("dim_value"))
    )
    suggested_value = F.max(
        struct("is_stored", "staged_rows", "dim_value")
    ).dim_value.alias("suggested_value")
    groups = spellings.groupBy("dim_name", "meaning").agg(
        suggested_value, count("*").alias("spellings")
    )
    return lookup_join(
        spellings, groups.filter(col("spellings") > 1), ["dim_name", "meaning"], "inner"
    ).drop("meaning")


def order_date_strict_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return unparseable staged dates and record whether each load would pass strict validation.

    Missing dates are allowed. Only an invalid payment or shipping date sets ``blocks_load``.
    """
    warehouse = open_target(spark, source, target)
    staged = warehouse.read(ORDER.staging_table)
    is_blocked = bool_or(greatest(*map(_is_invalid_date, STRICT_ORDER_DATES)))
    validation_status = when(is_blocked, "failed").otherwise("passed")
    warehouse.replace(
        DATE_VERDICTS_TABLE,
        staged.groupBy(LOAD_TIME).agg(validation_status.alias("verdict")),
    )
    raw_dates = staged.unpivot(
        ["order_id", LOAD_TIME], list(ORDER_DATES.values()), "column_name", "raw_text"
    )
    blocks_load = col("column_name").isin(*STRICT_ORDER_DATES)
    return raw_dates.filter(_is_invalid_date("raw_text")).withColumn(
        "blocks_load", blocks_load
    )


def _is_invalid_date(text: str) -> Column:
    return is_present(text) & parse_feed_date(text).isNull()


def order_change_feed(spark: SparkSession, source: str) -> DataFrame:
    """Preview a batch by classifying each staged order as insert, update or unchanged and listing changed columns.

    Each order's latest staged record is compared with all of its stored rows. Methods and statuses are compared by
    value rather than by ID. Nothing is written.
    """
    warehouse = open_source(spark, source)
    staged = get_latest_records(warehouse.read(ORDER.staging_table), ORDER).select(
        "order_id",
        struct(
            col("order_customer_id").alias("customer_id"),
            *cast_order_columns(),
            *[
                col(dimension.staged_column).alias(dimension.name)
                for dimension in ORDER_FACT_DIMENSIONS
            ],
        ).alias("staged"),
    )
    matched = lookup_join(
        warehouse.read(ORDER.stored_table), staged, "order_id", "inner"
    )
    stored = normalize_nulls(
        with_dimension_values(
            matched, read_value_dims(warehouse), ORDER_FACT_DIMENSIONS
        )
    )
    column_diffs = [
        when(bool_or(~col(name).eqNullSafe(col("staged")[name])), name)
        for name in sorted(staged.schema["staged"].dataType.names)
    ]
    compared = stored.groupBy("order_id").agg(
        concat_ws(",", *column_diffs).alias("changed_columns")
    )
    changed_columns = col("changed_columns")
    change_type = (
        when(changed_columns.isNull(), "insert")
        .when(changed_columns == "", "unchanged")
        .otherwise("update")
    )
    return lookup_join(staged.select("order_id"), compared, "order_id").select(
        "order_id",
        change_type.alias("change_type"),
        coalesce(changed_columns, lit("")).alias("changed_columns"),
    )
