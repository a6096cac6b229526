"""Data quality checks for raw files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sha2,
    when,
)

from tillhouse.functions.numbers import (
    DECIMAL_PATTERN,
    LEADING_ZERO_PATTERN,
    INTEGER_PATTERN,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.staging import read_raw_records
from tillhouse.schema import FEEDS
from tillhouse.sources import landing
from tillhouse.sources.plain import create_literal_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source


def landing_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each landing file: validate its header, count total and invalid records, and detect duplicate uploads.

    ``duplicate_of`` is the first file in the same feed with identical content. It is null for files with no records.
    """
    files = open_source(spark, source).read("landing_files").drop("uploaded_at")
    is_record = ~landing.is_header()
    expected_header = landing.by_feed(lambda feed: ",".join(feed.columns))
    counts = (
        landing.parse_records(landing.extract_records(files))
        .groupBy("file_id", "feed")
        .agg(
            bool_or(
                landing.is_header() & col("record").eqNullSafe(expected_header)
            ).alias("header_ok"),
            count_if(is_record).alias("records"),
            count_if(is_record & landing.is_malformed()).alias("malformed_records"),
            count_if(
                is_record & ~landing.is_malformed() & landing.has_missing_fields()
            ).alias("short_records"),
            count_if(is_record & (col("reason") == landing.UNPARSEABLE_NUMBER)).alias(
                "bad_number_records"
            ),
        )
    )
    digests = files.select("file_id", "feed", sha2("content", 256).alias("digest"))
    originals = digests.groupBy("feed", "digest").agg(
        F.min("file_id").alias("duplicate_of")
    )
    duplicates = lookup_join(digests, originals, ["feed", "digest"], "inner").filter(
        col("duplicate_of") < col("file_id")
    )
    audited = lookup_join(
        counts, duplicates.select("file_id", "duplicate_of"), "file_id"
    )
    return audited.withColumn(
        "duplicate_of", when(col("records") > 0, col("duplicate_of"))
    )


def infer_feed_column_types(
    spark: SparkSession, source: str, raw_folder: str | None = None
) -> DataFrame:
    """Report the type schema inference would assign to each raw column and how many values would lose leading zeros.

    A single non-numeric value makes a column a string, and a single missing value promotes integers to doubles. This
    is how the ID ``1234`` becomes ``1234.0`` in one file and no longer matches as a join key.
    """
    parsed = landing.parse_records(
        read_raw_records(open_source(spark, source), raw_folder, Scratch(spark))
    )
    column_names = when(
        ~landing.is_malformed(), landing.by_feed(lambda feed: lit(feed.columns))
    )
    values = parsed.select(
        "feed", "fields", posexplode(column_names).alias("position", "column_name")
    )
    value = get("fields", "position")
    integer_count = count_if(value.rlike(INTEGER_PATTERN))
    decimal_count = count_if(value.rlike(DECIMAL_PATTERN))
    counts = values.groupBy("feed", "column_name").agg(
        count_if(value.isNull()).alias("missing_values"),
        integer_count.alias("whole_values"),
        decimal_count.alias("decimal_values"),
        (count(value) - integer_count - decimal_count).alias("text_values"),
        count_if(value.rlike(LEADING_ZERO_PATTERN)).alias("leading_zero_values"),
    )
    declared_columns = [(feed.name, name) for feed in FEEDS for name in feed.columns]
    all_columns = create_literal_df(
        spark, declared_columns, "feed string, column_name string"
    )
    inferred_type = (
        when(
            (col("text_values") > 0)
            | (col("whole_values") + col("decimal_values") == 0),
            "string",
        )
        .when(col("decimal_values") + col("missing_values") > 0, "double")
        .otherwise("bigint")
    )
    return (
        lookup_join(all_columns, counts, all_columns.columns)
        .fillna(0)
        .withColumn("guessed_type", inferred_type)
    )
