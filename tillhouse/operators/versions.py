"""Maintain a type 2 slowly changing dimension (SCD2).

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillhouse.functions.missing import nan_to_null
from tillhouse.operators.joins import anti_join, lookup_join
from tillhouse.operators.runs import collapse_runs


def is_current() -> Column:
    """Return whether a row is flagged as current and has no end date."""
    return col("current_flag") & isnull("end_date")


def validity_columns(start: Column, end: Column | None = None) -> list[Column]:
    """Build ``start_date``, ``end_date`` and ``current_flag``. A version without an ``end`` is current."""
    end = lit(None).cast("timestamp_ntz") if end is None else end
    return [
        start.alias("start_date"),
        end.alias("end_date"),
        end.isNull().alias("current_flag"),
    ]


def build_scd2_versions(
    snapshots_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build one version per run of consecutive snapshots with equal attributes.

    Each version ends when the next one starts. ``is_first`` marks the earliest version of each key.
    """
    validity_cols = validity_columns(col(time_col), col("next")[time_col])
    is_first = isnull("previous").alias("is_first")
    return collapse_runs(snapshots_df, key, time_col, attributes).select(
        *key, *attributes, *validity_cols, is_first
    )


def add_versions(
    dimension: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Merge newer versions, as returned by ``build_scd2_versions``, into the dimension.

    A current row that differs from its key's first new version is closed at that version's start date. If they are
    equal, the row takes that version's end date and the version is not inserted. A stored ``nan`` is treated as null.
    Closed rows are never modified.
    """
    first_versions_df = versions.filter("is_first").select(
        *key, struct(*attributes, "start_date", "end_date").alias("_first")
    )
    joined_df = lookup_join(dimension, first_versions_df, key)
    is_unchanged = struct(
        *[nan_to_null(name).alias(name) for name in attributes]
    ).eqNullSafe(struct(*[col("_first")[name].alias(name) for name in attributes]))
    closed_at = when(
        is_current(),
        when(is_unchanged, col("_first.end_date")).otherwise(col("_first.start_date")),
    )
    updated_df = joined_df.withColumns(
        {
            "end_date": coalesce(closed_at, "end_date"),
            "current_flag": col("current_flag") & closed_at.isNull(),
        }
    )
    unchanged_df = joined_df.filter(
        isnotnull("_first") & is_current() & is_unchanged
    ).select(*key, "_first.start_date")
    inserts_df = anti_join(versions, unchanged_df.distinct())
    return updated_df.select(*dimension.columns).unionByName(
        inserts_df.select(*dimension.columns)
    )
