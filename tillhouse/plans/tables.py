"""Create warehouse tables and compact their files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tillhouse.operators.joins import union_all
from tillhouse.schema import WAREHOUSE_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.plain import create_literal_df
from tillhouse.sources.warehouse import Warehouse, open_source, open_target

# The product dimension is only needed for inventory valuation; a batch run creates it when it first loads products.
CORE_TABLES = tuple(name for name in WAREHOUSE_TABLES if name != "product_dim")
# Tables whose history can't be rebuilt from the feeds.
HISTORY_TABLES = ("customer_dim", "order_fact")


def create_missing_tables(
    warehouse: Warehouse, table_names: Iterable[str] = WAREHOUSE_TABLES
) -> list[str]:
    """Create each missing table as an empty table with its declared schema, and return the names of those created."""
    return [
        name for name in table_names if warehouse.create(name, WAREHOUSE_TABLES[name])
    ]


def ensure_warehouse_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    take_over: Sequence[str] = HISTORY_TABLES,
) -> DataFrame:
    """Create missing core tables in the target, leaving existing ones unchanged, and list every core table's columns.

    A missing table is copied from the source if it is listed in ``take_over``, and is created empty otherwise.
    """
    source_warehouse = open_source(spark, source)
    warehouse = open_target(spark, None, target)
    tables_to_copy = [
        name
        for name in take_over
        if source_warehouse.exists(name) and not warehouse.exists(name)
    ]
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, name, source_warehouse.read(name))
            for name in tables_to_copy
        ],
    )
    created = create_missing_tables(warehouse, CORE_TABLES)
    return union_all(
        _describe_table(name, warehouse.read(name), name in created)
        for name in CORE_TABLES
    )


def compact_tables(
    spark: SparkSession, source: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Compact the given tables in place into a few large files, and return each table's unused file count.

    Streams add small files with every batch. Stop a stream after a completed batch before compacting its output.
    Rows are sorted by the leading columns, which hold the table keys. Streams don't reprocess compacted rows.
    """
    warehouse = open_target(spark, None, source)
    for name in tables:
        warehouse.fold(name, lambda df: df.orderBy(*df.columns[:2]))
    unused_file_counts = [(name, len(warehouse.unused_files(name))) for name in tables]
    return create_literal_df(
        spark, unused_file_counts, "table_name string, unused_files bigint"
    )


def _describe_table(name: str, df: DataFrame, created: bool) -> DataFrame:
    columns = [
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(count("*").alias("row_count")).select(
        lit(name).alias("table_name"),
        inline(array(*columns)),
        lit(created).alias("created"),
        "row_count",
    )
