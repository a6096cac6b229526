"""Ad hoc Spark SQL queries against the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.staged import has_key
from tillhouse.reports.marts import ORDER_LINE_MART_TABLE, order_line_mart
from tillhouse.schema import FEEDS, WAREHOUSE_TABLES, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import open_source, open_target


def register_tables(spark: SparkSession, location: str) -> list[str]:
    """Register the currently published snapshot of each warehouse table as a temporary view with the same name."""
    warehouse = open_source(spark, location)
    table_names = warehouse.tables()
    for name in table_names:
        warehouse.read(name).createOrReplaceTempView(f"`{name}`")
    return table_names


def ad_hoc_query(
    spark: SparkSession, source: str, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run a Spark SQL statement against any warehouse tables, including marts, logs and quarantine tables."""
    register_tables(spark, source)
    return spark.sql(statement)


def warehouse_sql_catalogue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Set up a warehouse for analysts, register its tables as SQL views, and list them with their row counts.

    The target contains the staging tables, dimensions, facts, order archive and order line mart, plus each staging
    table's rows with missing keys as ``<table>_rejected``. ``id_count`` is the distinct count of a table's first
    column. If ``statement`` is given, its result is returned instead of the list.
    """
    warehouse = open_target(spark, source, target)
    tables_to_copy = [
        *(feed.staging_table for feed in FEEDS),
        *WAREHOUSE_TABLES,
        "order_archive",
    ]
    reject_tables = {f"{feed.staging_table}_rejected": feed for feed in FEEDS}

    def write_rejects(name: str, feed: Feed) -> None:
        warehouse.replace(
            name, warehouse.read(feed.staging_table).filter(~has_key(feed))
        )

    steps = [
        partial(order_line_mart, spark, source, warehouse.root),
        *[partial(write_rejects, *table) for table in reject_tables.items()],
        *[partial(warehouse.adopt, name) for name in tables_to_copy],
    ]
    run_concurrently(spark, steps)
    row_counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, "
        f"count(DISTINCT {warehouse.read(name).columns[0]}) AS id_count FROM {name}"
        for name in [*tables_to_copy, ORDER_LINE_MART_TABLE, *reject_tables]
    )
    return ad_hoc_query(spark, warehouse.root, statement or row_counts_sql)
