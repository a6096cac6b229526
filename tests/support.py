"""Write test tables, query them with DuckDB, and compare results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_shop import generate_edge_case_tables
from tillhouse.schema import SCHEMAS
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import Scratch


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, rows, schema_ddl):
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir, tables):
    """Append one Parquet file to each of the given tables under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary name and rename, so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(rows, SCHEMAS[name]), table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def write_partial_tables(data_dir, **tables):
    """Write tables given as space-separated column names followed by rows. Omitted columns are null."""

    def pad_rows(name, columns, *rows):
        return [
            tuple(
                map(
                    dict(zip(columns.split(), row, strict=True)).get,
                    SCHEMAS[name].names,
                )
            )
            for row in rows
        ]

    missing_tables = {
        name: []
        for name in generate_edge_case_tables()
        if not Path(data_dir, f"{name}.parquet").exists()
    }
    return write_tables(
        data_dir,
        missing_tables
        | {name: pad_rows(name, *table) for name, table in tables.items()},
    )


def write_raw_files(raw_dir, **files):
    """Write each set of records to a CSV file with a placeholder header and return the directory path."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name, records in files.items():
        (raw_dir / f"{name}.csv").write_text(f"header\n{records}\n")
    return str(raw_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def collect_rows(table):
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return [tuple(row) for row in table]


def to_multiset(table):
    """Return the rows as a multiset, rounding doubles so that summation order does not affect comparisons."""

    def normalize_value(value):
        if not isinstance(value, float):
            return value
        # The irrational offset keeps values with few decimal places away from rounding boundaries.
        return "NaN" if math.isnan(value) else round(value + math.pi * 1e-7, 6)

    return Counter(tuple(map(normalize_value, row)) for row in collect_rows(table))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the number of rows written by each shuffle in its plan."""

    def collect_shuffle_counts(plan):
        node_type = plan.getClass().getSimpleName()
        metric = plan.metrics().get("shuffleRecordsWritten")
        if node_type == "AdaptiveSparkPlanExec":
            return collect_shuffle_counts(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_shuffle_counts(plan.plan())
        child_counts = [
            count
            for i in range(plan.children().size())
            for count in collect_shuffle_counts(plan.children().apply(i))
        ]
        return (
            [metric.get().value(), *child_counts]
            if metric.isDefined()
            else child_counts
        )

    df.toArrow()
    return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


def capture_checkpoint(run, *columns):
    """Return the first DataFrame with the given columns that ``run`` checkpoints, with its lineage intact."""
    with patch.object(
        Scratch, "save", autospec=True, side_effect=Scratch.save
    ) as save_spy:
        run()
    return next(
        call.args[1]
        for call in save_spy.call_args_list
        if call.args[1].columns == list(columns)
    )


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_to_publish(*tables):
    """Inject a failure at the final publish step of a table write, once per occurrence in ``tables``."""
    pending_failures = list(tables)
    original_create_text = HadoopFileSystem.create_text

    def flaky_create_text(fs, location, text):
        if (table := Path(location).parents[1].name) in pending_failures:
            pending_failures.remove(table)
            raise OSError(f"made-up failure while publishing {table}")
        original_create_text(fs, location, text)

    with patch.object(HadoopFileSystem, "create_text", flaky_create_text):
        yield
    assert not pending_failures
