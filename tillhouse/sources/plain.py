"""Read external ``<table>.parquet`` tables (a file or a folder) and create constant DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import StructType

from tillhouse.schema import SCHEMAS, VALUE_DIMENSIONS
from tillhouse.sources.files import literal_path

# These four dimensions are delivered together in the ``value_dims`` table.
_VALUE_DIMENSIONS = {dimension.table: dimension for dimension in VALUE_DIMENSIONS}


def plain_table_path(folder: str, name: str) -> str:
    """Return the expected path of a plain Parquet table in the folder."""
    return f"{folder}/{'value_dims' if name in _VALUE_DIMENSIONS else name}.parquet"


def read_plain_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a plain Parquet table, using its declared schema, if any, to avoid a schema inference job."""
    if name in _VALUE_DIMENSIONS:
        dimension = _VALUE_DIMENSIONS[name]
        df = read_plain_table(spark, folder, "value_dims").filter(
            col("dim_name") == dimension.name
        )
        return df.drop("dim_name").toDF(*dimension.schema.names)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(literal_path(plain_table_path(folder, name)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Inline a few rows into the query plan as literals. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_row = spark.sql("VALUES (0)").select(
        lit(None).cast(schema.toNullable()).alias("row")
    )
    return null_row.select("row.*").filter(lit(False))
