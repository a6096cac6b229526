"""Run streaming queries that write each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.schema import SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Batch, Warehouse

FILES_PER_BATCH = 1000

Sink = Callable[[DataFrame, Batch], object]


@dataclass(frozen=True)
class Inputs:
    """The input ``tables`` of a streaming query. ``prepare`` takes one stream per table and returns a single stream."""

    source: Warehouse
    tables: Sequence[str]
    files_per_batch: int = FILES_PER_BATCH
    prepare: Callable[..., DataFrame] = lambda df: df

    def patterns(self) -> list[str]:
        """Return the current glob pattern for each table's input files."""
        return [self.source.arrivals(name) for name in self.tables]

    def stream(self, patterns: Sequence[str]) -> DataFrame:
        """Return a streaming DataFrame over the existing and future files that match the patterns."""

        def read_stream(name: str, pattern: str) -> DataFrame:
            reader = self.source.spark.readStream.schema(SCHEMAS[name])
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                pattern, recursiveFileLookup=True
            )

        return self.prepare(*map(read_stream, self.tables, patterns))


def run_stream(
    name: str,
    inputs: Inputs,
    warehouse: Warehouse,
    sinks: Sequence[Sink],
    poll_seconds: int | None = None,
) -> None:
    """Write each micro-batch to all sinks concurrently, storing the query's checkpoint in the warehouse.

    After a failure, Spark replays the last batch with the same ID, and tables that already committed it skip it.
    A sink must therefore read any table that the batch modifies from the snapshot *before* that batch.

    The query only sees published writes. A polling query restarts from its checkpoint whenever more are published.
    """
    spark = warehouse.spark

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Include the query ID: if the checkpoint is lost, batch IDs restart at 0 under a new query ID.
        batch = Batch(
            f"{name} {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
            batch_id,
        )
        run_concurrently(spark, [partial(sink, batch_df, batch) for sink in sinks])

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    while True:
        patterns = inputs.patterns()
        writer = (
            inputs.stream(patterns)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
        try:
            while query.awaitTermination(poll_seconds) is False:
                if inputs.patterns() != patterns:
                    query.processAllAvailable()
                    break
            else:
                return
        finally:
            query.stop()
