"""State persisted between micro-batches, so that late-arriving rows have an unbounded lookback.

Each batch is reduced to the few events that affect the result and appended to a narrow log table. Unlike state grouped
by key, this lets every task pre-aggregate a hot key locally. A batch recomputes results only for the keys it contains.
The log and the results are sorted by key, so scans can skip data that contains none of those keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.operators.joins import semi_join, anti_join, build_key_range_filter
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse

Transform = Callable[[DataFrame], DataFrame]


def log_table_name(table: str) -> str:
    """Return the name of the event log that backs a streaming output table."""
    return f"{table}_events"


@contextmanager
def remembering(
    warehouse: Warehouse,
    table: str,
    events: DataFrame,
    key: Sequence[str],
    reduce: Transform,
    batch: Batch,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Append a batch's events to the log, then yield them along with prior batches' events for the same keys.

    ``reduce`` drops events that can no longer affect the result. Appends are compacted like carries in a binary
    counter, so after n batches the log has O(log n) segments and each event has been rewritten O(log n) times.
    """
    log_table = log_table_name(table)
    with Scratch(warehouse.spark) as scratch:
        new_events = scratch.save(reduce(events))

        def merge_new_events(log_tail: DataFrame) -> DataFrame:
            return _sort_by_key(
                (
                    reduce(log_tail.unionByName(new_events))
                    if log_tail.inputFiles()
                    else new_events
                ),
                key,
            )

        warehouse.create(log_table, new_events.schema)
        warehouse.fold(
            log_table, merge_new_events, batch, keep=(batch.number + 1).bit_count()
        )
        keys_df, prior_events = new_events.select(*key), warehouse.read(
            log_table, before=batch
        )
        if prior_events.inputFiles():
            prior_events = scratch.save(
                semi_join(
                    prior_events.filter(build_key_range_filter(keys_df)),
                    keys_df.distinct(),
                )
            )
        yield new_events, prior_events


def recompute_keys(
    warehouse: Warehouse,
    table: str,
    events: DataFrame,
    key: Sequence[str],
    reduce: Transform,
    compute_results: Transform,
    batch: Batch,
) -> None:
    """Log the events and overwrite the rows for their keys with ``compute_results`` of those keys' reduced history."""
    with remembering(warehouse, table, events, key, reduce, batch) as (
        new_events,
        prior_events,
    ):
        overwrite_keys(
            warehouse,
            table,
            new_events.select(*key).distinct(),
            compute_results(reduce(new_events.unionByName(prior_events))),
            batch,
        )


def overwrite_keys(
    warehouse: Warehouse,
    table: str,
    keys_df: DataFrame,
    updates_df: DataFrame,
    batch: Batch,
) -> None:
    """Replace all table rows that match the distinct keys in ``keys_df`` with ``updates_df``."""

    def replace_rows(existing_df: DataFrame) -> DataFrame:
        return _sort_by_key(
            anti_join(existing_df, keys_df).unionByName(updates_df), keys_df.columns
        )

    warehouse.rewrite(table, keys_df, replace_rows, batch)


def _sort_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # Sorting by the remaining columns as well lets Spark split a hot key across partitions.
    return df.orderBy(*key, *df.drop(*key).columns)
