"""Test that merging a batch too large to broadcast shuffles the target table only as much as its layout requires."""

from datetime import date, datetime
from random import Random
from unittest.mock import patch

import pytest

from tests.support import (
    to_multiset,
    create_df,
    collect_rows,
    run_sql,
    settings,
    write_partial_tables,
    get_shuffle_row_counts,
)
from tillhouse import plans
from tillhouse.jobs import load_reference_sql
from tillhouse.operators import upsert
from tillhouse.plans.batch import apply_batch, read_staged
from tillhouse.sources.warehouse import Batch, Warehouse, open_target


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(upsert, "_FEW_KEYS", 0, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_change_detection_does_not_shuffle_target_rows(spark, tmp_path, as_if_large):
    target_rows = [(str(i), "P") for i in range(5000)]
    staged_rows = [(str(i), "P", datetime(2024, 6, 1)) for i in range(4990, 5010)]
    source_dir = write_partial_tables(
        tmp_path,
        order_items_fact=["order_id product_id", *target_rows],
        order_fact=["order_id order_fact_id", *target_rows],
        customer_dim=["customer_id customer_name", *target_rows],
        stg_order_item_data=["order_id product_id dw_created_date", *staged_rows],
        stg_order_data=["order_id order_customer_id dw_created_date", *staged_rows],
        stg_customer_data=["customer_id customer_name dw_created_date", *staged_rows],
    )
    warehouse = open_target(spark, source_dir, None)
    shuffle_counts = {}
    original_replace = Warehouse.replace

    def replace_with_metrics(self, name, df, *args):
        shuffle_counts[name] = sum(get_shuffle_row_counts(df))
        original_replace(self, name, df, *args)

    with patch.object(Warehouse, "replace", replace_with_metrics):
        apply_batch(warehouse, read_staged(warehouse), Batch("load"), date(2024, 6, 1))
    assert shuffle_counts["order_items_fact"] == len(target_rows) + len(staged_rows)
    assert shuffle_counts["order_fact"] < 1000 and shuffle_counts["customer_dim"] < 1000


@pytest.mark.parametrize(
    "job", [plans.warehouse_restart_after_stop, plans.customer_dim_history_replay]
)
def test_large_batches_match_reference_sql(spark, odd, as_if_large, job):
    assert to_multiset(job(spark, odd)) == to_multiset(
        run_sql(odd, load_reference_sql(job))
    )


@pytest.mark.parametrize("newer_by", [[], ["value"]])
def test_upsert_in_order_matches_upsert_and_sorts_by_key(spark, newer_by):
    rng = Random(1)
    schema_ddl = "a string, b int, value int"
    key_columns = ["a", "b"]
    skewed_keys = (
        [("hot", 0)] * 20
        + [(None, 1)] * 10
        + [(letter, i) for letter in "xyz" for i in range(9)]
    )
    rows = [(*rng.choice(skewed_keys), rng.choice([None, 1, 5]), i) for i in range(200)]
    target_df = create_df(spark, rows, f"{schema_ddl}, untouched int")
    changes_df = create_df(
        spark,
        [("hot", 0, 3), ("x", 1, None), ("y", 2, 9), ("new", 1, None), ("x", 99, 7)],
        schema_ddl,
    )
    merged_rows = collect_rows(
        upsert.upsert_in_order(target_df, changes_df, key_columns, newer_by)
    )
    assert to_multiset(merged_rows) == to_multiset(
        upsert.upsert(target_df, changes_df, key_columns, newer_by)
    )
    assert merged_rows == sorted(merged_rows, key=lambda row: (row[0] or "", row[1]))
