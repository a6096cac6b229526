"""Test that the revenue cube counts distinct customers per group without materializing each group's customer set."""

from datetime import datetime
from itertools import product
from random import Random

from tests.support import (
    to_multiset,
    collect_rows,
    run_sql,
    write_partial_tables,
    get_shuffle_row_counts,
)
from tillhouse.jobs import load_reference_sql
from tillhouse.reports import revenue_cube

ORDER_COLUMNS = (
    "customer_id order_date payment_method_id shipping_method_id total_price"
)
METHODS = [
    "value_id dim_value",
    ("p1", "Card"),
    ("p2", "Card"),
    ("p3", "nan"),
    ("s1", "Post"),
    ("s2", ""),
]
MONTHS = [datetime(2024, month, 15) for month in (1, 2, 3)]


def test_customers_are_not_shuffled_once_per_subtotal(spark, tmp_path):
    orders = [
        (str(customer), month, "p1", "s1", 1.5)
        for customer, month in product(range(500), MONTHS)
    ]
    hot_key_orders = [("0", MONTHS[0], "p1", "s1", 1.5)] * 5000
    source = write_partial_tables(
        tmp_path,
        order_fact=[ORDER_COLUMNS, *orders, *hot_key_orders],
        value_dims=METHODS,
    )
    assert max(get_shuffle_row_counts(revenue_cube(spark, source))) == len(orders)


def test_subtotals_include_null_unknown_and_duplicate_values(spark, tmp_path):
    rng = Random(0)
    column_values = [
        [None, "nan", "", *map(str, range(60))],
        [None, *MONTHS],
        [None, "unknown", "p1", "p2", "p3"],
        [None, "unknown", "s1", "s2"],
        [None, float("nan"), float("inf"), -2.5, 0.125, 19.99],
    ]
    orders = [tuple(map(rng.choice, column_values)) for _ in range(400)] + [
        ("undated", None, None, None, None)
    ]
    source = write_partial_tables(
        tmp_path, order_fact=[ORDER_COLUMNS, *orders, *orders[:50]], value_dims=METHODS
    )
    assert to_multiset(revenue_cube(spark, source)) == to_multiset(
        run_sql(source, load_reference_sql(revenue_cube))
    )


def test_all_null_order_counts_no_customers_and_empty_input_returns_no_rows(
    spark, tmp_path, empty
):
    source = write_partial_tables(tmp_path, order_fact=[ORDER_COLUMNS, (None,) * 5])
    assert to_multiset(revenue_cube(spark, source)) == to_multiset(
        (grouping_id, None, None, None, 1, 0, None) for grouping_id in range(8)
    )
    assert collect_rows(revenue_cube(spark, empty)) == []
