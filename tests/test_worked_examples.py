"""Test jobs on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from math import nan

from tests.support import to_multiset, collect_rows, write_partial_tables
from tillhouse import history, plans, quality, reports

ORDER_LINE_COLUMNS = "order_id product_id order_quantity order_item_price"
INVENTORY_COLUMNS = "inventory_id product_id inventory_quantity inventory_location_id"
STATUS_COLUMNS = "order_id order_status dw_created_date"
DIM_VALUE_COLUMNS = "value_id dim_name dim_value"


def may(day):
    return datetime(2024, 5, day)


def june(day, hour=0):
    return datetime(2024, 6, day, hour)


def test_order_totals_are_reconciled_to_the_cent(spark, tmp_path):
    totals = [
        ("thirds", 10_000.0),
        ("off", 2.0),
        ("off", 5.0),
        ("bare", 1.0),
        ("vague", 3.0),
    ]
    lines = [("thirds", "P", 30_000, 1 / 3), *[("off", "P", 2, 1.0)] * 2]
    lines += [("vague", "P", 1, nan), ("lost", "P", 1, 0.125)]
    source = write_partial_tables(
        tmp_path,
        order_fact=["order_id total_price", *totals],
        order_items_fact=[ORDER_LINE_COLUMNS, *lines],
    )
    assert to_multiset(
        quality.order_total_reconciliation(spark, source)
    ) == to_multiset(
        [
            ("off", "mismatch", 5.0, 4.0, 2),
            ("bare", "no_lines", 1.0, None, 0),
            ("vague", "unpriced", 3.0, None, 1),
            ("lost", "no_order", None, 0.13, 1),
        ]
    )
    assert collect_rows(reports.product_abc_classes(spark, source)) == [
        ("P", 1, 10_004.13, 1.0, "A")
    ]


def test_revenue_trend_handles_extreme_price(spark, tmp_path):
    source = write_partial_tables(
        tmp_path, order_fact=["order_id total_price order_date", ("A", 1e17, may(1))]
    )
    assert collect_rows(
        reports.daily_revenue_trend(spark, source).select("revenue", "revenue_7d")
    ) == [(1e17, 1e17)]


def test_stock_is_allocated_to_oldest_pending_orders_first(spark, tmp_path):
    orders = [
        ("new", may(9), "p"),
        ("old", may(1), "p"),
        ("undated", None, "p"),
        ("sent", may(1), None),
    ]
    lines = [
        ("old", "P", 2),
        ("old", "P", 2),
        ("old", "P", -9),
        ("new", "P", 3),
        ("undated", "P", 1),
        ("new", "Q", 1),
    ]
    source = write_partial_tables(
        tmp_path,
        value_dims=[DIM_VALUE_COLUMNS, ("p", "shipping_status", "Pending")],
        order_fact=["order_id order_date shipping_status_id", *orders],
        order_items_fact=[
            "order_id product_id order_quantity",
            *lines,
            ("sent", "P", 9),
        ],
        inventory_fact=["product_id inventory_quantity", ("P", 3), ("P", 3), ("P", -4)],
    )
    expected = [
        ("old", "P", 4, 4, 0),
        ("new", "P", 3, 2, 1),
        ("undated", "P", 1, 0, 1),
        ("new", "Q", 1, 0, 1),
    ]
    assert to_multiset(reports.stock_allocation(spark, source)) == to_multiset(expected)


def test_inventory_snapshot_forward_fills_counts_and_tracks_location_changes(
    spark, tmp_path
):
    source = write_partial_tables(
        tmp_path,
        inventory_fact=[
            INVENTORY_COLUMNS,
            ("S", "P", 5, "here"),
            ("S", "P", 7, "here"),
        ],
        stg_inventory_data=[
            f"{INVENTORY_COLUMNS} dw_created_date",
            ("S", "Q", 0, "here", june(1)),
            ("S", "P", 2, "nan", june(3)),
        ],
    )
    expected = [
        (1, "here", 2, 7, 1),
        (2, "here", 2, 7, 1),
        (3, "here", 1, 0, 1),
        (3, None, 1, 2, 0),
    ]
    assert to_multiset(history.inventory_daily_snapshot(spark, source)) == to_multiset(
        (june(day).date(), *rest) for day, *rest in expected
    )


def test_staged_orders_are_resolved_and_diffed_against_fact_table(spark, tmp_path):
    staged_orders = [
        ("same", "1", 5.0, " 5/1/2024", "Card"),
        ("moved", "2", nan, "02/30/2024", "card"),
    ]
    staged_orders += [("new", "nan", 1.0, None, None)]
    source = write_partial_tables(
        tmp_path,
        customer_dim=[
            "customer_id current_flag",
            ("1", True),
            ("1", False),
            ("2", False),
        ],
        value_dims=[DIM_VALUE_COLUMNS, ("c", "payment_method", "Card")],
        order_fact=[
            "order_id customer_id total_price order_date payment_method_id",
            ("same", "1", 5.0, may(1), "c"),
            ("moved", "2", None, may(1), "c"),
        ],
        stg_order_data=[
            "order_id order_customer_id order_total_price order_date order_payment_method",
            *staged_orders,
        ],
    )
    expected_changes = [
        ("same", "unchanged", ""),
        ("moved", "update", "order_date,payment_method"),
        ("new", "insert", ""),
    ]
    assert to_multiset(quality.order_change_feed(spark, source)) == to_multiset(
        expected_changes
    )
    columns = [
        "order_id",
        "customer_id",
        "customer_versions",
        "total_price",
        "order_date",
        "payment_method_id",
    ]
    assert to_multiset(
        plans.resolve_staged_orders(spark, source).select(columns)
    ) == to_multiset(
        [
            ("same", "1", 2, 5.0, may(1), "c"),
            ("moved", None, 1, None, None, None),
            ("new", None, 0, 1.0, None, None),
        ]
    )


def test_cancellations_and_returns_use_latest_status(spark, tmp_path):
    orders = [
        ("kept", "1", 1.005),
        ("kept", "1", 1.005),
        ("off", "1", 4.0),
        ("back", "1", 8.0),
        (None, "2", 3.0),
    ]
    source = write_partial_tables(
        tmp_path,
        order_fact=["order_id customer_id total_price", *orders],
        order_items_fact=[
            ORDER_LINE_COLUMNS,
            ("kept", "P", 3, 1.0),
            ("off", "P", 4, 1.0),
            ("back", "P", 1, 1.0),
            ("", "P", 9, 1.0),
        ],
        order_archive=[
            STATUS_COLUMNS,
            ("kept", "Returned", may(1)),
            ("kept", "Paid", may(2)),
            ("off", " CANCELLED", may(1)),
        ],
        stg_order_data=[
            STATUS_COLUMNS,
            ("off", "nan", june(1)),
            ("back", "Refunded", june(1)),
            ("back", "Paid", june(1)),
        ],
    )
    net_revenue_df = reports.net_revenue_per_customer(spark, source)
    assert collect_rows(net_revenue_df) == [
        ("2", 1, 3, 0, 0, 3),
        ("1", 2, 14.02, 4, 8, 2.02),
    ]
    assert collect_rows(reports.product_return_rates(spark, source)) == [
        ("P", 8, 4, 1, 1, 0.5, 0.25)
    ]


def test_receivables_are_grouped_into_aging_buckets(spark, tmp_path):
    orders = [
        ("30 days", 1.0, may(1), None),
        ("31 days", 2.0, datetime(2024, 4, 30, 23), june(1)),
        ("91 days", 4.0, datetime(2024, 3, 1), None),
        ("91 days", 3.0, may(31), None),
        ("paid", 8.0, may(1), datetime(2024, 5, 31, 23)),
        ("later", 8.0, june(1), None),
        ("returned", 8.0, may(1), None),
        ("credit", -8.0, may(1), None),
    ]
    source = write_partial_tables(
        tmp_path,
        order_fact=["order_id total_price order_date payment_date", *orders],
        order_archive=[STATUS_COLUMNS, ("returned", "Returned", may(9))],
    )
    assert collect_rows(reports.receivables_aging(spark, source)) == [
        (None, 3, 91, 7, 1, 2, 0, 4)
    ]


def test_revenue_restatements_are_reported_per_load_day(spark, tmp_path):
    staged_orders = [
        ("new", 1.0, june(1)),
        ("new", 2.0, june(1, 9)),
        ("new", 3.0, june(5)),
        ("twice", 9.0, june(2)),
    ]
    source = write_partial_tables(
        tmp_path,
        order_fact=["order_id total_price order_date", *[("twice", 10.0, may(31))] * 2],
        stg_order_data=[
            "order_id order_total_price dw_created_date order_date",
            *[(*row, "6/1/2024") for row in staged_orders],
        ],
    )
    expected = [
        (1, 5, 2, 20, 0, 0),
        (1, 6, 1, 2, 2, 0),
        (2, 5, 0, 0, 0, -20),
        (2, 6, 3, 20, 0, 18),
    ]
    expected += [(5, 6, 3, 21, 0, 1)]
    assert sorted(collect_rows(history.revenue_restatements(spark, source))) == [
        (june(day).date(), date(2024, month, 1), *metrics)
        for day, month, *metrics in expected
    ]


def test_inventory_value_bridge_separates_transfer_quantity_and_price_effects(
    spark, tmp_path
):
    source = write_partial_tables(
        tmp_path,
        product_dim=["product_id product_price", ("P", 2.0)],
        stg_product_data=[
            "product_id product_price dw_created_date",
            ("P", 3.0, june(1)),
            ("P", nan, june(2)),
        ],
        inventory_fact=[
            INVENTORY_COLUMNS,
            ("moves", "P", 10, "A"),
            ("stays", "P", 1, "A"),
        ],
        stg_inventory_data=[
            f"{INVENTORY_COLUMNS} dw_created_date",
            ("moves", "P", 7, "B", june(1)),
            ("new", "P", 1, "B", june(1)),
        ],
    )
    expected = [("A", 22, 20, 0, 0, 1, 3), ("B", 0, 0, 20, -4, 8, 24)]
    assert (
        sorted(collect_rows(history.inventory_value_bridge(spark, source))) == expected
    )
