"""Test report behavior not covered by the reference SQL: sort order, query plans, approximations and large baskets."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.odd_shop import STORED_DIM_VALUES, generate_edge_case_tables
from tests.support import (
    to_multiset,
    failing_to_publish,
    create_df,
    get_executed_plan,
    collect_rows,
    run_sql,
    capture_checkpoint,
    write_tables,
)
from tillhouse import reports
from tillhouse.jobs import load_reference_sql
from tillhouse.reports.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_top_copurchases,
)


@pytest.mark.parametrize(
    "job",
    [
        reports.revenue_per_customer,
        reports.inventory_value_by_location,
        reports.average_order_value_per_customer,
    ],
)
def test_sorts_descending_with_nulls_last(spark, odd, job):
    values = [value for _, value in job(spark, odd).collect()]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))


def test_customer_spend_sorts_by_id_and_supports_current_only(spark, odd):
    ids = [
        row.customer_id
        for row in reports.customer_spend_with_names(spark, odd).collect()
    ]
    assert ids == sorted(
        ids, key=lambda customer_id: (customer_id is not None, customer_id)
    )
    current_sql = "SELECT DISTINCT customer_id, customer_name FROM customer_dim WHERE current_flag AND end_date IS NULL"
    current_df = reports.customer_spend_with_names(spark, odd, current_only=True)
    assert to_multiset(current_df.drop("average_order_value")) == to_multiset(
        run_sql(odd, current_sql)
    )


def test_ad_hoc_query_runs_sql_on_warehouse_tables(spark, odd):
    query = "SELECT payment_method, count(*) FROM order_fact JOIN payment_method_dim USING (payment_method_id)"
    method_counts = Counter(row[6] for row in generate_edge_case_tables()["order_fact"])
    expected = [
        (value, method_counts[f"payment_method_{value}"]) for value in STORED_DIM_VALUES
    ]
    assert to_multiset(
        reports.ad_hoc_query(spark, odd, f"{query} GROUP BY ALL")
    ) == to_multiset(expected)


def test_ad_hoc_query_resolves_any_table_and_reads_only_published_rows(
    spark, target, warehouse
):
    for row_count in (5, 2):
        warehouse.replace("other_job", spark.range(row_count))
    with failing_to_publish("other_job", "never_published"):
        for table_name in ("other_job", "never_published"):
            with pytest.raises(OSError):
                warehouse.append(table_name, spark.range(9))
    warehouse.publish_files("no_table", spark.range(1).write.csv)
    assert warehouse.tables() == ["other_job"]
    assert collect_rows(
        reports.ad_hoc_query(spark, target, "SELECT count(*) FROM other_job")
    ) == [(2,)]


def test_query_plans_use_column_pruning_and_pushdown(spark, small_shop):
    revenue_plan = get_executed_plan(reports.revenue_per_customer(spark, small_shop))
    assert (
        "ReadSchema: struct<customer_id:string,total_price:double>" in revenue_plan
        and "partial_sum" in revenue_plan
    )
    assert "GreaterThan(order_quantity,0)" in get_executed_plan(
        reports.stock_cover_days(spark, small_shop)
    )
    assert "row_number(), 5, Partial" in get_executed_plan(
        reports.top_products_per_category(spark, small_shop)
    )


@pytest.mark.parametrize("shop", ["odd", "medium_shop", "empty"])
def test_approx_active_customers_is_within_tolerance(spark, request, shop):
    source = request.getfixturevalue(shop)
    estimates = sorted(collect_rows(reports.approx_active_customers(spark, source)))
    exact_counts = collect_rows(
        run_sql(
            source,
            load_reference_sql(
                reports.approx_active_customers, "exact_active_customers"
            ),
        )
    )
    for (*day, estimate), (*expected_day, exact_count) in zip(
        estimates, exact_counts, strict=True
    ):
        assert day == expected_day and abs(estimate - exact_count) <= 0.05 * exact_count


@pytest.mark.parametrize("shop", ["odd", "medium_shop", "empty"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, shop):
    source = request.getfixturevalue(shop)
    reference_sql = load_reference_sql(
        reports.approx_order_value_quantiles, "sorted_order_values"
    )
    prices_by_group = {
        (month, method): prices
        for month, method, prices in collect_rows(run_sql(source, reference_sql))
    }
    estimates = collect_rows(reports.approx_order_value_quantiles(spark, source))
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, percentile) for group in prices_by_group for percentile in (50, 90, 99)
    )
    for month, method, percentile, count, value in estimates:
        ranks = [
            rank
            for rank, price in enumerate(prices_by_group[month, method], start=1)
            if price == value
        ]
        assert count == len(prices_by_group[month, method])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 200 + 1
        )


def test_approx_best_sellers_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    counts = Counter(
        {f"rare {n}": 1 for n in range(150_000)}
        | {f"common {n}": 3 * n for n in range(150)}
    )
    counts["hot"] = 90_000
    products = Random(1).sample(list(counts.elements()), counts.total())
    for offset in range(3):
        write_tables(
            tmp_path,
            {
                "order_items_fact": [
                    ("SO1", name, 1, 1.0) for name in [None, *products[offset::3]]
                ]
            },
        )
    best_sellers = collect_rows(reports.approx_best_sellers(spark, str(tmp_path)))
    total = counts.total()
    assert {name for name, *_ in best_sellers} >= {
        name for name, count in counts.items() if count > total / 1000
    }
    for name, estimate, line_count in best_sellers:
        assert line_count == total and counts[name] >= total / 2000 >= abs(
            estimate - counts[name]
        )


@pytest.fixture(scope="module")
def baskets():
    rng = Random(2)
    sizes = [18, 16, 15, 12, 12, 9, 8, *rng.choices(range(1, 6), k=25)]
    return [sorted(rng.sample([f"P{n}" for n in range(22)], size)) for size in sizes]


def create_order_lines_df(spark, baskets):
    lines = [
        (f"SO{order_no}", product)
        for order_no, basket in enumerate(baskets)
        for product in basket
    ]
    return create_df(
        spark,
        [*lines, *lines[::9], (None, "P1"), ("SO1", None)],
        "order_id string, product_id string",
    )


@pytest.mark.parametrize("giants", [0, 1, 4, 63])
def test_top_copurchases_count_large_baskets_without_pair_expansion(
    spark, scratch, baskets, giants
):
    pair_counts = Counter(
        (a, b) for basket in baskets for a in basket for b in basket if a != b
    )
    expected = []
    for product in {a for a, _ in pair_counts}:
        copurchases = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == product and count >= 2
        )
        expected += [
            (product, b, -count, rank)
            for rank, (count, b) in enumerate(copurchases[:3], start=1)
        ]
    order_baskets = Baskets.of(
        create_order_lines_df(spark, baskets), scratch, giants, chunk_size=6
    )
    assert to_multiset(find_top_copurchases(order_baskets, 3)) == to_multiset(expected)
    assert order_baskets.count() == len(baskets)
    assert to_multiset(order_baskets.per_product()) == to_multiset(
        Counter(product for basket in baskets for product in basket).items()
    )


@pytest.mark.parametrize("chunk_size", [6, 100])
def test_frequent_itemsets_include_large_baskets(spark, scratch, baskets, chunk_size):
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    result = collect_rows(
        find_frequent_itemsets(
            create_order_lines_df(spark, baskets), 4, 4, scratch, chunk_size
        )
    )
    assert to_multiset(
        (tuple(itemset), count) for itemset, count in result
    ) == to_multiset(row for row in counts.items() if row[1] >= 4)


def test_partition_count_scales_with_candidate_itemsets(spark, scratch, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.series.ROWS_PER_TASK", 500)
    lines_df = create_order_lines_df(
        spark,
        [[f"P{order}-{product}" for product in range(10)] for order in range(100)],
    )
    pairs_df = capture_checkpoint(
        lambda: find_frequent_itemsets(lines_df, 1, 2, scratch),
        "product_0",
        "product_1",
        "order_count",
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4500 and max(partition_sizes) < 600


@pytest.mark.parametrize("chunk_size", [6, 100])
def test_itemset_counts_are_exact_for_skewed_products(
    spark, scratch, baskets, monkeypatch, chunk_size
):
    monkeypatch.setattr("tillhouse.reports.baskets._HOT_PRODUCT_BASKETS", 8)
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(basket, size)
    )
    result = collect_rows(
        find_frequent_itemsets(
            create_order_lines_df(spark, baskets), 4, 3, scratch, chunk_size
        )
    )
    assert to_multiset(
        (tuple(itemset), count) for itemset, count in result
    ) == to_multiset(row for row in counts.items() if row[1] >= 4)


def test_overlapping_large_baskets_apply_partial_top_k_before_shuffle(spark, scratch):
    incidence_matrix = np.random.default_rng(0).random((24, 1600)) < 0.5
    baskets = [
        [f"P{product:04}" for product in np.flatnonzero(row)]
        for row in incidence_matrix
    ]
    copurchases_df = find_top_copurchases(
        Baskets.of(create_order_lines_df(spark, baskets), scratch), 5
    )
    pair_counts = incidence_matrix.T.astype(float) @ incidence_matrix - 99 * np.eye(
        1600
    )
    top_indices = np.argsort(-pair_counts, kind="stable")[:, :5]
    expected = [
        (f"P{a:04}", f"P{b:04}", int(pair_counts[a, b]), rank + 1)
        for (a, rank), b in np.ndenumerate(top_indices)
    ]
    assert to_multiset(copurchases_df) == to_multiset(expected)
    stages = get_executed_plan(copurchases_df).split("Exchange")
    stages_with_pairs = [
        stage for stage in stages if "stack(2, member" in stage and ".mask" in stage
    ]
    assert stages_with_pairs and all(
        "row_number(), 6, Partial" in stage for stage in stages_with_pairs
    )
