"""Tests that the models beat simple baselines on a holdout period and handle edge-case and empty inputs."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    collect_rows,
    run_sql,
    capture_checkpoint,
    write_partial_tables,
    get_shuffle_row_counts,
    write_tables,
)
from tillhouse import models
from tillhouse.defaults import HOLDOUT_DAY, REPEAT_CUTOFF_DAY
from tillhouse.jobs import load_reference_sql
from tillhouse.models import delivery, recommendations, repeat_purchase
from tillhouse.models.store import load_model
from tillhouse.reports import customer_rfm_scores
from tillhouse.sources.warehouse import open_source


def copy_shop_before(cutoff_day, source, output_dir):
    """Copy orders placed before the cutoff, plus all order items and products, and return the output path."""
    table_filters = {
        "order_fact": f"order_date < '{cutoff_day}'",
        "order_items_fact": "true",
        "product_dim": "true",
    }
    for name, condition in table_filters.items():
        pq.write_table(
            run_sql(source, f"FROM {name} WHERE {condition}"),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def get_purchases(source, early):
    products_by_customer = defaultdict(set)
    for customer, product, is_early in collect_rows(
        run_sql(source, load_reference_sql(models.product_recommendations, "purchases"))
    ):
        if is_early == early:
            products_by_customer[customer].add(product)
    return products_by_customer


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, medium_shop):
    result_df = models.customer_segments(spark, medium_shop)
    rfm_scores = run_sql(medium_shop, load_reference_sql(customer_rfm_scores))
    assert to_multiset(result_df.drop("segment")) == to_multiset(
        rfm_scores.select(range(4))
    )

    customers = result_df.orderBy("revenue", "customer_id").toPandas()
    features = np.c_[
        customers.recency_days,
        np.log1p(customers.order_count),
        np.log1p(customers.revenue.clip(lower=0)),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    indices = np.arange(len(features))
    segments = customers.segment.to_numpy()
    quintiles = indices * 5 // len(features)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.97
    assert (
        compute_squared_distances(segments)[indices, segments].sum()
        <= 0.8 * compute_squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_repeat_purchase_model_beats_baseline_without_leakage(
    spark, medium_shop, tmp_path, target, warehouse
):
    result_df = models.repeat_purchase_model(spark, medium_shop)
    scored = result_df.toPandas()
    labels = scored.ordered_again.astype(float)
    assert ((scored.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)

    train_source = copy_shop_before(REPEAT_CUTOFF_DAY, medium_shop, tmp_path)
    models.repeat_purchase_model(spark, train_source, target)
    orders_df = open_source(spark, train_source).read("order_fact")
    rescored_df = repeat_purchase.score(
        load_model(warehouse, repeat_purchase.MODEL), orders_df, REPEAT_CUTOFF_DAY
    )
    assert to_multiset(rescored_df.drop("ordered_again")) == to_multiset(
        result_df.drop("ordered_again")
    )


@pytest.mark.parametrize("shop", ["odd", "empty"])
def test_every_pre_cutoff_customer_gets_a_probability_and_a_segment(
    spark, request, shop
):
    source = request.getfixturevalue(shop)
    labels_sql = load_reference_sql(models.repeat_purchase_model, "repeat_purchases")
    scored_df = models.repeat_purchase_model(spark, source).where(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(scored_df.drop("probability")) == to_multiset(
        run_sql(source, labels_sql)
    )
    segmented_df = models.customer_segments(spark, source).where(
        "segment BETWEEN 0 AND 4"
    )
    assert to_multiset(segmented_df.drop("segment")) == to_multiset(
        run_sql(source, load_reference_sql(customer_rfm_scores)).select(range(4))
    )


def test_delivery_model_beats_median_baseline(spark, medium_shop, target, warehouse):
    result_df = models.delivery_days_model(spark, medium_shop, target)
    median_days = run_sql(
        medium_shop,
        load_reference_sql(models.delivery_days_model, "median_delivery_days"),
    )
    delivered = result_df.dropna(subset="actual_days").toPandas()
    mae = (delivered.predicted_days - delivered.actual_days).abs().mean()
    assert (
        mae
        <= 0.7 * (delivered.actual_days - collect_rows(median_days)[0][0]).abs().mean()
    )

    holdout_df = (
        open_source(spark, medium_shop)
        .read("order_fact")
        .where("order_date >= '2024-04-01'")
    )
    rescored_df = delivery.score(
        load_model(warehouse, delivery.MODEL_NAME),
        holdout_df.drop("delivery_date", "shipping_date"),
    )
    assert to_multiset(rescored_df.select("order_id", "predicted_days")) == to_multiset(
        result_df.select("order_id", "predicted_days")
    )


@pytest.mark.parametrize("shop", ["odd", "empty"])
def test_every_holdout_order_gets_a_delivery_prediction(spark, request, shop):
    source = request.getfixturevalue(shop)
    actuals_sql = load_reference_sql(models.delivery_days_model, "actual_delivery_days")
    predictions_df = models.delivery_days_model(spark, source).where(
        "predicted_days BETWEEN 0 AND 1000"
    )
    assert to_multiset(predictions_df.drop("predicted_days")) == to_multiset(
        run_sql(source, actuals_sql)
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_shop, tmp_path
):
    train = get_purchases(medium_shop, early=True)
    holdout = get_purchases(medium_shop, early=False)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[c].intersection(
                [p for p in popularity_ranking if p not in train[c]][:10]
            )
        )
        for c in train
    )
    result = collect_rows(models.product_recommendations(spark, medium_shop))
    assert (
        sum(product in holdout[customer] for customer, _, product in result)
        >= 1.5 * baseline_hits
    )
    train_source = copy_shop_before(HOLDOUT_DAY, medium_shop, tmp_path)
    assert to_multiset(
        models.product_recommendations(spark, train_source)
    ) == to_multiset(result)


@pytest.fixture
def shop_with_giants(tmp_path):
    """Write a skewed dataset: typical orders plus three that each have hundreds of products and multiple customers."""
    rng = Random(1)
    baskets = [
        range(280),
        range(30, 315),
        range(20, 320),
        *[rng.sample(range(260, 318), 4) for _ in range(150)],
    ]
    buyers_per_order = [
        range(30),
        range(20, 45),
        [0, 70],
        *[[rng.randrange(10, 60)] for _ in range(150)],
    ]
    order_date = datetime(2024, 1, 1)
    orders = [
        ("1", f"SO{i}", str(buyer), 1.0, order_date, *[None] * 9)
        for i, buyers in enumerate(buyers_per_order)
        for buyer in buyers
    ]
    order_items = [
        (f"SO{i}", f"P{product}", 1, 1.0)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    return write_tables(
        tmp_path, {"order_fact": orders, "order_items_fact": order_items}
    )


@pytest.mark.parametrize("shop", ["odd", "small_shop", "shop_with_giants", "empty"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, request, shop):
    source = request.getfixturevalue(shop)
    purchases = get_purchases(source, early=True)
    result = collect_rows(models.product_recommendations(spark, source))
    candidates = {
        customer: set().union(*purchases.values()) - products
        for customer, products in purchases.items()
    }
    expected_ranks = [
        (customer, rank + 1)
        for customer in purchases
        for rank in range(min(10, len(candidates[customer])))
    ]
    assert to_multiset(row[:2] for row in result) == to_multiset(expected_ranks)
    assert len(
        {
            (customer, product)
            for customer, _, product in result
            if product in candidates[customer]
        }
    ) == len(result)


@pytest.mark.parametrize("shop", ["shop_with_giants", "small_shop"])
def test_every_purchase_contributes_to_scores_regardless_of_order_size(
    spark, request, shop
):
    source = request.getfixturevalue(shop)
    train_orders_sql = f"SELECT order_id FROM order_fact WHERE order_date < '{HOLDOUT_DAY}' AND customer_id IS NOT NULL"
    order_items_sql = f"FROM order_items_fact WHERE product_id IS NOT NULL AND order_id IN ({train_orders_sql})"
    cooccurrences = defaultdict(Counter)
    purchases = get_purchases(source, early=True)
    for (basket,) in collect_rows(
        run_sql(
            source,
            f"SELECT list(DISTINCT product_id) {order_items_sql} GROUP BY order_id",
        )
    ):
        for product in basket:
            cooccurrences[product].update(other for other in basket if other != product)
    neighbors = {
        p: sorted((-n, other) for other, n in counts.items() if n >= 2)[:20]
        for p, counts in cooccurrences.items()
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    expected = []
    for customer, products in purchases.items():
        scores = Counter()
        for product in products:
            scores.update(
                {
                    other: math.ceil(-neg_count / buyer_counts[product] * 10**9)
                    for neg_count, other in neighbors[product]
                }
            )
        ranked = sorted(
            buyer_counts.keys() - products,
            key=lambda p: (-scores[p], 0 if scores[p] else -buyer_counts[p], p),
        )
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(ranked[:10], start=1)
        ]
    assert to_multiset(models.product_recommendations(spark, source)) == to_multiset(
        expected
    )


def test_score_aggregation_does_not_shuffle_individual_contributions(spark, tmp_path):
    rng = Random(3)
    customers = [str(n) for n in range(400)]
    order_items = [
        (customer, f"P{product}")
        for customer in customers
        for product in rng.sample(range(300), 25)
    ]
    source = write_partial_tables(
        tmp_path,
        order_fact=[
            "order_id customer_id order_date",
            *[(key, key, datetime(2024, 1, 1)) for key in customers],
        ],
        order_items_fact=["order_id product_id", *order_items],
    )
    ranked_df = capture_checkpoint(
        lambda: models.product_recommendations(spark, source),
        "customer_id",
        "rank_no",
        "product_id",
    )
    assert 0 < max(get_shuffle_row_counts(ranked_df)) <= len(order_items)


@pytest.mark.parametrize("shop", ["shop_with_giants", "small_shop"])
def test_many_products_threshold_does_not_affect_recommendations(
    spark, request, monkeypatch, shop
):
    source = request.getfixturevalue(shop)
    expected = to_multiset(models.product_recommendations(spark, source))
    monkeypatch.setattr(recommendations, "_MANY_PRODUCTS", 10)
    assert to_multiset(models.product_recommendations(spark, source)) == expected


def test_duplicate_order_items_do_not_affect_recommendations(spark, tmp_path):
    baskets = {"1": "AZ" * 200, "2": "AZ", "3": "A", "4": "B", "5": "B", "6": "B"}
    source = write_partial_tables(
        tmp_path,
        order_fact=[
            "order_id customer_id order_date",
            *[(key, key, datetime(2024, 1, 1)) for key in baskets],
        ],
        order_items_fact=[
            "order_id product_id",
            *[(key, product) for key in baskets for product in baskets[key]],
        ],
    )
    assert to_multiset(
        models.product_recommendations(spark, source).where("customer_id = '3'")
    ) == to_multiset([("3", 1, "Z"), ("3", 2, "B")])


@pytest.mark.parametrize(
    ("shop", "error_ratio"), [("large_shop", 0.9), ("medium_shop", 1.1), ("odd", None)]
)
def test_demand_forecast_meets_error_bound_without_leakage(
    spark, request, tmp_path, shop, error_ratio
):
    source = request.getfixturevalue(shop)
    demand_sql = load_reference_sql(models.demand_forecast, "actual_and_recent_demand")
    result = collect_rows(models.demand_forecast(spark, source))
    recent_means = collect_rows(run_sql(source, demand_sql))
    assert to_multiset(row[:3] for row in result if row[3] >= 0) == to_multiset(
        row[:3] for row in recent_means
    )
    if error_ratio:
        model_error, baseline_error = (
            sum(abs(row[3] - row[2]) for row in rows) for rows in (result, recent_means)
        )
        assert model_error <= error_ratio * baseline_error
    train_only_forecast_df = models.demand_forecast(
        spark, copy_shop_before(HOLDOUT_DAY, source, tmp_path)
    )
    assert to_multiset(train_only_forecast_df.drop("actual_units")) == to_multiset(
        (*row[:2], row[3]) for row in result
    )
