"""Recommend products using item-based collaborative filtering on co-purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.defaults import HOLDOUT_DAY
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import semi_join, anti_join, lookup_join, union_all
from tillhouse.operators.running import with_row_number, with_preceding_sum
from tillhouse.operators.series import replicate_rows, repartition_for_explode
from tillhouse.operators.winners import top_n_per_key
from tillhouse.reports.baskets import (
    Baskets,
    build_giant_basket_masks,
    is_lowest_shared_bit,
    find_top_copurchases,
    explode_mask_bits,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Votes are scaled to integers so that sums, and therefore ranks, don't depend on row order.
_VOTE_SCALE = 10**9
# Votes for customers with more products than this are aggregated across multiple tasks.
_MANY_PRODUCTS = 10_000


def product_recommendations(
    spark: SparkSession,
    source: str,
    holdout_day: date = HOLDOUT_DAY,
    count: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Rank the products each customer is most likely to buy, excluding those they bought before ``holdout_day``.

    Uses item-based nearest neighbours. Each purchased product votes for its most frequent co-purchases, weighted by
    the share of its buyers who ordered them together. Popular products fill any remaining slots.

    All purchases have equal weight. A giant basket may be linked to many customers, so it isn't exploded per customer:
    customers with the same giant baskets form a group, and buyer counts and votes are computed once per group.
    """
    warehouse = open_source(spark, source)
    scratch = Scratch(spark)
    training_orders = warehouse.read("order_fact", where=col("order_day") < holdout_day)
    orders = training_orders.select("order_id", "customer_id").dropna().distinct()
    order_items = semi_join(
        warehouse.read("order_items_fact"), orders.select("order_id").distinct()
    )
    baskets = Baskets.of(
        scratch.save(order_items.select("order_id", "product_id")), scratch
    )
    customer_masks = build_giant_basket_masks(
        orders, "customer_id", baskets.giants
    ).toDF("customer_id", "own_mask")

    def exclude_giant_basket_purchases(pairs: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(pairs, customer_masks, "customer_id"),
            baskets.masks,
            "product_id",
        ).filter(_shares_no_giant_basket())

    ordinary_purchases = lookup_join(orders, baskets.ordinary, "order_id", "inner")
    ordinary_purchases = ordinary_purchases.select(
        "customer_id", explode("members").alias("product_id")
    ).distinct()
    purchases = scratch.save(
        exclude_giant_basket_purchases(ordinary_purchases).select(
            *_CUSTOMER_PRODUCT_KEY
        )
    )
    group_purchases = _get_group_purchases(customer_masks, baskets.masks)
    popularity = _rank_by_popularity(purchases, group_purchases, scratch)
    neighbour_votes = scratch.save(
        _compute_neighbour_votes(baskets, popularity, neighbours)
    )

    skewed_customers = (
        purchases.groupBy("customer_id").count().filter(col("count") > _MANY_PRODUCTS)
    )
    bulk_buyers = scratch.save(
        union_all([skewed_customers, customer_masks]).select("customer_id")
    )
    bulk_purchases = semi_join(purchases, bulk_buyers)
    if baskets.giants:
        group_scores = _rank_group_scores(
            _score_candidates(group_purchases, neighbour_votes, "own_mask"), scratch
        )
        group_candidates = _get_group_candidates(
            customer_masks, bulk_purchases, group_scores, count
        )
        bulk_scores = exclude_giant_basket_purchases(
            _score_candidates(
                bulk_purchases, neighbour_votes, "customer_id", group_candidates
            )
        )
        bulk_scores = lookup_join(bulk_scores, group_scores, ["own_mask", "product_id"])
        bulk_scores = bulk_scores.withColumn(
            "score", col("score") + zero_if_null("group_score")
        )
    else:
        bulk_scores = _score_candidates(bulk_purchases, neighbour_votes, "customer_id")
    regular_scores = _score_within_partitions(
        anti_join(purchases, bulk_buyers),
        neighbour_votes,
        purchases.count() * neighbours,
    )
    rank_order = [desc("score"), "product_id"]
    recommendations = union_all(
        top_n_per_key(scores, ["customer_id"], rank_order, count)
        for scores in (bulk_scores, regular_scores)
    )
    recommendations = scratch.save(
        recommendations.select("customer_id", "rank_no", "product_id")
    )
    return recommendations.unionByName(
        _get_popular_fallbacks(
            union_all([purchases, customer_masks]),
            recommendations,
            popularity,
            count,
            scratch,
        )
    )


def _get_group_purchases(
    customer_masks: DataFrame, product_masks: DataFrame
) -> DataFrame:
    """Return one row per group and product in its giant baskets, with ``own_mask``, ``buyers`` and product ``mask``."""
    groups = explode_mask_bits(
        customer_masks.groupBy("own_mask").agg(F.count("*").alias("buyers")), "own_mask"
    )
    is_first_match = is_lowest_shared_bit(col("own_mask").bitwiseAND(col("mask")))
    return lookup_join(
        explode_mask_bits(product_masks, "mask"),
        groups,
        "bit",
        "inner",
        only_if=[is_first_match],
    ).drop("bit")


def _rank_by_popularity(
    purchases: DataFrame, group_purchases: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each product with its ``buyers`` count, ``mask`` and popularity rank (``place``)."""
    by_product = union_all(
        [purchases.withColumn("buyers", lit(1)), group_purchases]
    ).groupBy("product_id")
    buyer_counts = by_product.agg(
        F.sum("buyers").alias("buyers"), F.max("mask").alias("mask")
    )
    return with_row_number(
        buyer_counts, "place", scratch, [desc("buyers"), "product_id"]
    )


def _compute_neighbour_votes(
    baskets: Baskets, popularity: DataFrame, neighbours: int
) -> DataFrame:
    """Compute each product's weighted ``vote`` for each of its nearest neighbours."""
    copurchases = find_top_copurchases(baskets, neighbours).join(
        popularity, "product_id"
    )
    vote = ceil(col("order_count") / col("buyers") * _VOTE_SCALE)
    return copurchases.select("product_id", "other_product_id", vote.alias("vote"))


def _score_candidates(
    purchases: DataFrame,
    neighbour_votes: DataFrame,
    owner_col: str,
    *extra_votes: DataFrame,
) -> DataFrame:
    """Sum the votes for each unpurchased product by ``owner_col``, which identifies a customer or a group."""
    votes = lookup_join(purchases, neighbour_votes, "product_id", "inner").withColumn(
        "product_id", col("other_product_id")
    )
    return _sum_votes(union_all([votes, purchases, *extra_votes]), owner_col)


def _score_within_partitions(
    purchases: DataFrame, neighbour_votes: DataFrame, max_votes: int
) -> DataFrame:
    """Like ``_score_candidates``, for customers whose votes fit in one task. Output stays partitioned by customer.

    Each purchase is shuffled as one row holding all its product's votes. Exploding and summing need no further shuffle.
    """
    vote_arrays = neighbour_votes.groupBy("product_id").agg(
        collect_list("other_product_id").alias("others"),
        collect_list("vote").alias("votes"),
    )
    partitioned = repartition_for_explode(
        lookup_join(purchases, vote_arrays, "product_id"), "customer_id", size=max_votes
    )
    purchase_marker = struct(
        col("product_id").alias("others"), lit(None).cast("long").alias("votes")
    )
    entries = when(isnull("others"), array(purchase_marker)).otherwise(
        array_append(arrays_zip("others", "votes"), purchase_marker)
    )
    return _sum_votes(
        partitioned.select("customer_id", inline(entries).alias("product_id", "vote")),
        "customer_id",
    )


def _sum_votes(votes: DataFrame, owner_col: str) -> DataFrame:
    """Sum votes into a ``score`` per owner and product, excluding purchased products (marked by a null ``vote``)."""
    scores = votes.groupBy(owner_col, "product_id").agg(
        F.sum("vote").alias("score"), bool_or(isnull("vote")).alias("is_owned")
    )
    return scores.filter(~col("is_owned")).drop("is_owned")


def _rank_group_scores(scores: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each product's ``group_score`` and its rank (``place``) within the group."""
    ranked = with_preceding_sum(
        scores, ["own_mask"], [desc("score"), "product_id"], scratch, ahead=lit(1)
    )
    rank = (col("ahead") + 1).alias("place")
    return ranked.select(
        "own_mask", "product_id", col("score").alias("group_score"), rank
    )


def _get_group_candidates(
    customer_masks: DataFrame, purchases: DataFrame, group_scores: DataFrame, count: int
) -> DataFrame:
    """Return zero-vote rows for the group's top products that could reach each member's top ``count``."""
    purchase_counts = purchases.groupBy("customer_id").count()
    depths = customer_masks.join(purchase_counts, "customer_id", "left").withColumn(
        "depth", zero_if_null("count") + count
    )
    candidates = lookup_join(
        replicate_rows(depths, "depth", "place"),
        group_scores,
        ["own_mask", "place"],
        "inner",
    )
    return candidates.select(*_CUSTOMER_PRODUCT_KEY, lit(0).alias("vote"))


def _get_popular_fallbacks(
    purchases: DataFrame,
    recommendations: DataFrame,
    popularity: DataFrame,
    count: int,
    scratch: Scratch,
) -> DataFrame:
    """Return popular products for customers with too few recommendations, ranked after the existing ones.

    For a customer with n purchased products, the top n + ``count`` contain at least ``count`` unpurchased ones, so only those are considered.
    """
    complete_customers = recommendations.filter(col("rank_no") == count).select(
        "customer_id"
    )
    exclusions = scratch.save(
        anti_join(union_all([purchases, recommendations]), complete_customers)
    )
    fallback_customers = exclusions.groupBy("customer_id").agg(
        (F.count("product_id") - F.count("rank_no") + count).alias("depth"),
        F.count("rank_no").alias("voted"),
        zero_if_null(F.max("own_mask")).alias("own_mask"),
    )
    eligible_products = _rank_outside_giant_baskets(
        popularity, fallback_customers, scratch
    )
    candidates = lookup_join(
        replicate_rows(fallback_customers, "depth", "place"),
        eligible_products,
        ["own_mask", "place"],
        "inner",
    )
    fallbacks = top_n_per_key(
        candidates.join(exclusions, _CUSTOMER_PRODUCT_KEY, "left_anti"),
        ["customer_id"],
        ["place"],
        count,
    )
    rank_no = (col("rank_no") + col("voted")).cast("int")
    return fallbacks.filter(rank_no <= count).select(
        *_CUSTOMER_PRODUCT_KEY, rank_no.alias("rank_no")
    )


def _rank_outside_giant_baskets(
    popularity: DataFrame, fallback_customers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Re-rank popular products per ``own_mask`` to the required depth, excluding those in its giant baskets."""
    global_ranking = popularity.select(
        lit(0).cast("long").alias("own_mask"), "place", "product_id"
    )
    masked_count = popularity.filter(isnotnull("mask")).count()
    if not masked_count:
        return global_ranking
    depths = (
        fallback_customers.filter(col("own_mask") != 0)
        .groupBy("own_mask")
        .agg((F.max("depth") + masked_count).alias("depth"))
    )
    eligible_products = lookup_join(
        replicate_rows(depths, "depth", "place"), popularity, "place", "inner"
    ).filter(_shares_no_giant_basket())
    reranked = with_preceding_sum(
        eligible_products, ["own_mask"], ["place"], scratch, ahead=lit(1)
    )
    return global_ranking.union(
        reranked.select("own_mask", col("ahead") + 1, "product_id")
    )


def _shares_no_giant_basket() -> Column:
    return zero_if_null(col("own_mask").bitwiseAND(col("mask"))) == 0
