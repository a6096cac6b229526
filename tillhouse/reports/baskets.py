"""Market basket analysis. All counts are exact, and no baskets are excluded.

The number of pairs is quadratic in basket size, and the data can be skewed: one order ID may hold many of the lines.

For top co-purchases, up to 63 of the largest baskets are treated as *giant baskets*. Each is assigned one bit, and each
product gets a bitmask of the giant baskets that contain it, so a bitwise AND gives those shared by two products.
Distinct masks are compared in blocks, and each task emits only the top matches per mask. For frequent itemsets, each
product's largest baskets are skipped during candidate generation. The remaining items in large baskets are paired in
blocks, which distributes the work but is still quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    asc,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import semi_join, anti_join, lookup_join, union_all
from tillhouse.operators.pairs import (
    CHUNK_SIZE,
    collect_chunks,
    is_chunked,
    generate_group_pairs,
    with_chunk_counts,
)
from tillhouse.operators.series import repartition_for_explode
from tillhouse.operators.winners import top_n_per_key
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source

MASK_BITS = 63
# A single co-occurrence is not evidence of an association between two products.
_MIN_PAIR_ORDERS = 2
# Products in more baskets than this are hot keys. The threshold is high enough that only a few can qualify.
_HOT_PRODUCT_BASKETS = 500_000


@dataclass(frozen=True)
class Baskets:
    """Baskets stored as bounded-size arrays (``ordinary``) or, for ``giants``, as per-product bitmasks (``masks``)."""

    ordinary: DataFrame
    masks: DataFrame
    giants: list[str]

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        scratch: Scratch,
        max_giants: int = MASK_BITS,
        chunk_size: int = CHUNK_SIZE,
    ) -> Baskets:
        """Group lines by order. Encode the ``max_giants`` largest oversized baskets as bitmasks and chunk the rest."""
        lines = lines.select("order_id", "product_id").dropna()
        oversized = _find_oversized_orders(
            _get_large_order_lines(lines, chunk_size, scratch), chunk_size
        )
        largest_ids = [
            row.order_id
            for row in oversized.orderBy(*_order_by_size_desc()).take(max_giants + 1)
        ]
        giant_ids = largest_ids[:max_giants]
        remaining_lines = lines.filter(~col("order_id").isin(giant_ids))
        if len(largest_ids) > max_giants:
            remaining_lines = with_chunk_counts(
                remaining_lines, ["order_id"], chunk_size
            )
        ordinary = scratch.save(
            collect_chunks(remaining_lines, ["order_id"], "product_id")
        )
        return cls(
            ordinary,
            build_giant_basket_masks(lines, "product_id", giant_ids),
            giant_ids,
        )

    def count(self) -> int:
        """Return the total number of baskets."""
        orders = self.ordinary.select("order_id")
        return (
            orders.distinct() if is_chunked(self.ordinary) else orders
        ).count() + len(self.giants)

    def per_product(self) -> DataFrame:
        """Return each ``product_id`` with the number of ``baskets`` that contain it."""
        ordinary_counts = self.ordinary.select(
            explode("members").alias("product_id"), lit(1).alias("baskets")
        )
        giant_counts = self.masks.select(
            "product_id", bit_count("mask").alias("baskets")
        )
        return (
            ordinary_counts.unionByName(giant_counts)
            .groupBy("product_id")
            .agg(F.sum("baskets").alias("baskets"))
        )

    def plus_giants(
        self, itemsets: DataFrame, product_columns: Sequence[str]
    ) -> DataFrame:
        """Add the number of giant baskets containing each itemset to its ``order_count``."""
        if not self.giants:
            return itemsets
        with_masks = itemsets
        for column in product_columns:
            with_masks = lookup_join(
                with_masks, self.masks.toDF(column, f"{column}_mask"), column
            )
        shared_mask = reduce(
            lambda left, right: left.bitwiseAND(right),
            [col(f"{name}_mask") for name in product_columns],
        )
        order_count = col("order_count") + zero_if_null(bit_count(shared_mask))
        return with_masks.withColumn("order_count", order_count).select(
            *itemsets.columns
        )


def explode_mask_bits(df: DataFrame, mask_column: str) -> DataFrame:
    """Explode each row into one row per ``bit`` set in its mask."""
    bits = sequence(lit(0), lit(MASK_BITS - 1))
    return df.withColumn("bit", explode(bits)).filter(getbit(mask_column, "bit") == 1)


def is_lowest_shared_bit(shared_mask: Column) -> Column:
    """Check whether ``bit`` is the lowest bit shared by two masks, so that each pair is emitted only once."""
    return shared_mask.bitwiseAND(expr("shiftleft(1L, bit) - 1")) == 0


def build_giant_basket_masks(
    df: DataFrame, column: str, giant_ids: list[str]
) -> DataFrame:
    """For each value of ``column`` found in a giant basket, build a ``mask`` of the giant baskets that contain it."""
    giant_no = array_position(
        lit(giant_ids).cast("array<string>"), col("order_id")
    ).cast("int")
    mask = bit_or(expr("shiftleft(1L, giant_no - 1)")).alias("mask")
    return (
        df.filter(col("order_id").isin(giant_ids))
        .withColumn("giant_no", giant_no)
        .groupBy(column)
        .agg(mask)
    )


def products_bought_together(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Rank each product's most frequent co-purchases, with confidence and lift.

    ``confidence`` is the fraction of the product's baskets that also contain the other product, and ``lift`` is the
    ratio of that fraction to the one expected by chance.
    """
    baskets = Baskets.of(
        open_source(spark, source).read("order_items_fact"), Scratch(spark)
    )
    basket_counts = baskets.per_product()
    copurchases = lookup_join(
        find_top_copurchases(baskets, count), basket_counts, "product_id"
    )
    copurchases = lookup_join(
        copurchases,
        basket_counts.toDF("other_product_id", "other_baskets"),
        "other_product_id",
    )
    confidence = col("order_count") / col("baskets")
    lift = confidence * baskets.count() / col("other_baskets")
    return copurchases.select(
        "product_id",
        "rank_no",
        "other_product_id",
        "order_count",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Find all frequent itemsets as candidates for product bundles.

    An itemset is frequent if at least ``min_orders`` baskets contain it. Subsets of larger itemsets are also returned.
    """
    lines = open_source(spark, source).read("order_items_fact")
    return find_frequent_itemsets(lines, min_orders, max_size, Scratch(spark)).select(
        array_join("products", ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        "order_count",
    )


def find_top_copurchases(baskets: Baskets, top_n: int) -> DataFrame:
    """Return each product's ``top_n`` co-purchases by shared baskets (``order_count``), requiring at least two."""
    pairs = generate_group_pairs(baskets.ordinary, ["order_id"]).select(
        "member", "other", lit(1).alias("baskets")
    )
    if len(baskets.giants) >= _MIN_PAIR_ORDERS:
        pairs = pairs.unionByName(
            _find_top_giant_basket_pairs(baskets.masks, top_n).withColumn(
                "baskets", lit(0)
            )
        )
    pair_counts = _count_itemsets(
        pairs,
        ["member", "other"],
        _estimate_pair_count(baskets.ordinary),
        _collect_hot_products(baskets.per_product()),
    )
    frequent_pairs = baskets.plus_giants(pair_counts, ["member", "other"]).filter(
        col("order_count") >= _MIN_PAIR_ORDERS
    )
    symmetric_pairs = stack(lit(2), "member", "other", "other", "member").alias(
        "product_id", "other_product_id"
    )
    sort_order = [desc("order_count"), "other_product_id"]
    return top_n_per_key(
        frequent_pairs.select(symmetric_pairs, "order_count"),
        ["product_id"],
        sort_order,
        top_n,
    )


def find_frequent_itemsets(
    lines: DataFrame,
    min_orders: int,
    max_size: int,
    scratch: Scratch,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return itemsets of two to ``max_size`` ``products`` found in at least ``min_orders`` baskets, as sorted arrays.

    Itemsets grow one product at a time, Apriori-style: within a basket, two frequent itemsets that differ only in
    their last product form a candidate. Up to ``min_orders - 1`` of each product's largest oversized baskets are
    skipped. A frequent itemset is still generated from its smallest basket, and skipped baskets are counted afterwards.
    """
    lines = lines.select("order_id", "product_id").dropna()
    basket_counts = lines.groupBy("product_id").agg(F.count("*").alias("baskets"))
    basket_counts = scratch.save(basket_counts.filter(col("baskets") >= min_orders))
    frequent_products = basket_counts.select("product_id")
    hot_products = _collect_hot_products(basket_counts)
    oversized = scratch.save(
        _find_oversized_orders(
            semi_join(
                _get_large_order_lines(lines, chunk_size, scratch), frequent_products
            ),
            chunk_size,
        )
    )
    lines = semi_join(lines, frequent_products)
    if has_oversized := not oversized.isEmpty():
        oversized_lines = scratch.save(
            lookup_join(lines, oversized, "order_id", "inner").distinct()
        )
        skipped = top_n_per_key(
            oversized_lines, ["product_id"], _order_by_size_desc(), min_orders - 1
        )
        skipped = scratch.save(skipped.select(*lines.columns))
        lines = with_chunk_counts(
            anti_join(lines.distinct(), skipped), ["order_id"], chunk_size
        )

    suffixes = scratch.save(collect_chunks(lines, ["order_id"], "product_id"))
    levels = []
    for size in range(2, max_size + 1):
        *prefix, left_column, right_column = product_columns = [
            f"product_{index}" for index in range(size)
        ]
        candidates = generate_group_pairs(
            suffixes, ["order_id", *prefix]
        ).withColumnsRenamed({"member": left_column, "other": right_column})
        itemset_counts = _count_itemsets(
            candidates.withColumn("baskets", lit(1)),
            product_columns,
            _estimate_pair_count(suffixes),
            hot_products,
        )
        if has_oversized:
            itemset_counts = _add_skipped_basket_counts(
                scratch.save(itemset_counts), product_columns, skipped, oversized_lines
            )
        frequent = scratch.save(itemset_counts.filter(col("order_count") >= min_orders))
        levels.append(
            frequent.select(array(*product_columns).alias("products"), "order_count")
        )
        if size == max_size or frequent.isEmpty():
            break
        frequent_candidates = semi_join(candidates, frequent.select(*product_columns))
        suffixes = scratch.save(
            collect_chunks(
                frequent_candidates, ["order_id", *prefix, left_column], right_column
            )
        )
    return union_all(levels)


def _count_itemsets(
    itemsets: DataFrame,
    product_columns: Sequence[str],
    estimated_rows: int,
    hot_products: list[str],
) -> DataFrame:
    """Sum ``baskets`` for each distinct itemset as ``order_count``.

    Most rows are unique, so map-side aggregation would only consume task memory; they are repartitioned first instead.
    Only itemsets made up entirely of ``hot_products`` can be too skewed for that, and there are few of those.
    """
    itemsets, parts = itemsets.select(*product_columns, "baskets"), []
    if len(hot_products) >= len(product_columns):
        is_hot = reduce(
            lambda left, right: left & right,
            [col(name).isin(hot_products) for name in product_columns],
        )
        itemsets, parts = itemsets.filter(~is_hot), [itemsets.filter(is_hot)]
    parts.append(
        repartition_for_explode(itemsets, *product_columns, size=estimated_rows)
    )
    return union_all(
        part.groupBy(*product_columns).agg(F.sum("baskets").alias("order_count"))
        for part in parts
    )


def _collect_hot_products(basket_counts: DataFrame) -> list[str]:
    return [
        row.product_id
        for row in basket_counts.filter(col("baskets") > _HOT_PRODUCT_BASKETS).collect()
    ]


def _estimate_pair_count(chunks: DataFrame) -> int:
    """Estimate the number of rows ``generate_group_pairs`` produces from the chunks."""
    size = F.size("members").cast("long")
    group_size = size * col("chunks") if is_chunked(chunks) else size
    return chunks.agg(zero_if_null(F.sum(size * (group_size - 1)))).first()[0] // 2


def _get_large_order_lines(
    lines: DataFrame, chunk_size: int, scratch: Scratch
) -> DataFrame:
    """Return lines of possibly oversized orders. The IDs are materialized so Spark knows if it can broadcast them."""
    large_order_ids = (
        lines.groupBy("order_id")
        .count()
        .filter(col("count") > chunk_size)
        .select("order_id")
    )
    return semi_join(lines, scratch.save(large_order_ids))


def _find_oversized_orders(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Return orders with more than ``chunk_size`` distinct products, with that count as ``size``."""
    sizes = lines.groupBy("order_id").agg(count_distinct("product_id").alias("size"))
    return sizes.filter(col("size") > chunk_size)


def _order_by_size_desc() -> list[Column]:
    return [desc("size"), asc("order_id")]


def _add_skipped_basket_counts(
    itemsets: DataFrame,
    product_columns: Sequence[str],
    skipped: DataFrame,
    oversized_lines: DataFrame,
) -> DataFrame:
    """Add to ``order_count`` the baskets that contain an itemset but were skipped for at least one of its products."""
    skipped_by_product = skipped.groupBy("product_id").agg(collect_list("order_id"))
    uncounted = itemsets
    for column in product_columns:
        uncounted = lookup_join(
            uncounted,
            skipped_by_product.toDF(column, f"{column}_skipped"),
            column,
            "inner",
        )
    skipped_order_ids = array_distinct(
        concat(*[f"{column}_skipped" for column in product_columns])
    )
    uncounted = uncounted.select(
        *product_columns, explode(skipped_order_ids).alias("order_id")
    )
    for column in product_columns:
        uncounted = semi_join(
            uncounted,
            oversized_lines.select("order_id", col("product_id").alias(column)),
        )
    combined = itemsets.union(uncounted.select(*product_columns, lit(1)))
    return combined.groupBy(*product_columns).agg(
        F.sum("order_count").alias("order_count")
    )


def _find_top_giant_basket_pairs(masks: DataFrame, top_n: int) -> DataFrame:
    """Return each product's top co-purchase pairs based on giant baskets alone.

    Any other pair that occurs only in giant baskets cannot rank in the overall top N. Products with the same mask have
    the same top co-purchases, so masks are compared instead of individual products.
    """
    eligible = masks.filter(bit_count("mask") >= _MIN_PAIR_ORDERS)
    # Keep one extra because a product may appear among the top matches for its own mask.
    lowest_ids = Scratch(masks.sparkSession).save(
        top_n_per_key(eligible, ["mask"], ["product_id"], top_n + 1)
    )
    distinct_masks = lowest_ids.filter(col("rank_no") == 1).select(
        struct("mask", "product_id").alias("kind")
    )
    mask_bits = explode_mask_bits(distinct_masks, "kind.mask")
    candidates = generate_group_pairs(
        collect_chunks(with_chunk_counts(mask_bits, ["bit"]), ["bit"], "kind"), ["bit"]
    )
    shared_mask = col("member.mask").bitwiseAND(col("other.mask"))
    candidates = candidates.filter(
        is_lowest_shared_bit(shared_mask) & (bit_count(shared_mask) >= _MIN_PAIR_ORDERS)
    )
    stack_columns = [
        "member.mask",
        "other.mask",
        "other.product_id",
        "other.mask",
        "member.mask",
        "member.product_id",
    ]
    symmetric_pairs = candidates.select(
        stack(lit(2), *stack_columns).alias("own_mask", "mask", "product_id")
    )
    mask_pairs = symmetric_pairs.union(
        distinct_masks.select(col("kind.mask").alias("own_mask"), "kind.*")
    )

    # The top products come from the masks whose lowest product IDs rank highest, so each task keeps only those masks.
    sort_order = [
        bit_count(col("own_mask").bitwiseAND(col("mask"))).desc(),
        "product_id",
    ]
    top_masks = top_n_per_key(mask_pairs, ["own_mask"], sort_order, top_n + 1).select(
        "own_mask", "mask"
    )
    top_products = top_n_per_key(
        lookup_join(top_masks, lowest_ids, "mask", "inner"),
        ["own_mask"],
        sort_order,
        top_n + 1,
    )
    pairs = lookup_join(
        eligible,
        top_products.select("own_mask", "product_id").toDF("mask", "partner"),
        "mask",
        "inner",
    )
    return pairs.filter(col("product_id") != col("partner")).select(
        least("product_id", "partner").alias("member"),
        greatest("product_id", "partner").alias("other"),
    )
