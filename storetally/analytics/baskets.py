"""Market basket analysis: co-purchased pairs and frequent itemsets.

A *basket* is the set of distinct products bought in one order. A wholesale or test order can contain a whole
catalogue, so this module avoids generating all pairs within a basket, without excluding any basket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.measures import percent_or_zero, sum_measures
from storetally.functions.text import is_non_empty
from storetally.operators.joins import lookup_join, stack, tiled_join
from storetally.runtime import materialize
from storetally.schemas import PRODUCT_KEY

BASKET_KEYS = ("brand", "order_id")


def build_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return one row per basket and product, with the basket's ``size``."""
    purchases = order_lines.where(
        is_non_empty("order_id")
        & is_non_empty("product_id")
        & (F.col("line_item_quantity") > 0)
    )
    items = purchases.select(*BASKET_KEYS, "product_id").distinct()
    return materialize(
        lookup_join(
            items,
            items.groupBy(*BASKET_KEYS).agg(F.count("*").alias("size")),
            BASKET_KEYS,
        )
    )


def largest_basket() -> Column:
    """Return an aggregate over basket items that selects the ``size`` and ``order_id`` of the ``largest`` basket."""
    return F.max(F.struct("size", "order_id")).alias("largest")


def _basket_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("brand").agg(F.count_distinct("order_id").alias("baskets"))


def find_co_purchased_pairs(
    order_lines: DataFrame, min_orders: int = 2, tile_size: int = 1000
) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` baskets, with confidence and lift.

    If two products share two baskets, at least one of those is not the largest basket of either. So each product's
    largest basket is excluded from candidate generation (prefix filtering), then checked with one lookup per candidate.
    """
    if min_orders < 2:
        raise ValueError("Pairs must share at least two baskets.")
    items = build_basket_items(order_lines)
    multi_item_baskets = items.where(F.col("size") > 1)
    products = items.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("orders"), largest_basket()
    )
    prefixes = materialize(
        lookup_join(
            multi_item_baskets,
            products.where(F.col("orders") >= min_orders),
            PRODUCT_KEY,
        )
        .where(F.col("order_id") != F.col("largest.order_id"))
        .select(
            *BASKET_KEYS, F.struct("product_id", "orders", "largest").alias("product")
        )
    )
    candidates = (
        tiled_join(
            prefixes.withColumnRenamed("product", "a"),
            prefixes.withColumnRenamed("product", "b"),
            BASKET_KEYS,
            tile_size,
        )
        .where(F.col("a.product_id") < F.col("b.product_id"))
        .groupBy("brand", "a", "b")
        .agg(F.count("*").alias("found"))
    )

    # Only the smaller of the two excluded baskets can be shared, so check whether it contains the other product.
    smaller_basket = F.least("a.largest", "b.largest")
    other_product = F.when(
        F.col("a.largest") == smaller_basket, F.col("b.product_id")
    ).otherwise(F.col("a.product_id"))
    probes = candidates.withColumns(
        {"order_id": smaller_basket["order_id"], "product_id": other_product}
    )
    pairs = lookup_join(
        probes, multi_item_baskets, [*BASKET_KEYS, "product_id"], "left"
    ).select(
        "brand",
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        (F.col("found") + F.col("size").isNotNull().cast("int")).alias("pair_orders"),
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
    )
    pair_orders = F.col("pair_orders").cast("double")
    return lookup_join(
        pairs.where(F.col("pair_orders") >= min_orders),
        _basket_counts(items),
        ["brand"],
    ).select(
        *pairs.columns,
        (pair_orders / F.col("orders_a")).alias("confidence"),
        (
            pair_orders
            * F.col("baskets")
            / (F.col("orders_a").cast("double") * F.col("orders_b"))
        ).alias("lift"),
    )


def find_frequent_itemsets(
    order_lines: DataFrame,
    max_size: int = 4,
    min_orders: int = 5,
    min_support_pct: float = 0.5,
) -> DataFrame:
    """Return each brand's itemsets of two to ``max_size`` products that meet both minimum support thresholds.

    Itemsets grow one product at a time. Each row holds a frequent itemset and the suffix (``rest``) of a basket that
    contains it, pruned to products that can still extend it. Identical projected baskets are merged into one row.
    """
    items = build_basket_items(order_lines)
    multi_item_baskets = items.where(F.col("size") > 1)
    basket_counts = materialize(_basket_counts(items))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        has_min_support = (F.col("orders") >= min_orders) & (
            F.col("orders") * 100 >= F.col("baskets") * min_support_pct
        )
        return lookup_join(counts, basket_counts, ["brand"]).where(has_min_support)

    # A brand has at most (100 / min_support_pct) * average basket size frequent products, which bounds the suffix length.
    frequent_items = filter_frequent(
        multi_item_baskets.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("orders"))
    )
    suffixes = (
        lookup_join(multi_item_baskets, frequent_items, PRODUCT_KEY, "left_semi")
        .groupBy(*BASKET_KEYS)
        .agg(F.sort_array(F.collect_list("product_id")).alias("rest"))
        .select(
            "brand",
            F.array().cast("array<string>").alias("members"),
            "rest",
            F.lit(1).alias("orders"),
        )
    )

    itemsets_by_size = []
    for size in range(2, max_size + 1):
        suffixes = materialize(_extend_itemsets(suffixes))
        candidates = suffixes.select(
            "brand", "members", F.explode("rest").alias("product_id"), "orders"
        )
        itemsets = materialize(
            filter_frequent(
                candidates.groupBy("brand", "members", "product_id").agg(
                    *sum_measures("orders")
                )
            )
        )
        itemsets_by_size.append(itemsets)
        if size < max_size:
            frequent_extensions = itemsets.groupBy("brand", "members").agg(
                F.collect_list("product_id").alias("viable")
            )
            extensible = lookup_join(
                suffixes, frequent_extensions, ["brand", "members"]
            )
            suffixes = extensible.withColumn(
                "rest", F.array_intersect("rest", "viable")
            )

    return stack(*itemsets_by_size).select(
        "brand",
        F.concat_ws(",", "members", "product_id").alias("products"),
        (F.size("members") + 1).alias("set_size"),
        "orders",
        percent_or_zero("orders", "baskets").alias("support_pct"),
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset with each suffix product but the last, keeping the products after it as the new suffix."""
    exploded = suffixes.where(F.size("rest") > 1).withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.size("rest") - 1))
    )
    return exploded.groupBy(
        "brand",
        F.concat("members", F.slice("rest", F.col("place"), 1)).alias("members"),
        F.slice("rest", F.col("place") + 1, F.size("rest")).alias("rest"),
    ).agg(F.sum("orders").alias("orders"))
