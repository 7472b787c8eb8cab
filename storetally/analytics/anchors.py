"""Rank products by their centrality in the co-purchase graph (weighted PageRank).

The product graph is never materialized. Scores propagate from products to their baskets and back, which gives the
same result at a cost that is linear in the number of order lines rather than quadratic in basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.analytics.baskets import BASKET_KEYS, build_basket_items, largest_basket
from storetally.operators.joins import lookup_join, stack, tiled_join
from storetally.runtime import materialize, run_concurrently
from storetally.schemas import PRODUCT_KEY

DAMPING = 0.85
ITERATIONS_PER_CHECKPOINT = 2


def product_pagerank(
    order_lines: DataFrame, iterations: int = 20, wide_basket: int = 32
) -> DataFrame:
    """Return the PageRank ``score`` and ``neighbours`` count of every product that shares a basket with another."""
    items = build_basket_items(order_lines).where(F.col("size") > 1)
    neighbours, scores = run_concurrently(
        items.sparkSession,
        lambda: materialize(_neighbour_counts(items, wide_basket)),
        lambda: _pagerank_scores(items, iterations),
    )
    return neighbours.join(scores, list(PRODUCT_KEY))


def _pagerank_scores(items: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank by repeatedly summing contributions per basket and propagating each sum to the basket's products.

    On its own, this would add a self-loop for each of a product's baskets. To cancel them, each product also gets a
    correction group with an empty order id and a negative ``gain``. Only the scores are checkpointed inside the loop.
    """
    weights = items.groupBy(*PRODUCT_KEY).agg(
        F.sum(F.col("size") - 1).alias("weight"), F.count("*").alias("baskets")
    )
    uniform_scores = weights.groupBy("brand").agg(
        (1 / F.count("*")).alias("even_share")
    )
    products = materialize(lookup_join(weights, uniform_scores, ["brand"]))
    basket_edges = lookup_join(items, products, PRODUCT_KEY).withColumns(
        {"owner": F.lit(""), "gain": F.lit(1)}
    )
    correction_edges = products.withColumns(
        {"order_id": F.lit(""), "owner": F.col("product_id"), "gain": -F.col("baskets")}
    )
    edges = materialize(stack(basket_edges, correction_edges).drop("size", "baskets"))
    group_key = [*BASKET_KEYS, "owner"]
    next_score = (1 - DAMPING) * F.max("even_share") + DAMPING * F.sum(
        F.col("gain") * F.col("pooled")
    )
    scores = products.select(*PRODUCT_KEY, F.col("even_share").alias("score"))
    for iteration in range(1, iterations + 1):
        scored_edges = lookup_join(edges, scores, PRODUCT_KEY)
        group_sums = scored_edges.groupBy(*group_key).agg(
            F.sum(F.col("score") / F.col("weight")).alias("pooled")
        )
        scores = (
            lookup_join(edges, group_sums, group_key)
            .groupBy(*PRODUCT_KEY)
            .agg(next_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def _neighbour_counts(items: DataFrame, wide_basket: int) -> DataFrame:
    """Count the distinct other products that share a basket with each product.

    A product's largest basket is counted from its size and never expanded; its other baskets add only the
    neighbours missing from that one. Products in exactly the same wide baskets form a group (``circle``), keyed
    by two hashes of those baskets, whose extra neighbours are computed once for the whole group. Only baskets
    of at most ``wide_basket`` products are expanded per product.
    """
    is_wide = F.col("size") > wide_basket
    hashes = (
        F.bit_xor(F.when(is_wide, F.xxhash64(F.lit(seed), "order_id")))
        for seed in (1, 2)
    )
    products = materialize(
        items.groupBy(*PRODUCT_KEY).agg(
            largest_basket(), F.concat_ws("/", *hashes).alias("circle")
        )
    )
    other_baskets = lookup_join(items, products, PRODUCT_KEY).where(
        F.col("order_id") != F.col("largest.order_id")
    )
    members = items.select(*BASKET_KEYS, F.col("product_id").alias("other"))

    def find_extra_neighbours(baskets: DataFrame) -> DataFrame:
        pairs = (
            tiled_join(baskets, members, BASKET_KEYS)
            .withColumn("order_id", F.col("largest.order_id"))
            .distinct()
        )
        return lookup_join(pairs, members, [*BASKET_KEYS, "other"], "left_anti").drop(
            "order_id", "largest"
        )

    by_group = materialize(
        find_extra_neighbours(
            other_baskets.where(is_wide)
            .select(*BASKET_KEYS, "circle", "largest")
            .distinct()
        )
    )
    by_product = find_extra_neighbours(other_baskets.where(~is_wide).drop("size"))
    group_key = ["brand", "circle"]
    partial_counts = stack(
        products.select(*PRODUCT_KEY, (F.col("largest.size") - 1).alias("count")),
        lookup_join(products, by_group.groupBy(*group_key).count(), group_key),
        lookup_join(
            by_product, by_group, [*group_key, "other"], "left_anti"
        ).withColumn("count", F.lit(1)),
    )
    return partial_counts.groupBy(*PRODUCT_KEY).agg(F.sum("count").alias("neighbours"))
