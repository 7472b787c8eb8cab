"""Compare market basket analyses with brute-force results on data that includes two very large orders."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest

from storetally.analytics.anchors import product_pagerank
from storetally.analytics.baskets import find_co_purchased_pairs, find_frequent_itemsets
from tests.rows import assert_rows, line, collect_rows, table


@pytest.fixture(scope="module")
def baskets():
    rng = Random(3)
    products = [str(product_id) for product_id in range(30)]

    def generate_baskets():
        small_baskets = [
            rng.sample(products[: rng.choice([6, 30])], rng.randint(1, 5))
            for _ in range(90)
        ]
        return [
            sorted(basket) for basket in (*small_baskets, products[:22], products[12:])
        ]

    return {
        "a": generate_baskets(),
        "b": generate_baskets()[:20],
        "singles": [["1"], ["2"]],
    }


@pytest.fixture(scope="module")
def order_lines(spark, baskets):
    lines = [
        line(str(order_id), product, brand=tag)
        for tag in baskets
        for order_id, basket in enumerate(baskets[tag])
        for product in basket
    ]
    ignored_lines = [
        line("0", "returned", -1),
        line("0", "free", 0),
        line("0", ""),
        line("", "1"),
        line(None, "2"),
    ]
    return table(spark, "order_lines", lines + lines[::4] + ignored_lines)


def support(baskets, size):
    return Counter(
        (tag, *items)
        for tag in baskets
        for basket in baskets[tag]
        for items in combinations(basket, size)
    )


@pytest.mark.parametrize(("min_orders", "tile"), [(2, 1000), (3, 4)])
def test_co_purchased_pairs_match_brute_force(baskets, order_lines, min_orders, tile):
    expected = [
        (*pair, order_count)
        for pair, order_count in support(baskets, 2).items()
        if order_count >= min_orders
    ]
    assert_rows(
        find_co_purchased_pairs(order_lines, min_orders, tile),
        "brand product_a product_b pair_orders",
        expected,
    )


def test_frequent_itemsets_match_brute_force(baskets, order_lines):
    expected = [
        (tag, ",".join(items), size, order_count)
        for size in (2, 3, 4)
        for (tag, *items), order_count in support(baskets, size).items()
        if order_count >= 3 and order_count * 100 >= 5 * len(baskets[tag])
    ]
    assert {size for _, _, size, _ in expected} == {2, 3, 4}
    itemsets_df = find_frequent_itemsets(order_lines, min_orders=3, min_support_pct=5)
    assert_rows(itemsets_df, "brand products set_size orders", expected)


@pytest.mark.parametrize(("iterations", "wide_basket"), [(20, 32), (3, 3)])
def test_pagerank_matches_brute_force(baskets, order_lines, iterations, wide_basket):
    expected = {}
    for tag in baskets:
        weights = defaultdict(Counter)
        for src, dst in (
            pair for basket in baskets[tag] for pair in permutations(basket, 2)
        ):
            weights[src][dst] += 1
        scores = {product: 1 / len(weights) for product in weights}
        for _ in range(iterations):
            contribs = {
                product: scores[product] / weights[product].total()
                for product in weights
            }
            scores = {
                product: 0.15 / len(weights)
                + 0.85
                * sum(contribs[other] * weight for other, weight in edges.items())
                for product, edges in weights.items()
            }
        expected |= {
            (tag, product, len(weights[product])): scores[product]
            for product in weights
        }

    actual = collect_rows(
        product_pagerank(order_lines, iterations, wide_basket),
        "brand",
        "product_id",
        "neighbours",
        "score",
    )
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, rel=1e-9)


def test_full_catalog_order_avoids_pair_explosion(spark):
    num_products = 30_000
    lines = [
        line(order_id, str(i))
        for i in range(num_products)
        for order_id in ("all", f"trio {i // 3}")
    ]
    lines_df = table(spark, "order_lines", lines)
    assert_rows(
        find_co_purchased_pairs(lines_df).groupBy("pair_orders").count(),
        "*",
        [(2, num_products)],
    )
    assert_rows(
        product_pagerank(lines_df, wide_basket=2).groupBy("neighbours").count(),
        "*",
        [(num_products - 1, num_products)],
    )
