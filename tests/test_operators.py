"""Tests for visit counting, attribution, tenant selection, and skew-resistant joins and rankings."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from storetally.operators.attribution import (
    enrich_with_product,
    lookup_product,
    with_insensitive_matching,
)
from storetally.operators.components import connected_components
from storetally.operators.joins import lookup_join, salted_join, tiled_join
from storetally.operators.ranking import last_row_per_key, running_total
from storetally.operators.tenants import select_brands, skipped_brands
from storetally.operators.visits import (
    count_visits_from_bitmaps,
    count_visits,
    build_visit_bitmaps,
)
from storetally.schemas import CARTS, PATH
from tests.rows import (
    BOLT,
    RING,
    TODAY,
    assert_rows,
    at,
    brand,
    fact,
    mapping_row,
    collect_rows,
    table,
    visit,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 7 END AS key"
    return spark.range(300, numPartitions=6).selectExpr(
        "if(id < 290, 'a', 'b') AS brand", key_expr, "id"
    )


@pytest.fixture(scope="module")
def details(spark):
    return spark.range(24).selectExpr(
        "'a' AS brand", "nullif(id % 6, 5) AS key", "id AS detail"
    )


@pytest.fixture(scope="module")
def brands(spark):
    rows = [
        brand("a", 0),
        brand("b", 1, brand_name="Bee"),
        brand("c", 2, shop_name="", db_database=None),
    ]
    return table(spark, "brands", rows)


def test_count_visits_deduplicates_boundary_session_ids(spark):
    ids = [0, 1, 63, 64, 127, -1, -64, -65, 2**63 - 1, -(2**63)]
    visits = [
        visit(session_id=session_id, brand=tag, cart=session_id % 2 == 1 or None)
        for session_id in ids
        for tag in "ab"
    ]
    sessions_df = table(spark, "store_sessions", visits * 3).repartition(5)
    assert_rows(
        count_visits(sessions_df),
        f"brand sessions {CARTS}",
        [("a", 10, 6), ("b", 10, 6)],
    )


def test_bitmaps_of_overlapping_batches_merge_without_double_counting(spark):
    visits = [
        visit(session_id=session_id, cart=session_id < 50) for session_id in range(200)
    ]
    first_df, second_df = (
        build_visit_bitmaps(table(spark, "store_sessions", batch))
        for batch in (visits[:150], visits[30:])
    )
    assert_rows(
        count_visits_from_bitmaps(first_df.union(second_df)),
        f"sessions {CARTS}",
        [(200, 50)],
    )


def test_product_lookup_prefers_latest_mapping_then_shortest_path(spark):
    mapping_rows = [
        mapping_row(1, RING),
        mapping_row(2, RING + "/", last_synced_at=at(TODAY)),
        mapping_row(3, BOLT + "/"),
        mapping_row(4, BOLT),
        mapping_row(5, "/"),
        mapping_row(6, "/other", brand="b"),
    ]
    expected = {
        RING: "2",
        BOLT + "//": "4",
        "/": "5",
        "//": None,
        RING + "?x": None,
        "/other": None,
    }
    facts_df = table(spark, "session_snapshot", map(fact, expected))
    matched_df = lookup_product(
        facts_df.drop("product_id"),
        table(spark, "product_mapping", mapping_rows),
        "product_id",
    )
    assert_rows(matched_df, f"{PATH} product_id", expected.items())


def test_insensitive_matching_ignores_case_and_accents_without_duplicating_rows(spark):
    mapping_rows = [
        mapping_row(1, "/products/crème"),
        mapping_row(2, "/products/Creme", last_synced_at=at(TODAY)),
    ]
    expected = {
        "/products/CRÈME/": "2",
        "/products/creme": "2",
        "/products/cream": None,
    }
    sessions_df = table(spark, "store_sessions", map(visit, expected))
    matched_df = lookup_product(
        sessions_df,
        with_insensitive_matching(table(spark, "product_mapping", mapping_rows)),
        "product_id",
    )
    assert_rows(matched_df, f"{PATH} product_id", expected.items())


def test_enrichment_overwrites_product_id_and_title_together(spark):
    snapshot_rows = [
        fact(product_id="9", product_title="Stale"),
        fact(product_id="", product_title=""),
        fact(product_id="9"),
        fact(BOLT, product_title="Kept elsewhere"),
        fact("/gone", product_id="9"),
    ]
    mapping_df = table(
        spark,
        "product_mapping",
        [mapping_row(1, RING, "Ring"), mapping_row(2, BOLT, None)],
    )
    assert_rows(
        enrich_with_product(
            table(spark, "session_snapshot", snapshot_rows), mapping_df
        ),
        "product_id product_title overwritten",
        [
            ("9", "Stale", False),
            ("", "", False),
            ("1", "Ring", True),
            ("2", None, True),
            ("9", None, False),
        ],
    )


def test_only_configured_brands_are_selected(brands):
    assert_rows(select_brands(brands), "brand brand_name", [("a", "A"), ("b", "Bee")])
    assert_rows(
        skipped_brands(brands),
        "brand missing_settings",
        [("c", "shop_name,db_database")],
    )


@pytest.mark.parametrize(("tag", "index"), [("a", None), (None, 0), ("a", "0")])
def test_select_brands_filters_by_tag_index_or_both(brands, tag, index):
    assert collect_rows(select_brands(brands, tag, index), "brand") == [("a",)]


@pytest.mark.parametrize(
    ("tag", "index"), [("a", 1), ("A", None), ("c", None), (None, 7)]
)
def test_select_brands_raises_when_no_configured_brand_matches(brands, tag, index):
    with pytest.raises(LookupError):
        select_brands(brands, tag, index)


@pytest.mark.parametrize("index", ["first", 1.5, "", True])
def test_select_brands_rejects_non_integer_index(brands, index):
    with pytest.raises(ValueError):
        select_brands(brands, index=index)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_and_salted_joins_match_standard_join(skewed, details, how):
    join_keys = ["brand", "key"]
    expected = Counter(collect_rows(skewed.join(details, join_keys, how)))
    assert (
        Counter(collect_rows(lookup_join(skewed, details, join_keys, how))) == expected
    )
    assert (
        Counter(
            collect_rows(salted_join(skewed, details, join_keys, how, rows_per_salt=30))
        )
        == expected
    )


def test_tiled_join_matches_standard_join(skewed, details):
    join_keys = ["brand", "key"]
    assert Counter(
        collect_rows(tiled_join(details, skewed, join_keys, tile=20))
    ) == Counter(collect_rows(details.join(skewed, join_keys)))


def test_last_row_per_key_preserves_nulls(spark):
    mapping_df = table(
        spark,
        "product_mapping",
        [mapping_row(1), mapping_row(2, title=None, last_synced_at=at(TODAY))],
    )
    assert_rows(
        last_row_per_key(mapping_df, ["brand", PATH], ["last_synced_at"]),
        "product_id title",
        [(2, None)],
    )


def test_running_total_accumulates_across_range_partitions(skewed):
    expected = [
        (value, position, total, sum(values))
        for values in (range(289, -1, -1), range(299, 289, -1))
        for position, (value, total) in enumerate(zip(values, accumulate(values)), 1)
    ]
    totals_df = running_total(skewed, ["brand"], [F.desc("id")], "id")
    assert_rows(totals_df, "id position running_total group_total", expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])] + [
        ("a", 500, leaf) for leaf in range(100, 140)
    ]
    edges += [("b", 1, 2), ("b", 2, 3), ("b", 3, 1), ("b", 7, 7)]
    expected = [("a", node, 0) for node in range(1, 60)] + [
        ("a", node, 100) for node in (*range(101, 140), 500)
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "brand string, node bigint, other bigint")
    )
    assert_rows(roots_df, "brand node root", [*expected, ("b", 2, 1), ("b", 3, 1)])
