"""Tests that compare sketch estimates with exact results computed by DuckDB from the same tables."""

from pathlib import Path

import pytest

from storetally.analytics import sketches
from storetally.queries import estimates
from storetally.schemas import DIMENSIONS
from tests.comparison import run_reference_sql
from tests.rows import assert_rows, collect_rows


@pytest.fixture(params=["sample", "odd"])
def folder(request, samples: Path, folders):
    return str(samples / "sf0.01") if request.param == "sample" else folders["odd"]


def pair_with_exact_results(result_df, folder, reference_sql, key_length):
    """Return (actual, exact) value pairs, matching rows on their first `key_length` columns."""
    result_sets = (collect_rows(result_df), run_reference_sql(folder, reference_sql))
    actual, exact = (
        {row[:key_length]: row[key_length:] for row in rows} for rows in result_sets
    )
    assert exact and actual.keys() == exact.keys()
    return [(actual[key], exact[key]) for key in exact]


def assert_quantiles(quantiles, probabilities, values):
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert estimate in values
        assert sum(value <= estimate for value in values) >= (
            probability - 0.005
        ) * len(values)
        assert sum(value < estimate for value in values) <= (probability + 0.005) * len(
            values
        )


def test_distinct_dimensions(spark, folder):
    reference_sql = f"""
        SELECT brand, date, count(*), count(DISTINCT landing_page_path), count(DISTINCT nullif(utm_campaign, '')),
            count(DISTINCT ({", ".join(DIMENSIONS)}))
        FROM visits WHERE landing_page_path IS NOT NULL GROUP BY ALL"""
    for actual, exact in pair_with_exact_results(
        estimates.approx_distinct_dimensions(spark, folder), folder, reference_sql, 2
    ):
        assert actual[0] == exact[0]
        assert actual[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    dimension_exprs = (f"string(id % 50000) AS {name}" for name in DIMENSIONS)
    key_exprs = ("'a' AS brand", "DATE '2025-11-11' AS date", "id AS session_id")
    visits_df = spark.range(200_000).selectExpr(
        *key_exprs, *dimension_exprs, "false AS added_to_cart"
    )
    _, _, sessions, *distinct_counts = sketches.estimate_dimension_cardinality(
        visits_df
    ).first()
    assert (sessions, distinct_counts) == (
        200_000,
        pytest.approx([50_000] * 3, rel=0.05),
    )


def test_monthly_orders_from_daily_sketches(spark, folder):
    reference_sql = """
        SELECT brand, product_id, date_trunc('month', date)::DATE, count(DISTINCT date), count(DISTINCT order_id)
        FROM sales_lines GROUP BY ALL"""
    for actual, exact in pair_with_exact_results(
        estimates.approx_orders_over_ranges(spark, folder), folder, reference_sql, 3
    ):
        assert actual == (exact[0], pytest.approx(exact[1], rel=0.05, abs=2))


def test_heavy_hitter_landing_paths(spark, folder):
    reference_sql = """
        SELECT brand, landing_page_path, sum(count(*)) OVER (PARTITION BY brand) AS total, count(*) AS own
        FROM visits WHERE landing_page_path <> '' GROUP BY 1, 2 QUALIFY 100 * own >= total"""
    assert_rows(
        estimates.approx_heavy_landing_paths(spark, folder),
        "*",
        run_reference_sql(folder, reference_sql),
    )


def test_order_value_quantiles(spark, folder):
    reference_sql = """
        SELECT brand, list(value) FROM (SELECT brand, sum(net) AS value FROM sales_lines GROUP BY brand, order_id)
        GROUP BY brand"""
    result_df = estimates.approx_order_value_quantiles(spark, folder)
    for (orders, *quantiles), (values,) in pair_with_exact_results(
        result_df, folder, reference_sql, 1
    ):
        assert orders == len(values)
        assert_quantiles(quantiles, (0.5, 0.9, 0.99), values)


def test_arrival_delay_quantiles(spark, folder):
    reference_sql = """
        SELECT brand, date, list(greatest((epoch_us(received_at) - epoch_us(started_at)) // 1000000, 0))
        FROM visits GROUP BY ALL"""
    result_df = estimates.approx_arrival_delay_quantiles(spark, folder)
    for (sessions, max_delay, *quantiles), (values,) in pair_with_exact_results(
        result_df, folder, reference_sql, 2
    ):
        assert (sessions, max_delay) == (len(values), max(values))
        assert_quantiles(quantiles, (0.5, 0.95, 0.99), values)
