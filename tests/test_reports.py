"""Tests for the standard reports, using a small single-day dataset with hand-calculated expected values."""

from decimal import Decimal as D

import pytest

from storetally.functions.clock import DayRange
from storetally.operators import facts, reports
from storetally.operators.orders import daily_product_orders
from storetally.operators.tenants import build_brand_days
from storetally.operators.visits import filter_counted_visits
from storetally.schemas import CARTS, PATH
from tests.rows import (
    BOLT,
    RING,
    TODAY,
    YESTERDAY,
    assert_rows,
    at,
    fact,
    inputs,
    line,
    mapping_row,
    collect_rows,
    table,
    visit,
)

# hour, page type, path, campaign, referrer, visit count, add-to-cart visit count
TRAFFIC_ROWS = [
    (0, "Product", RING, "sale", "web", 3, 1),
    (0, "Product", RING + "/", "sale", "", 1, 1),
    (9, "Product", RING, None, "web", 4, 0),
    (9, "Product", BOLT, "", None, 640, 23),
    (23, None, "/", "sale", "web", 5, 0),
    (23, "Product", None, None, None, 2, 1),
]


@pytest.fixture(scope="module")
def day(spark):
    sessions = [
        visit(
            path,
            at(TODAY, hour),
            i < cart_count,
            landing_page_type=page_type,
            utm_campaign=campaign,
            referrer_name=referrer,
        )
        for hour, page_type, path, campaign, referrer, visit_count, cart_count in TRAFFIC_ROWS
        for i in range(visit_count)
    ]
    return inputs(
        spark,
        store_sessions=[
            *sessions,
            *sessions[::3],
            visit(human_or_bot_session="unknown"),
        ],
        product_mapping=[
            mapping_row(1, RING, "Ring", product_type="Jewellery"),
            mapping_row(2, BOLT, "Bolt"),
        ],
        order_lines=[
            line("A", "1", 2, 10, 1, created_hr=0, line_item="Ring S"),
            line("A", "1", 1, 10, None, created_hr=0, line_item="Ring M"),
            line("B", "1", -1, 10, 2.5, created_hr=5, line_item="Ring S"),
            line("C", "3", 1, None, None, created_hr=9),
            line(None, "2", 1, 4, 0, created_hr=9, line_item="Bolt"),
            line("D", "", 1, 1, 0, created_hr=9, line_item="Tip"),
        ],
    )


@pytest.fixture(scope="module")
def hourly_facts(day):
    return facts.hourly_session_facts(
        filter_counted_visits(day.store_sessions), day.product_mapping
    )


@pytest.fixture(scope="module", params=["one by one", "together"])
def daily(request, day):
    snapshot_df = facts.daily_session_facts(
        filter_counted_visits(day.store_sessions), day.product_mapping
    )
    source_dfs = (
        snapshot_df,
        day.product_mapping,
        daily_product_orders(day.order_lines),
    )
    if request.param == "together":
        return reports.build_daily_reports(*source_dfs)
    by_type_df = reports.daily_by_type(snapshot_df, day.product_mapping)
    return reports.DailyReports(
        by_type_df,
        reports.daily_by_path(*source_dfs),
        reports.daily_by_campaign(*source_dfs),
    )


def test_product_performance(day, hourly_facts):
    assert_rows(
        reports.hourly_product_performance(hourly_facts, day.order_lines),
        f"hour product_id product_title sessions {CARTS} orders units_sold total_sales add_to_cart_rate cvr",
        [
            (0, "1", "Ring", 4, 2, 1, 3, 29, 50, 25),
            (5, "1", "Ring S", 0, 0, 1, 0, D("-2.50"), 0, 0),
            (9, "1", "Ring", 4, 0, 0, 0, 0, 0, 0),
            (9, "2", "Bolt", 640, 23, 0, 0, 0, D("3.5938"), 0),
            (9, "3", "Unknown", 0, 0, 1, 1, 0, 0, 0),
        ],
    )


def test_null_rates_option_returns_null_for_zero_sessions(day, hourly_facts):
    report_df = reports.hourly_product_performance(
        hourly_facts, day.order_lines, null_rates=True
    )
    assert_rows(
        report_df.where("sessions = 0"), "add_to_cart_rate cvr", [(None, None)] * 2
    )


def test_active_hours_include_hours_with_traffic_or_sales(day, hourly_facts):
    assert_rows(
        reports.active_product_hours(hourly_facts, day.order_lines).where(
            "product_id = '1'"
        ),
        "hour has_traffic has_sales",
        [(0, True, True), (5, False, True), (9, True, False)],
    )


def test_type_report_returns_rates_as_fractions(daily):
    assert_rows(
        daily.by_type,
        f"landing_page_type product_type sessions {CARTS} add_to_cart_rate",
        [
            ("Product", "Jewellery", 8, 2, D("0.25")),
            ("Product", "Unknown", 640, 23, D("0.0359")),
            ("Unknown", "Unknown", 5, 0, 0),
        ],
    )


def test_path_report_attributes_all_product_orders_to_each_path(daily):
    assert_rows(
        daily.by_path,
        f"{PATH} product_id sessions {CARTS} add_to_cart_rate add_to_cart_rate_pct conversion_rate_pct",
        [
            (RING, "1", 7, 1, D("0.1429"), D("14.2857"), D("28.5714")),
            (RING + "/", "1", 1, 1, 1, 100, 200),
            (BOLT, "2", 640, 23, D("0.0359"), D("3.5938"), 0),
            ("/", None, 5, 0, 0, 0, 0),
        ],
    )


def test_campaign_report_keeps_rows_without_product_or_referrer(daily):
    assert_rows(
        daily.by_campaign,
        f"{PATH} utm_campaign product_id referrer_name sessions {CARTS} add_to_cart_rate_pct conversion_rate_pct",
        [
            (RING, "sale", "1", "web", 3, 1, D("33.3333"), D("66.6667")),
            (RING + "/", "sale", "1", None, 1, 1, 100, 200),
            ("/", "sale", None, "web", 5, 0, 0, 0),
        ],
    )


def test_hourly_summary_zero_fills_missing_hours_and_counts_null_paths(day):
    totals_df = facts.hourly_session_totals(filter_counted_visits(day.store_sessions))
    nonzero_counts = {(TODAY, 0): (4, 2), (TODAY, 9): (644, 23), (TODAY, 23): (7, 1)}
    assert_rows(
        reports.hourly_summary(
            totals_df, build_brand_days(day.brands, DayRange(YESTERDAY, TODAY))
        ),
        "date hour number_of_sessions number_of_atc_sessions adjusted_number_of_sessions",
        [
            (date, hour, *nonzero_counts.get((date, hour), (0, 0)), None)
            for date in (YESTERDAY, TODAY)
            for hour in range(24)
        ],
    )


def test_pagination_does_not_repeat_or_skip_tied_rows(spark):
    snapshot_rows = [
        fact(sessions=[None, 0, 5][i % 3], utm_term=[None, "x"][i % 2])
        for i in range(200)
    ]
    snapshot_df = table(spark, "session_snapshot", snapshot_rows)
    pages = (
        facts.paginate_top_sessions(snapshot_df, 70, offset) for offset in (0, 70, 140)
    )
    actual = [
        row
        for page in pages
        for row in sorted(collect_rows(page, "position", "snapshot_id"))
    ]
    sorted_rows = sorted(
        snapshot_rows,
        key=lambda row: (
            -(row["sessions"] or 0),
            row["utm_term"] or "",
            row["snapshot_id"],
        ),
    )
    assert actual == [
        (position, row["snapshot_id"]) for position, row in enumerate(sorted_rows, 1)
    ]
