"""Tests for the built-in queries on small synthetic datasets, with hand-calculated expected values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from storetally.functions.clock import DayRange
from storetally.queries import audits, estimates, ingestion, products, traffic
from tests.rows import (
    BOLT,
    RING,
    THROTTLED,
    TODAY,
    YESTERDAY,
    assert_rows,
    at,
    brand,
    report_row,
    fact,
    line,
    mapping_row,
    report_page,
    visit,
    write_tables,
)

MONDAY = YESTERDAY
LAST_WEEK = TODAY - timedelta(days=7)
LAST_MONDAY = MONDAY - timedelta(days=7)
THIRD = Decimal("33.3333")
TWO_THIRDS = Decimal("66.6667")
NONE = "(none)"


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables and return its result without the brand column."""
    return lambda query, *period, **tables: query(
        spark, write_tables(tmp_path, **tables), *period
    ).drop("brand")


def test_daily_funnel(answer):
    visits = [
        visit(cart=True),
        visit(None),
        visit(human_or_bot_session="bot"),
        visit(human_or_bot_session="Human"),
    ]
    lines = [
        line("A", "1", 2, 10, 1),
        line("A", "2", 1, 5.01),
        line("B", "1", -1, 10, 2),
        line(None),
        line("C", ""),
    ]
    lines += [line(created_dt=MONDAY)]
    result = answer(
        traffic.brand_daily_funnel, store_sessions=visits * 2, order_lines=lines
    )
    expected_today = (
        TODAY,
        3,
        1,
        2,
        3,
        Decimal("22.01"),
        THIRD,
        TWO_THIRDS,
        Decimal("11.01"),
    )
    assert_rows(result, "*", [expected_today, (MONDAY, 0, 0, 1, 1, 10, 0, 0, 10)])


def test_weekly_top_products(answer):
    lines = [line("A", "9", 3), line("A", "10"), line("B", "10", 2, created_dt=MONDAY)]
    lines += [line("C", "9", created_dt=LAST_WEEK)]
    lines += [line("D", f"small {price}", price=price) for price in range(1, 10)]
    visits = [visit(f"{RING}/"), visit(BOLT)]
    result = answer(
        products.weekly_top_products,
        order_lines=lines,
        store_sessions=visits,
        product_mapping=[mapping_row(9)],
    )
    expected = [(MONDAY, 1, "10", 30, 2, None, 0), (MONDAY, 2, "9", 30, 1, 10, 1)]
    expected += [(LAST_MONDAY, 1, "9", 10, 1, None, 0)]
    expected += [
        (MONDAY, 12 - price, f"small {price}", price, 1, None, 0)
        for price in range(2, 10)
    ]
    assert_rows(result, "*", expected)


def test_campaign_sales_allocation(answer):
    visits = [visit(utm_campaign=name) for name in ("sale", "sale", "sale", "")] + [
        visit(BOLT, utm_campaign="lost")
    ]
    lines = [line("A", price=30), line("B", price=10), line("C", "unvisited", price=7)]
    input_tables = {
        "store_sessions": visits,
        "order_lines": lines,
        "product_mapping": [mapping_row()],
    }
    result = answer(traffic.campaign_sales_allocation, **input_tables)
    assert_rows(
        result, "*", [(TODAY, "sale", 3, 1.5, 30.0), (TODAY, NONE, 1, 1.5, 17.0)]
    )


def test_channel_subtotals(answer):
    visits = [
        visit(cart=True, utm_source="ads", utm_medium="cpc"),
        visit(utm_source=""),
        visit(utm_source=NONE),
    ]
    assert_rows(
        answer(traffic.channel_subtotals, store_sessions=visits),
        "*",
        [
            (0, None, None, None, 3, 1, THIRD, 100),
            (1, "ads", None, None, 1, 1, 100, THIRD),
            (2, "ads", "cpc", None, 1, 1, 100, THIRD),
            (3, "ads", "cpc", NONE, 1, 1, 100, THIRD),
            (1, NONE, None, None, 2, 0, 0, TWO_THIRDS),
            (2, NONE, NONE, None, 2, 0, 0, TWO_THIRDS),
            (3, NONE, NONE, NONE, 2, 0, 0, TWO_THIRDS),
        ],
    )


def test_intraday_pacing(answer):
    start_times = [
        (LAST_WEEK, 1),
        (LAST_WEEK, 2),
        (LAST_WEEK, 2),
        (TODAY, 0),
        (TODAY, 1),
    ]
    visits = [visit(started=at(*start_time)) for start_time in start_times]
    result = answer(
        traffic.intraday_pacing, DayRange(LAST_WEEK, TODAY), store_sessions=visits
    )
    expected = [(TODAY, 0, 1, 1, 0, None), (TODAY, 1, 1, 2, 1, 200)]
    expected += [(TODAY, hour, 0, 2, 3, TWO_THIRDS) for hour in range(2, 24)]
    assert_rows(result.where("running_last_week IS NOT NULL"), "*", expected)
    assert result.count() == 8 * 24


def test_bot_share_by_referrer(answer):
    visits = [
        visit(cart=True),
        visit(referrer_name=""),
        visit(human_or_bot_session="bot"),
    ]
    visits += [visit(cart=True, referrer_name="mail", human_or_bot_session=None)]
    expected = [(None, 2, 1, 0, THIRD, THIRD, 50), ("mail", 0, 0, 1, None, None, None)]
    assert_rows(
        answer(traffic.bot_share_by_referrer, store_sessions=visits * 2), "*", expected
    )


def test_discounts_and_returns_by_type(answer):
    mapping = [
        mapping_row(product_type="Old", last_synced_at=at(LAST_WEEK)),
        mapping_row(path=BOLT, product_type="Ring"),
    ]
    lines = [
        line("A", "1", 3, 10, 8),
        line("B", "1", -2, 10, 2),
        line("C", "01", None, 10, 1),
    ]
    result = answer(
        products.discounts_and_returns_by_type,
        order_lines=lines,
        product_mapping=mapping,
    )
    assert_rows(
        result,
        "*",
        [
            (MONDAY, "Ring", 3, 2, 30, 10, 20, THIRD),
            (MONDAY, "Unknown", 0, 0, 0, 1, -1, None),
        ],
    )


def test_campaigns_on_inactive_products(answer):
    landings = [
        (BOLT, at(YESTERDAY)),
        (BOLT, at()),
        (RING, at()),
        ("/unknown", at()),
        (None, at()),
    ]
    visits = [visit(*landing, utm_campaign="sale") for landing in landings] + [
        visit(BOLT, utm_campaign="")
    ]
    mapping = [mapping_row(), mapping_row(2, BOLT, status=None)]
    result = answer(
        traffic.campaigns_on_inactive_products,
        store_sessions=visits,
        product_mapping=mapping,
    )
    assert_rows(result, "*", [("sale", 2, 2, YESTERDAY, TODAY, 40)])


def test_catalog_coverage(answer):
    result = answer(
        products.catalog_coverage,
        product_mapping=[
            mapping_row(1),
            mapping_row(1, "/old"),
            mapping_row(2, BOLT),
            mapping_row(3, "/3"),
            mapping_row(4, "/4"),
        ],
        store_sessions=[visit(), visit("/old"), visit(BOLT)],
        order_lines=[line("A"), line("A"), line("A", "3"), line("B", "04")],
    )
    expected = [
        ("1", 2, 2, 1, "visited_and_sold"),
        ("2", 1, 1, 0, "visited_only"),
        ("3", 1, 0, 1, "sold_only"),
    ]
    assert_rows(
        result,
        "*",
        [*expected, ("4", 1, 0, 0, "idle"), ("04", 0, 0, 1, "not_in_catalog")],
    )


def test_reconcile_report_totals(answer):
    def build_pages(day, **reports):
        rows = {
            name: [
                report_row(None, sessions, hour_of_day=1) for sessions in reports[name]
            ]
            for name in reports
        }
        return [report_page(rows[name], day=day, report=name) for name in rows]

    pages = build_pages(
        TODAY, daily_dims=[2, 3, "junk"], hourly_dims=[5], hourly_totals=[1, 6]
    )
    pages += build_pages(
        MONDAY, daily_dims=[5], hourly_dims=[5], hourly_totals=[9, 4]
    ) + build_pages(LAST_WEEK, daily_dims=[])
    expected = [
        (TODAY, 5, 5, 6, "consistent"),
        (MONDAY, 5, 5, 4, "mismatch"),
        (LAST_WEEK, 0, None, None, "incomplete"),
    ]
    assert_rows(
        answer(audits.reconcile_report_totals, report_pages=pages), "*", expected
    )


def test_reconcile_snapshot_with_visits(answer):
    visits = [
        visit(),
        visit(BOLT),
        visit(BOLT),
        visit(""),
        visit(started=at(YESTERDAY)),
    ]
    snapshot = [fact(RING, 2), fact(RING, 1), fact(BOLT, None)]
    result = answer(
        audits.reconcile_snapshot_with_visits,
        store_sessions=visits,
        session_snapshot=snapshot,
    )
    assert_rows(
        result, "*", [(TODAY, True, 3, 3, 1, 1, 4), (YESTERDAY, False, 0, 1, 1, 0, 1)]
    )


def test_validate_order_lines(answer):
    lines = [
        line(""),
        line(""),
        line("A", "1", -1, 10, 3),
        line(None, created_dt=None),
        line(None, ""),
    ]
    lines += [
        line("A", "", created_hr=24),
        line(created_hr=24),
        line(created_hr=None, price=None),
    ]
    expected = [("accepted", 3, 1, 1, 17), ("bad_hour", 2, 0, 0, 10)]
    expected += [
        (reason, 1, 0, 0, 10) for reason in ("no_date", "no_order", "no_product")
    ]
    assert_rows(
        answer(ingestion.validate_order_lines, order_lines=lines), "*", expected
    )


def test_api_throttle_report(answer):
    retry_delays = {1: "2.5", 2: "soon", 3: "0", 7: None, 8: "60"}
    pages = [
        report_page(status=429, attempt=attempt, retry_after=delay)
        for attempt, delay in retry_delays.items()
    ]
    pages += [
        report_page(attempt=4, body=THROTTLED),
        report_page(attempt=5, status=500),
        report_page(attempt=9),
    ]
    expected = [("daily_dims", TODAY, 8, 6, 75, 2.5 + 2 + 4 + 8 + 30, 9)]
    assert_rows(
        answer(audits.api_throttle_report, report_pages=pages * 2), "*", expected
    )


def test_plan_backfill_ranges(answer):
    days = [LAST_WEEK + timedelta(days=offset) for offset in range(8)]
    pages = [
        report_page(day=days[2], run_at=at(days[2], 24)),
        report_page(day=days[4], status=500),
    ]
    pages += [report_page(day=day, run_at=at(day, 23.99)) for day in days[5:]]
    result = answer(
        audits.plan_backfill_ranges,
        DayRange(LAST_WEEK, TODAY),
        brands=[brand()],
        report_pages=pages,
    )
    ranges = [
        (0, 1, 2, "never_fetched"),
        (3, 3, 1, "never_fetched"),
        (4, 4, 1, "incomplete"),
        (5, 7, 3, "early"),
    ]
    expected = [
        ("daily_dims", days[first], days[last], *rest) for first, last, *rest in ranges
    ]
    expected += [
        (report, LAST_WEEK, TODAY, 8, "never_fetched")
        for report in ("hourly_dims", "hourly_totals")
    ]
    assert_rows(result, "*", expected)


def test_check_serving_limits(answer):
    visits = [
        visit(""),
        visit("é" * 500),
        visit("é" * 501),
        visit("é" * 199),
        visit(None, utm_term="x" * 256),
    ]
    visits += [
        visit(landing_page_type="x" * 101),
        visit(landing_page_type="x" * 100, utm_source="x" * 255),
    ]
    expected = [
        ("empty_path", 1, 1),
        ("long_path", 1, 1),
        ("path_prefix_clash", 2, 2),
        ("long_tag", 1, 0),
    ]
    result = answer(audits.check_serving_limits, store_sessions=visits * 2)
    assert_rows(result, "rule sessions paths", [*expected, ("long_page_type", 1, 1)])


def test_check_report_limits(answer):
    snapshot = [fact(RING, 1, utm_campaign="sale", referrer_name="mail")]
    snapshot += [fact(RING, 1), fact(BOLT, 4, utm_campaign="x")]
    lines = [line(str(order_id)) for order_id in range(10)]
    input_tables = {
        "session_snapshot": snapshot,
        "order_lines": lines,
        "product_mapping": [mapping_row()],
    }
    result = answer(audits.check_report_limits, **input_tables)
    expected = [("rate_overflow", 1, 1), ("no_product", 1, 4), ("no_referrer", 1, 4)]
    assert_rows(result, "*", [(TODAY, "campaign", *row) for row in expected])


def test_stale_snapshot_products(answer):
    stored_products = [
        (RING, "1", "Ring"),
        (RING, "1", None),
        (RING, "2", "Ring"),
        (RING, None, None),
        (BOLT, "2", None),
    ]
    stored_products += [(BOLT, None, None), (f"{RING}/", None, "Ring")]
    snapshot = [
        fact(path, sessions, product_id=product_id, product_title=title)
        for sessions, (path, product_id, title) in enumerate(stored_products)
    ]
    result = answer(
        audits.stale_snapshot_products,
        session_snapshot=snapshot,
        product_mapping=[mapping_row()],
    )
    expected = [
        ("other_title", 1, 1),
        ("other_product", 1, 2),
        ("unattributed", 2, 9),
        ("path_unknown", 1, 4),
    ]
    assert_rows(result, "finding row_count sessions", expected)


def test_report_revisions(answer):
    sessions_by_run_hour = {10: 0, 11: 3, 12: 4, 36: 2}
    pages = [
        report_page([report_row(RING, sessions)], run_at=at(TODAY, hour))
        for hour, sessions in sessions_by_run_hour.items()
    ]
    result = answer(
        audits.report_revisions,
        report_pages=[*pages, report_page(run_at=at(TODAY, 13), status=500)],
    )
    expected = [(3, 0, None, 0), (4, 3, THIRD, 0), (2, 4, -50, 1)]
    assert_rows(result, "sessions previous_sessions change_pct days_later", expected)


def test_price_response(answer):
    # Doubling the price halves the quantity of one product and quarters that of the other.
    included_sales = [("1", 4, 10), ("1", 2, 20), ("2", 4, 50), ("2", 1, 100)]
    excluded_sales = [("3", 1, 5), ("3", 9, 5), ("1", -1, 7), ("9", 1, 1)]
    lines = [line("A", *sale) for sale in included_sales + excluded_sales]
    mapping = [
        mapping_row(1),
        mapping_row(1, "/old"),
        mapping_row(2, BOLT),
        mapping_row(3, "/3"),
    ]
    result = answer(
        estimates.price_response, order_lines=lines, product_mapping=mapping
    )
    assert tuple(result.first()) == pytest.approx((2, 4, -1.5))
