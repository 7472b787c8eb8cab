"""Tests for report and catalog API pagination. Services, responses and the token are fake; no network is used."""

import io
import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from http.client import IncompleteRead
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.plans import backfill, fetch
from storetally.sinks import tables
from storetally.sources import http
from storetally.sources.inputs import Inputs
from storetally.sources.paging import (
    CatalogPaging,
    UnlimitedRetryReportPaging,
    ReportPaging,
)
from storetally.sources.report_pages import report_completeness
from storetally.sources.services import CATALOG_API, REPORT_API
from storetally.sources.storefronts import LiveStorefront
from tests.rows import (
    THROTTLED,
    TODAY,
    YESTERDAY,
    assert_rows,
    brand,
    catalog_page,
    report_row,
    inputs,
    line,
    listed,
    page_url,
    report_page,
    table,
)

SMALL_PAGE_REPORT_API = replace(REPORT_API, paging=ReportPaging(page_size=2))


def test_fetch_and_load_with_custom_envelope_and_page_size(spark, warehouse):
    pages = [
        report_page([report_row(sessions=hour, hour_of_day=hour) for hour in hours])
        for hours in ([3, 5], [12])
    ]
    bodies = [
        page["body"]
        .replace("reportQuery", "answer")
        .replace('"hour', '"x": 1, "x": 1, "hour')
        for page in pages
    ]
    catalog_body = catalog_page([listed(1)])["body"]
    storefront = LiveStorefront(
        lambda request: {
            "status": 200 if request["brand"] == "a" else 500,
            "body": bodies[request["page_offset"] // 2],
        },
        lambda request: {"status": 200, "body": catalog_body},
        F.format_string("https://%s.example", "shop_name"),
    )
    input_tables = inputs(
        spark, brands=[brand("a"), brand("down")], order_lines=[line()]
    )
    options = backfill.RunOptions(page_size=2, envelope="answer")
    outcomes_df = fetch.fetch_and_load(
        input_tables, warehouse, storefront, TODAY, TODAY, options
    )
    assert_rows(
        outcomes_df, "brand loaded requests", [("a", True, 2), ("down", False, 1)] * 3
    )
    assert warehouse.read(tables.REPORT_PAGES).count() == 9
    assert_rows(
        warehouse.read(tables.PATH_REPORT),
        "product_id sessions conversion_rate_pct",
        [("1", 20, 5)],
    )
    assert_rows(
        warehouse.read(tables.PRODUCT_PERFORMANCE),
        "sessions orders",
        [(3, 0), (5, 0), (12, 1)],
    )
    assert_rows(
        warehouse.read(tables.HOURLY_SUMMARY).where("number_of_sessions > 0"),
        "hour",
        [(3,), (5,), (12,)],
    )


def test_backfill_loads_fetched_responses_and_catalog_is_fetched_once_per_day(
    spark, warehouse
):
    bodies = {
        "https://shop.example": catalog_page([listed(1)])["body"],
        "shop": report_page([report_row()])["body"],
    }

    def fake_send(request):
        return {
            "status": 200,
            "body": bodies[request.get("request_url", request["shop_name"])],
        }

    brands_df = table(spark, "brands", [brand()])
    url = F.format_string("https://%s.example", "shop_name")
    fetched_inputs = Inputs(
        spark,
        brands=brands_df,
        order_lines=table(spark, "order_lines", [line()]),
        catalog_pages=fetch.fetch_catalogs(warehouse, brands_df, url, send=fake_send),
        report_pages=fetch.fetch_reports(
            warehouse,
            brands_df,
            DayRange(YESTERDAY, TODAY),
            "daily_dims",
            send=fake_send,
        ),
    )
    backfill.backfill_daily(fetched_inputs, warehouse, YESTERDAY, TODAY)
    expected = [(YESTERDAY, "1", 0), (TODAY, "1", 100)]
    assert_rows(
        warehouse.read(tables.PATH_REPORT),
        "date product_id conversion_rate_pct",
        expected,
    )
    assert fetch.fetch_catalogs(warehouse, brands_df, url, send=fake_send).count() == 1


@pytest.mark.parametrize(
    ("api", "name"), [(REPORT_API, "report_pages"), (CATALOG_API, "catalog_pages")]
)
def test_fetch_time_and_load_time_response_classification_match(
    spark, folders, api, name
):
    for row in api.classify(getattr(Inputs(spark, folders["odd"]), name)).collect():
        assert api.paging.judge(row.asDict()).items() <= row.asDict().items()


def test_backoff_is_exponential_unless_retry_after_is_valid():
    delays = [
        ReportPaging().pause({"attempt": attempt, "retry_after": "soon"})
        for attempt in range(1, 8)
    ]
    assert delays == [2, 2, 4, 8, 16, 30, 30]
    assert ReportPaging().pause({"attempt": 7, "retry_after": "1.5"}) == 1.5
    assert CatalogPaging().pause({"attempt": 7}) == 3


@pytest.mark.parametrize(
    ("renewed_in", "pause"), [(20, 21), (600, 60), (-5, 4), (None, 4)]
)
def test_unlimited_retry_paging_waits_for_rate_limit_reset(renewed_in, pause):
    reset_at = (
        renewed_in and (datetime.now(UTC) + timedelta(seconds=renewed_in)).isoformat()
    )
    body = json.dumps(
        {
            "errors": [
                {
                    "extensions": {
                        "code": "THROTTLED",
                        "cost": {"windowResetAt": reset_at},
                    }
                }
            ]
        }
    )
    assert UnlimitedRetryReportPaging().pause(
        {"attempt": 3, "body": body}
    ) == pytest.approx(pause, abs=0.5)


def test_http_error_is_returned_as_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.data, request.get_header("Token")) == (
            "POST",
            b'{"q": 1}',
            "made-up",
        )
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"Retry-After": "2"},
            io.BytesIO(b"wait"),
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    response = http.send_request(page_url(1), {"Token": "made-up"}, {"q": 1})
    assert response == {"status": 429, "body": "wait", "retry_after": "2", "link": None}


def test_truncated_response_raises_os_error(monkeypatch):
    def fake_urlopen(request, timeout):
        raise IncompleteRead(b"{")

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    with pytest.raises(OSError):
        http.send_request(page_url(1), {})
