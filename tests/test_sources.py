"""Tests for reading input tables and decoding and classifying raw API responses. Malformed bodies are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from storetally.schemas import CARTS, PATH
from storetally.sources import catalog_pages, report_pages
from storetally.sources.inputs import Inputs, read_table
from tests.rows import (
    BOLT,
    RING,
    THROTTLED,
    TODAY,
    to_arrow_table,
    assert_rows,
    at,
    catalog_page,
    report_row,
    line,
    listed,
    report_page,
    table,
)


def test_source_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        to_arrow_table("order_lines", [line()]).drop(["created_hr"]),
        tmp_path / "order_lines.parquet",
    )
    with pytest.raises(ValueError, match="created_hr"):
        Inputs(spark, str(tmp_path)).order_lines.count()


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    order_lines = to_arrow_table("order_lines", [line()])
    loaded_at_utc = order_lines.to_pandas()["loaded_at"].dt.tz_localize("UTC")
    pq.write_table(
        order_lines.drop(["loaded_at"]).append_column("loaded_at", [loaded_at_utc]),
        tmp_path / "lines",
    )
    assert_rows(
        read_table(spark, str(tmp_path / "lines"), "order_lines"),
        "loaded_at",
        [(at(),)],
    )
    input_tables = Inputs(
        spark, order_lines=spark.read.parquet(str(tmp_path / "lines"))
    )
    assert_rows(input_tables.order_lines, "loaded_at", [(at(),)])


def test_responses_are_classified_by_first_matching_rule(spark):
    valid_body = report_page()["body"]
    responses_by_class = {
        "ok": [
            {},
            {"body": f" {valid_body}\n"},
            {"body": '{"data":{"reportQuery":{"tableData":{}}},"errors":[]}'},
        ],
        "throttled": [
            {"status": 429, "body": None},
            {"body": THROTTLED},
            {"status": 503, "body": THROTTLED},
        ],
        "failed": [
            {"status": None},
            {"status": 500},
            {"body": valid_body[:-1] + ', "errors": [{"message": "x"}]}'},
        ],
        "rejected": [
            {"body": body}
            for body in (
                None,
                "",
                "<html>",
                valid_body[:-1],
                valid_body + "x",
                valid_body + valid_body,
                THROTTLED[:-1],
                f"[{valid_body}]",
            )
        ]
        + [{"body": valid_body.replace('"parseErrors": []', '"parseErrors": ["bad"]')}],
    }
    pages = [
        report_page(brand=label, **response)
        for label in responses_by_class
        for response in responses_by_class[label]
    ]
    classified_df = report_pages.classify_responses(table(spark, "report_pages", pages))
    assert_rows(
        classified_df,
        "brand response_class",
        [(page["brand"], page["brand"]) for page in pages],
    )


def test_object_and_array_rows_decode_identically(spark):
    text = 'tab\t"quoted" é \U0001f48d '
    rows = [
        None,
        report_row(text, "4", 1, hour_of_day=9),
        7,
        ["4", text, 9.0, 1, "surplus"],
        '["5"]',
        ["x", ""],
        {},
    ]
    page = report_page(rows, ["sessions", PATH, "hour_of_day", CARTS])
    assert_rows(
        report_pages.decode_report_pages(table(spark, "report_pages", [page, page])),
        f"position hour {PATH} sessions {CARTS}",
        [
            (0, 9, text, 4, 1),
            (1, 9, text, 4, 1),
            (2, None, "", None, 0),
            (3, None, None, 0, 0),
        ],
    )


def test_unquoted_numbers_are_validated_by_their_literal_text(spark):
    expected_by_literal = {
        "7": 7,
        "7.0": 7,
        "0": 0,
        **dict.fromkeys(["7.00", "1e3", "1.5e1", "-0", "7.0E0", "1234567890"]),
    }
    text = 'a \\" 1e3, -0]'
    page = report_page(["rows here"], ["utm_term", "sessions"])
    page["body"] = page["body"].replace(
        '"rows here"',
        ",".join(
            f"[{json.dumps(text)}, {literal} ]" for literal in expected_by_literal
        ),
    )
    decoded_df = report_pages.decode_report_pages(table(spark, "report_pages", [page]))
    assert_rows(
        decoded_df,
        "position sessions utm_term",
        [(*row, text) for row in enumerate(expected_by_literal.values())],
    )


def test_duplicate_json_keys_resolve_to_last_value(spark):
    report = report_page([report_row(RING, 8)])
    catalog = catalog_page([listed(1)])
    report["body"] = report["body"].replace(
        '"sessions"', '"x": 1, "x": 1, "sessions": 3, "sessions"'
    )
    catalog["body"] = catalog["body"].replace('"id"', '"id": 9, "id"')
    pages_df = table(spark, "report_pages", [report])
    assert_rows(
        report_pages.report_completeness(pages_df), "complete row_count", [(True, 1)]
    )
    assert_rows(report_pages.decode_report_pages(pages_df), "sessions", [(8,)])
    assert_rows(
        catalog_pages.all_products(table(spark, "catalog_pages", [catalog])),
        "product_id",
        [(1,)],
    )


def test_earlier_fetches_are_parsed_only_when_latest_is_malformed(spark):
    pages = [
        report_page([report_row()], brand=tag, run_at=at(TODAY, hour))
        for tag in ("a", "b")
        for hour in range(24)
    ]
    pages[-1]["body"] = "{"
    headers_df = report_pages.get_candidate_headers(table(spark, "report_pages", pages))
    assert_rows(headers_df.groupBy("brand").count(), "*", [("a", 1), ("b", 23)])
    assert_rows(
        report_pages.select_pages_to_load(headers_df),
        "brand run_at",
        [("a", at(TODAY, 23)), ("b", at(TODAY, 22))],
    )


def test_complete_fetch_requires_contiguous_pages_from_first_to_partial_page(spark):
    def build_pages(tag, *row_counts, hour=12):
        return [
            report_page(
                [report_row()] * row_count,
                brand=tag,
                page_offset=2 * page_index,
                run_at=at(TODAY, hour),
            )
            for page_index, row_count in enumerate(row_counts)
            if row_count is not None
        ]

    pages = [
        *build_pages("whole", 2, 2, 1),
        *build_pages("empty", 0),
        *build_pages("stray", 1, None, 2),
        *build_pages("open", 2, 2),
        *build_pages("gap", 2, None, 1),
        *build_pages("headless", None, 1),
        *build_pages("refetched", 0, hour=10),
        *build_pages("refetched", 1, hour=11),
        *build_pages("refetched", 2, hour=12),
    ]
    assert_rows(
        report_pages.report_completeness(
            table(spark, "report_pages", pages), page_size=2
        ),
        "brand complete row_count chosen",
        [
            *[
                ("whole", True, 5, True),
                ("empty", True, 0, True),
                ("stray", True, 1, True),
            ],
            *[("refetched", True, 0, False), ("refetched", True, 1, True)],
            *[
                (tag, False, None, False)
                for tag in ("open", "gap", "headless", "refetched")
            ],
        ],
    )


def test_products_are_returned_only_for_complete_syncs(spark):
    pages = [
        catalog_page([listed(1), listed(None, "no-id"), listed(3, "")], more=True),
        catalog_page([listed(2, "bolt", title="")], page=2, attempt=2),
        catalog_page([listed(9, "answered-again")], page=2, attempt=3),
        catalog_page([listed(9, "past-the-end")], page=3),
        catalog_page([listed(4)], more=True, brand="cut short"),
        catalog_page(more=True, brand="empty", body=json.dumps({})),
    ]
    syncs_df, products_df = catalog_pages.get_complete_syncs(
        table(spark, "catalog_pages", pages)
    )
    assert_rows(syncs_df, "brand", [("a",), ("empty",)])
    assert_rows(
        products_df, f"product_id {PATH} title", [(1, RING, None), (2, BOLT, None)]
    )
