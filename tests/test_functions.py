"""Tests for column expressions and date handling."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from storetally.functions.cells import parse_count, parse_hour
from storetally.functions.clock import DayRange, resolve_business_date, parse_day
from storetally.functions.measures import (
    line_net,
    line_units,
    percent_or_null,
    percent_or_zero,
    safe_divide,
)
from storetally.functions.text import fill_default, normalize_path, product_path
from storetally.operators.visits import with_local_time
from tests.rows import assert_rows, line, collect_rows, table, visit


def evaluate_expression(spark, expression, values):
    """Evaluate an expression on the ``value`` column and return a mapping from each input to its result."""
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return dict(df.select("value", expression).collect())


def test_normalize_path_strips_only_trailing_slashes(spark):
    expected = {
        "/": "/",
        "//": "",
        "/a//": "/a",
        "/a?x=1": "/a?x=1",
        "/A/ ": "/A/ ",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, normalize_path("value"), expected) == expected


def test_product_path_is_null_without_handle(spark):
    expected = {"ring": "/products/ring", " ": "/products/ ", "": None, None: None}
    assert evaluate_expression(spark, product_path("value"), expected) == expected


@pytest.mark.parametrize(("blank", "for_empty"), [(True, "?"), (False, "")])
def test_fill_default_replaces_empty_strings_only_when_enabled(spark, blank, for_empty):
    expected = {"x": "x", "": for_empty, None: "?"}
    assert (
        evaluate_expression(spark, fill_default("value", "?", blank=blank), expected)
        == expected
    )


def test_parse_count_returns_zero_for_missing_and_null_for_invalid(spark):
    expected = {"7": 7, "7.0": 7, "007": 7, "999999999": 999_999_999, "": 0, None: 0}
    expected |= dict.fromkeys(
        ["7.00", "7.5", "-1", "+1", " 7", "7\n", "1e3", "1000000000", "٧", "NaN"]
    )
    assert evaluate_expression(spark, parse_count("value"), expected) == expected


def test_parse_hour_returns_null_for_missing_or_invalid(spark):
    expected = {"0": 0, "09": 9, "23.0": 23} | dict.fromkeys(
        ["24", "-1", "1.5", "x", "", None]
    )
    assert evaluate_expression(spark, parse_hour("value"), expected) == expected


def test_percentages_match_exact_arithmetic(spark):
    pairs_df = spark.range(1, 700).selectExpr(
        "id AS whole", "explode(sequence(-30L, 30L)) AS part"
    )
    for denominator, numerator, percent in pairs_df.withColumn(
        "percent", percent_or_null("part", "whole")
    ).collect():
        unscaled = math.floor(
            abs(Fraction(numerator * 1_000_000, denominator)) + Fraction(1, 2)
        )
        assert percent == Decimal(unscaled).scaleb(-4).copy_sign(numerator), (
            numerator,
            denominator,
        )


def test_rates_handle_large_counts_and_non_positive_denominators(spark):
    rates_df = spark.range(1).select(
        percent_or_null(F.lit(23 * 10**15), F.lit(640 * 10**15)),
        percent_or_null(F.lit(1), F.lit(0)),
        percent_or_zero(F.lit(1), F.lit(0)),
        percent_or_zero(F.lit(1), F.lit(-2)),
        safe_divide(F.lit(Decimal("-0.05")), F.lit(2), places=2),
    )
    assert tuple(rates_df.first()) == (Decimal("3.5938"), None, 0, 0, Decimal("-0.03"))


def test_returned_line_has_zero_units_but_keeps_discount(spark):
    lines = [
        line(quantity=2, discount=1),
        line(quantity=-1, discount=2.5),
        line(quantity=None),
        line(price=None),
    ]
    amounts_df = table(spark, "order_lines", lines).withColumns(
        {"units": line_units(), "net": line_net()}
    )
    assert_rows(amounts_df, "units net", [(2, 19), (0, -2.5), (0, 0), (1, 0)])


@pytest.mark.parametrize(
    "zone", ["Asia/Kolkata", "America/New_York", "Australia/Lord_Howe", "UTC"]
)
def test_local_time_matches_zoneinfo(spark, zone):
    start_times = [
        datetime(2025, 10, 4, 12),
        datetime(2025, 11, 2),
        datetime(1969, 12, 31, 12),
    ]
    offsets = [
        timedelta(minutes=30 * step, microseconds=micros)
        for step in range(48)
        for micros in (-1, 0)
    ]
    sessions_df = table(
        spark,
        "store_sessions",
        [visit(started=start + offset) for start in start_times for offset in offsets],
    )
    for started_at, day, hour in collect_rows(
        with_local_time(sessions_df, zone), "started_at", "date", "hour"
    ):
        local_time = started_at.replace(tzinfo=UTC).astimezone(ZoneInfo(zone))
        assert (day, hour) == (local_time.date(), local_time.hour), started_at


def test_dst_fall_back_day_has_25_hours(spark):
    hourly_visits = [
        visit(started=datetime(2025, 11, 1) + timedelta(hours=hour))
        for hour in range(72)
    ]
    is_fall_back_day = DayRange.parse("2025-11-02", "2025-11-02").covers_instant(
        "started_at", "America/New_York"
    )
    assert (
        table(spark, "store_sessions", hourly_visits).where(is_fall_back_day).count()
        == 25
    )


def test_day_range_is_inclusive_and_ignores_time_of_day():
    date_range = DayRange.parse("2025-11-01T08:00:00", datetime(2025, 11, 7, 1))
    assert (date_range.start, date_range.end, len(date_range)) == (
        date(2025, 11, 1),
        date(2025, 11, 7),
        7,
    )


@pytest.mark.parametrize(
    "text",
    [None, "", "20251101", "2025-1-1", "01/11/2025", "2025-02-30", "2025-11-01 08:00"],
)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DayRange.parse("2025-11-02", "2025-11-01")


def test_business_date_uses_given_timezone():
    assert resolve_business_date(None, "Pacific/Kiritimati") > resolve_business_date(
        None, "Pacific/Pago_Pago"
    )
