"""Tests for batch job output, write scope and failure recovery."""

from collections import Counter

import pytest

from storetally.functions.clock import DayRange
from storetally.plans import backfill, catalog, compaction, loads, maintenance
from storetally.plans.backfill import RunOptions
from storetally.schemas import PATH
from storetally.sinks import tables
from storetally.sinks.warehouse import Warehouse
from storetally.sources.inputs import Inputs
from storetally.sources.report_pages import classify_responses
from tests.failures import stopped_at
from tests.plans import get_physical_plan
from tests.rows import (
    BOLT,
    RING,
    TODAY,
    YESTERDAY,
    assert_rows,
    at,
    brand,
    catalog_page,
    report_row,
    fact,
    inputs,
    line,
    listed,
    mapping_row,
    marker,
    report_page,
    collect_rows,
    table,
    write_tables,
)

OPTIONS = RunOptions(today=TODAY)
DAILY_TABLES = (*tables.IMPORTED_TABLES, *tables.DAILY_REPORTS, tables.HOURLY_SUMMARY)

# Brand a has fetches for both days. Brand b has an empty fetch for yesterday and a failed fetch for today.
SHOP_INPUTS = {
    "brands": [brand("a", 0), brand("b", 1), brand("unset", 2, api_version=None)],
    "product_mapping": [
        mapping_row(7, RING, "Old ring"),
        mapping_row(7, RING, "Old ring", brand="b"),
    ],
    "catalog_pages": [
        catalog_page([listed(1, title="Ring")], brand=tag)
        for tag in ("a", "b", "unset")
    ],
    "session_snapshot": [
        fact(sessions=99, brand=tag, day=day)
        for tag in "ab"
        for day in (YESTERDAY, TODAY)
    ],
    "order_lines": [line("A"), line("B"), line("C", brand="b")],
    "report_pages": [
        report_page(
            [
                report_row(RING, 8, 2, utm_campaign="sale"),
                report_row(RING, "junk"),
                report_row(""),
            ]
        ),
        report_page([report_row(BOLT, 3)], day=YESTERDAY),
        report_page(
            [report_row(None, 1, hour_of_day=12), report_row(None, 9, hour_of_day=12)],
            report="hourly_totals",
        ),
        report_page(
            [
                report_row(RING, 8, 2, hour_of_day=12),
                report_row(RING, 5, hour_of_day=24),
            ],
            report="hourly_dims",
        ),
        report_page([], day=YESTERDAY, brand="b"),
        report_page([report_row()], brand="b", status=500),
        report_page([report_row()], brand="unset"),
    ],
}


def collect_table_rows(warehouse, *table_specs):
    """Collect the rows of each table, excluding the load timestamp columns."""
    return {
        spec.name: Counter(
            collect_rows(warehouse.read(spec).drop("created_at", "updated_at"))
        )
        for spec in table_specs
    }


@pytest.fixture(scope="module")
def shops(spark):
    return inputs(spark, **SHOP_INPUTS)


@pytest.fixture
def started(shops, warehouse):
    maintenance.import_tables(shops, warehouse, *tables.IMPORTED_TABLES)
    return warehouse


@pytest.fixture(scope="module")
def backfilled(spark, shops, tmp_path_factory):
    """Return a warehouse populated by one uninterrupted backfill of both days."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("backfilled")))
    maintenance.import_tables(shops, warehouse, *tables.IMPORTED_TABLES)
    backfill.backfill_daily(shops, warehouse, YESTERDAY, TODAY, OPTIONS)
    return warehouse


def test_backfill_overwrites_only_fetched_days(backfilled):
    assert_rows(
        backfilled.read(tables.SESSION_SNAPSHOT),
        "brand date product_id product_title sessions",
        [
            ("a", TODAY, "1", "Ring", 8),
            ("a", YESTERDAY, None, None, 3),
            ("b", TODAY, None, None, 99),
        ],
    )


def test_backfill_builds_reports_from_synced_catalog(backfilled):
    assert_rows(
        backfilled.read(tables.TYPE_REPORT),
        "date sessions",
        [(TODAY, 8), (YESTERDAY, 3)],
    )
    assert_rows(
        backfilled.read(tables.PATH_REPORT),
        f"{PATH} conversion_rate_pct",
        [(RING, 25), (BOLT, 0)],
    )
    assert_rows(
        backfilled.read(tables.CAMPAIGN_REPORT),
        "utm_campaign product_id",
        [("sale", "1")],
    )
    expected = [("a", TODAY, hour, 9 if hour == 12 else 0) for hour in range(24)]
    assert_rows(
        backfilled.read(tables.HOURLY_SUMMARY),
        "brand date hour number_of_sessions",
        expected,
    )


def test_backfill_records_sync_state_and_skipped_brands_and_days(backfilled):
    assert_rows(
        backfilled.read(tables.SYNC_STATE),
        "brand key_value",
        [("a", str(TODAY)), ("b", str(TODAY))],
    )
    assert_rows(
        backfilled.read(tables.SKIPPED_BRANDS),
        "brand missing_settings",
        [("unset", "api_version")],
    )
    skipped_df = backfilled.read(tables.PLANNED_PAGES).where(
        "run_at IS NULL AND report = 'daily_dims'"
    )
    assert_rows(skipped_df, "brand date", [("b", TODAY)])


def test_incremental_runs_and_reruns_match_single_backfill(shops, started, backfilled):
    backfill.refresh_today(shops, started, OPTIONS)
    assert_rows(started.read(tables.TYPE_REPORT), "date", [(TODAY,)])
    backfill.backfill_daily(shops, started, YESTERDAY, YESTERDAY, OPTIONS)
    backfill.refresh_today(shops, started, OPTIONS)
    assert collect_table_rows(started, *DAILY_TABLES) == collect_table_rows(
        backfilled, *DAILY_TABLES
    )


def test_single_brand_run_does_not_modify_other_brands(shops, started):
    backfill.backfill_daily(
        shops, started, YESTERDAY, TODAY, RunOptions(index=0, today=TODAY)
    )
    assert_rows(
        started.read(tables.SESSION_SNAPSHOT),
        "brand sessions",
        [("a", 8), ("a", 3), ("b", 99), ("b", 99)],
    )
    assert_rows(
        started.read(tables.PRODUCT_MAPPING), "brand product_id", [("a", 1), ("b", 7)]
    )
    assert_rows(started.read(tables.SYNC_STATE), "brand", [("a",)])


def test_restart_resumes_with_originally_planned_fetches(
    spark, shops, started, backfilled
):
    options = RunOptions(today=TODAY, name="two-days")
    with stopped_at(started, tables.PATH_REPORT, tables.HOURLY_SUMMARY):
        backfill.backfill_daily(shops, started, YESTERDAY, TODAY, options)
    assert started.read(tables.PATH_REPORT).isEmpty()
    files_before = started.read(tables.TYPE_REPORT).inputFiles()

    newer_page = report_page(
        [report_row(None, 500, hour_of_day=1)],
        report="hourly_totals",
        run_at=at(TODAY, 13),
    )
    updated_inputs = inputs(
        spark,
        **SHOP_INPUTS | {"report_pages": [*SHOP_INPUTS["report_pages"], newer_page]},
    )
    restarted = Warehouse(spark, started.location, database=f"{started.database}_later")
    backfill.backfill_daily(updated_inputs, restarted, YESTERDAY, TODAY, options)
    assert collect_table_rows(restarted, *DAILY_TABLES) == collect_table_rows(
        backfilled, *DAILY_TABLES
    )
    assert sorted(restarted.read(tables.TYPE_REPORT).inputFiles()) == sorted(
        files_before
    )


def test_restart_does_not_overwrite_newer_load_with_stale_data(spark, shops, started):
    options = RunOptions(today=TODAY, name="two-days")
    with stopped_at(started, tables.PATH_REPORT, tables.HOURLY_SUMMARY):
        backfill.backfill_daily(shops, started, YESTERDAY, TODAY, options)
    rows = [report_row(RING, 500, hour_of_day=12)]
    reports = ("daily_dims", "hourly_totals")
    newer_pages = [
        report_page(rows, report=report, run_at=at(TODAY, 13)) for report in reports
    ]
    updated_inputs = inputs(
        spark,
        **SHOP_INPUTS | {"report_pages": SHOP_INPUTS["report_pages"] + newer_pages},
    )
    backfill.refresh_today(updated_inputs, started, OPTIONS)

    backfill.backfill_daily(updated_inputs, started, YESTERDAY, TODAY, options)
    stale_plan = backfill.backfill_hourly_summary(shops, started, TODAY, TODAY)
    assert_rows(stale_plan.skipped, "brand", [("a",), ("b",)])
    for spec in (tables.SESSION_SNAPSHOT, tables.TYPE_REPORT, tables.PATH_REPORT):
        assert_rows(
            started.read(spec).where("brand = 'a'"),
            "date sessions",
            [(TODAY, 500), (YESTERDAY, 3)],
        )
    assert_rows(
        started.read(tables.HOURLY_SUMMARY).where("hour = 12"),
        "number_of_sessions",
        [(500,)],
    )


def test_truncated_page_fails_load_without_deleting_data(spark, started):
    pages_df = classify_responses(
        table(spark, "report_pages", [report_page([report_row()])])
    )
    plan = loads.LoadPlan.of_all(
        pages_df.withColumn("body", pages_df["body"].substr(1, 20)), "daily_dims"
    )
    with pytest.raises(Exception, match="lacks the rows it was planned with"):
        loads.load_snapshot(started, plan, started.read(tables.PRODUCT_MAPPING))
    assert_rows(started.read(tables.SESSION_SNAPSHOT), "sessions", [(99,)] * 4)


def test_run_by_index_pushes_down_brand_filter(spark, started, tmp_path):
    parquet_inputs = Inputs(spark, write_tables(tmp_path, **SHOP_INPUTS))
    context = backfill.RunContext(
        "daily", parquet_inputs, started, DayRange(TODAY, TODAY), RunOptions(index=1)
    )
    assert "EqualTo(brand,b)" in get_physical_plan(
        context.of_tenant(parquet_inputs.report_pages)
    )
    for df in (context.warehouse.read(tables.SESSION_SNAPSHOT), context.mapping(None)):
        assert (
            "EqualTo(brand,b)" in get_physical_plan(df)
            and "-of-2" in get_physical_plan(df).partition("PartitionFilters")[2]
        )


def test_compaction_recovers_from_interruption_and_is_idempotent(spark, warehouse):
    statuses = enumerate([500, 200, 200, 429])
    fetches = [
        report_page([report_row()], run_at=at(TODAY, hour), status=status)
        for hour, status in statuses
    ]
    pages_df = table(spark, "report_pages", [*fetches * 2, report_page(day=YESTERDAY)])
    warehouse.append(tables.REPORT_PAGES, classify_responses(pages_df))
    yesterday_files = warehouse.read(
        tables.REPORT_PAGES, DayRange(YESTERDAY, YESTERDAY)
    ).inputFiles()
    with stopped_at(warehouse, tables.REPORT_PAGES):
        compaction.compact_responses(warehouse)
    compaction.compact_responses(warehouse)
    assert_rows(
        warehouse.read(tables.ARCHIVED_PAGES),
        "run_at",
        [(at(TODAY, 0),), (at(TODAY, 1),)],
    )
    assert_rows(
        warehouse.read(tables.REPORT_PAGES),
        "run_at",
        [(at(TODAY, 2),), (at(TODAY, 3),), (at(YESTERDAY),)],
    )
    files_before = set(warehouse.read(tables.REPORT_PAGES).inputFiles())
    compaction.compact_responses(warehouse)
    assert (
        set(warehouse.read(tables.REPORT_PAGES).inputFiles())
        == files_before
        >= set(yesterday_files)
    )


def test_hourly_summary_backfill_writes_no_other_reports(
    spark, shops, warehouse, backfilled
):
    plan = backfill.backfill_hourly_summary(shops, warehouse, YESTERDAY, TODAY)
    assert collect_table_rows(warehouse, tables.HOURLY_SUMMARY) == collect_table_rows(
        backfilled, tables.HOURLY_SUMMARY
    )
    assert_rows(
        plan.skipped, "brand date", [("a", YESTERDAY), ("b", YESTERDAY), ("b", TODAY)]
    )
    created_tables = [
        spec
        for spec in tables.CORE_TABLES
        if spark.catalog.tableExists(warehouse.name_of(spec))
    ]
    assert created_tables == [tables.HOURLY_SUMMARY]


def test_product_performance_backfill_covers_only_fetched_days(shops, started):
    backfill.backfill_product_performance(shops, started, YESTERDAY, TODAY, OPTIONS)
    assert_rows(
        started.read(tables.HOURLY_FACTS).where("created_at IS NOT NULL"),
        "hour product_id",
        [(12, "1")],
    )
    report_df = started.read(tables.PRODUCT_PERFORMANCE)
    assert_rows(
        report_df,
        "brand product_title sessions orders total_sales cvr",
        [("a", "Ring", 8, 2, 20, 25)],
    )


@pytest.mark.parametrize(
    "job",
    [
        backfill.backfill_daily,
        backfill.backfill_hourly_summary,
        backfill.backfill_product_performance,
    ],
)
def test_jobs_validate_dates_before_writing(spark, shops, warehouse, job):
    for start, end in [(None, TODAY), ("11/01/2025", TODAY), (TODAY, YESTERDAY)]:
        with pytest.raises(ValueError):
            job(shops, warehouse, start, end)
    assert spark.sql(f"SHOW TABLES IN {warehouse.database}").isEmpty()


def test_catalog_syncs_once_per_day_from_complete_fetches_only(spark, warehouse):
    input_tables = inputs(
        spark,
        brands=[brand(tag) for tag in ("a", "done", "cut short", "late")],
        sync_state=[marker(str(YESTERDAY)), marker(str(TODAY), brand="done")],
        product_mapping=[mapping_row(1, RING)],
        catalog_pages=[
            catalog_page([listed(1, "superseded")], run_at=at(TODAY, 1)),
            catalog_page([listed(5, "bolt"), listed(1, "bolt")], run_at=at(TODAY, 2)),
            catalog_page([listed(1, "unfinished")], more=True, run_at=at(TODAY, 3)),
            catalog_page([listed()], brand="done"),
            catalog_page([listed()], more=True, brand="cut short"),
            catalog_page([listed()], brand="late", run_at=at(YESTERDAY, 23.99)),
        ],
    )
    maintenance.import_tables(
        input_tables, warehouse, tables.PRODUCT_MAPPING, tables.SYNC_STATE
    )
    mapping_df = catalog.sync_catalog(
        warehouse, input_tables.brands, input_tables.catalog_pages, TODAY
    )
    assert_rows(
        mapping_df, f"brand {PATH} product_id", [("a", RING, 1), ("a", BOLT, 1)]
    )
    assert_rows(
        warehouse.read(tables.SYNC_STATE),
        "brand key_value",
        [("a", str(TODAY)), ("done", str(TODAY))],
    )
    files_before = mapping_df.inputFiles()
    assert (
        catalog.sync_catalog(
            warehouse, input_tables.brands, input_tables.catalog_pages, TODAY
        ).inputFiles()
        == files_before
    )


def test_interrupted_sync_leaves_mapping_and_sync_state_unchanged(shops, started):
    with stopped_at(started, tables.PRODUCT_MAPPING):
        catalog.sync_catalog(started, shops.brands, shops.catalog_pages, TODAY)
    assert_rows(started.read(tables.PRODUCT_MAPPING), "product_id", [(7,), (7,)])
    assert started.read(tables.SYNC_STATE).isEmpty()


def test_product_column_backfill_is_idempotent_for_null_title(spark, started):
    mapping_df = table(spark, "product_mapping", [mapping_row(title=None)])
    assert (
        maintenance.backfill_product_columns(
            started, mapping_df, days=DayRange(TODAY, TODAY)
        ).count()
        == 1
    )
    assert_rows(
        started.read(tables.SESSION_SNAPSHOT).where("product_id = '1'"),
        "brand date",
        [("a", TODAY)],
    )
    files_before = set(started.read(tables.SESSION_SNAPSHOT).inputFiles())
    maintenance.backfill_product_columns(
        started, mapping_df, days=DayRange(TODAY, TODAY)
    )
    assert set(started.read(tables.SESSION_SNAPSHOT).inputFiles()) == files_before


def test_product_column_backfill_preserves_other_columns(shops, started):
    other_columns = [
        name
        for name in tables.SESSION_SNAPSHOT.columns
        if not name.startswith("product_")
    ]
    rows_before = Counter(
        collect_rows(started.read(tables.SESSION_SNAPSHOT), *other_columns)
    )
    assert (
        maintenance.backfill_product_columns(
            started, shops.product_mapping.where("brand = 'a'")
        ).count()
        == 2
    )
    updated_df = started.read(tables.SESSION_SNAPSHOT)
    assert Counter(collect_rows(updated_df, *other_columns)) == rows_before
    assert_rows(updated_df, "brand product_id", [("a", "7"), ("b", None)] * 2)
