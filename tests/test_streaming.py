"""Tests for streaming jobs: late and duplicate data, mid-batch failures, and parity with batch jobs."""

from collections import Counter
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from storetally.operators import facts
from storetally.operators.reports import hourly_product_performance
from storetally.operators.visits import filter_counted_visits
from storetally.plans.maintenance import import_tables
from storetally.schemas import CARTS, PATH
from storetally.sinks import tables
from storetally.sources.inputs import Inputs, stream_table
from storetally.streaming import ingest, ledgers, live, reports
from tests.failures import stopped_at
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    BOLT,
    RING,
    TODAY,
    YESTERDAY,
    to_arrow_table,
    assert_rows,
    at,
    catalog_page,
    report_row,
    inputs,
    line,
    listed,
    mapping_row,
    report_page,
    collect_rows,
    visit,
)

OLD_DATE = TODAY - timedelta(days=400)


class LandingFolders:
    """Landing folders that tests write streaming input files to."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def deliver(self, **rows):
        """Write one Parquet file per named table and return a streaming DataFrame for each table."""
        for name in rows:
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(name, rows[name]),
                self.folder / name / f"{next(self.numbers)}.parquet",
            )
        return [
            stream_table(self.spark, str(self.folder / name), name) for name in rows
        ]


@pytest.fixture
def feeds(spark, tmp_path):
    return LandingFolders(spark, tmp_path)


@pytest.fixture
def run(warehouse, feeds):
    """Write input rows, then run a streaming job until it has processed all available data."""
    return lambda job, **rows: job(warehouse, *feeds.deliver(**rows)).awaitTermination()


@pytest.fixture
def catalogued(spark, warehouse):
    import_tables(
        inputs(spark, product_mapping=[mapping_row(10, RING), mapping_row(9, BOLT)]),
        warehouse,
        tables.PRODUCT_MAPPING,
    )
    return warehouse


def test_reports_handle_late_order_lines_and_batch_replay(catalogued, run):
    visits = [visit(), visit(cart=True), visit(started=at(OLD_DATE))]
    with stopped_at(catalogued, tables.SESSION_SNAPSHOT):
        run(
            reports.refresh_reports,
            store_sessions=visits,
            order_lines=[line("A", "10")],
        )
    run(
        reports.refresh_reports,
        store_sessions=visits[:1],
        order_lines=[line("B", "10", created_dt=OLD_DATE)],
    )
    expected = [(TODAY, 2, 1, 50), (OLD_DATE, 1, 0, 100)]
    assert_rows(
        catalogued.read(tables.PATH_REPORT),
        f"date sessions {CARTS} conversion_rate_pct",
        expected,
    )
    summary_df = catalogued.read(tables.HOURLY_SUMMARY).where("number_of_sessions > 0")
    assert_rows(
        summary_df, "date hour number_of_sessions", [(TODAY, 12, 2), (OLD_DATE, 12, 1)]
    )


def test_streaming_product_performance_matches_batch_report(
    spark, folders, warehouse, run
):
    batch_inputs = Inputs(spark, folders["odd"])
    edge_cases = generate_edge_case_tables()
    import_tables(batch_inputs, warehouse, tables.PRODUCT_MAPPING)
    first_batch, second_batch = (
        {
            name: edge_cases[name][offset::2]
            for name in ("store_sessions", "order_lines")
        }
        for offset in (0, 1)
    )
    with stopped_at(warehouse, tables.PRODUCT_PERFORMANCE):
        run(reports.refresh_product_performance, **first_batch)
    run(reports.refresh_product_performance, **second_batch)

    hourly_df = facts.hourly_path_facts(
        filter_counted_visits(batch_inputs.store_sessions), batch_inputs.product_mapping
    )
    expected = Counter(
        collect_rows(hourly_product_performance(hourly_df, batch_inputs.order_lines))
    )
    assert (
        Counter(
            collect_rows(warehouse.read(tables.PRODUCT_PERFORMANCE).drop("updated_at"))
        )
        == expected
    )


def test_updating_one_hour_preserves_other_hours_of_the_day(warehouse, run):
    initial_visits = [visit(started=at(TODAY, 9)), visit(None, at(TODAY, 10))]
    run(reports.refresh_hourly_totals, store_sessions=initial_visits)
    run(
        reports.refresh_hourly_totals,
        store_sessions=[initial_visits[1], visit(started=at(TODAY, 10.99), cart=True)],
    )
    assert_rows(
        warehouse.read(tables.HOURLY_TOTALS),
        f"hour sessions {CARTS}",
        [(9, 1, 0), (10, 2, 1)],
    )


def test_late_visits_rerank_windows_spanning_midnight(catalogued, run):
    run(reports.refresh_trending_products, store_sessions=[visit(RING, at(TODAY, 0))])
    run(
        reports.refresh_trending_products,
        store_sessions=[visit(BOLT, at(YESTERDAY, 23))],
    )
    assert_rows(
        catalogued.read(tables.TRENDING_PRODUCTS),
        "hour position product_id",
        [(21, 1, 9), (22, 1, 9), (22, 2, 10), (23, 1, 9), (23, 2, 10), (0, 1, 10)],
    )


def test_visits_are_ingested_exactly_once(warehouse, run):
    visits = [visit(session_id=1), visit(session_id=2, human_or_bot_session=None)]
    with stopped_at(warehouse, tables.REFUSED_VISITS):
        run(ingest.land_visits, store_sessions=visits * 2)
    run(ingest.land_visits, store_sessions=[*visits, visit(session_id=1, brand="b")])
    assert_rows(
        warehouse.read(tables.ACCEPTED_VISITS),
        "brand session_id date",
        [("a", 1, TODAY), ("b", 1, TODAY)],
    )
    assert_rows(warehouse.read(tables.REFUSED_VISITS), "brand session_id", [("a", 2)])


def test_buffers_pages_until_fetch_completes_and_ignores_older_fetches(warehouse, run):
    def load_pages(*pages):
        run(
            lambda *args: ingest.load_report_pages(*args, page_size=2),
            report_pages=pages,
        )
        return sorted(
            sessions
            for (sessions,) in collect_rows(
                warehouse.read(tables.REPORT_ROWS), "sessions"
            )
        )

    def build_page(hour, offset, *session_counts):
        return report_page(
            [report_row(RING, sessions) for sessions in session_counts],
            run_at=at(TODAY, hour),
            page_offset=offset,
        )

    assert load_pages(build_page(10, 0, 1), build_page(11, 2, 4)) == [1]
    assert load_pages(build_page(11, 0, 2, 3), build_page(11, 2, 4)) == [2, 3, 4]
    assert load_pages(build_page(9, 0, 9)) == [2, 3, 4]
    assert_rows(warehouse.read(tables.LOADED_FETCHES), "run_at", [(at(TODAY, 11),)])


def test_late_attempt_invalidating_a_fetch_matches_single_batch_result(
    warehouse, run, monkeypatch
):
    def load_pages(*pages):
        run(
            lambda *args: ingest.load_report_pages(*args, page_size=2),
            report_pages=pages,
        )
        return sorted(
            collect_rows(warehouse.read(tables.REPORT_ROWS), "brand", "sessions")
        )

    monkeypatch.setattr(ingest, "HELD_BATCHES", 1)
    older_page = report_page([report_row(RING, 5)], run_at=at(TODAY, 10))
    short_pages = [
        report_page([report_row(RING, 9)], attempt=2, brand=brand) for brand in "ab"
    ]
    assert load_pages(older_page, *short_pages) == [("a", 9), ("b", 9)]
    assert load_pages(
        *(report_page([report_row()] * 2, brand=brand) for brand in "ab")
    ) == [("a", 5)]
    assert_rows(
        warehouse.read(tables.LOADED_FETCHES), "brand run_at", [("a", at(TODAY, 10))]
    )
    assert load_pages(report_page([], page_offset=2)) == [("a", 1), ("a", 1)]
    buffered_df = warehouse.read(tables.HELD_PAGES)
    assert (
        set(collect_rows(buffered_df, "run_at")) == {(at(),)}
        and len(buffered_df.inputFiles()) <= warehouse.shards
    )


def test_ledgers_stay_accurate_and_compacted_across_batches_and_replays(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ledgers, "LANES", 2)
    visit_ledger = ledgers.VisitLedger(warehouse, "job", PATH)
    line_ledger = ledgers.LineLedger(warehouse, "job")
    visits = [
        visit([RING, BOLT][i % 2], cart=i < 4, session_id=i * 20) for i in range(12)
    ]
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_inputs = inputs(
            spark, store_sessions=visits[: 4 + 2 * batch_id], order_lines=[line()]
        )
        visit_ledger.record(
            filter_counted_visits(batch_inputs.store_sessions), batch_id
        )
        line_ledger.record(batch_inputs.order_lines, batch_id)
    assert_rows(
        visit_ledger.count_by(PATH),
        f"{PATH} sessions {CARTS}",
        [(RING, 6, 2), (BOLT, 6, 2)],
    )
    assert line_ledger.lines().count() == 5
    assert [
        len(warehouse.read(ledger.table).inputFiles())
        for ledger in (visit_ledger, line_ledger)
    ] == [2, 2]


def test_older_catalog_page_does_not_overwrite_newer_row(catalogued, run):
    run(
        ingest.apply_catalog_pages,
        catalog_pages=[catalog_page([listed(2, "ring")], page=2)],
    )
    earlier_page = catalog_page([listed(1, "ring"), listed(3, "new")])
    earlier_sync = catalog_page([listed(4, "bolt")], run_at=at(OLD_DATE))
    run(ingest.apply_catalog_pages, catalog_pages=[earlier_page, earlier_sync])
    expected = [(RING, 2), (BOLT, 9), ("/products/new", 3)]
    assert_rows(catalogued.read(tables.PRODUCT_MAPPING), f"{PATH} product_id", expected)


def test_starting_a_running_job_returns_the_active_query(warehouse, feeds):
    streams = feeds.deliver(store_sessions=[])
    active_query = reports.refresh_hourly_totals(warehouse, *streams, every="1 hour")
    try:
        assert (
            reports.refresh_hourly_totals(warehouse, *streams).runId
            == active_query.runId
        )
    finally:
        active_query.stop()


def test_live_totals_use_local_hours_and_drop_duplicates(spark, feeds):
    visits = [visit(started=at(TODAY, hour), cart=hour == 9) for hour in (9, 9.99, 10)]
    totals_df = live.running_hourly_totals(
        *feeds.deliver(store_sessions=visits), lateness="6 hours"
    )
    latest_totals = {}

    def collect_batch(batch_df, _):
        latest_totals.update(
            {
                (row.date, row.hour): (row.sessions, row[CARTS])
                for row in batch_df.collect()
            }
        )

    writer = (
        totals_df.writeStream.outputMode("update")
        .foreachBatch(collect_batch)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(feeds.folder / "progress")).awaitTermination()
    feeds.deliver(
        store_sessions=[
            visits[0],
            visit(started=at(TODAY, 9.5)),
            visit(started=at(OLD_DATE)),
        ]
    )
    writer.start().awaitTermination()
    assert latest_totals == {(TODAY, 9): (3, 1), (TODAY, 10): (1, 0)}


@pytest.mark.parametrize(
    "job", [reports.refresh_product_performance, reports.refresh_reports]
)
def test_batch_is_scanned_once_for_scope_and_once_per_ledger(catalogued, feeds, job):
    visits = [visit(), visit(BOLT)]
    lines = [line("A", "10")]
    query = job(catalogued, *feeds.deliver(store_sessions=visits, order_lines=lines))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * len(
        visits + lines
    )
