"""Tests for publishing to and importing from relational databases, using SQLite so no server is needed."""

from collections import Counter
from contextlib import closing
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storetally.operators.scope import Scope
from storetally.plans import publishing, steps
from storetally.schemas import BRAND_DAY_KEY
from storetally.sinks import tables
from storetally.sinks.tenant_databases import sqlite_databases
from tests.rows import (
    TODAY,
    YESTERDAY,
    assert_rows,
    brand,
    fact,
    inputs,
    mapping_row,
    collect_rows,
    table,
)

EXISTING_ROWS = [
    ("a", YESTERDAY, 1),
    ("a", TODAY, 1),
    ("a ", TODAY, 1),
    ("A", TODAY, 1),
]


def facts(spark, rows):
    snapshot_rows = [
        fact(brand=tag, day=day, sessions=count) for tag, day, count in rows
    ]
    return table(spark, "session_snapshot", snapshot_rows).select(
        *BRAND_DAY_KEY, "sessions"
    )


def test_publish_isolates_rows_and_failures_per_tenant(spark, warehouse, tmp_path):
    db_by_brand = {
        "a": "shared",
        "A": "shared",
        "own": "own",
        "strict": "strict",
        "down": "down",
        "unset": "",
    }
    input_tables = inputs(
        spark,
        brands=[
            brand(tag, db_database=db_name) for tag, db_name in db_by_brand.items()
        ],
        session_snapshot=[
            fact(sessions=3, carts=1, brand=tag, utm_campaign="é")
            for tag in db_by_brand
        ],
        product_mapping=[mapping_row()],
    )
    warehouse.replace(tables.SESSION_SNAPSHOT, input_tables.session_snapshot)
    full_scope = Scope.touched_by(input_tables.session_snapshot, "date")
    steps.write_daily_reports(
        warehouse, full_scope, input_tables.product_mapping, input_tables.order_lines
    )
    databases = sqlite_databases(str(tmp_path))
    for db_name, constraint in {"own": "", "strict": "CHECK (SESSIONS > 50)"}.items():
        with closing(databases.connect(db_name)) as connection, connection:
            connection.execute(
                f"CREATE TABLE daily_by_type (DATE DATE, SESSIONS INT {constraint})"
            )
            connection.execute(
                f"INSERT INTO daily_by_type VALUES ('{TODAY}', 99), ('{YESTERDAY}', 98)"
            )
    faulty_databases = replace(
        databases,
        connect=lambda db_name: databases.connect(
            None if db_name == "down" else db_name
        ),
    )

    for _ in range(2):
        outcomes_df = publishing.publish_tenant_reports(
            warehouse, input_tables.brands, faulty_databases, TODAY, TODAY
        )
    expected_unpublished = [
        ("strict", "failed"),
        ("down", "failed"),
        ("unset", "skipped"),
    ]
    assert_rows(
        outcomes_df.where("outcome <> 'published'"),
        "brand outcome",
        expected_unpublished,
    )
    reachable_df = input_tables.brands.where("brand NOT IN ('down', 'unset')")
    published_rows = [(db_by_brand[tag], tag, 3) for tag in ("a", "A", "own")]
    retained_rows = [("own", None, 98), ("strict", None, 98), ("strict", None, 99)]
    by_type_df, by_path_df, by_campaign_df = (
        publishing.read_published(reachable_df, databases, report)
        for report in tables.DAILY_REPORTS
    )
    assert_rows(
        by_type_df, "db_database brand sessions", published_rows + retained_rows
    )
    assert_rows(by_path_df, "db_database brand sessions", published_rows)
    expected_df = warehouse.read(tables.CAMPAIGN_REPORT).where(
        "brand IN ('a', 'A', 'own')"
    )
    assert_rows(by_campaign_df.drop("db_database"), "*", collect_rows(expected_df))


def test_tenant_read_is_split_across_partitions_without_losing_rows(spark, tmp_path):
    databases = sqlite_databases(str(tmp_path))
    report = tables.PATH_REPORT
    days = [None, *(TODAY - timedelta(days_ago) for days_ago in range(40))] * 2
    with closing(databases.connect("large")) as connection, connection:
        connection.execute(f"CREATE TABLE {report.name} ({', '.join(report.columns)})")
        connection.executemany(
            f"INSERT INTO {report.name} (date) VALUES (?)",
            [(day and str(day),) for day in days],
        )
    published_df = publishing.read_published(
        table(spark, "brands", [brand(db_database="large")]), databases, report
    )
    rows = published_df.select("date", F.spark_partition_id().alias("task")).collect()
    assert Counter(row.date for row in rows) == Counter(days)
    assert max(Counter(row.task for row in rows).values()) < len(days) / 2


def test_small_tenant_is_read_over_one_connection_regardless_of_day_count(
    spark, tmp_path
):
    databases = sqlite_databases(str(tmp_path))
    report = tables.PATH_REPORT
    connection_count = spark.sparkContext.accumulator(0)
    days = [(str(TODAY - timedelta(days_ago)),) for days_ago in range(20)]
    rows_per_day = {"small": 1, "large": 100}
    for db_name, row_count in rows_per_day.items():
        with closing(databases.connect(db_name)) as connection, connection:
            connection.execute(
                f"CREATE TABLE {report.name} ({', '.join(report.columns)})"
            )
            connection.executemany(
                f"INSERT INTO {report.name} (date) VALUES (?)", days * row_count
            )

    def connect_and_count(db_name):
        connection_count.add(int(db_name == "small"))
        return databases.connect(db_name)

    brands_df = table(
        spark,
        "brands",
        [brand(db_name, db_database=db_name) for db_name in rows_per_day],
    )
    published_df = publishing.read_published(
        brands_df, replace(databases, connect=connect_and_count), report
    )
    rows = published_df.select(
        "db_database", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.db_database for row in rows) == {"small": 20, "large": 2000}
    assert len({row.task for row in rows if row.db_database == "large"}) > 2
    # One connection to list the small tenant's dates and one to read its rows.
    assert connection_count.value == 2


@pytest.mark.parametrize(
    ("batch_size", "rows_per_commit"), [(1, 1), (2, 5), (500, 50_000)]
)
def test_replace_days_is_independent_of_batch_and_commit_boundaries(
    tmp_path, batch_size, rows_per_commit
):
    databases = replace(
        sqlite_databases(str(tmp_path)),
        batch_size=batch_size,
        rows_per_commit=rows_per_commit,
    )
    table_schemas = {"facts": {"brand": "string", "date": "date", "sessions": "bigint"}}

    def publish(sessions_by_day):
        rows = [
            {
                "db_database": "own",
                "date": day,
                "brand": "a",
                "report": report,
                "sessions": count,
            }
            for day, counts in sessions_by_day.items()
            for report, count in [(None, None), *(("facts", count) for count in counts)]
        ]
        batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=3)
        outcomes = [
            *databases.prepare(batches, table_schemas),
            *databases.replace_days(batches, table_schemas),
        ]
        assert [outcome["error"].to_pylist() for outcome in outcomes] == [
            [None],
            [None],
        ]

    counts = [2**62 + 1, None, 0, 7, 7, 7, 8]
    publish({YESTERDAY: [1], TODAY: [2]})
    publish({YESTERDAY: counts, TODAY: []})
    with closing(databases.connect("own")) as connection:
        stored_rows = connection.execute("SELECT date, sessions FROM facts").fetchall()
    assert Counter(stored_rows) == Counter((str(YESTERDAY), count) for count in counts)
