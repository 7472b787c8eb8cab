"""Tests for warehouse tables: partition overwrites, upserts, fault tolerance and schema migration."""

from unittest.mock import Mock

import pytest

from storetally.functions.clock import DayRange
from storetally.operators.reports import daily_by_type
from storetally.operators.scope import Scope
from storetally.plans.maintenance import import_tables, migrate
from storetally.runtime import get_shared_folder
from storetally.schemas import BRAND_DAY_KEY, PATH
from storetally.sinks.tables import (
    CORE_TABLES,
    PRODUCT_MAPPING,
    SESSION_SNAPSHOT,
    TYPE_REPORT,
)
from storetally.sinks.warehouse import SHARDS_SETTING, Warehouse
from tests.failures import fail_first_attempt
from tests.rows import (
    BOLT,
    RING,
    TODAY,
    YESTERDAY,
    assert_rows,
    fact,
    inputs,
    mapping_row,
    table,
)

BRAND_TAGS = ["a", "b", "c", "d", "O'Neil/x=1"]
EXISTING_ROWS = [(tag, day, 1) for tag in BRAND_TAGS for day in (YESTERDAY, TODAY)]


def facts(spark, rows):
    return table(
        spark,
        "session_snapshot",
        [fact(brand=tag, day=day, sessions=count) for tag, day, count in rows],
    )


def build_scope(spark, *brand_days):
    return Scope(
        facts(spark, [(*brand_day, 0) for brand_day in brand_days]).select(
            *BRAND_DAY_KEY
        )
    )


def assert_snapshot_rows(warehouse, expected):
    assert_rows(warehouse.read(SESSION_SNAPSHOT), "brand date sessions", expected)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(SESSION_SNAPSHOT, facts(spark, EXISTING_ROWS))
    return warehouse


def test_replacing_a_brand_day_rewrites_only_its_partition(spark, filled):
    files_before = set(filled.read(SESSION_SNAPSHOT).inputFiles())
    new_rows = [("a", TODAY, 5), ("a", TODAY, 5)]
    for _ in range(2):
        filled.replace(
            SESSION_SNAPSHOT, facts(spark, new_rows), build_scope(spark, ("a", TODAY))
        )
    assert_snapshot_rows(
        filled, [row for row in EXISTING_ROWS if row[:2] != ("a", TODAY)] + new_rows
    )
    assert (
        len(files_before),
        len(files_before - set(filled.read(SESSION_SNAPSHOT).inputFiles())),
    ) == (4, 1)


def test_replacing_with_empty_dataframe_deletes_rows_in_scope(spark, filled):
    filled.replace(
        SESSION_SNAPSHOT,
        facts(spark, []),
        Scope.of_all_brands(spark, DayRange(TODAY, TODAY)),
    )
    filled.replace(
        SESSION_SNAPSHOT, facts(spark, []), build_scope(spark, ("a", YESTERDAY))
    )
    assert_snapshot_rows(filled, [(tag, YESTERDAY, 1) for tag in BRAND_TAGS[1:]])


def test_replacing_with_empty_scope_is_a_noop(spark, filled):
    filled.replace(SESSION_SNAPSHOT, facts(spark, []), build_scope(spark))
    assert_snapshot_rows(filled, EXISTING_ROWS)


def test_out_of_scope_row_fails_write_without_overwriting_its_partition(spark, filled):
    with pytest.raises(Exception, match="outside the scope"):
        filled.replace(
            SESSION_SNAPSHOT,
            facts(spark, [("a", YESTERDAY, 5)]),
            build_scope(spark, ("a", TODAY)),
        )
    assert_snapshot_rows(filled, EXISTING_ROWS)


def test_task_retry_does_not_lose_or_duplicate_rows(spark, filled):
    new_rows = [(tag, TODAY, 5) for tag in BRAND_TAGS]
    today_scope = Scope.of_all_brands(spark, DayRange(TODAY, TODAY))
    filled.replace(
        SESSION_SNAPSHOT,
        fail_first_attempt(facts(spark, new_rows).coalesce(2)),
        today_scope,
    )
    assert_snapshot_rows(filled, new_rows + [(tag, YESTERDAY, 1) for tag in BRAND_TAGS])


def test_reopened_warehouse_discovers_tables_and_preserves_shard_count(spark, filled):
    reopened = Warehouse(
        spark, filled.location, database=f"{filled.database}_later", shards=7
    )
    reopened.replace(
        SESSION_SNAPSHOT,
        facts(spark, [("b", TODAY, 5)]),
        build_scope(spark, ("b", TODAY)),
    )
    assert_snapshot_rows(
        reopened,
        [
            (tag, day, 5 if (tag, day) == ("b", TODAY) else 1)
            for tag, day, _ in EXISTING_ROWS
        ],
    )


def test_reading_a_date_range_prunes_partitions(filled):
    files = filled.read(SESSION_SNAPSHOT, DayRange(TODAY, TODAY)).inputFiles()
    assert files and all(f"date={TODAY}" in file for file in files)


def test_reading_one_brand_scans_only_its_shard(filled):
    for tag in BRAND_TAGS:
        brand_df = filled.of_brands([tag]).read(SESSION_SNAPSHOT)
        assert_rows(brand_df, "brand date", [(tag, YESTERDAY), (tag, TODAY)])
        assert len(brand_df.inputFiles()) == 2


def test_shard_count_is_configurable_and_persisted_with_the_table(spark, tmp_path):
    assert Warehouse(spark, str(tmp_path)).shards == 1
    spark.conf.set(SHARDS_SETTING, "3")
    try:
        Warehouse(spark, str(tmp_path)).ensure(SESSION_SNAPSHOT)
    finally:
        spark.conf.unset(SHARDS_SETTING)
    reopened = Warehouse(spark, str(tmp_path))
    reopened.replace(SESSION_SNAPSHOT, facts(spark, EXISTING_ROWS))
    assert all(
        "-of-3/" in file for file in reopened.read(SESSION_SNAPSHOT).inputFiles()
    )


def test_upsert_inserts_and_updates_but_never_deletes(spark, warehouse):
    import_tables(
        inputs(spark, product_mapping=[mapping_row(1, RING), mapping_row(2, "/old")]),
        warehouse,
        PRODUCT_MAPPING,
    )
    updates_df = table(
        spark,
        "product_mapping",
        [mapping_row(3, RING, None), mapping_row(2, BOLT, "Bolt")],
    )
    warehouse.upsert(PRODUCT_MAPPING, updates_df)
    expected = [(RING, 3, None), ("/old", 2, "Ring"), (BOLT, 2, "Bolt")]
    assert_rows(warehouse.read(PRODUCT_MAPPING), f"{PATH} product_id title", expected)


def test_upsert_keeps_previous_version_readable(spark, warehouse):
    def upsert(product_id, *tags):
        warehouse.upsert(
            PRODUCT_MAPPING,
            table(
                spark,
                "product_mapping",
                [mapping_row(product_id, brand=tag) for tag in tags],
            ),
        )

    upsert(0, *BRAND_TAGS)
    for product_id in (1, 2, 3):
        previous_df = warehouse.read(PRODUCT_MAPPING)
        files = previous_df.inputFiles()
        upsert(product_id, "a")
        assert spark.read.parquet(*files).count() == len(BRAND_TAGS)
        for mapping_df, expected_id in (
            (previous_df, product_id - 1),
            (warehouse.read(PRODUCT_MAPPING), product_id),
        ):
            assert_rows(
                mapping_df,
                "brand product_id",
                [(tag, expected_id if tag == "a" else 0) for tag in BRAND_TAGS],
            )

    import_tables(
        inputs(spark, product_mapping=[mapping_row(9)]), warehouse, PRODUCT_MAPPING
    )
    assert_rows(warehouse.read(PRODUCT_MAPPING), "brand product_id", [("a", 9)])
    upsert(4, *BRAND_TAGS[1:])
    assert_rows(
        warehouse.read(PRODUCT_MAPPING), "product_id", [(9,), (4,), (4,), (4,), (4,)]
    )


def test_migrating_an_empty_warehouse_creates_core_tables(spark, warehouse):
    assert migrate(warehouse) == {}
    assert all(
        spark.catalog.tableExists(warehouse.name_of(core_table))
        for core_table in CORE_TABLES
    )


@pytest.mark.parametrize("lasting_catalog", [True, False])
def test_migration_adds_columns_without_losing_rows(spark, warehouse, lasting_catalog):
    old_facts_df, new_facts_df = (
        facts(spark, [("a", day, 3)]) for day in (YESTERDAY, TODAY)
    )
    mapping_df = table(
        spark, "product_mapping", [mapping_row(product_type="Jewellery")]
    )
    warehouse.replace(
        TYPE_REPORT.without("product_type"), daily_by_type(old_facts_df, mapping_df)
    )
    warehouse.replace(
        SESSION_SNAPSHOT.without("product_id", "product_title"), old_facts_df
    )
    warehouse.replace(PRODUCT_MAPPING.without("product_type"), mapping_df)

    database = warehouse.database if lasting_catalog else f"{warehouse.database}_later"
    added_columns = migrate(Warehouse(spark, warehouse.location, database))
    assert sum(map(len, added_columns.values())) == (4 if lasting_catalog else 0)
    migrated = Warehouse(spark, warehouse.location, database)
    assert migrate(migrated) == {}

    migrated.replace(
        TYPE_REPORT,
        daily_by_type(new_facts_df, mapping_df),
        build_scope(spark, ("a", TODAY)),
    )
    expected = [(YESTERDAY, "Unknown", 3), (TODAY, "Jewellery", 3)]
    assert_rows(migrated.read(TYPE_REPORT), "date product_type sessions", expected)
    assert_rows(
        migrated.read(SESSION_SNAPSHOT),
        "product_id product_title sessions",
        [(None, None, 3)],
    )
    assert_rows(migrated.read(PRODUCT_MAPPING), "product_id product_type", [(1, None)])


def test_shared_folder_must_be_configured_on_a_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
