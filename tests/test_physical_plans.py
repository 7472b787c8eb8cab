"""Tests for the physical plan properties that determine whether a query scales to much larger inputs."""

import re

import pytest
from pyspark.sql import functions as F

from storetally.operators.attribution import lookup_product
from storetally.operators.joins import bloom_prefilter, salted_join
from storetally.operators.scope import Scope
from storetally.operators.visits import build_visit_bitmaps
from storetally.queries import ingestion, reports
from storetally.schemas import PATH
from storetally.sources.inputs import Inputs
from storetally.sources.report_pages import RESPONSE
from storetally.sources.responses import join_response_bodies
from tests.plans import NO_BROADCASTS, configured, get_physical_plan, get_plan_operators
from tests.rows import RING, mapping_row, table


def get_largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def hot_visits(spark):
    """Yield visits with half on one landing page, disabling broadcasts and coalescing to simulate a large shuffle."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    path_expr = f"if(id % 2 = 0, '{RING}', concat('/', id)) AS {PATH}"
    with configured(spark, NO_BROADCASTS | shuffle_conf):
        ids_df = spark.range(60_000, numPartitions=16)
        yield ids_df.selectExpr(
            "string(id < 0) AS brand",
            "id AS session_id",
            "true AS added_to_cart",
            path_expr,
        )


def test_product_report_scans_each_input_once_and_prunes_columns(spark, folders):
    report_df = reports.hourly_product_performance(spark, folders["sample"])
    assert get_plan_operators(report_df).count("Scan") == 3
    assert not re.search(
        "utm_|referrer_name|received_at|loaded_at", get_physical_plan(report_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.hourly_product_performance,
        reports.daily_by_type,
        reports.daily_by_path,
        reports.daily_by_campaign,
        reports.hourly_summary,
        reports.hourly_session_facts,
        ingestion.decode_report_pages,
        ingestion.decode_catalog_pages,
    ],
)
def test_core_queries_avoid_python_udfs_and_do_not_require_broadcasts(
    spark, folders, query
):
    with configured(spark, NO_BROADCASTS):
        plan = get_physical_plan(query(spark, folders["sample"]))
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.hourly_summary, "GreaterThanOrEqual(started_at"),
        (reports.hourly_summary, "In(human_or_bot_session"),
        (reports.daily_by_campaign, "IsNotNull(utm_campaign"),
        (ingestion.scan_order_lines, "LessThanOrEqual(created_dt"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, folders, query, pushed):
    assert pushed in "".join(
        re.findall(
            "PushedFilters: .*", get_physical_plan(query(spark, folders["sample"]))
        )
    )


def test_response_bodies_are_prefiltered_and_shuffled_once(spark, folders):
    pages_df = Inputs(spark, folders["sample"]).report_pages
    keys_df = pages_df.where("day(date) = 11").select(*RESPONSE)
    with configured(spark, NO_BROADCASTS):
        bodies_df = join_response_bodies(pages_df, keys_df, RESPONSE)
        plan = get_physical_plan(bodies_df)
        operators = get_plan_operators(bodies_df)
    (exchange_id,) = re.findall(r"\((\d+)\) Exchange\nInput .*(?:body|first)#", plan)
    assert operators.index("BroadcastHashJoin") < int(exchange_id)
    assert "EqualTo(status,200)" in "".join(re.findall("PushedFilters: .*", plan))
    assert bloom_prefilter(pages_df, keys_df, RESPONSE).count() == keys_df.count()


def test_scope_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, folders, monkeypatch
):
    snapshot_df = Inputs(spark, folders["sample"]).session_snapshot
    scope = Scope.touched_by(snapshot_df, "brand", "date")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "BroadcastExchange" not in get_plan_operators(scope.exclude(snapshot_df))
        assert "BroadcastExchange" in get_plan_operators(scope.select(snapshot_df))
        monkeypatch.setattr("storetally.operators.scope.BROADCAST_BYTES", 100)
        assert "BroadcastExchange" not in get_plan_operators(scope.select(snapshot_df))
        assert scope.select(snapshot_df).count() == snapshot_df.count()


def test_checkpoint_joins_back_to_source_with_aqe_disabled(spark, folders):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert not ingestion.quarantine_report_rows(spark, folders["odd"]).isEmpty()


def test_visit_bitmaps_distribute_hot_key_across_partitions(hot_visits):
    assert (
        get_largest_partition_fraction(
            build_visit_bitmaps(hot_visits.where(F.col(PATH) == RING), PATH)
        )
        < 0.15
    )


def test_salted_join_distributes_hot_key_across_partitions(hot_visits):
    lookup_df = hot_visits.where("session_id < 2").select(
        "brand", PATH, F.col("session_id").alias("detail")
    )
    assert (
        get_largest_partition_fraction(
            salted_join(
                hot_visits, lookup_df, ["brand", PATH], "left", rows_per_salt=1000
            )
        )
        < 0.2
    )


def test_aqe_splits_skewed_partition_in_product_lookup(spark, hot_visits):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        matched_df = lookup_product(
            hot_visits, table(spark, "product_mapping", [mapping_row()]), "product_id"
        )
        matched_df.collect()
        assert "skew=true" in get_physical_plan(matched_df)
