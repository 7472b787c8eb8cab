"""Test how often jobs scan and shuffle their largest datasets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storetally.operators.facts import attributed_daily_sums, attributed_visit_counts
from storetally.operators.scope import Scope
from storetally.operators.visits import filter_counted_visits
from storetally.plans import steps
from storetally.plans.maintenance import import_tables
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, BRAND_HOUR_KEY, DIMENSIONS, PATH
from storetally.sinks import tables
from storetally.streaming.ledgers import VisitLedger
from tests.plans import configured, get_physical_plan, shuffles_of, get_plan_operators
from tests.rows import (
    RING,
    TODAY,
    assert_rows,
    at,
    brand,
    inputs,
    line,
    mapping_row,
    collect_rows,
    table,
    visit,
)


def test_skew_join_splits_hot_key_despite_extra_shuffle(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    values = dict.fromkeys(DIMENSIONS, "") | {
        "brand": "a",
        "date": TODAY,
        "hour": 9,
        PATH: RING,
        "added_to_cart": True,
    }
    duplicate_ids_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id % 30000 AS session_id"
    )
    visits_df = duplicate_ids_df.withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    with configured(spark, skew_conf):
        counts_df = attributed_visit_counts(
            materialize(visits_df), table(spark, "product_mapping", [mapping_row(10)])
        )
        assert [
            (row.product_id, row.whole_day.sessions) for row in counts_df.collect()
        ] == [("10", 30_000)]
        assert "skew=true" in get_physical_plan(counts_df)


def test_ledger_shuffles_visits_once_to_record_and_once_to_attribute(spark, warehouse):
    ledger = VisitLedger(warehouse, "job", *DIMENSIONS)
    visits = [
        visit(session_id=session_id)
        for session_id in (-(2**63), -1, 0, 63, 64, 2**14, 2**63 - 1)
    ]
    ledger.record(filter_counted_visits(table(spark, "store_sessions", visits[::2])), 0)
    with shuffles_of(spark, "utm_term") as shuffles:
        ledger.record(
            filter_counted_visits(table(spark, "store_sessions", visits * 2)), 1
        )
        sums_df = materialize(
            attributed_daily_sums(
                ledger.counts(), table(spark, "product_mapping", [mapping_row(10)])
            )
        )
    # The third shuffle merges the ledger state written by earlier batches.
    assert len(shuffles) == 3
    assert_rows(sums_df, "product_id sessions", [("10", len(visits))])


@pytest.mark.parametrize("keys", [BRAND_DAY_KEY, BRAND_HOUR_KEY])
def test_large_scope_is_packed_to_avoid_shuffle(spark, monkeypatch, keys):
    date_expr = "date_from_unix_date(nullif(int(id div 48) - 70, 5)) AS date"
    df = spark.range(48 * 140).selectExpr(
        "string(id % 2) AS brand", date_expr, "int(id div 2 % 24) AS hour"
    )
    in_scope = (F.xxhash64(*keys) % 4 != 0) & F.col("date").isNotNull()
    scope = Scope.touched_by(df.where(in_scope), *keys)
    monkeypatch.setattr(
        "storetally.operators.scope.BROADCAST_BYTES", 10 * scope.keys.count()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for actual_df, predicate in (
            (scope.select(df), in_scope),
            (scope.exclude(df), ~in_scope),
        ):
            assert "Exchange" not in get_plan_operators(actual_df)
            assert Counter(collect_rows(actual_df)) == Counter(
                collect_rows(df.where(predicate))
            )


def test_unloaded_days_are_filtered_before_sales_aggregation(
    spark, warehouse, monkeypatch
):
    lines_df = materialize(
        table(
            spark, "order_lines", [line("A", "10"), line("B", "10", brand="throttled")]
        )
    )
    scope = Scope.touched_by(
        lines_df.where("order_id = 'A'").withColumnRenamed("created_dt", "date"),
        *BRAND_DAY_KEY,
    )
    written_dfs = []
    monkeypatch.setattr(
        warehouse, "replace", lambda table, rows, scope: written_dfs.append(rows)
    )
    steps.write_product_performance(
        warehouse, scope, warehouse.read(tables.HOURLY_FACTS), lines_df
    )
    plan = get_physical_plan(*written_dfs)
    assert (
        "LeftSemi"
        in plan[plan.index("line_item_price#") : plan.index("partial_max(line_item#")]
    )
    assert_rows(*written_dfs, "brand orders", [("a", 1)])
