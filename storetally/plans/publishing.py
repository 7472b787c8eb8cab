"""Publish each brand's daily reports to its configured serving database."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import Day, DayRange
from storetally.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    spread,
    stack,
)
from storetally.operators.tenants import (
    build_brand_days,
    filter_configured_brands,
    skipped_brands,
)
from storetally.runtime import materialize
from storetally.schemas import to_ddl
from storetally.sinks.tables import DAILY_REPORTS, Table
from storetally.sinks.tenant_databases import TenantDatabases
from storetally.sinks.warehouse import Warehouse

_OUTCOME_DDL = "db_database string, error string"
_STORED_DAY_DDL = "db_database string, date string, rows bigint, rows_before bigint"

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 8


def publish_tenant_reports(
    warehouse: Warehouse,
    brands: DataFrame,
    databases: TenantDatabases,
    start: Day,
    end: Day,
) -> DataFrame:
    """Overwrite a date range of the three daily reports in each configured brand's ``db_database``.

    All tenants are processed together in a few Spark jobs. Returns every brand with its ``outcome``
    (``published``, ``failed`` or ``skipped``) and a ``reason`` if it failed or was skipped.
    """
    days = DayRange.parse(start, end)
    schemas = {table.name: table.columns for table in DAILY_REPORTS}
    routes = filter_configured_brands(brands).select("brand", "db_database")
    setup_results = materialize(
        _distinct_target_databases(routes).mapInArrow(
            partial(databases.prepare, layouts=schemas), _OUTCOME_DDL
        )
    )
    reachable_routes = lookup_join(
        routes,
        setup_results.where(F.col("error").isNull()),
        ["db_database"],
        "left_semi",
    )

    reports = (
        warehouse.read(table, days).withColumn("report", F.lit(table.name))
        for table in DAILY_REPORTS
    )
    rows = lookup_join(
        stack(build_brand_days(routes, days), *reports), reachable_routes, ["brand"]
    )
    rows = spread(
        rows,
        "db_database",
        F.pmod(F.xxhash64("brand", "date"), F.lit(databases.connections)),
    )
    rows = rows.sortWithinPartitions("db_database", "date", "brand", "report")
    write_results = materialize(
        rows.mapInArrow(partial(databases.replace_days, layouts=schemas), _OUTCOME_DDL)
    )

    errors = (
        stack(setup_results, write_results)
        .groupBy("db_database")
        .agg(F.max("error").alias("reason"))
    )
    outcome = F.when(F.col("reason").isNull(), "published").otherwise("failed")
    attempted = lookup_join(routes, errors, ["db_database"]).withColumn(
        "outcome", outcome
    )
    skipped = skipped_brands(brands).selectExpr(
        "brand", "missing_settings AS reason", "'skipped' AS outcome"
    )
    return stack(attempted, skipped)


def read_published(
    brands: DataFrame, databases: TenantDatabases, table: Table
) -> DataFrame:
    """Read a table from the given brands' serving databases, tagging each row with its source ``db_database``.

    Each database is split on date boundaries into slices with roughly equal row counts, so a large tenant is
    read by many tasks in parallel while a small one uses a single connection.
    """
    day_counts = materialize(
        _distinct_target_databases(brands).mapInArrow(
            partial(databases.list_days, table=table.name), _STORED_DAY_DDL
        )
    )
    total_rows = day_counts.agg(F.zeroifnull(F.sum("rows"))).first()[0]
    rows_per_slice = (
        total_rows // (SLICES_PER_TASK * get_shuffle_partitions(day_counts)) + 1
    )
    slices = spread(
        day_counts, "db_database", F.floor(F.col("rows_before") / rows_per_slice)
    ).select("db_database", "date")
    string_schema = to_ddl(dict.fromkeys(["db_database", *table.columns], "string"))
    scan = partial(databases.scan, table=table.name, columns=list(table.columns))
    rows = slices.sortWithinPartitions("db_database").mapInArrow(scan, string_schema)
    return rows.select(
        "db_database",
        *(F.col(name).cast(data_type) for name, data_type in table.columns.items())
    )


def _distinct_target_databases(brands: DataFrame) -> DataFrame:
    return spread(brands.select("db_database").distinct(), "db_database")
