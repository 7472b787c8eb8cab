"""Warehouse maintenance: initialization, schema migration, data repair and reconciliation."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import DEFAULT_ZONE, DayRange
from storetally.functions.measures import fill_nulls_with_zero
from storetally.models.hourly_traffic import adjust_summary
from storetally.operators.attribution import (
    enrich_with_product,
    get_latest_mapping_rows,
)
from storetally.operators.scope import Scope
from storetally.operators.tenants import skipped_brands
from storetally.runtime import materialize, run_concurrently
from storetally.schemas import BRAND_DAY_KEY, PATH
from storetally.sinks.tables import (
    CORE_TABLES,
    HOURLY_SUMMARY,
    PRODUCT_MAPPING,
    SESSION_SNAPSHOT,
    SKIPPED_BRANDS,
    Table,
)
from storetally.sinks.warehouse import Warehouse
from storetally.sources.inputs import Inputs

log = logging.getLogger(__name__)


def import_tables(inputs: Inputs, warehouse: Warehouse, *tables: Table) -> None:
    """Seed the product mapping, sync state or snapshot from the input table of the same name."""

    def import_table(table: Table) -> None:
        df = getattr(inputs, table.name)
        warehouse.replace(
            table, get_latest_mapping_rows(df, PATH) if table is PRODUCT_MAPPING else df
        )

    run_concurrently(
        warehouse.spark, *(partial(import_table, table) for table in tables)
    )


def migrate(warehouse: Warehouse) -> dict[str, list[str]]:
    """Create missing core tables and migrate the schemas of existing ones. Returns the added columns by table."""
    added_columns = {table.name: warehouse.ensure(table) for table in CORE_TABLES}
    return {name: columns for name, columns in added_columns.items() if columns}


def list_skipped_brands(warehouse: Warehouse, brands: DataFrame) -> DataFrame:
    """Persist and return the brands skipped due to missing settings, so that their configuration can be fixed."""
    warehouse.replace(SKIPPED_BRANDS, skipped_brands(brands))
    log.info(
        "Brands that lack settings are listed in %s.", warehouse.name_of(SKIPPED_BRANDS)
    )
    return warehouse.read(SKIPPED_BRANDS)


def backfill_product_columns(
    warehouse: Warehouse,
    mapping: DataFrame,
    table: Table = SESSION_SNAPSHOT,
    days: DayRange | None = None,
) -> DataFrame:
    """Backfill null product IDs and titles in a fact table, optionally within a date range. Returns the matched rows.

    Only dates with changed values are rewritten, so a product with no title does not trigger rewrites on later runs.
    """
    facts = warehouse.read(table, days)
    product = F.struct("product_id", "product_title")
    is_incomplete = F.col("product_id").isNull() | F.col("product_title").isNull()
    enriched = materialize(
        enrich_with_product(
            facts.where(is_incomplete).withColumn("before", product), mapping
        )
    )
    scope = Scope.touched_by(enriched.where(F.col("before") != product), *BRAND_DAY_KEY)
    updated_facts = facts.where(~is_incomplete).unionByName(
        enriched.select(*facts.columns)
    )
    warehouse.replace(table, scope.select(updated_facts), scope)
    return enriched.where("overwritten").drop("before")


def fill_adjusted_sessions(
    warehouse: Warehouse,
    order_lines: DataFrame,
    days: DayRange,
    as_of: datetime | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Populate the hourly summary's adjusted session count for a date range. Returns the rows with their ``adjustment``."""
    adjusted = materialize(
        adjust_summary(
            warehouse.read(HOURLY_SUMMARY, days), order_lines, days, as_of, zone
        )
    )
    warehouse.replace(
        HOURLY_SUMMARY, adjusted, Scope.of_all_brands(warehouse.spark, days)
    )
    return adjusted


def compute_control_totals(
    warehouse: Warehouse, scope: Scope, checks: Mapping[Table, Mapping[str, Column]]
) -> DataFrame:
    """Join named aggregates from several tables for each brand-day in scope, using 0 where a table has no rows."""
    totals = (
        scope.on_dates(warehouse.read(table))
        .groupBy(*BRAND_DAY_KEY)
        .agg(*(aggs[name].alias(name) for name in aggs))
        for table, aggs in checks.items()
    )
    joined = reduce(
        lambda left, right: left.join(right, list(BRAND_DAY_KEY), "left"),
        totals,
        scope.keys,
    )
    return joined.select(
        *BRAND_DAY_KEY,
        *fill_nulls_with_zero(*(name for aggs in checks.values() for name in aggs))
    )
