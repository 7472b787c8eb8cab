"""Sync the path-to-product mapping with each brand's catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    Day,
    DayRange,
    resolve_business_date,
)
from storetally.runtime import materialize
from storetally.schemas import SYNC_MARKER_KEY
from storetally.sinks.tables import PRODUCT_MAPPING, SYNC_STATE
from storetally.sinks.warehouse import Warehouse
from storetally.sources.catalog_pages import (
    all_products,
    get_complete_syncs,
    build_mapping_rows,
    filter_mappable_products,
)

MAPPING_KEY = list(PRODUCT_MAPPING.key)


def sync_catalog(
    warehouse: Warehouse,
    brands: DataFrame,
    pages: DataFrame,
    today: Day | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Upsert today's latest complete sync for each brand not yet synced today, and return the mapping.

    Rows are never deleted, so links to a renamed product still resolve. A brand's sync marker is updated only
    after its mapping is written, so a failed or interrupted sync is retried on the next run.
    """
    today = resolve_business_date(today, zone)
    syncs, products = get_latest_syncs_for_day(
        pages, get_brands_due_for_sync(warehouse, brands, today), today, zone
    )
    warehouse.upsert(PRODUCT_MAPPING, build_mapping_rows(products))
    update_sync_markers(warehouse, syncs, today)
    return warehouse.read(PRODUCT_MAPPING)


def get_brands_due_for_sync(
    warehouse: Warehouse, brands: DataFrame, today: date
) -> DataFrame:
    """Return brands whose sync marker is missing or differs from today's date."""
    is_synced_today = (F.col("key_name") == SYNC_MARKER_KEY) & (
        F.col("key_value") == today.isoformat()
    )
    return brands.join(
        warehouse.read(SYNC_STATE).where(is_synced_today), "brand", "left_anti"
    )


def get_latest_syncs_for_day(
    pages: DataFrame, brands: DataFrame, day: date, zone: str = DEFAULT_ZONE
) -> tuple[DataFrame, DataFrame]:
    """Return each given brand's latest complete sync on a local date, and the mappable products it contains."""
    day_pages = pages.where(DayRange(day, day).covers_instant("run_at", zone))
    return get_complete_syncs(day_pages, brands=brands, latest_only=True)


def update_sync_markers(warehouse: Warehouse, syncs: DataFrame, today: date) -> None:
    """Set the sync marker to today's date for each brand in ``syncs``."""
    markers = syncs.select(
        "brand",
        F.lit(SYNC_MARKER_KEY).alias("key_name"),
        F.lit(today.isoformat()).alias("key_value"),
    )
    warehouse.upsert(SYNC_STATE, markers)


def merge_catalog_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert the products from all successful pages into the mapping, with last-write-wins semantics per path.

    Returns the upserted paths with an ``action`` column of ``inserted`` or ``updated``.
    """
    existing = warehouse.read(PRODUCT_MAPPING).select(
        *MAPPING_KEY, F.lit("updated").alias("action")
    )
    incoming = build_mapping_rows(filter_mappable_products(all_products(pages)))
    changes = materialize(
        incoming.join(existing, MAPPING_KEY, "left").fillna({"action": "inserted"})
    )
    warehouse.upsert(PRODUCT_MAPPING, changes)
    return changes.select(*MAPPING_KEY, "action")


def upsert_newer_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert products from successful pages into the mapping, only if they are new or newer than the existing row."""
    row_version = F.struct("last_synced_at", "listing")
    existing = warehouse.read(PRODUCT_MAPPING).select(
        *MAPPING_KEY, row_version.alias("stored_at")
    )
    candidates = build_mapping_rows(filter_mappable_products(all_products(pages))).join(
        existing, MAPPING_KEY, "left"
    )
    updates = candidates.where(
        F.col("stored_at").isNull() | (row_version > F.col("stored_at"))
    )
    warehouse.upsert(PRODUCT_MAPPING, updates)
