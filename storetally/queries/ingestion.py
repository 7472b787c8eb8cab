"""Queries that ingest, parse and validate the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetally.analytics import audits
from storetally.functions.clock import DayRange
from storetally.functions.measures import fill_nulls_with_zero
from storetally.operators import tenants
from storetally.operators.joins import stack
from storetally.operators.orders import filter_lines_by_days
from storetally.plans import landing, maintenance
from storetally.queries.defaults import create_warehouse
from storetally.sinks import tables
from storetally.sources import catalog_pages, report_pages
from storetally.sources.inputs import Inputs
from storetally.sources.services import RecordedService


def read_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate every recorded analytics fetch with retries, land the responses, and return each outcome."""
    inputs = Inputs(spark, data_dir)
    return landing.land_report_pages(
        create_warehouse(inputs), RecordedService(inputs.report_pages)
    )


def read_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the pagination links of every recorded catalog sync, land the responses, and return each outcome."""
    inputs = Inputs(spark, data_dir)
    return landing.land_catalog_pages(
        create_warehouse(inputs), RecordedService(inputs.catalog_pages)
    )


def decode_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all successful analytics responses into typed rows."""
    return report_pages.decode_report_pages(Inputs(spark, data_dir).report_pages)


def decode_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all successful catalog responses into products with their landing paths."""
    return catalog_pages.all_products(Inputs(spark, data_dir).catalog_pages).drop(
        "handle"
    )


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each analytics fetch's responses by class, and flag whether it is complete and selected for loading."""
    return report_pages.report_completeness(Inputs(spark, data_dir).report_pages)


def quarantine_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected report rows to separate tables, and return the rejected rows with their reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    landing.quarantine_report_rows(warehouse, inputs.report_pages)
    return warehouse.read(tables.REFUSED_REPORT_ROWS)


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid order lines to separate tables, and summarize lines and sales by validation result."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_order_line_validation(
        landing.quarantine_order_lines(create_warehouse(inputs), inputs.order_lines)
    )


def scan_order_lines(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-11-01T08:00:00",
    end: str = "2025-11-07",
) -> DataFrame:
    """Return the raw order lines for a range of full local days."""
    return filter_lines_by_days(
        Inputs(spark, data_dir).order_lines, DayRange.parse(start, end)
    ).drop("loaded_at")


def select_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands and input row counts for a run over every tenant (``all``) and only the last (``one``)."""
    inputs = Inputs(spark, data_dir)
    all_brands_df = tenants.select_brands(inputs.brands)
    maintenance.list_skipped_brands(create_warehouse(inputs), inputs.brands)
    last_index, last_brand = all_brands_df.agg(
        F.max(F.struct("brand_index", "brand"))
    ).first()[0] or (None, None)
    selections = {
        "all": all_brands_df,
        "one": tenants.select_brands(inputs.brands, last_brand, last_index),
    }
    selected_df = stack(
        *(
            brands_df.withColumn("selection", F.lit(name))
            for name, brands_df in selections.items()
        )
    )
    count_sources = {
        "session_rows": inputs.store_sessions,
        "order_line_rows": inputs.order_lines,
    }
    for name, source_df in count_sources.items():
        selected_df = selected_df.join(
            source_df.groupBy("brand").agg(F.count("*").alias(name)), "brand", "left"
        )
    return selected_df.select(
        "selection",
        "brand",
        "brand_index",
        "brand_name",
        *fill_nulls_with_zero(*count_sources)
    )
