"""Select the brands (tenants) that a run processes."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.functions.text import empty_to_null, is_non_empty
from storetally.operators.joins import lookup_join

REQUIRED_SETTINGS = ("shop_name", "api_version", "db_database")


def _missing_settings() -> Column:
    return F.concat_ws(
        ",", *(F.when(~is_non_empty(name), name) for name in REQUIRED_SETTINGS)
    )


def filter_configured_brands(brands: DataFrame) -> DataFrame:
    """Return brands that have all required settings, defaulting an empty brand name to the uppercased tag."""
    brand_name = F.coalesce(empty_to_null("brand_name"), F.upper("brand"))
    return brands.where(_missing_settings() == "").withColumn("brand_name", brand_name)


def skipped_brands(brands: DataFrame) -> DataFrame:
    """Return brands excluded from all runs, along with their missing settings."""
    config_status = brands.select(
        "brand", "brand_index", _missing_settings().alias("missing_settings")
    )
    return config_status.where(F.col("missing_settings") != "")


def select_brands(
    brands: DataFrame, tag: str | None = None, index: int | str | None = None
) -> DataFrame:
    """Return configured brands, optionally filtered by tag and index. Raise ``LookupError`` if a filter matches none."""
    selected = filter_configured_brands(brands)
    if tag is not None:
        selected = selected.where(F.col("brand") == tag)
    if index is not None:
        if not re.fullmatch(r"[+-]?[0-9]+", str(index).strip()):
            raise ValueError(f"A brand index must be an integer, got {index!r}.")
        selected = selected.where(F.col("brand_index") == int(index))
    if (tag is not None or index is not None) and selected.isEmpty():
        raise LookupError(f"No configured brand has tag={tag!r} and index={index!r}.")
    return selected


def filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``scope``, such as a list of brands or brand-days."""
    return lookup_join(df, scope, scope.columns, "left_semi")


def build_brand_days(brands: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per brand and date in the range."""
    return brands.select("brand", days.each_day().alias("date"))
