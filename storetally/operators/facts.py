"""Session facts: counts by day or hour and the eight dimensions.

Counts come either from raw visits or from the analytics API. Both sources go through ``build_session_facts``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.measures import sum_measures, fill_nulls_with_zero
from storetally.functions.text import empty_to_null, fill_default, is_non_empty
from storetally.operators.attribution import PAGE_KEYS, lookup_product
from storetally.operators.ranking import top_n_per_group
from storetally.operators.visits import count_visits
from storetally.schemas import (
    BRAND_DAY_KEY,
    CARTS,
    COUNT_MEASURES,
    DIMENSIONS,
    PATH,
    ATTRIBUTION_TAGS,
    UNKNOWN,
)

_PRODUCT_COLUMNS = ("product_id", "product_title")
_ATTRIBUTED_DAY_KEYS = (*PAGE_KEYS, "date", *DIMENSIONS, *_PRODUCT_COLUMNS)


def build_session_facts(
    counts: DataFrame, mapping: DataFrame | None, *, hourly: bool = False
) -> DataFrame:
    """Clean session counts and attribute them to products. Without a mapping, they must already have product columns.

    Rows without a path are dropped. Blank values are normalized without re-aggregating, so dimensions can repeat.
    """
    grain = [*BRAND_DAY_KEY, "hour"] if hourly else BRAND_DAY_KEY
    cleaned = counts.where(is_non_empty(PATH)).select(
        *grain,
        fill_default("landing_page_type", UNKNOWN).alias("landing_page_type"),
        PATH,
        *(empty_to_null(name).alias(name) for name in ATTRIBUTION_TAGS),
        *(_PRODUCT_COLUMNS if mapping is None else ()),
        *fill_nulls_with_zero(*COUNT_MEASURES),
    )
    attributed = (
        cleaned
        if mapping is None
        else lookup_product(cleaned, mapping, *_PRODUCT_COLUMNS)
    )
    return attributed.select(*grain, *DIMENSIONS, *_PRODUCT_COLUMNS, *COUNT_MEASURES)


def attributed_visit_counts(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count visits by local hour, all dimensions and product. Each group's first hour has daily totals in ``whole_day``.

    This grain leaves nearly one row per visit, so aggregating before the lookup would not reduce the data,
    whereas aggregating after it needs no additional shuffle.
    """
    counts = count_visits(
        lookup_product(visits, mapping, *_PRODUCT_COLUMNS, by_page=True),
        *_ATTRIBUTED_DAY_KEYS,
        "hour",
    )
    day_window = Window.partitionBy(*PAGE_KEYS, *BRAND_DAY_KEY, *DIMENSIONS)
    daily_totals = F.struct(
        *(F.sum(name).over(day_window).alias(name) for name in COUNT_MEASURES)
    )
    return counts.withColumn(
        "whole_day",
        F.when(F.col("hour") == F.min("hour").over(day_window), daily_totals),
    ).drop(*PAGE_KEYS)


def select_daily_counts(counts: DataFrame) -> DataFrame:
    """Extract the daily counts from the output of ``attributed_visit_counts``."""
    return counts.where(F.col("whole_day").isNotNull()).select(
        *BRAND_DAY_KEY, *DIMENSIONS, *_PRODUCT_COLUMNS, "whole_day.*"
    )


def attributed_daily_sums(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attribute finer-grained counts to products and roll them up by day and all dimensions in one shuffle."""
    attributed = lookup_product(counts, mapping, *_PRODUCT_COLUMNS, by_page=True)
    return (
        attributed.groupBy("brand", *_ATTRIBUTED_DAY_KEYS)
        .agg(*sum_measures(*COUNT_MEASURES))
        .drop(*PAGE_KEYS)
    )


def daily_session_facts(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build session facts by local day from counted visits."""
    return build_session_facts(count_visits(visits, "date", *DIMENSIONS), mapping)


def hourly_session_facts(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build session facts by local hour from counted visits."""
    return build_session_facts(
        count_visits(visits, "date", "hour", *DIMENSIONS), mapping, hourly=True
    )


def hourly_path_facts(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build hourly facts for matched paths only, omitting the seven dimensions that product reports never read."""
    counts = count_visits(visits, "date", "hour", PATH)
    return lookup_product(counts, mapping, "product_id", "product_title", how="inner")


def hourly_session_totals(visits: DataFrame) -> DataFrame:
    """Count visits per local hour. Unlike facts, the totals include visits without a path."""
    return count_visits(visits, "date", "hour")


def with_hour_position(totals: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number of each hour within its brand-day."""
    position = F.row_number().over(Window.partitionBy(*BRAND_DAY_KEY).orderBy("hour"))
    return totals.select(
        *BRAND_DAY_KEY, "hour", position.alias("position"), *COUNT_MEASURES
    )


def paginate_top_sessions(
    snapshot: DataFrame, limit: int, offset: int = 0
) -> DataFrame:
    """Return one page of each brand-day's facts by descending sessions. Consecutive pages never repeat or skip a row."""
    if limit < 1 or offset < 0:
        raise ValueError(
            f"A page needs a positive limit and an offset from 0, got {limit} and {offset}."
        )
    facts = snapshot.select(
        *BRAND_DAY_KEY,
        "snapshot_id",
        *DIMENSIONS,
        *fill_nulls_with_zero(*COUNT_MEASURES),
    )
    order_by = [
        F.desc("sessions"),
        *map(F.asc_nulls_first, [*DIMENSIONS, "snapshot_id", CARTS]),
    ]
    page = top_n_per_group(facts, BRAND_DAY_KEY, order_by, offset + limit).where(
        F.col("position") > offset
    )
    return page.select(
        *BRAND_DAY_KEY,
        "position",
        "snapshot_id",
        *DIMENSIONS,
        *(F.col(name).cast("bigint") for name in COUNT_MEASURES),
    )
