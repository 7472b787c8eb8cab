"""Count distinct storefront visits from a feed that may contain duplicates.

A visit is keyed by brand and ``session_id``. Instead of shuffling rows to deduplicate them, each visit sets
one bit in a 64-bit bitmap for its block of IDs. Bitmaps merge with bitwise OR, so duplicates and adjacent IDs
are combined before the shuffle, skewed keys are distributed across their blocks, and the count stays exact.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    DayRange,
    to_local_hour_index,
    hour_index_to_date,
    hour_index_to_hour,
)
from storetally.schemas import CARTS, COUNT_MEASURES

COUNTED_CLASSES = ("human", "bot")


def is_counted() -> Column:
    """Return a non-null predicate for whether a visit is included in reports."""
    return F.col("human_or_bot_session").isNotNull() & F.col(
        "human_or_bot_session"
    ).isin(*COUNTED_CLASSES)


def with_local_time(sessions: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the local hour index (``slot``), ``date`` and ``hour`` of each visit's start time."""
    with_hour_index = sessions.withColumn(
        "slot", to_local_hour_index("started_at", zone)
    )
    return with_hour_index.withColumns(
        {"date": hour_index_to_date("slot"), "hour": hour_index_to_hour("slot")}
    )


def filter_counted_visits(
    sessions: DataFrame, zone: str = DEFAULT_ZONE, days: DayRange | None = None
) -> DataFrame:
    """Filter to visits included in reports and add local time columns. Duplicates are not removed."""
    if days is not None:
        sessions = sessions.where(days.covers_instant("started_at", zone))
    return with_local_time(sessions.where(is_counted()), zone)


def deduplicate_visits(visits: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per visit with its key and the given columns, for callers that need more than a count."""
    return visits.select("brand", "session_id", *columns).distinct()


def build_visit_bitmaps(
    visits: DataFrame, *keys: str, measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate by brand, keys and ``id_block``, building a bitmap of the visits that match each measure's condition."""
    measures = measures or {"sessions": F.lit(True), CARTS: F.col("added_to_cart")}
    bitmask = F.expr("shiftleft(1L, int(session_id & 63))")
    return visits.groupBy(
        "brand", *keys, F.shiftright("session_id", 6).alias("id_block")
    ).agg(
        *(
            F.bit_or(F.when(condition, bitmask).otherwise(0)).alias(f"{name}_mark")
            for name, condition in measures.items()
        )
    )


def count_visits_from_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """Count distinct visits by brand and keys from bitmaps that may overlap."""
    merge_exprs = (
        F.bit_or(f"{name}_mark").alias(f"{name}_mark") for name in COUNT_MEASURES
    )
    return _sum_bit_counts(
        bitmaps.groupBy("brand", *keys, "id_block").agg(*merge_exprs),
        keys,
        COUNT_MEASURES,
    )


def count_visits(
    visits: DataFrame, *keys: str, measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count distinct visits by brand and keys. The default measures are total visits and add-to-cart visits."""
    return _sum_bit_counts(
        build_visit_bitmaps(visits, *keys, measures=measures),
        keys,
        measures or COUNT_MEASURES,
    )


def _sum_bit_counts(
    bitmaps: DataFrame, keys: Iterable[str], measures: Iterable[str]
) -> DataFrame:
    return bitmaps.groupBy("brand", *keys).agg(
        *(F.expr(f"sum(bit_count({name}_mark)) AS {name}") for name in measures)
    )
