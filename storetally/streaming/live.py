"""Hourly totals from a stateful streaming aggregation, for dashboards that need latency within seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    to_local_epoch_seconds,
    hour_index_to_date,
    hour_index_to_hour,
)
from storetally.operators.visits import is_counted
from storetally.schemas import CARTS, COUNT_MEASURES


def running_hourly_totals(
    sessions: DataFrame, lateness: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return a stream of running visit and cart visit counts per local hour, to be written in update mode.

    No tables are read back, so a batch's cost depends only on its size. The trade-off is a watermark of ``lateness``,
    such as ``"6 hours"``: visits that arrive later are counted only in the stored reports, which include every visit.
    """
    # Use local wall-clock time as event time, so windows align with local hours for any UTC offset.
    wall_clock = F.timestamp_seconds(to_local_epoch_seconds("started_at", zone)).alias(
        "wall_clock"
    )
    hour_index = F.floor(F.unix_seconds("window.start") / 3600)
    return (
        sessions.where(is_counted())
        .select("brand", "session_id", "added_to_cart", wall_clock)
        .withWatermark("wall_clock", lateness)
        .dropDuplicates(["brand", "session_id", "wall_clock"])
        .groupBy("brand", F.window("wall_clock", "1 hour"))
        .agg(F.count("*").alias("sessions"), F.count_if("added_to_cart").alias(CARTS))
        .select(
            "brand",
            hour_index_to_date(hour_index).alias("date"),
            hour_index_to_hour(hour_index).alias("hour"),
            *COUNT_MEASURES
        )
    )
