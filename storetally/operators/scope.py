"""The subset of a table that a job restates, such as a set of brand-days or brand-hours."""

from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetally.functions.clock import DEFAULT_ZONE, DayRange
from storetally.operators.joins import lookup_join
from storetally.operators.tenants import build_brand_days
from storetally.runtime import materialize

# A scope is broadcast only if its size has been measured and does not exceed this threshold.
BROADCAST_BYTES = 32 * 2**20


class Scope:
    """An arbitrarily large set of keys. Only its partition values and their sizes are collected to the driver."""

    def __init__(self, keys: DataFrame) -> None:
        self.keys = keys
        self._sizes: dict[str, dict] = {}
        self._packed: tuple[DataFrame, int] | None = None
        self._lock = Lock()

    @classmethod
    def of_range(cls, brands: DataFrame, days: DayRange) -> "Scope":
        """Create a scope covering every day in the range for the given brands."""
        return cls(build_brand_days(brands, days))

    @classmethod
    def of_all_brands(cls, spark: SparkSession, days: DayRange) -> "Scope":
        """Create a scope covering every day in the range, regardless of brand."""
        return cls(
            spark.range(1, numPartitions=1).select(days.each_day().alias("date"))
        )

    @classmethod
    def touched_by(cls, df: DataFrame, *keys: str) -> "Scope":
        """Create a scope from the distinct values of ``keys`` in ``df``."""
        return cls(materialize(df.select(*keys).distinct()))

    def partitions(self, partition_expr: str) -> list:
        """Return the sorted distinct values of a table's partition expression over the scope's keys.

        The same pass measures the keys' size in bytes. The result is cached and shared by concurrent writes.
        """
        with self._lock:
            if partition_expr not in self._sizes:
                self._sizes[partition_expr] = dict(
                    self.keys.groupBy(F.expr(partition_expr))
                    .agg(_estimated_broadcast_bytes(self.keys))
                    .collect()
                )
        return sorted(self._sizes[partition_expr])

    @property
    def dates(self) -> list[date]:
        """The distinct dates, in ascending order."""
        return self.partitions("date")

    def covers_instant(self, timestamp_col: str, zone: str = DEFAULT_ZONE) -> Column:
        """Test whether a UTC timestamp falls on one of the scope's dates, using range predicates that allow pushdown."""
        runs = groupby(
            enumerate(self.dates),
            key=lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
        )
        consecutive_days = ([day for _, day in run] for _, run in runs)
        predicates = (
            DayRange(days[0], days[-1]).covers_instant(timestamp_col, zone)
            for days in consecutive_days
        )
        return reduce(or_, predicates, F.lit(False))

    def on_dates(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Filter to the scope's dates with a predicate that allows partition pruning."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.dates)
        return df.where(
            f"{date_col} IN ({date_literals})" if date_literals else "false"
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows inside the scope.

        Apply this to an aggregate rather than to its input: Spark pushes the date filter down to the scan, and
        also pushes down the join whenever the scope is small enough to broadcast.
        """
        return self._join(self.on_dates(df), "left_semi")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the scope if that needs no shuffle; otherwise filter only by the scope's dates."""
        date_filtered = self.on_dates(df)
        in_scope = self._join_in_place(date_filtered, "left_semi")
        return date_filtered if in_scope is None else in_scope

    def exclude(self, df: DataFrame) -> DataFrame:
        """The rows outside the scope."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        joined = self._join_in_place(df, how)
        return (
            lookup_join(df, self.keys, self.keys.columns, how)
            if joined is None
            else joined
        )

    def _join_in_place(self, df: DataFrame, how: str) -> DataFrame | None:
        """Broadcast join with the keys if their measured size, raw or bit-packed, is small enough; else return None.

        Spark overestimates the size of a derived key set, and would shuffle the whole table before finding out.
        """
        with self._lock:
            size_bytes = min(
                (sum(sizes.values()) for sizes in self._sizes.values()), default=None
            )
        if size_bytes is None or self.keys.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-"):
            return None
        if size_bytes <= BROADCAST_BYTES:
            return lookup_join(df, F.broadcast(self.keys), self.keys.columns, how)
        return self._join_packed(df, how) if "date" in self.keys.columns else None

    def _join_packed(self, df: DataFrame, how: str) -> DataFrame | None:
        """Broadcast join with the keys packed into bitmaps by hour, or else by date. Return None if still too large."""
        time_col, time_index = (
            ("hour", F.col("hour"))
            if "hour" in self.keys.columns
            else ("date", F.unix_date("date"))
        )
        bit_position_cols = {
            "_block": F.shiftright(time_index, 6),
            "_bit": time_index.bitwiseAND(63),
        }
        join_keys = [
            *(name for name in self.keys.columns if name != time_col),
            "_block",
        ]
        with self._lock:
            if self._packed is None:
                bitmap = F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
                packed = materialize(
                    self.keys.withColumns(bit_position_cols)
                    .groupBy(*join_keys)
                    .agg(bitmap)
                )
                self._packed = (
                    packed,
                    packed.agg(
                        _estimated_broadcast_bytes(packed.select(*join_keys))
                    ).first()[0],
                )
        packed, size_bytes = self._packed
        if size_bytes > BROADCAST_BYTES:
            return None
        is_bit_set = F.getbit("_bits", "_bit") == 1
        return lookup_join(
            df.withColumns(bit_position_cols),
            F.broadcast(packed),
            join_keys,
            how,
            where=is_bit_set,
        ).drop(*bit_position_cols)


def _estimated_broadcast_bytes(keys: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``keys`` in bytes."""
    return F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", *keys.columns)) + 64))
