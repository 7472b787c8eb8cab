"""State tables (ledgers) for the visits and order lines that a streaming job has processed.

A ledger has ``LANES`` partitions per date, assigned to batches round-robin. For each affected date, a batch rewrites
only its own lane, including the rows that earlier batches wrote there. Small files therefore never accumulate, no
separate compaction is needed, and a replayed batch identifies its previous rows by batch ID and overwrites them.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.measures import sum_measures
from storetally.operators.joins import get_shuffle_partitions, stack
from storetally.operators.scope import Scope
from storetally.operators.visits import build_visit_bitmaps
from storetally.schemas import BRAND_DAY_KEY, COUNT_MEASURES, INPUT_COLUMNS
from storetally.sinks.tables import Table
from storetally.sinks.warehouse import Warehouse

LANES = 8
# A date's visits are hashed into slices by brand and range of 2**RANGE_BITS ID blocks, to avoid skew from large brands.
RANGE_BITS = 8

_BATCH_COLUMNS = {"batch": "bigint", "lane": "int"}
_ID_BLOCK = (*BRAND_DAY_KEY, "id_block")


class VisitLedger:
    """Deduplicated visit counts by hour and the given dimensions. Recording a visit is idempotent.

    Duplicates are detected with narrow bitmap rows that have one bit per visit in a block of IDs. The bitmaps are
    stored in the same partitions as the counts, so that the two are always updated together.
    """

    def __init__(self, warehouse: Warehouse, job_name: str, *dimensions: str) -> None:
        self.warehouse = warehouse
        self.keys = ("date", "hour", *dimensions)
        self.table = Table(
            f"{job_name}_visit_ledger",
            {"brand": "string", "date": "date", "hour": "int"}
            | dict.fromkeys(dimensions, "string")
            | dict.fromkeys((*COUNT_MEASURES, "id_block", "seen"), "bigint")
            | _BATCH_COLUMNS,
            partitioned_by=("date", "lane"),
        )

    def record(self, visits: DataFrame, batch: int, days: Scope | None = None) -> None:
        """Record a batch's counted visits, skipping those seen in earlier batches.

        Deduplication and aggregation share one shuffle, by date and slice. The counts of different slices are merged
        when their lane is next rewritten. Passing ``days``, which must cover the visits' dates, avoids an extra scan.
        """
        days = days or Scope(visits.select("date"))
        history = days.on_dates(self.warehouse.read(self.table)).where(
            F.col("batch") < batch
        )
        bitmaps = build_visit_bitmaps(
            _filter_unseen_visits(visits, history, len(days.dates)), *self.keys, "slice"
        )
        count_columns = {key: F.col(key) for key in self.keys if key != "date"}
        count_columns |= {name: F.bit_count(f"{name}_mark") for name in COUNT_MEASURES}
        bitmap_columns = {"id_block": F.col("id_block"), "seen": F.col("sessions_mark")}
        entries = bitmaps.withColumn(
            "is_count", F.explode(F.lit([True, False]))
        ).select(
            *BRAND_DAY_KEY,
            "slice",
            *(
                F.when(F.col("is_count"), value).alias(name)
                for name, value in count_columns.items()
            ),
            *(
                F.when(~F.col("is_count"), value).alias(name)
                for name, value in bitmap_columns.items()
            ),
        )
        lane_rows = _merge_batch_into_lane(
            self._merged(entries, "slice"), self._merged(history, "lane"), batch
        )
        # The new rows are already clustered by date. Rebalance only to write them to the same files as existing rows.
        lane_has_rows = not history.where(F.col("lane") == batch % LANES).isEmpty()
        self.warehouse.overwrite_partitions(
            self.table, lane_rows, rebalance=lane_has_rows
        )

    def counts(self) -> DataFrame:
        """Return partial counts of distinct visits and cart visits. Rows with the same keys must be summed."""
        return (
            self.warehouse.read(self.table)
            .where(F.col("id_block").isNull())
            .select("brand", *self.keys, *COUNT_MEASURES)
        )

    def count_by(self, *keys: str) -> DataFrame:
        """Return total distinct visits and cart visits, grouped by brand and any of the ledger's keys."""
        return self.counts().groupBy("brand", *keys).agg(*sum_measures(*COUNT_MEASURES))

    def _merged(self, entries: DataFrame, within: str) -> DataFrame:
        grouped = entries.groupBy("brand", *self.keys, "id_block", within)
        return grouped.agg(
            *sum_measures(*COUNT_MEASURES), F.bit_or("seen").alias("seen")
        )


class LineLedger:
    """The order lines processed so far. Identical lines are not deduplicated."""

    def __init__(self, warehouse: Warehouse, job_name: str) -> None:
        self.warehouse = warehouse
        columns = INPUT_COLUMNS["order_lines"] | _BATCH_COLUMNS
        self.table = Table(
            f"{job_name}_line_ledger", columns, partitioned_by=("created_dt", "lane")
        )

    def record(
        self, dated_lines: DataFrame, batch: int, days: Scope | None = None
    ) -> None:
        """Record a batch of order lines. Passing ``days``, which must cover their dates, avoids an extra scan."""
        days = days or Scope(dated_lines.select(F.col("created_dt").alias("date")))
        history = days.on_dates(self.warehouse.read(self.table), "created_dt").where(
            F.col("batch") < batch
        )
        lines = dated_lines.select(*INPUT_COLUMNS["order_lines"])
        self.warehouse.overwrite_partitions(
            self.table, _merge_batch_into_lane(lines, history, batch)
        )

    def lines(self) -> DataFrame:
        """Return all recorded order lines."""
        return self.warehouse.read(self.table).drop(*_BATCH_COLUMNS)


def _filter_unseen_visits(
    visits: DataFrame, history: DataFrame, num_dates: int
) -> DataFrame:
    """Return the visits whose bit is not set in the bitmaps of ``history``, partitioned by date and ``slice``."""
    bitmaps = history.where(F.col("id_block").isNotNull()).select(*_ID_BLOCK, "seen")
    rows = stack(visits.withColumn("id_block", F.shiftright("session_id", 6)), bitmaps)
    num_slices = F.lit(ceil(2 * get_shuffle_partitions(visits) / max(num_dates, 1)))
    sliced = rows.withColumn(
        "slice",
        F.pmod(F.xxhash64("brand", F.shiftright("id_block", RANGE_BITS)), num_slices),
    )
    seen_bitmap = F.bit_or("seen").over(
        Window.partitionBy(F.xxhash64(*_ID_BLOCK), *_ID_BLOCK, "slice")
    )
    with_bitmap = sliced.repartition("date", "slice").withColumn(
        "seen", F.zeroifnull(seen_bitmap)
    )
    return with_bitmap.where("getbit(seen, int(session_id & 63)) = 0").drop(
        "seen", "id_block"
    )


def _merge_batch_into_lane(
    rows: DataFrame, history: DataFrame, batch: int
) -> DataFrame:
    """Union a batch with its lane's existing rows, which get batch ID -1 because they can no longer be replayed."""
    committed = history.where(F.col("lane") == batch % LANES).withColumn(
        "batch", F.lit(-1)
    )
    return stack(
        rows.withColumns({"batch": F.lit(batch), "lane": F.lit(batch % LANES)}),
        committed,
    )
