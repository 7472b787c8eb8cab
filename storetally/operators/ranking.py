"""Ranking and running totals within groups, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetally.operators.joins import lookup_join
from storetally.runtime import materialize

# Up to this limit, Spark's own per-task group limit prunes enough rows that salting is not worth a second shuffle.
UNSALTED_TOP_N_LIMIT = 100


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order_by)).alias("_last"))
        .select(*keys, "_last.*")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    num_salts: int = 64,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position``.

    For large ``n``, rows are first ranked within ``num_salts`` buckets per group, and only each bucket's top rows
    are ranked again.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).where(F.col("position") <= n)

    if n > UNSALTED_TOP_N_LIMIT:
        df = take_top_n(df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)))
    return take_top_n(df, *keys)


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add each row's ``position``, the inclusive ``running_total`` of ``value_col``, and its ``group_total``.

    Groups are range-partitioned. Each partition is summed independently, then offset by the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_range",
            F.zeroifnull(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            F.zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(partitioned, offsets, [*keys, "_range"]).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("position"),
        (F.col("_sum_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "group_total",
    )
