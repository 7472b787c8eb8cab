"""Deterministically shuffle documents into shards, using a Feistel permutation of global row numbers.

Documents are numbered in id order. A keyed Feistel network permutes the smallest even-width bit space that holds
those numbers, and cycle walking reapplies it until the result is back in range (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). Shuffled positions are assigned to shards round-robin, so a row's shard and slot
can be computed from its row number, and vice versa.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetally.llm.batches import splitmix64
from storetally.llm.columns import row_hash, unique_column_name
from storetally.llm.ranges import IdRanges, doc_id_sort_key

FEISTEL_PASSES = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers 0 to ``size`` - 1, computed without a lookup table."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * num_shards + shard``) back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = np.full(FEISTEL_PASSES, self.seed % 2**64, np.uint64)
        return splitmix64(
            splitmix64(seeds) + np.arange(1, FEISTEL_PASSES + 1, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted.")
        half_width = np.uint64(max(((self.size - 1).bit_length() + 1) // 2, 1))
        low_mask = (np.uint64(1) << half_width) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_width
            right = values[pending] & low_mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & low_mask)
            values[pending] = (right << half_width) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (in id order), ``shard`` and ``slot`` (position in the shard), each consecutive from 0.

    Shard sizes differ by at most one row, and the result is independent of the input partitioning. Rows are shuffled
    once. Every row is assigned regardless of its text: null ids sort first, rows with the same id are ordered by a
    content hash (across several tasks if the id is skewed), and duplicate rows each get a slot. Existing columns with
    the same names are overwritten. Empty input gives an empty result. The ids are scanned more than once, so the
    input must not change between scans.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    content_hash = row_hash(docs)
    range_col = unique_column_name(docs, "range")
    ranges = IdRanges.of(docs, content_hash)
    permutation = Permutation(sum(ranges.counts), seed)

    @F.arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    partitioned_df = ranges.partition(
        docs.withColumn(range_col, ranges.index), range_col
    )
    offset_in_range = (
        F.row_number().over(
            Window.partitionBy(range_col).orderBy(doc_id_sort_key(), content_hash)
        )
        - 1
    )
    numbered_df = partitioned_df.withColumn(
        "row_number", ranges.rows_before(F.col(range_col)) + offset_in_range
    ).drop(range_col)
    permuted_df = numbered_df.withColumn("slot", permute_udf("row_number"))
    return permuted_df.withColumns(
        {
            "shard": (F.col("slot") % num_shards).cast("int"),
            "slot": F.expr(f"slot DIV {num_shards}"),
        }
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in name order returns its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
