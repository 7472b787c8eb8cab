"""Range-partition a table by id, so that processing in id order does not need a global window."""

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.llm.columns import bucket_index, long_array_literal

MIN_DOC_ID = -(2**63)
_SAMPLED_IDS_PER_RANGE = 100


@dataclass(frozen=True, eq=False)
class IdRanges:
    """Non-empty, ascending ranges of ``doc_id_sort_key``. There are at most ``spark.sql.shuffle.partitions`` + 1.

    ``index`` is a row's zero-based range index. ``firsts`` holds each range's minimum id and ``counts`` its row count.
    """

    index: Column
    firsts: tuple[int, ...]
    counts: tuple[int, ...]

    @classmethod
    def of(cls, docs: DataFrame, tiebreaker: Column | None = None) -> "IdRanges":
        """Build ranges of roughly equal size. Boundaries come from a bounded sample of the ids; row counts are exact.

        If ``tiebreaker`` (a 64-bit hash) is given, a skewed id that fills several ranges is split over them in hash order.
        """
        bounds = _sample_range_bounds(docs)
        bucket = _range_index(bounds, tiebreaker)
        stats_df = docs.groupBy(bucket.alias("place")).agg(
            F.min(doc_id_sort_key()).alias("first"), F.count("*").alias("n")
        )
        ranges = sorted(stats_df.collect())
        non_empty_buckets = [row.place for row in ranges]
        index = F.get(
            long_array_literal(
                [bisect_left(non_empty_buckets, i) for i in range(len(bounds) + 1)]
            ),
            bucket,
        ).cast("int")
        return cls(
            index, tuple(row.first for row in ranges), tuple(row.n for row in ranges)
        )

    def is_first(self, index: Column) -> Column:
        """Return whether the row has the minimum id of its range."""
        return doc_id_sort_key() == F.get(long_array_literal(self.firsts), index)

    def rows_before(self, index: Column) -> Column:
        """Return the total row count of all preceding ranges."""
        return F.get(
            long_array_literal(list(accumulate(self.counts, initial=0))), index
        )

    def partition(self, df: DataFrame, index_col: str) -> DataFrame:
        """Repartition ``df`` into one partition per range."""
        return df.repartitionById(max(len(self.firsts), 1), F.col(index_col))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a long, with nulls mapped to ``MIN_DOC_ID`` so that they sort first."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_DOC_ID))


def _sample_range_bounds(docs: DataFrame) -> list[int]:
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids_df = docs.select(doc_id_sort_key().alias("id"))
    sample_df = ids_df.sample(
        min(num_partitions * _SAMPLED_IDS_PER_RANGE / max(ids_df.count(), 1), 1.0),
        seed=0,
    )
    stride = F.ceil(F.size("ids") / num_partitions)
    sorted_ids_df = sample_df.agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return sorted_ids_df.select(F.filter("ids", lambda _, i: i % stride == 0)).first()[
        0
    ]


def _range_index(bounds: list[int], tiebreaker: Column | None) -> Column:
    """Count the boundaries that precede a row. The tiebreaker's columns are read only if ``bounds`` has duplicates."""
    bucket = bucket_index(doc_id_sort_key(), bounds)
    skewed_ids = {bound: count for bound, count in Counter(bounds).items() if count > 1}
    if tiebreaker is None or not skewed_ids:
        return bucket
    bound_counts = F.map_from_arrays(
        long_array_literal(list(skewed_ids)),
        long_array_literal(list(skewed_ids.values())),
    )
    fraction_after = 0.5 - tiebreaker / 2.0**64
    return (
        bucket
        - F.floor(
            F.zeroifnull(F.try_element_at(bound_counts, doc_id_sort_key()))
            * fraction_after
        )
    ).cast("int")
