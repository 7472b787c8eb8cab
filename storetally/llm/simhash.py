"""Near-duplicate detection using SimHash and pigeonhole blocking.

If two fingerprints within Hamming distance d are split into b blocks, at least b - d blocks match exactly. Each
distinct fingerprint is therefore assigned to one bucket per combination of d masked blocks, and only fingerprints that
share a bucket are compared (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Members of an oversized
bucket differ only in some of the masked bits, so the bucket is split recursively on those bits in the same way. No
matching pair is missed, and every bucket in the self-join has a bounded size.
"""

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.llm.batches import iter_utf8
from storetally.llm.columns import (
    document_key,
    long_array_literal,
    deduplicate_by_key,
    unique_column_name,
)
from storetally.operators.components import connected_components
from storetally.operators.joins import lookup_join, salted_join, stack
from storetally.runtime import materialize

HASH_SEED = 42
_BIT_MASKS = [*(1 << i for i in range(63)), -(1 << 63)]
_BUCKET_KEYS = ["shared_bits", "ignored"]


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints use ``shingle_words``-word shingles and match if their Hamming distance is at most ``max_distance``.

    The other two settings affect only performance. Five ``blocks`` and a distance of two give ten buckets per
    fingerprint with keys of 38 bits or more, so unrelated documents rarely collide even among tens of billions.
    Buckets with more than ``bucket_limit`` members are split further.
    """

    shingle_words: int = 3
    max_distance: int = 2
    blocks: int = 5
    bucket_limit: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= 64:
            raise ValueError(
                "Shingles need a word, and there must be more blocks than differing bits, 64 at most."
            )
        if self.bucket_limit < 2**self.max_distance:
            raise ValueError(
                "A bucket cannot be split below 2 ** max_distance members."
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words is treated as one shingle, and a text that is null or has no words hashes to 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, iter_utf8(texts))), np.int64
            )
        )

    return fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate group.

    Groups are connected components, so matches are transitive. Texts that are null or have no words share fingerprint
    0 and are matched like any other. Each row is grouped by its own text, even if its id is null or duplicated;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty input gives
    an empty result.
    """
    fingerprints_df, representatives_df = _find_group_representatives(docs, config)
    grouped_df = salted_join(fingerprints_df, representatives_df, ["fingerprint"])
    return grouped_df.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per group from ``find_near_duplicate_groups``, choosing the smallest id."""
    key_col = unique_column_name(docs, "document")
    representatives_df = (
        _find_group_representatives(docs, config)[1]
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    return (
        deduplicate_by_key(docs.withColumn(key_col, document_key("text")), key_col)
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col)
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all pairs (``node`` < ``other``) of ``fingerprint`` values within ``max_distance``. Pairs may repeat."""
    (initial_masks,) = (
        fingerprints_df.sparkSession.range(1)
        .select(_block_combination_masks(F.lit(-1), config))
        .first()
    )
    members_df = fingerprints_df.select(
        "fingerprint", F.explode(long_array_literal(initial_masks)).alias("ignored")
    )
    joinable_dfs = []
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        members_df = members_df.withColumn(
            "shared_bits", F.col("fingerprint").bitwiseAND(F.bitwise_not("ignored"))
        )
        bucket_stats_df = (
            members_df.groupBy(*_BUCKET_KEYS)
            .agg(F.count("*").alias("size"), varying_bits)
            .where(F.col("size") > 1)
        )
        with_stats_df = materialize(
            lookup_join(members_df, bucket_stats_df, _BUCKET_KEYS)
        )
        joinable_dfs.append(with_stats_df.where(F.col("size") <= config.bucket_limit))
        if (
            oversized_df := with_stats_df.where(F.col("size") > config.bucket_limit)
        ).isEmpty():
            break
        sub_bucket_mask = F.explode(_block_combination_masks(F.col("varying"), config))
        members_df = oversized_df.select(
            "fingerprint", sub_bucket_mask.alias("ignored")
        ).distinct()
    left_df, right_df = (
        stack(*joinable_dfs).select(*_BUCKET_KEYS, F.col("fingerprint").alias(name))
        for name in ("node", "other")
    )
    within_distance = (
        F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= config.max_distance
    )
    return (
        left_df.join(right_df, _BUCKET_KEYS)
        .where((F.col("node") < F.col("other")) & within_distance)
        .select("node", "other")
    )


def _find_group_representatives(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the group's representative document for each distinct fingerprint.

    Fingerprints are deduplicated before pairs are generated.
    """
    fingerprint = simhash(F.col("text").cast("string"), config.shingle_words)
    fingerprints_df = materialize(
        docs.select(
            document_key("text").alias("document"), fingerprint.alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, config), within=()
    ).withColumnRenamed("node", "fingerprint")
    with_root_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives_df = with_root_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    return fingerprints_df, lookup_join(
        with_root_df, representatives_df, ["root"]
    ).select("fingerprint", "leader")


def _block_combination_masks(mask: Column, config: SimHashConfig) -> Column:
    """Assign the set bits of ``mask`` to blocks round-robin; return one mask per combination of ``max_distance`` blocks."""
    set_bits = F.filter(
        long_array_literal(_BIT_MASKS), lambda bit: bit.bitwiseAND(mask) != 0
    )
    block_combinations = F.lit(
        list(map(list, combinations(range(config.blocks), config.max_distance)))
    )

    def build_mask(blocks: Column) -> Column:
        selected_bits = F.filter(
            set_bits, lambda _, i: F.array_contains(blocks, i % config.blocks)
        )
        return F.aggregate(
            selected_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(block_combinations.cast("array<array<int>>"), build_mask)
