"""Skew-resistant joins, for data where one key holds a large share of the rows.

Input tables are never force-broadcast: Spark broadcasts a side only when its size is under the session's
threshold. The only broadcast hints here are on a list of at most ``MAX_HOT_KEYS`` keys and a Bloom filter of at
most ``BLOOM_FILTER_WORDS`` rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.runtime import materialize

MAX_HOT_KEYS = 1000
BLOOM_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Join to a lookup with few rows per key. The first key must not be null; ``where`` is an extra join condition.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was just
    aggregated on the join keys would keep its partitioning and pin a hot key to one task. Adding a hash of the
    keys to the join condition gives each side its own shuffle, and sorts faster than a leading brand column.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    # Equal values are only guaranteed equal hashes if they have the same type and no collation.
    hashable_cols = {
        name
        for name, dtype in set(rows.dtypes) & set(lookup.dtypes)
        if "collate" not in dtype
    }
    hash_keys = [key for key in keys if key in hashable_cols]
    hash_condition = f"xxhash64({', '.join(hash_keys)}) = xxhash64({', '.join(map(key_aliases.get, hash_keys))})"
    condition = F.expr(
        " AND ".join(
            [
                hash_condition,
                *(f"{key} = {alias}" for key, alias in key_aliases.items()),
            ]
        )
    )
    condition = condition if where is None else condition & where
    # Run an inner join as a left join plus a filter, so a bad size estimate cannot make Spark broadcast ``rows``.
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases),
        condition,
        "left" if how == "inner" else how,
    )
    if how == "inner":
        joined = joined.where(
            f"{key_aliases[keys[0]]} IS NOT NULL OR {keys[0]} IS NULL"
        )
    return joined.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Run a ``lookup_join`` that salts hot keys, for raw rows that cannot be pre-aggregated.

    Only the lookup rows of hot keys are replicated. Any key beyond the cap has under 1 / ``MAX_HOT_KEYS`` of the rows.
    """
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(4 * get_shuffle_partitions(rows))
    ).alias("_salts")
    skewed_keys = rows.groupBy(*keys).count().where(F.col("count") > rows_per_salt)
    hot_keys = F.broadcast(
        materialize(
            skewed_keys.orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .select(*keys, num_salts)
        )
    )
    rows, lookup = (
        side.join(hot_keys, list(keys), "left").fillna({"_salts": 1})
        for side in (rows, lookup)
    )
    # Salting by input partition id distributes even exact duplicates, and is deterministic across task retries.
    salted_rows = rows.withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    ).drop("_salts")
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return lookup_join(
        salted_rows, replicated_lookup, [*keys, "_salt"], how, where=where
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 1000
) -> DataFrame:
    """Run a many-to-many inner join, splitting skewed keys into tiles.

    The cost of a key is the product of its row counts on both sides, which input sizes do not reveal. Its
    right rows are therefore hashed into tiles of about ``tile`` rows, and its left rows are replicated per tile.
    """
    join_keys = [*keys, "_tile"]
    skewed_keys = (
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile).alias("_tiles"))
        .where(F.col("_tiles") > 1)
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    replicated_left = lookup_join(left, skewed_keys, keys, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tiled_right = lookup_join(right, skewed_keys, keys, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), num_tiles)
    )
    replicated_left, tiled_right = (
        spread(side.drop("_tiles"), *join_keys)
        for side in (replicated_left, tiled_right)
    )
    return replicated_left.join(tiled_right.hint("merge"), join_keys).drop("_tile")


def bloom_prefilter(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys occur in ``filter_df``, plus some false positives, without shuffling ``rows``.

    This reduces the work done on wide rows ahead of an exact join. The Bloom filter has a fixed size: its false
    positive rate is about 1% at three million keys, and it stops helping at a hundred million.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 12), {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63))"
    )
    bloom = F.broadcast(
        filter_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    return rows.join(
        bloom,
        (word_index == F.col("_word"))
        & (bitmask.bitwiseAND(F.col("_bits")) == bitmask),
        "left_semi",
    )


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null.

    Aggregating the result replaces a multi-way full outer join with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise coalesce into a few tasks."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
