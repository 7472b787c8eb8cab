"""Attribute landing paths to products using the stored mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.measures import sum_measures
from storetally.functions.text import normalize_path
from storetally.operators.joins import lookup_join, salted_join
from storetally.operators.ranking import last_row_per_key
from storetally.operators.visits import count_visits
from storetally.schemas import COUNT_MEASURES, PATH

# With ``by_page``, the output of ``lookup_product`` is partitioned by brand and these columns.
PAGE_KEYS = ("_page_hash", "_path_key")


def _row_id_tiebreaker(mapping: DataFrame) -> Column:
    """Return the final tiebreaker for mapping rows. Exported mappings have row ids; the warehouse mapping does not."""
    return F.bitwise_not(
        "mapping_id" if "mapping_id" in mapping.columns else "product_id"
    )


def get_latest_mapping_rows(mapping: DataFrame, key: str) -> DataFrame:
    """Return the most recently synced mapping row for each brand and ``key``."""
    return last_row_per_key(
        mapping, ["brand", key], ["last_synced_at", _row_id_tiebreaker(mapping)]
    )


def with_insensitive_matching(mapping: DataFrame) -> DataFrame:
    """Apply a case- and accent-insensitive collation to the mapping's paths, as many relational databases do."""
    return mapping.withColumn(PATH, F.collate(PATH, "UNICODE_CI_AI"))


def lookup_product(
    df: DataFrame,
    mapping: DataFrame,
    *columns: str,
    how: str = "left",
    salted: bool = False,
    by_page: bool = False
) -> DataFrame:
    """Add attributes of the product that matches each row's landing path.

    ``columns`` are any of ``product_id`` (a string, as in orders), ``catalog_id`` (the same id as a number),
    ``product_title`` and the mapping's other columns. Matching ignores trailing slashes. The mapping is
    deduplicated by latest sync and then shortest path, so the join never duplicates rows.
    Use ``salted`` for stored rows that are not pre-aggregated by path; it scans their paths twice.
    Use ``by_page`` for rows that are aggregated afterwards. It adds the ``PAGE_KEYS`` columns, and aggregations
    whose grouping keys include those and the brand reuse the lookup's shuffle.
    """
    product_exprs = {
        "product_id": F.col("product_id").cast("string"),
        "catalog_id": F.col("product_id"),
        "product_title": F.col("title"),
    }
    path_key = normalize_path(F.collate(PATH, "UTF8_BINARY")).cast(
        mapping.schema[PATH].dataType
    )
    candidates = mapping.select(
        "brand",
        path_key.alias("_path_key"),
        F.struct("last_synced_at", -F.length(PATH), _row_id_tiebreaker(mapping)).alias(
            "_rank"
        ),
        *(product_exprs.get(name, F.col(name)).alias(name) for name in columns),
    )
    keyed = df.withColumn("_path_key", path_key)
    join_keys = ["brand", "_path_key"]
    lookup = last_row_per_key(candidates, join_keys, ["_rank"]).drop("_rank")
    join_fn = salted_join if salted else lookup_join
    if not by_page:
        return join_fn(keyed, lookup, join_keys, how).drop("_path_key")
    # Splitting a skewed partition adds a shuffle before the aggregation, which AQE only allows with this session config.
    df.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # Most paths equal their join key, so null them out during the join to avoid shuffling the value twice.
    uncollated_key = F.col("_path_key").cast("binary").cast("string")
    joined = join_fn(
        keyed.withColumn(PATH, F.nullif(F.col(PATH), uncollated_key)),
        lookup.hint("shuffle_hash"),
        join_keys,
        how,
    )
    return joined.withColumns(
        {PATH: F.coalesce(PATH, uncollated_key), "_page_hash": F.xxhash64(*join_keys)}
    )


def product_visits(
    visits: DataFrame, mapping: DataFrame, *keys: str, id_column: str = "product_id"
) -> DataFrame:
    """Count distinct visits and cart visits per brand, ``keys`` and matched product, across all of its paths."""
    matched = lookup_product(
        count_visits(visits, *keys, PATH), mapping, id_column, how="inner"
    )
    return matched.groupBy("brand", *keys, F.col(id_column).alias("product_id")).agg(
        *sum_measures(*COUNT_MEASURES)
    )


def enrich_with_product(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Backfill stored facts that lack a product id or title, and flag them as ``overwritten``.

    Id and title always come from the same product, so a match replaces both. Complete rows are unchanged.
    """
    stored = facts.withColumnsRenamed(
        {"product_id": "_stored_id", "product_title": "_stored_title"}
    )
    is_incomplete = F.col("_stored_id").isNull() | F.col("_stored_title").isNull()
    should_overwrite = is_incomplete & F.col("product_id").isNotNull()
    enriched = lookup_product(
        stored, mapping, "product_id", "product_title", salted=True
    ).withColumns(
        {
            "overwritten": should_overwrite,
            "product_id": F.when(should_overwrite, F.col("product_id")).otherwise(
                F.col("_stored_id")
            ),
            "product_title": F.when(should_overwrite, F.col("product_title")).otherwise(
                F.col("_stored_title")
            ),
        }
    )
    return enriched.select(*facts.columns, "overwritten")
