"""Find visited product paths that match no product, and suggest the closest catalogue path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.text import PRODUCT_PREFIX
from storetally.operators.attribution import lookup_product, with_insensitive_matching
from storetally.operators.joins import lookup_join, stack
from storetally.operators.similarity import edit_distance_join
from storetally.operators.visits import count_visits
from storetally.runtime import materialize
from storetally.schemas import CARTS, COUNT_MEASURES, PATH


def find_unmatched_product_paths(
    visits: DataFrame, mapping: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Count visits per unmatched product path, with the nearest mapping path if one is within ``max_distance`` edits.

    Visited paths are lowercased and stripped of query strings and trailing slashes and spaces before fuzzy matching.
    """
    path_counts = count_visits(
        visits.where(F.col(PATH).startswith(PRODUCT_PREFIX)), PATH
    ).drop(CARTS)
    normalized_path = F.lower(F.rtrim(F.substring_index(PATH, "?", 1), F.lit("/ ")))
    unmatched = materialize(
        lookup_product(path_counts, mapping, how="left_anti").withColumn(
            "sought", normalized_path
        )
    )
    by_path = mapping.groupBy("brand", F.col(PATH).alias("suggested_path"))
    path_products = materialize(by_path.agg(F.min("product_id").alias("product_id")))
    catalog_paths = path_products.select(
        "brand", F.col("suggested_path").alias("known")
    )

    # Most typos are one edit away, which needs far fewer signatures. Only unresolved paths are tried at larger distances.
    unresolved = unmatched.select("brand", "sought").distinct()
    matches = []
    for distance in range(1, max_distance + 1):
        matches.append(
            materialize(_find_nearest_paths(unresolved, catalog_paths, distance))
        )
        unresolved = unresolved.join(matches[-1], ["brand", "sought"], "left_anti")

    suggestions = lookup_join(
        stack(*matches), path_products, ["brand", "suggested_path"]
    )
    with_suggestions = lookup_join(unmatched, suggestions, ["brand", "sought"], "left")
    return with_suggestions.select(
        "brand", PATH, "sessions", "suggested_path", "distance", "product_id"
    )


def find_collation_only_matches(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count visits per path that matches a product only when case and accents are ignored.

    These visits explain differences between exact-match reports and those from a case-insensitive database.
    """
    unmatched = lookup_product(count_visits(visits, PATH), mapping, how="left_anti")
    matched = lookup_product(
        unmatched,
        with_insensitive_matching(mapping),
        "product_id",
        "product_title",
        how="inner",
    )
    return matched.select("brand", PATH, "product_id", "product_title", *COUNT_MEASURES)


def _find_nearest_paths(
    query_paths: DataFrame, catalog_paths: DataFrame, max_distance: int
) -> DataFrame:
    nearest = F.min(F.struct("distance", F.col("known").alias("suggested_path"))).alias(
        "nearest"
    )
    candidates = edit_distance_join(
        query_paths, catalog_paths, max_distance, skip=len(PRODUCT_PREFIX)
    )
    return (
        candidates.groupBy("brand", "sought")
        .agg(nearest)
        .select("brand", "sought", "nearest.*")
    )
