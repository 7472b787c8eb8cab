"""Parse landed catalog API responses into products and identify complete syncs.

A *sync* is one attempt to paginate through one brand's catalog by following next links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.text import empty_to_null, product_path
from storetally.operators.ranking import last_row_per_key
from storetally.operators.tenants import filter_to_scope
from storetally.runtime import materialize
from storetally.schemas import PATH
from storetally.sources.responses import (
    ANY_OBJECT_SCHEMA,
    filter_ok_candidates,
    join_response_bodies,
    get_complete_runs,
    entry_count,
    field,
    is_object,
    get_run_pages,
    with_parsed_body,
)

SYNC_KEY = ("brand", "run_at")
RESPONSE_KEY = (*SYNC_KEY, "page", "attempt")
LISTING_ORDER = ("page", "attempt", "position")
PRODUCT_ATTRIBUTES = ("status", "title", "product_type")

# Used to find the next-page entry in a Link header and extract its URL.
NEXT_RELATION = 'rel="next"'
LINK_URL_PATTERN = "<([^>]+)>"

_PRODUCT_SCHEMA = (
    "struct<id:bigint, handle:string, status:string, title:string, product_type:string>"
)


def _is_ok() -> Column:
    return F.col("status").eqNullSafe(200) & is_object("")


def _extract_next_link() -> Column:
    next_entry = F.get(
        F.filter(F.split("link", ","), lambda entry: entry.contains(NEXT_RELATION)), 0
    )
    return empty_to_null(F.regexp_extract(next_entry, LINK_URL_PATTERN, 1))


def classify_responses(pages: DataFrame) -> DataFrame:
    """Add ``response_class``, ``entries`` (the product count) and ``next_link`` to each response."""
    response_class = (
        F.when(F.col("status") == 429, "throttled")
        .when(_is_ok(), "ok")
        .otherwise("failed")
    )
    return with_parsed_body(pages).select(
        *pages.columns,
        response_class.alias("response_class"),
        entry_count(field(".products", f"array<{ANY_OBJECT_SCHEMA}>")).alias("entries"),
        _extract_next_link().alias("next_link"),
    )


def decode_products(responses_df: DataFrame) -> DataFrame:
    """Explode ok responses into one row per product, with a zero-based ``position``. Empty values become null."""
    exploded_products = F.posexplode(field(".products", f"array<{_PRODUCT_SCHEMA}>"))
    return (
        with_parsed_body(filter_ok_candidates(responses_df))
        .select(*RESPONSE_KEY, exploded_products.alias("position", "product"))
        .select(
            *RESPONSE_KEY,
            "position",
            F.col("product.id").alias("product_id"),
            product_path("product.handle").alias(PATH),
            *(
                empty_to_null(f"product.{name}").alias(name)
                for name in (*PRODUCT_ATTRIBUTES, "handle")
            ),
        )
    )


def filter_mappable_products(products_df: DataFrame) -> DataFrame:
    """Keep products that have both an ID and a handle, as required for mapping."""
    return products_df.where(
        F.col("product_id").isNotNull() & F.col("handle").isNotNull()
    )


def all_products(pages: DataFrame) -> DataFrame:
    """Return the products from all deduplicated ok responses, including those of incomplete syncs."""
    return decode_products(
        filter_ok_candidates(pages).dropDuplicates(list(RESPONSE_KEY))
    )


def get_page_headers(pages: DataFrame) -> DataFrame:
    """Return the page header (response metadata) of the first ok attempt for each sync and page."""
    is_final = (F.col("entries") == 0) | F.col("next_link").isNull()
    first_attempts_df = (
        classify_responses(filter_ok_candidates(pages).where(F.col("page") >= 1))
        .where(F.col("response_class") == "ok")
        .groupBy(*SYNC_KEY, "page")
        .agg(
            F.min("attempt").alias("attempt"),
            F.min_by("entries", "attempt").alias("entries"),
            F.min_by(is_final, "attempt").alias("is_final"),
        )
    )
    return materialize(
        first_attempts_df.withColumn("page_number", F.col("page").cast("bigint") - 1)
    )


def get_complete_syncs(
    pages: DataFrame, *, brands: DataFrame | None = None, latest_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return complete syncs and their mappable products, optionally limited to ``brands`` or the latest per brand."""
    headers_df = get_page_headers(pages)
    syncs_df = get_complete_runs(headers_df, SYNC_KEY)
    if brands is not None:
        syncs_df = filter_to_scope(syncs_df, brands.select("brand"))
    if latest_only:
        syncs_df = last_row_per_key(syncs_df, ["brand"], ["run_at"])
    selected_pages_df = materialize(
        get_run_pages(headers_df, syncs_df, SYNC_KEY).select(*RESPONSE_KEY)
    )
    products_df = decode_products(
        join_response_bodies(pages, selected_pages_df, RESPONSE_KEY)
    )
    return selected_pages_df.where(F.col("page") == 1).select(
        *SYNC_KEY
    ), filter_mappable_products(products_df)


def build_mapping_rows(products_df: DataFrame) -> DataFrame:
    """Deduplicate mappable products to one mapping row per brand and path, keeping the last one listed."""
    mapping_df = products_df.select(
        "brand",
        PATH,
        "product_id",
        *PRODUCT_ATTRIBUTES,
        F.col("run_at").alias("last_synced_at"),
        F.struct(*LISTING_ORDER).alias("listing"),
    )
    return last_row_per_key(mapping_df, ["brand", PATH], ["last_synced_at", "listing"])
