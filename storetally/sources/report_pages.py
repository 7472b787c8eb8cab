"""Classify and parse landed analytics API responses, and select which fetch to load.

A *fetch* is one attempt to paginate through one report for one brand and day. Loads use the latest complete
fetch, so a failed fetch can never overwrite a fully loaded day with partial data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.cells import parse_count, parse_hour
from storetally.functions.text import is_non_empty
from storetally.operators.joins import bloom_prefilter, lookup_join, stack
from storetally.operators.ranking import last_row_per_key
from storetally.runtime import materialize
from storetally.schemas import (
    BRAND_DAY_KEY,
    CARTS,
    COUNT_MEASURES,
    DIMENSIONS,
    CLASSIFICATION_COLUMNS,
    PATH,
)
from storetally.sources.responses import (
    ANY_ARRAY_SCHEMA,
    ANY_OBJECT_SCHEMA,
    filter_ok_candidates,
    join_response_bodies,
    get_complete_runs,
    entry_count,
    field,
    is_object,
    get_run_pages,
    with_parsed_body,
    quote_lossy_numbers,
)

DAILY_DIMS = "daily_dims"
HOURLY_DIMS = "hourly_dims"
HOURLY_TOTALS = "hourly_totals"
REPORTS = (DAILY_DIMS, HOURLY_DIMS, HOURLY_TOTALS)

PAGE_SIZE = 1000
# The key under "data" that holds the query result in a response body.
ENVELOPE_KEY = "reportQuery"
RESPONSE_CLASSES = ("ok", "throttled", "failed", "rejected")

REPORT_DAY_KEY = (*BRAND_DAY_KEY, "report")
FETCH_KEY = (*REPORT_DAY_KEY, "run_at")
RESPONSE = (*FETCH_KEY, "page_offset", "attempt")

_CELL_NAMES = ("hour_of_day", *DIMENSIONS, *COUNT_MEASURES)


def _classify_response(envelope: str) -> Column:
    errors = field(".errors", "array<struct<extensions:struct<code:string>>>")
    parse_errors = field(f".data.{envelope}.parseErrors", ANY_ARRAY_SCHEMA)
    return (
        F.when(
            (F.col("status") == 429)
            | F.array_contains(errors["extensions"]["code"], "THROTTLED"),
            "throttled",
        )
        .when(~F.col("status").eqNullSafe(200) | (entry_count(errors) > 0), "failed")
        .when(
            is_object(f".data.{envelope}.tableData") & (entry_count(parse_errors) == 0),
            "ok",
        )
        .otherwise("rejected")
    )


def _cast_entries(dtype: str, envelope: str, document_col: str = "document") -> Column:
    """Cast each element of the response's rows array to ``dtype``. Elements that do not match become null."""
    return field(f".data.{envelope}.tableData.rows", f"array<{dtype}>", document_col)


def _is_classified(pages: DataFrame) -> bool:
    return CLASSIFICATION_COLUMNS.keys() <= set(pages.columns)


def classify_responses(pages: DataFrame, envelope: str = ENVELOPE_KEY) -> DataFrame:
    """Add ``response_class`` and ``entries`` (the row count) to each response, unless they were added on landing."""
    if _is_classified(pages):
        return pages
    object_count, array_count = (
        entry_count(F.array_compact(_cast_entries(dtype, envelope)))
        for dtype in (ANY_OBJECT_SCHEMA, ANY_ARRAY_SCHEMA)
    )
    return with_parsed_body(pages).select(
        *pages.columns,
        _classify_response(envelope).alias("response_class"),
        (object_count + array_count).alias("entries"),
    )


def decode_rows(
    responses_df: DataFrame, envelope: str = ENVELOPE_KEY, *, keep_source: bool = False
) -> DataFrame:
    """Explode ok responses into typed rows, with a zero-based ``position``.

    A source row is either an object keyed by column name or an array in the response's column order. Invalid
    ``hour`` and count values become null. ``keep_source`` adds the row's raw JSON as ``source``.
    If the input has an ``entries`` column, a row count mismatch fails the query, so that a load never
    replaces a day with fewer rows than expected.
    """
    parsed_df = with_parsed_body(responses_df, quote_lossy_numbers())
    row_formats = [
        _cast_entries(
            f"struct<{', '.join(f'{name}:string' for name in _CELL_NAMES)}>", envelope
        ).alias("named"),
        _cast_entries("array<string>", envelope).alias("listed"),
    ]
    if keep_source:
        parsed_df = with_parsed_body(parsed_df, name="unaltered")
        row_formats.append(
            _cast_entries("variant", envelope, "unaltered").alias("source")
        )
    rows = F.filter(
        F.arrays_zip(*row_formats),
        lambda row: row["named"].isNotNull() | row["listed"].isNotNull(),
    )
    column_names = field(
        f".data.{envelope}.tableData.columns", "array<struct<name:string>>"
    )["name"]
    parsed_df = parsed_df.withColumn("names", column_names)
    rows = F.when(_classify_response(envelope) == "ok", rows)
    if "entries" in responses_df.columns:
        parsed_df = parsed_df.withColumn("rows", rows)
        rows = _validate_row_count("rows")
    index_exprs = ", ".join(
        f"int(array_position(names, '{name}')) - 1 AS {name}" for name in _CELL_NAMES
    )
    cell_exprs = (
        f"coalesce(row.named.{name}, get(row.listed, places.{name})) AS {name}"
        for name in _CELL_NAMES
    )
    return (
        parsed_df.withColumn("places", F.expr(f"struct({index_exprs})"))
        .select(*RESPONSE, "places", F.posexplode(rows).alias("position", "row"))
        .selectExpr("*", *cell_exprs)
        .select(
            *RESPONSE,
            "position",
            parse_hour("hour_of_day").alias("hour"),
            *DIMENSIONS,
            *(parse_count(name).alias(name) for name in COUNT_MEASURES),
            *(["row.source"] if keep_source else []),
        )
    )


def _validate_row_count(rows_col: str) -> Column:
    error_message = F.concat_ws(
        " ",
        F.lit("A response is gone or lacks the rows it was planned with:"),
        *RESPONSE,
    )
    count_matches = F.col(rows_col).isNotNull() & (F.size(rows_col) == F.col("entries"))
    return F.when(count_matches | (F.col("entries") == 0), F.col(rows_col)).otherwise(
        F.raise_error(error_message)
    )


def decode_report_pages(pages: DataFrame, envelope: str = ENVELOPE_KEY) -> DataFrame:
    """Decode the rows of all deduplicated ok responses, including those of incomplete fetches."""
    return decode_rows(
        filter_ok_candidates(pages)
        .drop(*CLASSIFICATION_COLUMNS)
        .dropDuplicates(list(RESPONSE)),
        envelope,
    )


def invalid_row_reason() -> Column:
    """Return the reason a decoded row fails validation, or null if it is valid."""
    has_invalid_hour = (
        F.col("report").isin(HOURLY_DIMS, HOURLY_TOTALS) & F.col("hour").isNull()
    )
    return F.when(has_invalid_hour, "bad_hour").when(
        F.col("sessions").isNull() | F.col(CARTS).isNull(), "junk_count"
    )


def rejection_reason() -> Column:
    """Return the reason a decoded row is excluded from a load, or null if it is accepted."""
    is_path_missing = F.col("report").isin(DAILY_DIMS, HOURLY_DIMS) & ~is_non_empty(
        PATH
    )
    return F.coalesce(invalid_row_reason(), F.when(is_path_missing, "no_path"))


def page_headers(classified_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the page header (response metadata) of the first ok attempt for each fetch and offset."""
    offset = F.col("page_offset")
    valid_df = classified_df.where(
        (F.col("response_class") == "ok") & (offset >= 0) & (offset % page_size == 0)
    )
    first_attempts_df = valid_df.groupBy(*FETCH_KEY, "page_offset").agg(
        F.min("attempt").alias("attempt"),
        F.min_by("entries", "attempt").alias("entries"),
    )
    page_columns = {
        "page_number": (offset / page_size).cast("bigint"),
        "is_final": F.col("entries") < page_size,
    }
    return materialize(first_attempts_df.withColumns(page_columns))


def get_candidate_headers(
    pages: DataFrame, page_size: int = PAGE_SIZE, envelope: str = ENVELOPE_KEY
) -> DataFrame:
    """Return the page headers needed to find the latest complete fetch for each brand, day and report.

    Each day is refetched hourly, so only its latest fetch is parsed at first. Earlier fetches are parsed only
    when the latest one fails a quick completeness check.
    """
    pages = filter_ok_candidates(pages)
    if _is_classified(pages):
        return page_headers(pages, page_size)
    latest_fetches_df = pages.groupBy(*REPORT_DAY_KEY).agg(
        F.max("run_at").alias("run_at")
    )
    headers_df = page_headers(
        classify_responses(
            bloom_prefilter(pages, latest_fetches_df, FETCH_KEY), envelope
        ),
        page_size,
    )
    is_complete = F.bool_or("is_final") & (F.count("*") == F.max("page_number") + 1)
    complete_df = (
        headers_df.groupBy(*FETCH_KEY)
        .agg(is_complete.alias("is_whole"))
        .where("is_whole")
    )
    fallback_pages_df = bloom_prefilter(
        pages,
        latest_fetches_df.join(complete_df, list(FETCH_KEY), "left_anti"),
        REPORT_DAY_KEY,
    )
    classified_df = headers_df.select(
        *RESPONSE, "entries", F.lit("ok").alias("response_class")
    )
    return page_headers(
        stack(classified_df, classify_responses(fallback_pages_df, envelope)), page_size
    )


def get_latest_complete_fetches(headers_df: DataFrame) -> DataFrame:
    """Return the latest complete fetch for each brand, day and report."""
    return last_row_per_key(
        get_complete_runs(headers_df, FETCH_KEY), REPORT_DAY_KEY, ["run_at"]
    )


def select_pages_to_load(headers_df: DataFrame) -> DataFrame:
    """Return the keys and ``entries`` of the responses in the latest complete fetches."""
    return get_run_pages(
        headers_df, get_latest_complete_fetches(headers_df), FETCH_KEY
    ).select(*RESPONSE, "entries")


def get_distinct_fetches(selected_pages_df: DataFrame) -> DataFrame:
    """Return one row per fetch by keeping its first page, which every complete fetch has."""
    return selected_pages_df.where(F.col("page_offset") == 0).select(*FETCH_KEY)


def decode_valid_rows(
    pages: DataFrame, selected_pages_df: DataFrame, envelope: str = ENVELOPE_KEY
) -> DataFrame:
    """Decode the selected responses and keep only valid rows."""
    return decode_rows(
        join_response_bodies(pages, selected_pages_df, RESPONSE), envelope
    ).where(invalid_row_reason().isNull())


def keep_last_row_per_hour(df: DataFrame) -> DataFrame:
    """Deduplicate hourly totals, keeping the last reported row for each brand, day and hour."""
    totals_df = df.select(
        *BRAND_DAY_KEY, "hour", "page_offset", "position", *COUNT_MEASURES
    )
    return last_row_per_key(
        totals_df, [*BRAND_DAY_KEY, "hour"], ["page_offset", "position"]
    ).drop("page_offset", "position")


def report_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Summarize each fetch: response counts by class, whether it is complete, and whether a load would select it."""
    classified_df = materialize(
        classify_responses(pages)
        .select(*RESPONSE, "response_class", "entries")
        .distinct()
    )
    complete_df = get_complete_runs(page_headers(classified_df, page_size), FETCH_KEY)
    latest_df = complete_df.groupBy(*REPORT_DAY_KEY).agg(
        F.max("run_at").alias("chosen_run")
    )
    counts_df = classified_df.groupBy(*FETCH_KEY).agg(
        *(
            F.count_if(F.col("response_class") == name).alias(f"{name}_responses")
            for name in RESPONSE_CLASSES
        )
    )
    return counts_df.join(
        lookup_join(complete_df, latest_df, REPORT_DAY_KEY), list(FETCH_KEY), "left"
    ).select(
        *counts_df.columns,
        F.col("entries").isNotNull().alias("complete"),
        F.col("entries").alias("row_count"),
        F.col("run_at").eqNullSafe(F.col("chosen_run")).alias("chosen"),
    )
