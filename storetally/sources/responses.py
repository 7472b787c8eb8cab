"""Shared helpers for the raw responses of both APIs: JSON body parsing and pagination.

A *run* is one pass over the pages of a report or a catalogue. Run completeness is computed from page
headers, which are a few bytes per page, so that bodies are only ever shuffled by their own unique key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.columns import once
from storetally.operators.joins import bloom_prefilter, lookup_join

# Schemas that any JSON object and any JSON array can be cast to.
ANY_OBJECT_SCHEMA = "struct<any:int>"
ANY_ARRAY_SCHEMA = "array<variant>"

_END_SENTINEL = "end of body"

# Group 2 is the next unquoted number other than an unsigned integer (with optional ".0"); group 1 is the text before it.
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|[0-9]++(?:\.0)?+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,\]}])"
)


def with_parsed_body(
    responses: DataFrame, body_col: Column | str = "body", name: str = "document"
) -> DataFrame:
    """Parse each body once into a variant column for ``field`` to read. Duplicate JSON keys keep their last value."""
    # Spark only exposes this as a session config. Without it, a body with duplicate keys is treated as malformed.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel that is only reached if there is no trailing content.
    parsed = F.try_parse_json(
        F.concat(F.lit("["), body_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return responses.withColumn(name, once(parsed))


def quote_lossy_numbers(body_col: str = "body") -> Column:
    """Quote numbers such as ``7.00``, ``1e3`` and ``-0`` in the body, which parsing would normalise to integers."""
    return F.regexp_replace(body_col, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')


def field(path: str, data_type: str, document_col: str = "document") -> Column:
    """Extract the value at ``path``; null if it is missing, cannot be cast to ``data_type``, or the JSON is malformed."""
    is_well_formed = (
        f"try_variant_get({document_col}, '$[1]', 'string') = '{_END_SENTINEL}'"
    )
    return F.expr(
        f"if({is_well_formed}, try_variant_get({document_col}, '$[0]{path}', '{data_type}'), NULL)"
    )


def is_object(path: str) -> Column:
    """Return whether the body has a JSON object at ``path``."""
    return field(path, ANY_OBJECT_SCHEMA).isNotNull()


def entry_count(entries: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.zeroifnull(F.array_size(entries))


def get_complete_runs(headers: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return the runs with no missing page up to their first final page, with ``final_page`` and total ``entries``.

    ``headers`` has one row per run and zero-based ``page_number``, with ``entries`` and ``is_final``.
    """
    final_pages = (
        headers.where("is_final")
        .groupBy(*run)
        .agg(F.min("page_number").alias("final_page"))
    )
    return (
        get_run_pages(headers, final_pages, run)
        .groupBy(*run, "final_page")
        .agg(F.count("*").alias("pages"), F.sum("entries").alias("entries"))
        .where(F.col("pages") == F.col("final_page") + 1)
        .drop("pages")
    )


def get_run_pages(headers: DataFrame, runs: DataFrame, run: Sequence[str]) -> DataFrame:
    """Return the page headers of the given runs, up to and including each run's ``final_page``."""
    joined = lookup_join(headers, runs.select(*run, "final_page"), run)
    return joined.where(F.col("page_number") <= F.col("final_page"))


def filter_ok_candidates(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses, the only ones that can be classified as ok. The filter is pushed down to the scan."""
    return responses.where(F.col("status") == 200)


def join_response_bodies(
    responses: DataFrame, target_pages: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add the ``status`` and ``body`` of each target page's ok response; both are null if that response is missing."""
    return join_deduplicated_responses(
        filter_ok_candidates(responses).select(*join_keys, "status", "body"),
        target_pages,
        join_keys,
    )


def join_deduplicated_responses(
    responses: DataFrame, target_pages: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``target_pages`` to the responses, deduplicated on ``join_keys``.

    A Bloom filter drops almost all other bodies at the scan. Deduplication and the join share a single shuffle.
    """
    candidates = bloom_prefilter(responses, target_pages, join_keys).dropDuplicates(
        list(join_keys)
    )
    # Force a sort-merge join: bodies are far larger than their file sizes suggest and must never be broadcast.
    return target_pages.hint("merge").join(candidates, list(join_keys), "left")
