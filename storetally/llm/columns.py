"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.array_size(split_words(text))).cast("long")


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal, sent to the JVM as one JSON string rather than element by element."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``, using binary search."""
    boundary_array = long_array_literal(boundaries)
    strides = long_array_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), search_step)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of type, for use as a deterministic tie-breaker."""
    string_cols = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in df.columns
    ]
    return F.xxhash64(*string_cols, *(col.isNull() for col in string_cols))


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, chosen deterministically. Each task deduplicates locally before the shuffle."""
    row_number_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(row_hash(df))),
    )
    return ranked_df.where(F.col(row_number_col) == 1).drop(row_number_col)


def document_key(*content_cols: str) -> Column:
    """Build a non-null key that distinguishes documents with duplicate or null IDs. Sorts by ID, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols, *map(F.isnull, content_cols)).alias("digest"),
    )
