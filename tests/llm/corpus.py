"""Small synthetic corpora for the tests."""

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an ba ce del é fo gun hi is jo ka lem mü no or pa qui ra sto tu ven wa xi yl zo".split()
_vocabulary_rng = random.Random(0)
VOCABULARY = [
    "".join(_vocabulary_rng.choices(SYLLABLES, k=1 + min(rank // 20, 1) + rank % 3))
    for rank in range(4000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΣΟΦΟΣ 世界 🙂 é\x00nul\x1cseparator line\x85next",
    "line\r\nline\r\n\n\nline\nline\n",
    "  spaces   between \n \n words it's  'll <|endoftext|> end ",
    "x" * 20_000,
    "again " * 30_000,
    generate_text(1, 40_000),
]


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """Create a DataFrame of documents from texts, given sequential IDs, or from (id, text) or (id, text, source) rows."""
    rows = [
        row if isinstance(row, tuple) else (first_id + index, row)
        for index, row in enumerate(texts)
    ]
    return spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], "doc_id long, text string, source string"
    )


def with_clashing_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns or ``output_cols``, or have edge-case names."""
    internal_cols = (
        "_document",
        "_range",
        "_RANGE_",
        "_place",
        "_lines",
        "_dropped",
        "_score",
        "_measures",
        "_position",
    )
    unprefixed_cols = (
        "row",
        "count",
        "size",
        "document",
        "fingerprint",
        "position",
        "weight",
        "a.b",
    )
    clashing_df = docs.withColumns(
        {
            name: F.lit("mine")
            for name in (*internal_cols, *unprefixed_cols, *output_cols)
        }
    )
    return clashing_df.withColumn("tags", F.create_map(F.lit("key"), F.lit(1)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of a DataFrame, before any execution."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def assert_no_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python operators or UDFs."""
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "UDF")
    )
