"""Predefined corpus queries. Each takes a SparkSession and a folder of tables, and runs one operator on all documents.

``documents.parquet`` has ``doc_id``, ``text`` and ``source``; ``labels.parquet`` has ``toxic`` labels for a subset.
Most queries return checksums and counts instead of large results, so that runs are easy to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetally.llm import (
    line_templates,
    mixing,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from storetally.llm.pii_patterns import PATTERN_KINDS
from storetally.runtime import materialize

SQL_FOLDER = Path(__file__).parent / "sql"

SHARDS = 16
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``folder``."""
    return toxicity.fit_toxicity(
        read_table(spark, folder), read_table(spark, folder, "labels"), grade="toxic"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    sharded_df = sharding.assign_shards(read_table(spark, folder), SHARDS)
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        size,
        F.crc32(text_bytes).alias("text_crc32"),
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "row_number",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed 1,024-token sequences, with a checksum of its token ids."""
    return piece_index(packing.pack_sequences(read_table(spark, folder))).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag, expected severity and grade."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, folder), toxicity_model(spark, folder)
    )
    return scored_df.select("doc_id", "toxic", "expected_severity", "grade")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_table(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines that match a recurring template."""
    return line_templates.drop_template_lines(read_table(spark, folder)).select(
        "doc_id", "text", "lines_dropped"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratio and filter result, using bands fitted to the corpus."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics_df = materialize(
        quality.compute_text_metrics(
            read_table(spark, folder).select("doc_id", "text")
        ).drop("text")
    )
    flagged_df = quality.apply_quality_rules(
        metrics_df, quality.fit_compression_bands(metrics_df)
    )
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized data mix of at most three epochs."""
    return mixing.get_document_usage(
        mixing.plan_mix(read_table(spark, folder), SOURCE_WEIGHTS)
    )


def piece_index(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    columns = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return packing.explode_pieces(sequences).select(*columns)


def summarize_pii(docs: DataFrame, model: pii.PiiModel) -> DataFrame:
    """Return per-document counts and a digest of the pattern-matched spans, and all spans as ``kind:start:end``."""
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    count_cols = [
        (F.size(pattern_spans) - F.size(F.array_remove(pattern_spans["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    kinds = list(dict.fromkeys([*PATTERN_KINDS, *model.kinds]))
    digest = F.sha2(_format_spans(pattern_spans, kinds), 256).alias("base_sha256")
    formatted_spans = _format_spans(F.col("spans"), kinds)
    return pii.detect_pii(docs, model).select(
        "doc_id", *count_cols, digest, formatted_spans.alias("spans")
    )


def _format_spans(spans: Column, kinds: list[str]) -> Column:
    def to_sortable_struct(span: Column) -> Column:
        formatted = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "spelled"
        )
        return F.struct(
            F.array_position(F.lit(kinds), span["kind"]), span["start"], formatted
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["spelled"], ","
    )
