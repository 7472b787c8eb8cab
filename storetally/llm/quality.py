"""Filter out repetitive and incompressible text by compression ratio.

The compression ratio of prose falls in a narrow band that decreases with text length. Spam and repeated text fall
below the band; encoded or random data falls above it. Each document is checked against the band for its length.
Fixed-size chunks are also checked, which catches low-quality sections that the overall ratio would average out.

The default bands are wide enough for any prose. ``fit_compression_bands`` raises their lower bounds to fit a corpus.
"""

from collections import Counter
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from storetally.functions.columns import once
from storetally.llm.batches import iter_utf8
from storetally.llm.columns import bucket_index, unique_column_name

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_bytes long, ratio double, chunk_ratios array<double>"""

_LENGTH_BINS_PER_DOUBLING = 16
_RATIO_STEP = 0.002
# Cap the weight of each length bin in the fit, so that a large group of duplicates cannot determine the bounds.
_MAX_BIN_SHARE = 0.03
_MIN_MARGIN = 0.02


class CompressionBand(NamedTuple):
    """Allowed range of compression ratios (compressed / original size) for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Bounds for prose in alphabetic scripts at zstandard level 3. Below 128 bytes the frame overhead dominates.
PROSE_BANDS = (
    CompressionBand(0, 0.40, float("inf")),
    CompressionBand(128, 0.40, 1.00),
    CompressionBand(256, 0.36, 0.84),
    CompressionBand(512, 0.33, 0.75),
    CompressionBand(1024, 0.30, 0.71),
    CompressionBand(2048, 0.27, 0.68),
    CompressionBand(4096, 0.24, 0.66),
    CompressionBand(16384, 0.20, 0.63),
    CompressionBand(65536, 0.17, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document passes if it has at least ``min_words`` words, at most ``max_repeat_percent`` percent of them are in
    repeated trigrams, its compression ratio is within the band for its length (``bands`` must be in ascending order),
    and the fraction of its chunks outside ``chunk_band`` is at most ``max_bad_chunks``. ``chunk_band.from_bytes``
    also sets the chunk size.
    """

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_band: CompressionBand = CompressionBand(1024, 0.30, 0.71)
    max_bad_chunks: float = 0.25
    min_words: int = 50
    max_repeat_percent: int = 50


def compute_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns, computed over each full text, without a shuffle.

    The metrics are the counts of words, code points in words, ``SYMBOLS``, duplicate lines and words in repeated
    trigrams, plus the UTF-8 size, the compression ``ratio`` and the ``chunk_ratios``.

    Rows are processed independently, so ids, duplicate rows and table size do not affect the result. A null or empty
    text has zero counts and a null ratio. Existing columns with the same names are overwritten.
    """
    schema = StructType.fromDDL(METRICS_SCHEMA)
    arrow_type = to_arrow_type(schema)
    temp_col = unique_column_name(docs, "measures")

    @F.arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        chunk_size = rules.chunk_band.from_bytes
        return pa.array(
            [
                _compute_word_stats(text)
                + _compression_ratios(text, compressor, chunk_size)
                for text in iter_utf8(texts)
            ],
            arrow_type,
        )

    metrics_df = docs.withColumn(
        temp_col, once(metrics_udf(F.col("text").cast("string")))
    )
    return metrics_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the first rejection ``reason`` to each row of ``compute_text_metrics``, and set ``kept`` if there is none.

    ``base_failed`` covers only the two word-based rules. Null and empty texts are rejected as too short, and ratio
    bounds are inclusive. Existing columns with the same names are overwritten.
    """
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    band_starts, *bounds = zip(*rules.bands)
    min_ratio, max_ratio = (
        F.get(F.lit(list(values)), bucket_index(F.col("n_bytes"), band_starts) - 1)
        for values in bounds
    )
    chunk_band = rules.chunk_band
    num_bad_chunks = F.size(
        F.filter(
            "chunk_ratios",
            lambda ratio: ~ratio.between(chunk_band.lowest, chunk_band.highest),
        )
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < min_ratio, "repetitive")
        .when(F.col("ratio") > max_ratio, "incompressible")
        .when(
            num_bad_chunks > rules.max_bad_chunks * F.size("chunk_ratios"), "bad_chunks"
        )
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": too_short | too_many_repeats, "reason": reason}
    )
    return flagged_df.withColumn("kept", F.col("reason").isNull())


def fit_compression_bands(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 1.5,
) -> QualityRules:
    """Return ``rules`` with lower bounds fitted to all documents that pass them. Writing systems that compress
    differently must be fitted separately.

    The mean ratio and the mean absolute residual are each modelled as linear in 1 / sqrt(length). The bound is
    ``iqr_multiplier`` interquartile ranges below the first quartile, with an extra margin for small samples. The
    shortest and longest 0.5% of lengths keep their original bounds, and ``rules`` is returned unchanged if no document
    passes. Only a bounded-size histogram is collected to the driver.
    """
    length_bin = F.floor(F.log2("n_bytes") * _LENGTH_BINS_PER_DOUBLING)
    valid_df = apply_quality_rules(metrics_df, rules).where(
        F.col("kept") & (F.col("n_bytes") > 0)
    )
    histogram = sorted(
        valid_df.groupBy(length_bin, F.floor(F.col("ratio") / _RATIO_STEP))
        .count()
        .collect()
    )
    if not histogram:
        return rules
    length_bins, ratio_bins, counts = np.array(histogram).T
    weights = counts * np.minimum(
        _MAX_BIN_SHARE * counts.sum() / np.bincount(length_bins, counts)[length_bins], 1
    )

    def design_matrix(bins: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(bins)), 2 ** (-(bins + 0.5) / _LENGTH_BINS_PER_DOUBLING / 2)]
        )

    def fit_least_squares(values: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(
            design_matrix(length_bins) * np.sqrt(weights)[:, None],
            values * np.sqrt(weights),
        )[0]

    def weighted_quantiles(values: np.ndarray, *probabilities: float) -> np.ndarray:
        return np.quantile(
            values, probabilities, method="inverted_cdf", weights=weights
        )

    mean_coefs = fit_least_squares((ratio_bins + 0.5) * _RATIO_STEP)
    residuals = (ratio_bins + 0.5) * _RATIO_STEP - design_matrix(
        length_bins
    ) @ mean_coefs
    scale_coefs = fit_least_squares(np.abs(residuals))
    q1, q3 = weighted_quantiles(
        residuals / np.maximum(design_matrix(length_bins) @ scale_coefs, _RATIO_STEP),
        0.25,
        0.75,
    )
    min_bin, max_bin = weighted_quantiles(length_bins, 0.005, 0.995)
    bin_features = design_matrix(np.arange(min_bin, max_bin + 1))
    margins = (
        np.maximum(
            (iqr_multiplier * (q3 - q1) - q1) * (bin_features @ scale_coefs),
            _MIN_MARGIN,
        )
        + 1 / counts.sum()
    )
    band_starts = (
        np.ceil(2 ** (np.arange(min_bin, max_bin + 2) / _LENGTH_BINS_PER_DOUBLING))
        .astype(int)
        .tolist()
    )
    return replace(
        rules,
        bands=_raise_lower_bounds(
            rules.bands,
            dict(
                zip(band_starts, [*(bin_features @ mean_coefs - margins).tolist(), 0.0])
            ),
        ),
    )


def _raise_lower_bounds(
    bands: tuple[CompressionBand, ...], floors: dict[int, float]
) -> tuple[CompressionBand, ...]:
    """Raise the bands' lower bounds to at least ``floors``, which maps a starting length to a minimum ratio."""
    bands_by_start, merged_bands, band, floor = (
        {band.from_bytes: band for band in bands},
        [],
        CompressionBand(0, 0.0, float("inf")),
        0.0,
    )
    for start in sorted(bands_by_start | floors):
        band, floor = bands_by_start.get(start, band), floors.get(start, floor)
        merged_bands.append(
            CompressionBand(start, max(band.lowest, floor), band.highest)
        )
    return tuple(merged_bands)


def _compute_word_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
        if len(trigram_counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def _compression_ratios(
    text: bytes, compressor: zstandard.ZstdCompressor, chunk_size: int
) -> tuple[int, float | None, list[float]]:
    """Return the text's size in bytes, its overall compression ratio and its per-chunk ratios.

    The last chunk may overlap the previous one, so that all chunks have the same size and every byte is covered.
    """
    starts = (
        [
            min(start, len(text) - chunk_size)
            for start in range(0, len(text), chunk_size)
        ]
        if len(text) > chunk_size
        else []
    )
    chunk_ratios = [
        len(compressor.compress(text[start : start + chunk_size])) / chunk_size
        for start in starts
    ]
    return (
        len(text),
        len(compressor.compress(text)) / len(text) if text else None,
        chunk_ratios,
    )
