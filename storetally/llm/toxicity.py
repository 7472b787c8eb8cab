"""Score document toxicity with ordinal regression on bag-of-words features.

Features are hashed words and word stems, as frequencies per hundred words. Spark counts them over the labelled sample
and selects those associated with higher grades; a cumulative-link model then fits one weight per feature, shared by
all grade thresholds. Weights are non-negative, so benign words cannot offset abusive ones. Each text is scored in full
and over every sliding window of ``WINDOW_WORDS`` words, and the maximum is used, so length cannot dilute the score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.columns import once
from storetally.llm.batches import slice_by_bytes, splitmix64, to_utf8_buffer
from storetally.llm.columns import unique_column_name
from storetally.llm.ordinal import SparseMatrix, fit_cumulative_link
from storetally.runtime import materialize

STEM_BYTES = (4, 5, 6, 7)
# Smoothing term added to each text's word count, so that a single word does not dominate a very short text.
PRIOR_WORDS = 100
# Sliding window size, roughly one long paragraph.
WINDOW_WORDS = 200

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_BATCH_BYTES = 1 << 20
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labelled documents are sampled, by a hash of their ids.

    At most ``max_features`` features are selected. Each must occur in at least two toxic texts and be ``min_lift``
    times as frequent in toxic texts as in clean ones. ``lasso`` and ``ridge`` set the L1 and L2 regularization.
    """

    max_rows: int = 30_000
    max_features: int = 10_000
    min_lift: float = 3.0
    lasso: float = 2.0
    ridge: float = 0.02
    seed: int = 0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their weights, and ascending thresholds between consecutive grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``grade`` in ``labels``: 0 for clean, then 1, 2 and so on.

    Null or negative grades and null ids are ignored. Duplicate ids and duplicate texts take their highest grade.
    If no label is above 0, as with an empty table, the model classifies nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade).cast("int").alias("grade")
    ).where("grade >= 0")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id", F.lit(training.seed)), "doc_id"
    ).limit(training.max_rows)
    sample = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(sample.groupBy("text").agg(F.max("grade").alias("grade")))
    num_toxic, num_clean = sample.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)
    ).first()
    if not num_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
    features, z_scores = _select_features(sample, num_toxic, num_clean, training)
    design_matrix, grades = _build_design_matrix(sample, features)
    return ToxicityModel(
        features,
        *fit_cumulative_link(
            design_matrix, grades, training.lasso / z_scores, training.ridge
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, severity_threshold: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, and a ``toxic`` flag set at or above ``severity_threshold``.

    The severity is the maximum over the full text and all of its sliding windows.

    Rows are scored independently, without a shuffle, so ids, duplicate rows and table size do not affect the result.
    Null and empty texts get the minimum score. Existing columns with the same names as the outputs are overwritten.
    """
    features = model.features[model.weights > 0]
    weights = model.weights[model.weights > 0]

    @F.arrow_udf("double")
    def linear_scores(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in slice_by_bytes(texts, _MAX_BATCH_BYTES))
        scores = (
            _max_window_scores(chunk, features, weights, WINDOW_WORDS)
            for chunk in chunks
        )
        return pa.array(np.concatenate([[], *scores]))

    score_column = unique_column_name(docs, "score")
    scored = docs.withColumn(
        score_column, once(linear_scores(F.col("text").cast("string")))
    )
    margins = [
        F.col(score_column) - threshold for threshold in model.thresholds.tolist()
    ]
    severity = sum(1 / (1 + F.exp(-margin)) for margin in margins)
    median_grade = sum((margin > 0).cast("int") for margin in margins)
    output_columns = {
        "expected_severity": severity,
        "grade": median_grade,
        "toxic": severity >= severity_threshold,
    }
    return scored.withColumns(output_columns).drop(score_column)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, severity_threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving all columns unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, severity_threshold
    )
    return scored.where(~F.col("toxic")).select("row.*")


def _select_features(
    sample: DataFrame, num_toxic: int, num_clean: int, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features most strongly associated with toxic texts, and their z-scores."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _MAX_BATCH_BYTES)
        ):
            positions, hashes, word_counts = _hash_terms(chunk["text"])
            rows = np.repeat(np.arange(len(chunk)), word_counts)[positions]
            occurrences = pa.table(
                {
                    "feature": hashes,
                    "row": rows,
                    "toxic": np.sign(chunk["grade"].to_numpy())[rows],
                }
            )
            occurrences = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            counts = occurrences.group_by("feature", use_threads=False).aggregate(
                [("toxic", "sum"), ("row", "count")]
            )
            yield from counts.select(["feature", "toxic_sum", "row_count"]).to_batches()

    counts = sample.mapInArrow(
        count_document_frequencies, "feature long, toxic_sum long, row_count long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic_sum").alias("toxic"), F.sum("row_count").alias("texts")
    )
    toxic_rate = F.col("toxic") / num_toxic
    clean_rate = (F.col("texts") - F.col("toxic")) / max(num_clean, 1)
    pooled_rate = F.col("texts") / (num_toxic + num_clean + 1)
    z_score = (toxic_rate - clean_rate) / F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / num_toxic + 1 / max(num_clean, 1))
    )
    candidates = counts.where(
        (F.col("toxic") >= 2)
        & (toxic_rate >= training.min_lift * clean_rate)
        & (z_score > 0)
    )
    ranked = candidates.select("feature", z_score.alias("evidence")).orderBy(
        F.desc("evidence"), "feature"
    )
    table = ranked.limit(training.max_features).toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["evidence"].to_numpy()


def _build_design_matrix(
    sample: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the sample's term-frequency matrix and grades, in a row order that is independent of partitioning."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _MAX_BATCH_BYTES)
        ):
            matrix = _term_frequencies(chunk["text"], features)
            offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            columns = pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32))
            rates = pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "grade": chunk["grade"],
                    "columns": columns,
                    "rates": rates,
                }
            )

    keyed = sample.withColumn("key", F.xxhash64("text"))
    table = keyed.mapInArrow(
        vectorize, "key long, grade int, columns array<int>, rates array<float>"
    ).toArrow()
    table = table.sort_by("key")
    columns = table["columns"].combine_chunks()
    rates = table["rates"].combine_chunks()
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), rates.flatten())
    return (
        SparseMatrix(*(array.to_numpy() for array in coo_arrays)),
        table["grade"].to_numpy(),
    )


def _max_window_scores(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each text's maximum linear score over the full text and all sliding windows of ``window_size`` words.

    Weights are non-negative, so only windows that start at a word with a feature need to be checked.
    """
    rows, positions, columns, word_counts = _find_feature_occurrences(texts, features)
    scores = (
        100
        * np.bincount(rows, weights[columns], len(texts))
        / (word_counts + PRIOR_WORDS)
    )
    window_ends = np.searchsorted(
        positions, np.minimum(positions + window_size, np.cumsum(word_counts)[rows])
    )
    # Sum each window separately so that floating-point rounding does not depend on other texts in the batch.
    window_bounds = np.column_stack([np.arange(len(positions)), window_ends]).ravel()
    window_sums = np.add.reduceat(np.append(weights[columns], 0), window_bounds)[::2]
    np.maximum.at(
        scores,
        rows,
        100 * window_sums / (np.minimum(word_counts[rows], window_size) + PRIOR_WORDS),
    )
    return scores


def _term_frequencies(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    """Return each text's feature frequencies per hundred words, ordered by row. ``features`` must be sorted."""
    rows, _, columns, word_counts = _find_feature_occurrences(texts, features)
    flat_indices, counts = np.unique(rows * len(features) + columns, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(features), 1))
    return SparseMatrix(rows, columns, 100 * counts / (word_counts[rows] + PRIOR_WORDS))


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, word position and column of each feature occurrence, plus the word count of each row.

    ``features`` must be sorted. Occurrences are ordered by position.
    """
    positions, hashes, word_counts = _hash_terms(texts)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features & (len(prefilter) - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
    candidates = candidates[np.argsort(positions[candidates], kind="stable")]
    columns = np.searchsorted(features, hashes[candidates], "right") - 1
    is_match = features[columns] == hashes[candidates]
    positions = positions[candidates[is_match]]
    return (
        np.searchsorted(np.cumsum(word_counts), positions, "right"),
        positions,
        columns[is_match],
        word_counts,
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch-wide word position and hash of each lowercased word and stem, plus each row's word count.

    A polynomial rolling hash over the whole batch gives any substring's hash as the difference of two prefix hashes.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string()).fill_null("")),
        _NON_ASCII_SEPARATOR_PATTERN,
        " ",
    )
    data, offsets = to_utf8_buffer(pc.binary_join_element_wise(normalized, "", " "))
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    prefixes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * data)])
    start_prefixes = prefixes[starts]
    alignment = powers[::-1][starts]
    inverse_power = np.uint64(pow(_HASH_BASE, -len(data), 2**64))
    positions = [np.arange(len(starts))]
    hashes = [(prefixes[ends] - start_prefixes) * alignment * inverse_power]
    for stem_length in STEM_BYTES:
        eligible = np.flatnonzero(ends - starts >= stem_length)
        positions.append(eligible)
        hashes.append(
            ~(
                (prefixes[starts[eligible] + stem_length] - start_prefixes[eligible])
                * alignment[eligible]
                * inverse_power
            )
        )
    return (
        np.concatenate(positions),
        splitmix64(np.concatenate(hashes)).view(np.int64),
        word_counts,
    )
