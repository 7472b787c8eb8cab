"""Tests for document fingerprinting with consistent weighted sampling."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storetally.llm import fingerprints
from storetally.llm.fingerprints import (
    HEX_DIGITS_PER_SAMPLE,
    fingerprint_documents,
    estimate_jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_udfs,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

NUM_PAIRS = 300


def generalised_jaccard(left_text: str, right_text: str) -> float:
    left = Counter(left_text.lower().split())
    right = Counter(right_text.lower().split())
    intersection, union = (
        sum(n * (len(word) + 1) for word, n in counts.items())
        for counts in (left & right, left | right)
    )
    return intersection / union


def reference_sample(text: str, sample_index: int) -> tuple[str, int]:
    """Return the word and level selected by the published formulas, using the same random draws."""

    def rank_term(word: str, count: int) -> tuple[float, str, int]:
        term_hash = xxhash.xxh64_intdigest(
            word.encode(), xxhash.xxh64_intdigest(bytes(4), 42)
        )
        random_bits = xxhash.xxh64_intdigest(
            (term_hash ^ sample_index).to_bytes(8, "little"), 42
        )
        bit_fields = [(0, 24), (24, 16), (40, 12), (52, 12)]
        upper_gap, lower_gap, *scale_draws = (
            -math.log(((random_bits >> offset) % 2**width + 0.5) / 2**width)
            for offset, width in bit_fields
        )
        step = upper_gap + lower_gap
        phase = lower_gap / (upper_gap + lower_gap)
        level = math.floor(math.log(count) / step + phase)
        return (
            sum(scale_draws)
            / ((len(word) + 1) * math.exp(step * (level - phase)) * math.exp(step)),
            word,
            level,
        )

    return min(rank_term(*word_count) for word_count in Counter(text.split()).items())[
        1:
    ]


def pair(case_index: int, seed: int) -> tuple[str, str]:
    """Return two texts with a seed-specific vocabulary, so that estimation errors are independent across pairs."""
    texts = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a", "a a a"),
        ("a b c " * 500, "a b c " * 400),
        (
            generate_text(seed, 120),
            f"{generate_text(seed, 90)} {generate_text(-seed - 1, 30)}",
        ),
        ("a b", "c d"),
    ][case_index]
    return tuple(" ".join(f"{word}{seed}" for word in text.split()) for text in texts)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    pairs = [
        pair(case_index, seed) for case_index in range(5) for seed in range(NUM_PAIRS)
    ]
    fingerprinted_df = fingerprint_documents(
        documents(spark, [text for text_pair in pairs for text in text_pair])
    )
    pair_fingerprints = F.min_by("fingerprint", "doc_id"), F.max_by(
        "fingerprint", "doc_id"
    )
    estimates = (
        fingerprinted_df.groupBy(F.floor(F.col("doc_id") / 2).alias("pair"))
        .agg(estimate_jaccard_similarity(*pair_fingerprints))
        .orderBy("pair")
        .collect()
    )
    errors = np.reshape(
        [
            estimate - generalised_jaccard(*pairs[pair_id])
            for pair_id, estimate in estimates
        ],
        (5, NUM_PAIRS),
    )
    assert errors.mean(axis=1) == pytest.approx(0, abs=0.012)
    assert errors.std(axis=1).max() < 0.07
    assert_no_udfs(fingerprinted_df)
    assert get_physical_plan(fingerprinted_df).count("Exchange") == 1


def test_samples_map_one_to_one_to_reference_samples(spark):
    texts = [generate_text(seed % 3, 5 + 10 * seed) for seed in range(40)]
    fingerprint_by_id = dict(
        fingerprint_documents(documents(spark, texts), samples=16).collect()
    )
    sample_pairs = {
        (
            (sample_index, reference_sample(text, sample_index)),
            fingerprint_by_id[doc_id][sample_index * HEX_DIGITS_PER_SAMPLE :][
                :HEX_DIGITS_PER_SAMPLE
            ],
        )
        for (doc_id, text), sample_index in product(enumerate(texts), range(16))
    }
    assert (
        len(sample_pairs)
        == len(dict(sample_pairs))
        == len(set(dict(sample_pairs).values()))
        < len(texts) * 16 / 2
    )


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = documents(spark, [generate_text(seed, 1 + seed**2) for seed in range(80)])
    with_pruning = sorted(fingerprint_documents(docs, samples=16).collect())
    monkeypatch.setattr(fingerprints, "_RANK_HORIZON", 1e30)
    assert sorted(fingerprint_documents(docs, samples=16).collect()) == with_pruning


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (20, "words\ttwo"), (None, "one")]
    docs = with_clashing_columns(documents(spark, rows), "_term")
    result = fingerprint_documents(docs, samples=16, keep=["doc_id", "_term"]).collect()
    by_id = {row.doc_id: row.fingerprint for row in result}
    assert len(result) == len(rows) - 1 and {row["_term"] for row in result} == {"mine"}
    assert (
        by_id[0] == by_id[1] == by_id[2]
        and by_id[3] == by_id[None]
        and by_id[4] == by_id[20]
    )
    assert len(set(by_id.values())) == len(EDGE_CASE_TEXTS) - 2 and set(
        map(len, by_id.values())
    ) == {16 * HEX_DIGITS_PER_SAMPLE}
    assert fingerprint_documents(documents(spark, [])).count() == 0
