"""Tests for compression-ratio bands and word-level quality rules. The low-quality texts are synthetic."""

import random
import string

import pytest
import zstandard

from storetally.llm.quality import (
    CompressionBand,
    QualityRules,
    fit_compression_bands,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


def evaluate_quality(docs, rules=QualityRules()):
    return apply_quality_rules(compute_text_metrics(docs, rules), rules)


def noise(num_words: int) -> str:
    rng = random.Random(num_words)
    return " ".join(
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=12))
        for _ in range(num_words)
    )


def make_padded_table(num_words: int) -> str:
    return " ".join(f"{'.' * 40}{number}" for number in range(num_words))


def test_rejects_low_quality_text_with_expected_reason(spark):
    cases = [
        (generate_text(num_words, num_words), None)
        for num_words in (50, 120, 600, 3000, 30_000)
    ] + [
        (generate_text(1, 49), "too_short"),
        ("buy it now " * 40, "repeated_words"),
        (make_padded_table(100), "repetitive"),
        (noise(60), "incompressible"),
        (noise(5000), "incompressible"),
        (
            f"{generate_text(2, 2000)} {noise(300)} {make_padded_table(100)}",
            "bad_chunks",
        ),
        (f"{generate_text(2, 2000)} {noise(80)}", None),
    ]
    result_df = evaluate_quality(documents(spark, [text for text, _ in cases]))
    expected = [
        (reason, reason is None, reason in ("too_short", "repeated_words"))
        for _, reason in cases
    ]
    assert [
        (row.reason, row.kept, row.base_failed) for row in result_df.collect()
    ] == expected
    assert get_physical_plan(result_df.where("kept")).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_band_limits_depend_on_length_and_are_inclusive(spark):
    text = generate_text(3, 100)
    size = len(text.encode())
    ratio = len(zstandard.ZstdCompressor(level=3).compress(text.encode())) / size
    for min_bytes, expected_kept in ((size, True), (size + 1, False)):
        rules = QualityRules(
            bands=(
                CompressionBand(0, 0.99, 1.0),
                CompressionBand(min_bytes, ratio, ratio),
            )
        )
        assert (
            evaluate_quality(documents(spark, [text]), rules).first().kept
            == expected_kept
        )


def test_metrics_match_hand_computed_counts(spark):
    row = evaluate_quality(
        documents(spark, ["a b é\n \n#x <y>\n \na b é\na b é\r\nz"])
    ).first()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (12, 15, 3, 1, 9)


def test_evaluates_every_edge_case_and_duplicate_row(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "kept",
        "ratio",
    )
    rows = evaluate_quality(docs).collect()
    assert [row.kept for row in rows] == (
        [False] * (len(EDGE_CASE_TEXTS) - 1) + [True]
    ) * 2
    assert (
        rows[0].n_words,
        rows[0].ratio,
        rows[0].chunk_ratios,
        rows[0]["_measures"],
    ) == (0, None, [], "mine")
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_fitted_bands_reject_low_quality_text_missed_by_defaults_despite_duplicates(
    spark, samples
):
    docs, labels = (
        spark.read.parquet(str(samples / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    metrics_df = compute_text_metrics(docs)
    duplicates_df = (
        metrics_df.where("doc_id = 0")
        .selectExpr("*", "explode(sequence(1, 500))")
        .drop("col")
    )

    def compute_pass_rate_by_label(rules):
        result_df = (
            apply_quality_rules(metrics_df, rules)
            .where("NOT base_failed")
            .join(labels, "doc_id")
        )
        return dict(
            result_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
            .collect()
        )

    assert compute_pass_rate_by_label(QualityRules()) == {0: 1, 1: 1}
    for corpus_df in (metrics_df, metrics_df.unionByName(duplicates_df)):
        pass_rates = compute_pass_rate_by_label(fit_compression_bands(corpus_df))
        assert pass_rates[0] < 0.3 and pass_rates[1] > 0.99


@pytest.mark.parametrize(
    "sizes", [[], [0], [300], [300] * 200, [60, 5000], [80, 200, 900, 4000]], ids=len
)
def test_bands_fitted_on_small_corpus_accept_all_non_empty_texts(spark, sizes):
    metrics_df = compute_text_metrics(
        documents(spark, [generate_text(size, size) for size in sizes])
    )
    assert apply_quality_rules(metrics_df, fit_compression_bands(metrics_df)).where(
        "kept"
    ).count() == sum(map(bool, sizes))
