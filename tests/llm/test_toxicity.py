"""Tests for ordinal regression and toxicity grading. The insults are synthetic."""

import random

import numpy as np
import pytest

from storetally.llm.ordinal import SparseMatrix, fit_cumulative_link
from storetally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

INSULTS = {1: ["dorf", "numbel"], 2: ["grimsk", "blarth"], 3: ["krazzt", "vulgrak"]}


def make_graded_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randrange(20, 400)).split()
    for _ in range(2 + len(words) // 60 if grade else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[grade]))
    return " ".join(words)


def grade_for_seed(seed: int) -> int:
    return max(seed % 8 - 4, 0)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [make_graded_text(seed, grade_for_seed(seed)) for seed in range(600)]
        + [None, ""],
    )
    edge_case_labels = [
        (None, 3),
        (1, None),
        (2, -1),
        (5, 0),
        (600, 0),
        (601, 0),
        (9999, 3),
    ]
    return docs, labels(
        spark, [(seed, grade_for_seed(seed)) for seed in range(600)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.random((8000, 3)) * (rng.random((8000, 3)) < 0.5)
    grades = np.searchsorted([0.5, 2, 4], matrix @ [4, 0, 2] + rng.logistic(size=8000))
    sparse_matrix = SparseMatrix(*matrix.nonzero(), matrix[matrix > 0])
    weights, thresholds = fit_cumulative_link(sparse_matrix, grades, np.zeros(3), 0)
    assert [*weights, *thresholds] == pytest.approx([4, 0, 2, 0.5, 2, 4], abs=0.2)


def test_predicts_grades_of_unseen_documents(spark, model):
    seeds = range(1000, 1400)
    unseen_df = documents(
        spark, [(seed, make_graded_text(seed, grade_for_seed(seed))) for seed in seeds]
    )
    scored = score_toxicity(unseen_df, model).collect()
    assert len(model.thresholds) == 3
    assert (
        np.mean([row.toxic == (grade_for_seed(row.doc_id) > 0) for row in scored])
        > 0.99
    )
    assert np.mean([row.grade == grade_for_seed(row.doc_id) for row in scored]) > 0.9
    assert (
        np.mean(
            [abs(row.expected_severity - grade_for_seed(row.doc_id)) for row in scored]
        )
        < 0.15
    )


def test_detects_insults_regardless_of_case_punctuation_and_position(spark, model):
    texts = ["“KRAZZT”, Vulgrak! (krazzt)", generate_text(1, 50_000) + " krazzt" * 900]
    assert [
        row.toxic for row in score_toxicity(documents(spark, texts), model).collect()
    ] == [True, True]


def test_long_documents_cause_no_false_negatives_or_false_positives(spark, model):
    words = generate_text(2, 20_000).split()
    paragraph = [f"{generate_text(seed, 4)} krazzt" for seed in range(20)]
    abusive = [
        " ".join(words[:offset] + paragraph + words[offset:])
        for offset in (0, 150, 9_973, 20_000)
    ]
    clean = [generate_text(seed, 20_000) for seed in range(2, 12)]
    scored = score_toxicity(
        documents(spark, abusive + clean).coalesce(1), model
    ).collect()
    assert [(row.toxic, row.grade) for row in scored] == [(True, 3)] * len(abusive) + [
        (False, 0)
    ] * len(clean)


def test_scoring_windows_do_not_cross_document_boundaries(spark, model):
    mild_text = f"{generate_text(3, 1000)} dorf"
    first, _, last = score_toxicity(
        documents(spark, [mild_text, "krazzt " * 20, mild_text]).coalesce(1), model
    ).collect()
    assert first.expected_severity == last.expected_severity


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_toxicity(*(df.repartition(3) for df in labelled))
    assert (refitted_model.features == model.features).all() and (
        refitted_model.weights == model.weights
    ).all()


def test_max_rows_limits_training_sample(labelled):
    assert not len(
        fit_toxicity(*labelled, training=TrainingConfig(max_rows=1)).features
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (3, "one"),
        (50, "krazzt vulgrak"),
        (None, "krazzt vulgrak"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "toxic", "grade")
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.collect() == docs.collect()[:-2]
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_untrained_model_flags_nothing_as_toxic(spark, model):
    untrained_model = fit_toxicity(documents(spark, []), labels(spark, []))
    (row,) = score_toxicity(documents(spark, ["krazzt"]), untrained_model).collect()
    assert (row.expected_severity, row.grade, row.toxic) == (0, 0, False)
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_predictions_match_labels_on_held_out_sample_documents(spark, samples):
    docs, labels_df = (
        spark.read.parquet(str(samples / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity(docs, labels_df.where("doc_id % 4 > 0"), grade="toxic")
    held_out_df = docs.join(
        labels_df.where("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id"
    )
    predictions_df = score_toxicity(held_out_df, fitted_model).selectExpr(
        "label", "int(toxic) AS rejected"
    )
    rejection_rates = dict(predictions_df.groupBy("label").avg("rejected").collect())
    assert rejection_rates[1] > 0.92 and rejection_rates[0] < 0.01
