"""Tests for source mixing with weighted fair queueing."""

from collections import Counter

import pytest

from storetally.llm.mixing import apply_mix, plan_mix, get_document_usage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Sorted by code point with nulls last, these sources get weights 5, 2, 1 and 5.
SOURCES = ["Z"] * 10 + ["a"] * 300 + ["é"] * 240 + [None] * 50


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            (i, generate_text(i, 5 + 10 * (i % 2)), source)
            for i, source in enumerate(SOURCES)
        ],
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, (5, 2, 1))


def test_caps_targets_at_three_epochs_and_redistributes_excess(mix):
    rows = get_document_usage(mix).collect()
    targets = {"Z": 300, None: 1500, "a": 2800, "é": 1400}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert (
        len(rows) == len(SOURCES) and 6000 - 15 < sum(row.taken for row in rows) <= 6000
    )


def test_orders_documents_by_virtual_finish_time(docs, mix):
    targets = dict(mix.documents.select("source", "target").collect())
    word_counts = Counter()
    finish_times = []
    mixed_rows = apply_mix(docs, mix).collect()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        finish_times.append(word_counts[row.source] / targets[row.source])
    assert (
        finish_times
        == sorted(finish_times)
        == [row.finish for row in mix.schedule.orderBy("position").collect()]
    )
    ids = [row.doc_id for row in mixed_rows if row.source == "Z"]
    assert (
        sorted(ids[:10]) == sorted(ids[10:20]) == list(range(10))
        and ids[:10] != ids[10:20]
    )


def test_schedule_is_independent_of_partitioning(docs, mix):
    assert sorted(
        plan_mix(docs.repartition(3), (5, 2, 1)).schedule.collect()
    ) == sorted(mix.schedule.collect())


def test_respects_named_weights_and_custom_budget(docs):
    usage_df = (
        get_document_usage(plan_mix(docs, {"a": 3, None: 1, "absent": 9}, budget=1000))
        .groupBy("source")
        .sum("taken")
    )
    assert dict(usage_df.collect()) == pytest.approx(
        {"a": 750, None: 250, "Z": 0, "é": 0}, abs=15
    )


def test_handles_edge_case_rows_and_duplicate_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another"),
        (None, "no id"),
        (20, None, "empty"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "epoch", "queue")
    mixed_df = apply_mix(docs, plan_mix(docs, [1], budget=10**9, max_epochs=2))
    assert mixed_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in mixed_df.collect()
    ) == dict.fromkeys(rows[3:-1], 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_usage_is_zero_when_corpus_has_no_words(spark, texts):
    usage_rows = get_document_usage(plan_mix(documents(spark, texts), [1])).collect()
    assert [(row.size, row.target, row.taken) for row in usage_rows] == [
        (0, 0.0, 0)
    ] * len(texts)
