"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storetally.llm.pii import detect_pii, fit_pii_model, mask_pii
from storetally.llm.pii_patterns import find_pattern_spans
from storetally.llm.pii_segments import segments_of, split_into_chunks
from storetally.llm.semi_markov import NUM_HASHED_FEATURES, Lattice, SemiMarkovField
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "1",
    "007",
    "255.",
    "256",
    "b.c",
    "é",
    "4111 1111 ",
    "11111111",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in reversed(value) if digit.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            int(char)
            for i, digit in enumerate(get_reversed_digits(value))
            for char in str(digit * (1 + i % 2))
        )
        return 16 <= len(get_reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]


def example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    rng = random.Random(seed)
    name = generate_text(seed + 1, 2).title()
    number = rng.randrange(100, 999)
    cue, value, kind = rng.choice(
        [
            ("Dr. ", name, "name"),
            ("", f"{number} {name} Street", "address"),
            ("", f"({number}) 555-0{number}", "phone"),
            ("", f"{generate_text(seed, 1)} [at] example [dot] org", "email"),
            ("the ", name, None),
            ("", f"{number} {name}", None),
        ]
    )
    prefix = f"{generate_text(seed, rng.randrange(15))} {cue}".lstrip()
    spans = [(kind, len(prefix), len(prefix + value))] if kind else []
    return f"{prefix}{value} {generate_text(-seed, rng.randrange(15))}".rstrip(), spans


def wordy_example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    first_name, last_name = generate_text(seed + 1, 2).title().split()
    cue, value, kind = [
        ("Dr. ", last_name, "name"),
        ("", f"{first_name} {last_name}".upper(), "name"),
        ("", f"{first_name} F. {last_name}", "name"),
        ("", f"{first_name} at {last_name} dot org".lower(), "email"),
        ("known as ", first_name.lower(), "name"),
        ("the ", last_name, None),
    ][seed % 6]
    prefix = f"{generate_text(seed, 15)} {cue}"
    return f"{prefix}{value} {generate_text(seed + 2, 15)}", (
        [(kind, len(prefix), len(prefix + value))] if kind else []
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        spark.createDataFrame(
            [*map(example, range(1500)), (None, None)], EXAMPLE_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def tiny():
    """Return a random semi-Markov CRF, a two-sequence lattice, and the score and transitions of each valid labelling."""
    rng = np.random.default_rng(3)
    crf = SemiMarkovField(
        rng.normal(size=(NUM_HASHED_FEATURES, 2)), rng.normal(size=(3, 3))
    )
    ends = np.array([1, 2, 2, 3, 3, 6, 7])
    widths = np.array([1, 1, 2, 1, 3, 1, 2])
    lattice = Lattice(np.array([5, 4]), ends, widths, np.arange(7)[:, None])
    scores = {}
    for labels in product(range(3), repeat=7):
        covered = [
            token
            for i in np.flatnonzero(labels)
            for token in range(ends[i] - widths[i] + 1, ends[i] + 1)
        ]
        if len(covered) == len(set(covered)):
            label_by_end = dict.fromkeys(set(range(9)) - set(covered), 0)
            label_by_end |= {ends[i]: labels[i] for i in np.flatnonzero(labels)}
            transitions = [
                (label_by_end[a], label_by_end[b])
                for a, b in zip(sorted(label_by_end), sorted(label_by_end)[1:])
                if a != 4
            ]
            emission_score = sum(
                crf.weights[i, labels[i] - 1] for i in np.flatnonzero(labels)
            )
            scores[labels] = (
                emission_score + sum(crf.transitions[pair] for pair in transitions),
                transitions,
            )
    return crf, lattice, scores


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_handle_chained_and_very_long_matches():
    text = "a@b.c_d@e.f @x.y@z.w 1.2.3.4.5.6.7.8 1.2.3.256, 4111-1111-1111-1111, 4111111111111112 +1 (555) 010-9999."
    assert (
        find_pattern_spans(text) == reference_spans(text)
        and len(reference_spans(text)) == 7
    )
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @ " + "1" * 10**6 + " " + "0" * 9000 + ".1.1.1"
        )[0].kind
        == "ip"
    )


def test_decoding_returns_highest_scoring_labelling(tiny):
    crf, lattice, scores = tiny
    assert tuple(crf.best_labels(lattice)) == max(scores, key=scores.get)


def test_gradient_equals_observed_minus_expected_counts(tiny):
    crf, lattice, scores = tiny
    true_labels = (0, 0, 2, 1, 0, 0, 1)
    normalizer = sum(np.exp(score) for score, _ in scores.values())
    weight_grad = np.zeros((7, 3))
    transition_grad = np.zeros((3, 3))
    for labels, (score, transitions) in scores.items():
        residual = (labels == true_labels) - np.exp(score) / normalizer
        weight_grad[np.arange(7), labels] += residual
        np.add.at(transition_grad, tuple(zip(*transitions)), residual)
    grads = crf.slopes(lattice, np.array(true_labels))
    assert np.allclose(grads[0][:7], weight_grad[:, 1:], atol=1e-5) and np.allclose(
        grads[1], transition_grad, atol=1e-5
    )


def test_predicts_boundaries_and_kinds_of_unseen_spans(spark, model):
    seeds = range(5000, 5400)
    detected_df = detect_pii(
        documents(spark, [(seed, example(seed)[0]) for seed in seeds]), model
    )
    spans = {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in detected_df.collect()
    }
    assert np.mean([spans[seed] == example(seed)[1] for seed in seeds]) > 0.97
    assert "Exchange" not in get_physical_plan(detected_df)


def test_learns_spans_without_digits_symbols_or_two_capitalised_words(spark):
    fitted_model = fit_pii_model(
        spark.createDataFrame([*map(wordy_example, range(1500))], EXAMPLE_SCHEMA)
    )
    seeds = range(3000, 3300)
    detected_df = detect_pii(
        documents(spark, [(seed, wordy_example(seed)[0]) for seed in seeds]),
        fitted_model,
    )
    spans = {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in detected_df.collect()
    }
    is_correct = np.array([spans[seed] == wordy_example(seed)[1] for seed in seeds])
    assert is_correct.reshape(-1, 6).mean(axis=0).min() > 0.9


def test_segment_pruning_does_not_change_labels(model):
    chunks = [
        chunk
        for seed in range(6000, 6200)
        for chunk in split_into_chunks(seed, example(seed)[0])
    ]
    unpruned = segments_of(chunks)
    pruned = segments_of(chunks, model.field)
    decoded = [
        {
            (*location, label)
            for location, label in zip(
                segments.places.tolist(), model.field.best_labels(segments.lattice)
            )
            if label
        }
        for segments in (unpruned, pruned)
    ]
    assert (
        decoded[0]
        and decoded[0] == decoded[1]
        and len(pruned.places) < len(unpruned.places) / 10
    )


def test_masks_only_pii_in_edge_case_rows(spark, model):
    pii_text = "🙂 ask Dr. Kalem Nosto or jo@example.org, +1 10.20.30.40 end"
    masked_text = "🙂 ask Dr. [NAME] or [EMAIL], [PHONE] end"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, pii_text),
        (None, pii_text),
        (20, f"{EDGE_CASE_TEXTS[-1]} {pii_text}"),
    ]
    detected_df = detect_pii(
        with_clashing_columns(documents(spark, rows), "spans"), model
    )
    texts = [
        text
        for (text,) in detected_df.select(
            mask_pii(F.col("text"), F.col("spans"))
        ).collect()
    ]
    assert texts == [
        *EDGE_CASE_TEXTS,
        masked_text,
        masked_text,
        f"{EDGE_CASE_TEXTS[-1]} {masked_text}",
    ]


def test_chunked_decoding_finds_all_spans_in_anchor_dense_text(spark, model):
    (row,) = detect_pii(
        documents(spark, ["or (123) 555-0123 " * 5000]), model
    ).collect()
    assert [(span.start, span.end) for span in row.spans] == [
        (offset + 3, offset + 17) for offset in range(0, 90_000, 18)
    ]


def test_untrained_model_detects_only_pattern_spans(spark):
    untrained_model = fit_pii_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    (row,) = detect_pii(
        documents(spark, ["Dr. Kalem Nosto at 10.0.0.1"]), untrained_model
    ).collect()
    assert list(map(tuple, row.spans)) == [(19, 27, "ip", True)]
    assert detect_pii(documents(spark, []), untrained_model).count() == 0
