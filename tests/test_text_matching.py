"""Tests for broken link suggestions, collation-only path matches and campaign normalization, using synthetic typos."""

from random import Random

import pytest

from storetally.analytics.broken_links import (
    find_collation_only_matches,
    find_unmatched_product_paths,
)
from storetally.analytics.campaigns import normalized_campaign_totals
from storetally.functions.folding import fold_case_and_accents
from storetally.operators.similarity import edit_distance_join
from storetally.operators.visits import filter_counted_visits
from storetally.schemas import PATH
from tests.plans import get_physical_plan
from tests.rows import RING, assert_rows, inputs, mapping_row, visit

ALPHABET = "ab-é茶"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_suggestions_match_brute_force_search(spark):
    rng = Random(5)
    handles = sorted(
        {
            "".join(rng.choices(ALPHABET, k=rng.choice([1, 3, 5, 6, 7, 12, 19])))
            for _ in range(40)
        }
    )
    known_paths = [
        *(f"/products/{handle}" for handle in handles),
        "/product/zzzzzzz",
        "/xproducts/yyyyyyy",
    ]
    typo_paths = {
        f"/products/{add_typos(rng, rng.choice(handles))}" for _ in range(300)
    }
    typo_paths = (typo_paths | {"/products/zzzzzzz", "/products/yyyyyy"}) - set(
        known_paths
    )

    expected = []
    for path in typo_paths:
        distance, nearest = min(
            (edit_distance(path.rstrip("/"), candidate), candidate)
            for candidate in known_paths
        )
        expected.append(
            (path, nearest, distance) if distance <= 2 else (path, None, None)
        )
    assert {distance for _, _, distance in expected} == {1, 2, None}

    sources = inputs(
        spark,
        store_sessions=map(visit, typo_paths),
        product_mapping=[mapping_row(1, path) for path in known_paths],
    )
    unmatched_df = find_unmatched_product_paths(
        sources.store_sessions, sources.product_mapping
    )
    assert_rows(unmatched_df, f"{PATH} suggested_path distance", expected)


@pytest.mark.parametrize("edits", [1, 2])
def test_splitting_skewed_signatures_preserves_all_matches(spark, edits):
    rng = Random(edits)
    candidates = {
        add_typos(rng, stem)
        for stem in ("", "ab-a", "plain-cotton-shirt")
        for _ in range(25)
    }
    search_terms = {
        add_typos(rng, text) for text in sorted(candidates) for _ in range(2)
    }
    distances = (
        (term, candidate, edit_distance(term, candidate))
        for term in search_terms
        for candidate in candidates
    )

    def create_text_df(col_name, values):
        return spark.createDataFrame(
            [("a", value) for value in values], f"brand string, {col_name} string"
        )

    pairs_df = edit_distance_join(
        create_text_df("sought", search_terms),
        create_text_df("known", candidates),
        edits,
        crowd=1,
    )
    assert_rows(
        pairs_df,
        "sought known distance",
        [pair for pair in distances if pair[2] <= edits],
    )


def test_collation_only_matches_exclude_exact_matches(spark):
    visits = [
        visit(path)
        for path in (
            RING,
            "/products/RING/",
            "/products/RING/",
            "/products/rïng",
            "/other",
            None,
        )
    ]
    sources = inputs(
        spark, store_sessions=visits * 2, product_mapping=[mapping_row(1, RING)]
    )
    matches_df = find_collation_only_matches(
        sources.store_sessions, sources.product_mapping
    )
    assert_rows(
        matches_df,
        f"{PATH} product_id sessions",
        [("/products/RING/", "1", 2), ("/products/rïng", "1", 1)],
    )


def test_only_case_and_latin_accents_are_folded(spark):
    spellings = ["été", "été", "ÉTÉ", "ete", "ete ", "e-te", "й", "Й", "и", "कु", "क"]
    sources = inputs(
        spark, store_sessions=[visit(utm_campaign=spelling) for spelling in spellings]
    )
    assert_rows(
        normalized_campaign_totals(filter_counted_visits(sources.store_sessions)),
        "utm_campaign spellings sessions",
        [
            ("été", 3, 4),
            ("Й", 2, 2),
            *((spelling, 1, 1) for spelling in ("ete ", "e-te", "и", "कु", "क")),
        ],
    )


@pytest.mark.parametrize(
    "spellings",
    [
        ["Straße", "STRASSE", "STRAẞE"],
        ["İzmir", "izmir"],
        ["Việt", "VIE\u0323\u0302T"],
        ["ΟΔΟΣ", "οδος"],
        ["й", "И\u0306"],
    ],
)
def test_equivalent_spellings_fold_to_same_value_without_python_udf(spark, spellings):
    folded_df = spark.createDataFrame(
        [(spelling,) for spelling in spellings], "text string"
    ).select(fold_case_and_accents("text"))
    assert len(set(folded_df.collect())) == 1
    assert "Python" not in get_physical_plan(folded_df).replace(
        "applySchemaToPythonRDD", ""
    )
