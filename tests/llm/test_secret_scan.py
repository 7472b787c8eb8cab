"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest

from storetally.llm.secret_scan import find_candidates, fit_secret_forest, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_udfs,
    documents,
    generate_text,
    with_clashing_columns,
)

FAKE_SECRET = "q7Zk2Vx9Lm4Rt8Bw1Hs6Nd3P"


def example(seed: int) -> tuple[str, str, str, bool]:
    """Return (text, file path, candidate value, is_secret) for a generated text containing one candidate."""
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
    )
    digest = "".join(rng.choices("0123456789abcdef", k=40))
    identifier = "".join(
        map(
            str.title,
            rng.sample(
                ["default", "session", "manager", "factory", "request", "handler"], 3
            ),
        )
    )
    template, value, path, is_secret = rng.choice(
        [
            ('token = "{}"', key, "app/main.py", True),
            ("password={}", digest, "app/.env", True),
            ("{}", key, "app/main.py", True),
            ('token = "{}"', key, "tests/data.py", False),
            ("commit {}", digest, "app/main.py", False),
            ('token = "{}"', identifier, "app/main.py", False),
        ]
    )
    return (
        f"{generate_text(seed, 8)} {template.format(value)} {generate_text(-seed, 5)}",
        path,
        value,
        is_secret,
    )


def make_examples(spark, seeds):
    return documents(spark, [(seed, *example(seed)[:2]) for seed in seeds])


@pytest.fixture(scope="module")
def forest(spark):
    labels = spark.createDataFrame(
        [(seed, example(seed)[3]) for seed in range(590)],
        "doc_id long, is_secret boolean",
    )
    return fit_secret_forest(
        find_candidates(make_examples(spark, range(600)), "source").join(
            labels, "doc_id", "left"
        )
    )


def test_filters_false_positives_by_path_context_and_dictionary_words(spark, forest):
    seeds = range(1000, 1300)
    findings_df = scan_secrets(make_examples(spark, seeds), forest, "source")
    actual = {
        (row.doc_id, example(row.doc_id)[0][row.start : row.end])
        for row in findings_df.collect()
    }
    expected = {(seed, example(seed)[2]) for seed in seeds if example(seed)[3]}
    assert len(actual ^ expected) <= 3
    assert_no_udfs(findings_df)


def test_candidates_include_offsets_and_context(spark):
    text = f"🙂é a={FAKE_SECRET} pwd: 'hunter2!x' short=abc https://a.io\n{FAKE_SECRET}== end"
    candidates = (
        find_candidates(documents(spark, [text]), "source").orderBy("start").collect()
    )
    assert [text[row.start : row.end] for row in candidates] == [
        row.value for row in candidates
    ]
    assert [row.value for row in candidates] == [
        FAKE_SECRET,
        "hunter2!x",
        f"{FAKE_SECRET}==",
    ]
    assert all(
        text[: row.start].endswith(row.before) and text[row.end :].startswith(row.after)
        for row in candidates
    )
    assert (candidates[1].before[-6:], candidates[2].after) == ("pwd: '", " end")


def test_handles_long_edge_case_and_duplicate_rows(spark, forest):
    line = f' token = "{FAKE_SECRET}" '
    long_text = EDGE_CASE_TEXTS[-1] + line * 300
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:8]),
        (20, long_text),
        (21, line),
        (21, line),
        (21, "a" + line),
        (None, line, None),
    ]
    findings = scan_secrets(
        with_clashing_columns(documents(spark, rows), "score", "value"),
        forest,
        "source",
    ).collect()
    expected = [
        (20, match.start()) for match in re.finditer(FAKE_SECRET, long_text)
    ] + [(21, 10), (21, 11), (None, 10)]
    assert sorted(((row.doc_id, row.start) for row in findings), key=str) == sorted(
        expected, key=str
    )
    assert {(row.hint, row.value_sha256) for row in findings} == {
        ("q7Z", hashlib.sha256(FAKE_SECRET.encode()).hexdigest())
    }


def test_untrained_forest_reports_all_candidates(spark):
    empty_df = documents(spark, [])
    untrained_forest = fit_secret_forest(
        find_candidates(empty_df, "source").selectExpr("*", "true AS is_secret")
    )
    assert scan_secrets(empty_df, untrained_forest, "source").count() == 0
    assert (
        scan_secrets(documents(spark, ["x" * 200_000]), untrained_forest, "source")
        .first()
        .end
        == 200_000
    )
