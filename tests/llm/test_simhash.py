"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from storetally.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force_connected_components(spark):
    texts = list(EDGE_CASE_TEXTS)
    rng = random.Random(0)
    for seed in range(6):
        words = generate_text(seed, 500).split()
        for _ in range(20):
            words[rng.randrange(500)] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints, groups = list(map(plain_simhash, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    assert any(
        distance(fingerprints[i], fingerprints[group]) > 2
        for i, group in enumerate(groups)
    )
    rows = (
        find_near_duplicate_groups(with_clashing_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, groups)
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(blocks=4, bucket_limit=4),
        SimHashConfig(max_distance=3, bucket_limit=40),
    ],
    ids=str,
)
def test_splitting_oversized_buckets_preserves_all_pairs(spark, settings):
    rng = random.Random(1)
    bits = [1 << position for position in (0, 1, 5, 6, 10, 20, 25, 35, 60)] + [-(2**63)]
    fingerprints = sorted({sum(rng.sample(bits, rng.randrange(7))) for _ in range(250)})
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= settings.max_distance
    }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    assert (
        set(map(tuple, find_near_duplicate_pairs(df, settings).distinct().collect()))
        == expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (7, text_a),
        (4, text_a + "\n"),
        (4, text_a + "\n"),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*rows, (9, ""), (8, None), *[(i, text_a) for i in range(10, 200)]]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (4, text_a + "\n", "mine"),
        (4, text_b, "mine"),
        (None, text_c, "mine"),
        (8, None, "mine"),
    ]
    actual = [
        (row.doc_id, row.text, row["_document"]) for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_config_that_could_miss_pairs():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=3, blocks=3)
