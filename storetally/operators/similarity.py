"""An exact edit distance join that avoids an all-pairs comparison.

Each reference string is split into segments. ``d`` edits affect at most ``d`` of them, so the others must appear
unchanged in a match. A *signature* hashes the unedited segments for one choice of edited segments, and serves as a
blocking key: only strings that share one are compared. When a signature is skewed on both sides, its edited segments
are split further and the search repeats for just those strings, at worst down to single characters. No match is missed.
"""

from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.columns import once
from storetally.operators.joins import lookup_join, spread, stack
from storetally.runtime import materialize

# Each iteration splits the edited segments into this many sub-segments in total.
SPLITS_PER_SEGMENT = 6
SIGNATURE_KEY = ["brand", "signature"]


def edit_distance_join(
    queries: DataFrame,
    references: DataFrame,
    max_edits: int,
    *,
    skip: int = 0,
    crowd: int = 16,
) -> DataFrame:
    """Return each brand's query and reference string pairs that are at most ``max_edits`` apart, with their ``distance``.

    ``queries`` holds distinct (``brand``, ``sought``) rows and ``references`` distinct (``brand``, ``known``) rows.
    The first ``skip`` characters are expected to be a common prefix and are excluded from signatures.
    """
    if not 1 <= max_edits <= SPLITS_PER_SEGMENT // 2:
        raise ValueError(
            f"The number of edits must be from 1 to {SPLITS_PER_SEGMENT // 2}, got {max_edits}."
        )
    length_deltas = [
        deltas
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits
    ]
    queries, references = (
        df.withColumn("touched", F.lit(list(range(max_edits))))
        for df in (queries, references)
    )
    num_segments, candidates = max_edits, []
    while True:
        num_segments *= SPLITS_PER_SEGMENT // max_edits
        queries, references = spread(queries, "brand", "sought"), spread(
            references, "brand", "known"
        )
        query_signatures = _generate_signatures(
            _split_segments(queries, max_edits),
            "sought",
            skip,
            num_segments,
            length_deltas,
        )
        reference_signatures = _generate_signatures(
            _split_segments(references, max_edits),
            "known",
            skip,
            num_segments,
            [(0,) * max_edits],
        )
        skewed_signatures = materialize(
            _find_skewed_signatures(
                query_signatures, reference_signatures, num_segments, crowd
            )
        )
        # Force a sort-merge join: Spark's size estimate misses the signature explosion and could trigger a broadcast.
        reference_index = reference_signatures.select(*SIGNATURE_KEY, "known").hint(
            "merge"
        )
        if skewed_signatures.isEmpty():
            candidates.append(query_signatures.join(reference_index, SIGNATURE_KEY))
            break
        candidates.append(
            lookup_join(
                query_signatures, skewed_signatures, SIGNATURE_KEY, "left_anti"
            ).join(reference_index, SIGNATURE_KEY)
        )
        queries, references = (
            materialize(
                lookup_join(side, skewed_signatures, SIGNATURE_KEY, "left_semi")
                .select("brand", text_col, "touched")
                .distinct()
            )
            for side, text_col in (
                (query_signatures, "sought"),
                (reference_signatures, "known"),
            )
        )

    # Deduplicate first: a pair shares many signatures, and computing its distance costs far more than deduplication.
    pairs = stack(*candidates).select("brand", "sought", "known").distinct()
    return pairs.withColumn(
        "distance", once(F.levenshtein("sought", "known", max_edits))
    ).where(F.col("distance") >= 0)


def _split_segments(df: DataFrame, max_edits: int) -> DataFrame:
    """Split the edited (``touched``) segments and emit one row per combination of ``max_edits`` sub-segments."""
    num_splits = SPLITS_PER_SEGMENT // max_edits
    subsegments = [
        f"touched[{i}] * {num_splits} + {offset}"
        for i in range(max_edits)
        for offset in range(num_splits)
    ]
    combinations_sql = ", ".join(
        f"array({', '.join(combination)})"
        for combination in combinations(subsegments, max_edits)
    )
    return df.withColumn("touched", F.expr(f"explode(array({combinations_sql}))"))


def _generate_signatures(
    df: DataFrame,
    text_col: str,
    skip: int,
    num_segments: int,
    length_deltas: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Emit one signature per combination of length changes in the edited segments, relative to the reference string."""
    shifts_sql = ", ".join(
        f"array{(0, *accumulate(deltas))}" for deltas in length_deltas
    )
    edited_segments = [F.col("touched")[i] for i in range(len(length_deltas[0]))]
    # Removing equal-length prefixes from two strings never increases their edit distance.
    exploded = (
        df.withColumn("rest", F.substr(text_col, F.lit(skip + 1)))
        .withColumn("shifts", F.expr(f"explode(array({shifts_sql}))"))
        .withColumn("length", F.length("rest") - F.element_at("shifts", -1))
    )
    unedited_substrings = []
    unedited_spans = zip(
        [F.lit(0), *(segment + 1 for segment in edited_segments)],
        [*edited_segments, F.lit(num_segments)],
    )
    for i, bounds in enumerate(unedited_spans):
        start, end = (
            (F.col("length").cast("bigint") * bound / num_segments).cast("int")
            for bound in bounds
        )
        unedited_substrings.append(
            F.substr("rest", start + F.col("shifts")[i] + 1, end - start)
        )
    signature = F.xxhash64("length", "touched", *unedited_substrings).alias("signature")
    return exploded.select("brand", text_col, "touched", "length", signature)


def _find_skewed_signatures(
    query_signatures: DataFrame,
    reference_signatures: DataFrame,
    num_segments: int,
    crowd: int,
) -> DataFrame:
    """Return the signatures shared by more than ``crowd`` strings on each side whose segments can still be split."""
    min_side_count = F.least(F.count("sought"), F.count("known")).alias("texts")
    signature_counts = (
        stack(query_signatures, reference_signatures)
        .where(F.col("length") > num_segments)
        .groupBy(*SIGNATURE_KEY)
        .agg(min_side_count)
    )
    return signature_counts.where(F.col("texts") > crowd).drop("texts")
