"""Detect credentials in text, using a random forest to filter out false positives.

A permissive regex extracts every assigned value and long token as a candidate. Features cover each candidate's length,
character transitions, dictionary coverage, document path and surrounding words. A random forest trained on labelled
findings then scores the candidates. Its trees are compiled to ``CASE`` expressions, so scanning, feature extraction
and scoring all run as native Spark SQL.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.columns import once
from storetally.llm.columns import document_key

CONTEXT_CHARS = 48

_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:][ \t]{0,2}["']?)(?!//)[\w+/.~!@#$%^&*?-]{8,}+"""
_LONG_TOKEN_PATTERN = r"[\w+/-]{16,}+(?:\.[\w+/-]{8,}+)*+"
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?=[!-~]{{8}})(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})(?:={{1,2}}+(?![\w+/]))?"

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = tuple(
    """access account admin api app application auth base buffer build cache change class client code config
    connection content context controller count create current data database default delete demo dummy element enter
    environment error event example factory fake false field file format function get handler header here hidden host
    index input insert internal item key length level list local login manager max message method model module name
    none null number object option output page pass password path placeholder private process production project
    property provider public redacted replace request required resource response result sample secret server service
    session set setting size source state status storage string system test text the this time token true type update
    user util value version view with your""".split()
)
# Key prefixes of widely used services.
KEY_PREFIX_PATTERN = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|[rs]k_live_|xox[abp]-|eyJ"
# Context keywords that suggest a credential, and those that suggest a benign identifier.
SECRET_KEYWORD_PATTERN = "pass|pwd|secret|token|key|auth|bearer|credential"
BENIGN_KEYWORD_PATTERN = r"commit|revision|sha-?\d|md5|checksum|digest|hash|uuid|etag|(?:\b|_)id\b|example|public|version"
# Path substrings that indicate configuration, and those that indicate tests, documentation or generated files.
CONFIG_PATH_PATTERN = "env|conf|setting|secret|credential|deploy"
SAMPLE_PATH_PATTERN = "test|fixture|example|sample|doc|readme|lock|vendor"


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest: one SQL expression per tree, predicting 0 or 1, and the dictionary used in training."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Return one row per candidate credential ``value``, with its ``doc_id``, ``path``, ``start`` and exclusive ``end``
    in code points, and the context ``before`` and ``after`` it. These rows are the input for manual labelling.
    """
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    texts_df = docs.select(
        "doc_id",
        F.col("text").cast("string"),
        F.col(path_col).cast("string").alias("path"),
    )
    texts_df = texts_df.withColumn("found", once(matches)).where(F.size("found") > 0)
    texts_df = texts_df.select(
        document_key("path", "text").alias("document"),
        "path",
        "found",
        _split_around_candidates().alias("gaps"),
    )
    following_gaps = F.slice("gaps", 2, F.size("found")).alias("following")
    matches_df = texts_df.select(
        "document", "path", F.posexplode(F.arrays_zip("gaps", "found", following_gaps))
    )
    matches_df = matches_df.where(F.col("col.found").isNotNull()).select(
        "document",
        "path",
        "pos",
        F.col("col.found").alias("value"),
        F.right("col.gaps", F.lit(CONTEXT_CHARS)).alias("gap"),
        F.left("col.following", F.lit(CONTEXT_CHARS)).alias("after"),
        (F.length("col.gaps") + F.length("col.found")).alias("advance"),
    )
    doc_window = Window.partitionBy("document").orderBy("pos")
    end = F.sum("advance").over(doc_window)
    previous_text = F.lag(F.concat("gap", "value"), default="").over(doc_window)
    return matches_df.distinct().select(
        "document.doc_id",
        "path",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        F.right(F.concat(previous_text, "gap"), F.lit(CONTEXT_CHARS)).alias("before"),
        "after",
    )


def fit_secret_forest(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 25,
    max_depth: int = 10,
    max_rows: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on at most ``max_rows`` findings, sampled by hash.

    ``findings`` holds rows from ``find_candidates`` with an added ``is_secret`` label. Unlabelled rows are ignored, and
    other nulls are treated as empty strings. If no row is labelled, the forest classifies every candidate as a secret.
    """
    labelled_df = findings.where(F.col("is_secret").isNotNull()).select(
        "value", "before", "after", "path", "is_secret"
    )
    sample_df = labelled_df.orderBy(
        F.xxhash64(*labelled_df.columns, F.lit(seed))
    ).limit(max_rows)
    features = _build_features(dictionary)
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample_df.withColumns(features))
    train_df = train_df.select(
        "features", F.col("is_secret").cast("double").alias("label")
    ).cache()
    try:
        if not train_df.count():
            return SecretForest(("1",), tuple(dictionary))
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(train_df)
    finally:
        train_df.unpersist()
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps),
        tuple(dictionary),
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "path",
    min_score: float = 0.5,
) -> DataFrame:
    """Return one row per detected credential, with ``doc_id``, ``path``, ``start``, exclusive ``end`` and ``score``.

    ``score`` is the fraction of trees that predict a secret. The value itself is omitted; ``hint`` holds its first
    three characters and ``value_sha256`` identifies it. Texts are scanned in full, and only candidates are shuffled.
    Null and empty texts have no findings, and a null path is treated as empty. Ids may be null or duplicated, but rows
    with the same id, path and text are deduplicated. Other columns are ignored, and empty input gives an empty result.
    """
    features = F.struct(
        *(
            value.alias(name)
            for name, value in _build_features(forest.dictionary).items()
        )
    )
    features_df = find_candidates(docs, path_col).select(
        "*", F.inline(F.array(features))
    )
    score = F.expr(
        f"array_size(array_remove(array({', '.join(forest.trees)}), 0)) / {len(forest.trees)}"
    )
    secrets_df = features_df.withColumn("score", once(score)).where(
        F.col("score") >= min_score
    )
    hint = F.left("value", F.lit(3)).alias("hint")
    digest = F.sha2("value", 256).alias("value_sha256")
    return secrets_df.select("doc_id", "path", "start", "end", "score", hint, digest)


def _split_around_candidates() -> Column:
    """Split the text on candidate matches. The result has one more element than there are candidates."""
    return once(F.split("text", CANDIDATE_PATTERN))


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    value_length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / value_length

    def coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / value_length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    key_name = F.regexp_extract(before, r"(\w+\W*)$", 1)
    features = {
        "length": F.length(value),
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digit_changes": match_rate("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "consonant_runs": coverage("(?i)[b-df-hj-np-tv-xz]{4,}"),
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(value_length, F.lit(64)),
        "digits": coverage("[0-9]"),
        "capitals": coverage("[A-Z]"),
        "symbols": coverage("[^a-zA-Z0-9]"),
        "key_prefix": value.rlike(f"^(?:{KEY_PREFIX_PATTERN})"),
        "dictionary_coverage": coverage(f"(?i){dictionary_pattern}"),
        "settings_path": path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
        "sample_path": path.rlike(f"(?i){SAMPLE_PATH_PATTERN}"),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_name": key_name.rlike(f"(?i){SECRET_KEYWORD_PATTERN}"),
        "harmless_name": key_name.rlike(f"(?i){BENIGN_KEYWORD_PATTERN}"),
        "secret_nearby": F.concat_ws(" ", before, after).rlike(
            f"(?i){SECRET_KEYWORD_PATTERN}"
        ),
        "harmless_nearby": F.concat_ws(" ", before, after).rlike(
            f"(?i){BENIGN_KEYWORD_PATTERN}"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in a ``toDebugString`` dump to a SQL expression. Nodes are listed in pre-order."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature_index, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN {feature_names[int(feature_index)]} <= {threshold}D THEN {left} ELSE {right} END"
