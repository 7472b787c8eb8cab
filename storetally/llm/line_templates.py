"""Template-based boilerplate line removal in pure Spark SQL.

Lines are parsed with a fixed-depth tree, as in log parsing (He et al., "Drain: An Online Log Parsing Approach with
Fixed Depth Tree", 2017). Tokens containing a digit are masked as ``<*>``; the token count and the leading tokens
determine the leaf. Drain clusters the lines of a leaf sequentially. This implementation counts tokens per leaf and
position instead, which is order-independent and lets one leaf span many tasks. A line's highest-support tokens form
its backbone, and tokens with less than half the backbone's support are treated as variable fields.

A long line is also treated as a passage: the whole line is a template, counted by its hash regardless of leaf or
token frequency.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.columns import once
from storetally.llm.columns import document_key, unique_column_name, split_words
from storetally.operators.joins import bloom_prefilter, lookup_join, salted_join, stack
from storetally.runtime import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings. A template is recurring if it matches lines in ``min_documents`` distinct texts.

    Lines with the same template share their token count, their ``leading_tokens`` and at least a ``similarity``
    fraction of their digit-free tokens. A line longer than ``passage_words`` tokens is unlikely to repeat by chance,
    so it is recurring as soon as it appears in two distinct texts.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "Expected leading_tokens >= 0, 0 < similarity <= 1 and min_documents >= 2."
            )
        if self.passage_words < 0:
            raise ValueError("Expected passage_words >= 0.")


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` would remove, with its count of distinct ``texts``."""
    templates, _, recurring = _mine_templates(docs, tree)
    template_lookup = templates.select("template_key", "template").distinct()
    return recurring.join(template_lookup, "template_key").select("template", "texts")


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching a recurring template from ``text`` and add their count as ``lines_dropped``.

    With ``keep_first``, the text with the smallest id keeps its lines for each template, so no template is removed
    from the corpus entirely. Exact duplicate texts count once and are treated identically; removing them is left to
    document deduplication. Lines with no letters are compared without masking digits.

    All rows are kept, even if every line is removed, and remaining lines are preserved byte for byte. Blank lines are
    never dropped, and null texts stay null. Ids may be null or duplicated, an existing ``lines_dropped`` column is
    overwritten, and empty input returns empty output. Texts are shuffled once, by document key.
    """
    _, occurrences, recurring = _mine_templates(docs, tree)
    lines_to_drop = salted_join(occurrences, recurring, ["template_key"])
    if keep_first:
        lines_to_drop = lines_to_drop.where(
            F.col("document.digest") != F.col("first.digest")
        )
    key_col, dropped_col, lines_col = (
        unique_column_name(docs, prefix) for prefix in ("document", "dropped", "lines")
    )
    drops_by_doc = lines_to_drop.groupBy(F.col("document").alias(key_col)).agg(
        F.collect_set("line_number").alias(dropped_col)
    )
    joined = lookup_join(
        docs.withColumn(key_col, document_key("text")), drops_by_doc, [key_col], "left"
    )
    joined = joined.withColumn(
        lines_col, F.when(F.col(dropped_col).isNotNull(), F.split("text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    text = F.when(F.col(dropped_col).isNotNull(), cleaned_text).otherwise(F.col("text"))
    result = joined.withColumns(
        {
            "text": text,
            "lines_dropped": F.zeroifnull(F.array_size(dropped_col)).cast("long"),
        }
    )
    return result.drop(key_col, dropped_col, lines_col)


def _mine_templates(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the templates of passages and lines in frequent leaves, their occurrences, and the recurring templates."""
    parsed = _parse_lines(docs, tree)
    passages, passage_occurrences = _find_shared_passages(parsed)
    lines = parsed.drop("passage")
    frequent_leaves = materialize(
        lines.groupBy("leaf")
        .count()
        .where(F.col("count") >= tree.min_documents)
        .select("leaf")
    )
    # Bloom filter false positives are harmless: no token in an infrequent leaf can reach the minimum support.
    lines = materialize(
        bloom_prefilter(lines, frequent_leaves, ["leaf"]).withColumn(
            "line_key", _hash128("line")
        )
    )
    text_counts = lines.groupBy("line_key").agg(
        F.count_distinct("document.digest").alias("texts")
    )
    distinct_lines = (
        lines.select("line_key", "leaf", "line")
        .dropDuplicates(["line_key"])
        .join(text_counts, "line_key")
    )
    templates = materialize(_extract_templates(materialize(distinct_lines), tree))
    line_locations = lines.select("line_key", "document", "line_number")
    occurrences = materialize(
        salted_join(line_locations, templates.drop("template"), ["line_key"]).drop(
            "line_key"
        )
    )
    occurrences = stack(
        occurrences, passage_occurrences.withColumn("as_passage", F.lit(True))
    )
    first_doc = F.min("document").alias("first")
    by_text = occurrences.groupBy("template_key", "document.digest").agg(
        first_doc, F.max("as_passage").alias("as_passage")
    )
    template_counts = by_text.groupBy("template_key").agg(
        F.count("*").alias("texts"),
        F.count("as_passage").alias("passage_texts"),
        F.min("first").alias("first"),
    )
    recurring = template_counts.where(
        (F.col("texts") >= tree.min_documents) | (F.col("passage_texts") > 1)
    )
    return stack(templates, passages), occurrences, recurring


def _find_shared_passages(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the text and locations of passages shared by distinct texts, plus any Bloom filter false positives."""
    passages = lines.withColumn("template", once(F.col("passage"))).where(
        F.col("template").isNotNull()
    )
    passages = passages.withColumn("template_key", _hash128("template"))
    locations = materialize(passages.select("template_key", "document", "line_number"))
    is_shared = (F.min("document.digest") != F.max("document.digest")).alias("shared")
    shared_keys = materialize(
        locations.groupBy("template_key")
        .agg(is_shared)
        .where("shared")
        .select("template_key")
    )
    templates = passages.select("template_key", "template")
    return bloom_prefilter(templates, shared_keys, ["template_key"]), materialize(
        bloom_prefilter(locations, shared_keys, ["template_key"])
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank line, masked and single-spaced, with its leaf. Most need no change and skip tokenization.

    Long lines also get a ``passage``. It stays unmasked if most tokens contain a digit, since little else would
    distinguish it.
    """
    texts = docs.select(
        document_key("text").alias("document"), F.col("text").cast("string")
    )
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    masked = F.regexp_replace("line", _TOKEN_WITH_DIGIT, WILDCARD)
    tokens = split_words(
        F.when(masked.rlike(r"\p{L}"), masked).otherwise(F.col("line"))
    )
    needs_normalizing = F.col("line").rlike(r"[\x09-\x0D\d]") | F.col("line").contains(
        "  "
    )
    lines = lines.withColumn("written", F.col("line"))
    lines = lines.withColumn(
        "line",
        once(
            F.when(needs_normalizing, F.array_join(tokens, " ")).otherwise(
                F.trim("line")
            )
        ),
    )
    num_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leaf = F.xxhash64(num_spaces, F.substring_index("line", " ", tree.leading_tokens))
    num_wildcards = (
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit(WILDCARD)))
    ) / len(WILDCARD)
    passage_text = F.when(
        2 * num_wildcards > num_spaces + 1, F.array_join(split_words("written"), " ")
    ).otherwise(F.col("line"))
    passage = F.when(num_spaces + 1 > tree.passage_words, passage_text)
    return (
        lines.where(F.col("line") != "")
        .withColumns({"leaf": leaf, "passage": passage})
        .drop("written")
    )


def _extract_templates(distinct_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the template of each distinct line whose backbone has enough support to recur.

    Rare tokens can only be variable fields, so they are filtered out after counting.
    """
    tokenized = distinct_lines.withColumn("tokens", once(F.split("line", " ")))
    min_matches = F.ceil(
        F.round(F.size(F.array_remove("tokens", WILDCARD)) * tree.similarity, 9)
    ).cast("int")
    line_cols = ["line_key", "size", "needed"]
    tokens = (
        tokenized.withColumns({"size": F.size("tokens"), "needed": min_matches})
        .select(
            *line_cols, "leaf", "texts", F.posexplode("tokens").alias("place", "token")
        )
        .where(F.col("token") != WILDCARD)
        .withColumn("field", F.xxhash64("leaf", "place", "token"))
    )
    frequent_fields = (
        tokens.groupBy("field")
        .agg(F.sum("texts").alias("support"))
        .where(F.col("support") >= tree.min_documents)
    )
    frequent_fields = materialize(frequent_fields)
    frequent_tokens = lookup_join(
        bloom_prefilter(tokens, frequent_fields, ["field"]), frequent_fields, ["field"]
    )
    lines = frequent_tokens.groupBy(*line_cols).agg(
        F.collect_list(F.struct("place", "token", "support")).alias("fields")
    )
    backbone_support = F.get(
        F.sort_array(F.col("fields.support"), asc=False), F.col("needed") - 1
    )
    lines = lines.where(F.size("fields") >= F.col("needed")).withColumn(
        "backbone", once(backbone_support)
    )
    constants = F.sort_array(
        F.filter("fields", lambda field: 2 * field["support"] >= F.col("backbone"))
    )
    templates = lines.withColumn("constants", once(constants)).select(
        "line_key", _render_template().alias("template")
    )
    return templates.withColumn("template_key", _hash128("template"))


def _render_template() -> Column:
    """Build a template string of ``size`` tokens, with ``constants`` at their positions and wildcards elsewhere."""

    def wildcards_between(prev_index: Column, position: Column) -> Column:
        return F.repeat(
            F.lit(f"{WILDCARD} "),
            position
            - F.coalesce(F.get("constants", prev_index)["place"] + 1, F.lit(0)),
        )

    def render_constant(field: Column, index: Column) -> Column:
        return F.concat(
            wildcards_between(index - 1, field["place"]), field["token"], F.lit(" ")
        )

    trailing_wildcards = wildcards_between(F.size("constants") - 1, F.col("size"))
    return F.rtrim(
        F.concat(
            F.array_join(F.transform("constants", render_constant), ""),
            trailing_wildcards,
        )
    )


def _hash128(col_name: str) -> Column:
    """Hash a column to 128 bits, since a corpus can have enough lines to cause 64-bit collisions."""
    return F.unhex(F.md5(col_name))
