"""Document fingerprinting with consistent weighted sampling (weighted MinHash), implemented in pure Spark SQL.

For each sample, two Gamma(2, 1) variates and one uniform variate are derived from each term's hash and combined with
its weight to give a rank. A text's sample is its minimum rank. The probability that two texts share a sample equals
their generalized Jaccard similarity: the sum of per-term minimum weights divided by the sum of per-term maximum weights
(Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).

Terms are lowercased words. Each is weighted by the characters it occupies, ``count * (length + 1)``, so that short
stop words do not make all texts in a language look similar. No corpus-level statistics are used, which keeps
fingerprints comparable across corpora.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.llm.columns import unique_column_name

HEX_DIGITS_PER_SAMPLE = 6

# Matches a run of identical words, each followed by one space.
_REPEATED_WORD_PATTERN = r"([^ ]*+ )\1*+"
# Pruning cutoff. Ranks are exponentially distributed with the weight as their rate, so a text's minimum rank
# exceeds _RANK_HORIZON / total weight in only about one in nine million samples.
_RANK_HORIZON = 16


def fingerprint_documents(
    docs: DataFrame, samples: int = 64, seed: int = 0, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keep`` columns and a ``fingerprint`` of ``HEX_DIGITS_PER_SAMPLE`` hex digits per sample.

    Terms are counted within each row and aggregated into samples map-side, so at most one small row per document
    is shuffled. With up to about 90 samples, the computation runs entirely as generated code.

    Identical texts have identical fingerprints. Null texts and texts without words share one distinct fingerprint.
    IDs may be null or duplicated, but rows with the same ``keep`` values and text are deduplicated. Other columns are
    ignored, and empty input produces an empty result.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample.")
    (
        text_hash_col,
        sorted_words_col,
        cutoff_col,
        run_col,
        term_col,
        count_col,
        inv_length_col,
        min_ranks_col,
    ) = (
        unique_column_name(docs, name)
        for name in (
            "digest",
            "listing",
            "horizon",
            "run",
            "term",
            "count",
            "unit",
            "lowest",
        )
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.split(F.regexp_replace(F.lower(text), r"[\x09-\x0D]", " "), " ")
    sorted_words = F.concat(F.ltrim(F.array_join(F.sort_array(words), " ")), F.lit(" "))
    word_runs = docs.select(
        *keep,
        F.xxhash64(text).alias(text_hash_col),
        sorted_words.alias(sorted_words_col),
    )
    word_runs = word_runs.withColumn(
        cutoff_col, _RANK_HORIZON / F.length(sorted_words_col)
    )
    word_runs = word_runs.withColumn(
        run_col,
        F.explode_outer(
            F.regexp_extract_all(sorted_words_col, F.lit(_REPEATED_WORD_PATTERN), 0)
        ),
    )
    terms = word_runs.withColumn(term_col, F.substring_index(run_col, " ", 1))
    weight_exprs = {
        count_col: F.octet_length(run_col) / (F.octet_length(term_col) + 1),
        inv_length_col: 1 / (F.length(term_col) + 1),
    }
    terms = terms.withColumns(weight_exprs).withColumn(
        term_col, F.xxhash64(F.lit(seed), term_col)
    )
    min_ranks = [
        F.min(F.expr(_rank(sample, term_col, count_col, inv_length_col, cutoff_col)))
        for sample in range(samples)
    ]
    signatures = terms.groupBy(*keep, text_hash_col).agg(
        F.array(*min_ranks).alias(min_ranks_col)
    )
    return signatures.select(
        *keep,
        F.array_join(F.transform(min_ranks_col, _hash_rank), "").alias("fingerprint"),
    )


def estimate_jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate generalized Jaccard similarity as the fraction of matching samples in two fingerprints."""
    left, right = (
        F.regexp_extract_all(col, F.lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}"), 0)
        for col in (first, second)
    )
    return F.try_divide(
        F.array_size(F.array_remove(F.zip_with(left, right, F.equal_null), False)),
        F.array_size(left),
    )


def _rank(
    sample: int, term_col: str, count_col: str, inv_length_col: str, cutoff_col: str
) -> str:
    """Build SQL for the rank of a term with weight ``count_col / inv_length_col``, or null if pruned by the cutoff.

    Four uniform variates are derived from one hash. ``ln(count)`` is quantized into levels with step size
    ``-ln(u_below * u_above)``, and the scale is ``-ln(q)``; both are Gamma(2, 1). The fraction of the step contributed
    by ``u_below`` is the uniform offset. The rank is the scale divided by the weight at which the next level begins.
    Logarithms are expensive, so they are evaluated only when a log-free lower bound is below the cutoff. Most terms
    are on level 0, which needs only one logarithm.
    """

    def uniform_sql(bit_offset: int, num_bits: int) -> str:
        return f"(((shiftright(xxhash64({term_col} ^ {sample}), {bit_offset}) & {2**num_bits - 1}) + 0.5D) * {2.0**-num_bits}D)"

    u_above = uniform_sql(0, 24)
    u_below = uniform_sql(24, 16)
    q = f"({uniform_sql(40, 12)} * {uniform_sql(52, 12)})"
    level = f"floor(ln({u_below} / {count_col}) / ln({u_below} * {u_above}))"
    is_level_0 = f"{count_col} * {u_above} < 1"
    lower_bound = f"(1 - {q}) * {u_above} * {inv_length_col} * IF({is_level_0}, 1D, {u_below} / {count_col})"
    rank = f"-ln({q}) * {u_above} * {inv_length_col} * IF({is_level_0}, 1D, pow({u_below} * {u_above}, {level}))"
    return f"IF({lower_bound} < {cutoff_col}, {rank}, NULL)"


def _hash_rank(rank: Column) -> Column:
    """Hash a rank to hex. A rank depends only on the term and its weight level, so the hash identifies that pair."""
    return F.lower(
        F.lpad(
            F.hex(
                F.shiftrightunsigned(F.xxhash64(rank), 64 - 4 * HEX_DIGITS_PER_SAMPLE)
            ),
            HEX_DIGITS_PER_SAMPLE,
            "0",
        )
    )
