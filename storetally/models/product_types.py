"""Predict a product's type from the words in its title.

Each word votes for the type it most often co-occurs with, weighted by its precision. The model is a word table
applied with a join, so neither the vocabulary nor the list of types has to fit in memory on a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.text import empty_to_null
from storetally.operators.attribution import get_latest_mapping_rows
from storetally.operators.joins import salted_join
from storetally.runtime import materialize
from storetally.schemas import UNKNOWN

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudocount of negative examples per word, which down-weights words seen only once.
SMOOTHING = 1.0
# Exponent applied to precision, so that one discriminative word outweighs several ambiguous ones.
SHARPNESS = 4


def infer_product_types(
    mapping: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return a ``predicted_type`` for every product that has no type or is ``held_out`` to measure accuracy."""
    product_columns = ["brand", "product_id", "known_type"]
    needs_prediction = F.col("known_type").isNull() | (
        F.lit(False) if held_out is None else held_out
    )
    title_words = F.regexp_extract_all(
        F.lower(F.upper(F.coalesce("title", F.lit("")))), F.lit(WORD_PATTERN), 0
    )
    # Add a brand token and an empty token shared by all products, as fallbacks for uninformative titles.
    words = F.array_union(
        title_words, F.array(F.concat(F.lit("@"), "brand"), F.lit(""))
    )
    products = get_latest_mapping_rows(mapping, "product_id").withColumn(
        "known_type", F.nullif(empty_to_null("product_type"), F.lit(UNKNOWN))
    )
    tokenized = materialize(products.select(*product_columns, words.alias("words")))
    product_words = tokenized.select(*product_columns, F.explode("words").alias("word"))

    votes = (
        product_words.where(~needs_prediction)
        .groupBy("word", "known_type")
        .count()
        .groupBy("word")
        .agg(
            F.max_by("known_type", F.struct("count", "known_type")).alias("candidate"),
            F.pow(F.max("count") / (F.sum("count") + SMOOTHING), SHARPNESS)
            .cast("decimal(20,18)")
            .alias("weight"),
        )
    )
    top_candidate = F.max_by("candidate", F.struct("support", "candidate"))
    return (
        salted_join(product_words.where(needs_prediction), votes, ["word"], "left")
        .groupBy(*product_columns, "candidate")
        .agg(F.sum("weight").alias("support"))
        .groupBy(*product_columns)
        .agg(F.coalesce(top_candidate, F.lit(UNKNOWN)).alias("predicted_type"))
    )
