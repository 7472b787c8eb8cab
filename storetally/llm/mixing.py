"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish time is the
cumulative word count of its source up to and including that document, divided by the source's target. Sorting by
finish time interleaves the queues so that any contiguous range of the output has the target proportions, and the mix
is truncated at the word budget. Running totals are computed over sorted ranges, so a skewed source is spread across
many tasks, and neither documents nor sources are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.llm.columns import (
    document_key,
    deduplicate_by_key,
    unique_column_name,
    word_count,
)
from storetally.operators.joins import salted_join
from storetally.operators.ranking import running_total
from storetally.runtime import materialize

type Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """The sampling plan for a mix. Contains no document text.

    ``documents`` has one row per ``document`` key, with its ``source``, its ``size`` in words and its source's
    ``source_size`` and ``target``. ``schedule`` has one row each time a ``document`` is sampled, with its
    ``epoch``, its virtual ``finish`` time and its 1-based ``position`` in the mix.
    """

    documents: DataFrame
    schedule: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Schedule whole documents up to ``budget`` words, which defaults to the total word count.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned round-robin to the
    sources in code point order, nulls last. The budget is allocated in proportion to weight, each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed.

    A null source is treated as a regular source. Texts that are null or have no words have size 0 and are never
    sampled. Rows are deduplicated on id, source and text; ids may otherwise be duplicated or null. Ties in finish
    time are broken by source. Other columns are ignored, empty input gives an empty mix, and the result is
    independent of partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or max_epochs < 1
        or (budget or 0) < 0
    ):
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and at least one epoch."
        )
    queue_key = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-")).alias(
        "queue"
    )
    doc_sizes = docs.select(
        _document().alias("document"),
        queue_key,
        word_count(F.col("text").cast("string")).alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sources = materialize(
        _assign_weights(
            doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
        )
    )
    budget = (
        sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
        if budget is None
        else budget
    )
    targets = _with_word_targets(sources, budget, max_epochs).select(
        "queue", "source", "source_size", "target"
    )
    documents = materialize(salted_join(doc_sizes, targets, ["queue"]))

    num_epochs = F.least(
        F.ceil(F.col("target") / F.col("source_size")), F.lit(max_epochs)
    ).cast("int")
    candidates = documents.where((F.col("size") > 0) & (F.col("target") > 0))
    candidates = candidates.select(
        "queue",
        "document",
        "size",
        "target",
        F.explode(F.sequence(F.lit(1), num_epochs)).alias("epoch"),
    )
    cumulative = running_total(
        candidates,
        ["queue"],
        ["epoch", F.xxhash64(F.lit(seed), "epoch", "document"), "document"],
        "size",
    )
    finish_time = (F.col("running_total") / F.col("target")).alias("finish")
    with_finish_time = cumulative.select(
        "queue", "document", "size", "epoch", finish_time
    )
    interleaved = running_total(
        materialize(with_finish_time),
        [],
        ["finish", "queue", "epoch", "document"],
        "size",
    )
    schedule = interleaved.where(F.col("running_total") <= budget).select(
        "document", "epoch", "finish", "position"
    )
    return MixPlan(documents.drop("queue"), schedule)


def get_document_usage(mix: MixPlan) -> DataFrame:
    """Return each document with its number of ``copies`` and words ``taken``, both 0 if it was not sampled."""
    copy_counts = mix.schedule.groupBy("document").agg(F.count("*").alias("copies"))
    usage = mix.documents.join(copy_counts, "document", "left").fillna({"copies": 0})
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return usage.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the sampled rows of ``docs`` unchanged, once per schedule entry and in schedule order."""
    key_col = unique_column_name(docs, "document")
    position_col = unique_column_name(docs, "position")
    schedule = mix.schedule.select(
        F.col("document").alias(key_col), F.col("position").alias(position_col)
    )
    # Force a sort-merge join: texts are far larger than their file sizes suggest and must never be broadcast.
    sampled = deduplicate_by_key(docs.withColumn(key_col, _document()), key_col).join(
        schedule.hint("merge"), key_col
    )
    return sampled.orderBy(position_col).drop(key_col, position_col)


def _document() -> Column:
    return document_key("source", "text")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    named_sources = sources.withColumn(
        "source", F.when(F.col("queue") != "-", F.substr("queue", F.lit(2)))
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return named_sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("position") - 1) % len(weights)).cast("int"),
    )
    return running_total(named_sources, [], ["queue"], "source_size").select(
        *named_sources.columns, round_robin_weight.alias("weight")
    )


def _with_word_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    word_cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = word_cap <= level * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(word_cap.cast("double"), level * F.col("weight"))
            )
        level = next_level
