"""Detect and mask personally identifiable information (PII).

Regex patterns match standard formats of e-mail addresses, IP addresses, card numbers and phone numbers, and their
spans always take precedence. A semi-Markov conditional random field (CRF) adds entities learned from labelled
examples, such as names, street addresses, national phone numbers or obfuscated e-mail addresses.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storetally.functions.columns import once
from storetally.llm.batches import iter_utf8
from storetally.llm.pii_patterns import find_pattern_spans
from storetally.llm.pii_segments import TokenChunk, segments_of, split_into_chunks
from storetally.llm.semi_markov import SemiMarkovField

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"

_CHUNKS_PER_STEP = 128
_TOKENS_PER_BATCH = 40_000


@dataclass(frozen=True)
class PiiModel:
    """A semi-Markov CRF and its PII ``kinds``, which correspond to the labels starting at 1."""

    kinds: tuple[str, ...]
    field: SemiMarkovField


def fit_pii_model(
    examples: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> PiiModel:
    """Train on up to ``max_rows`` examples sampled by hash, each a ``text`` with all its ``spans`` (kind, start, end).

    Spans must not overlap. Spans that split a token or exceed ten tokens are ignored. Null texts and null span lists
    are treated as empty, and a model trained without spans detects nothing beyond the patterns.
    """
    sample = (
        examples.select("text", "spans")
        .orderBy(F.xxhash64("text", "spans", F.lit(seed)))
        .take(max_rows)
    )
    kind_by_span = {
        (row_index, span.start, span.end): span.kind
        for row_index, example in enumerate(sample)
        for span in example.spans or []
    }
    kinds = tuple(sorted(set(kind_by_span.values()) - {None}))
    label_by_span = {
        location: kinds.index(kind) + 1
        for location, kind in kind_by_span.items()
        if kind in kinds
    }
    chunks = (
        chunk
        for row_index, example in enumerate(sample)
        for chunk in split_into_chunks(row_index, example.text or "")
    )
    batches = [
        (
            segments.lattice,
            np.array(
                [
                    label_by_span.get(tuple(location), 0)
                    for location in segments.places.tolist()
                ]
            ),
        )
        for segments in map(segments_of, batched(chunks, _CHUNKS_PER_STEP))
    ]
    return PiiModel(kinds, SemiMarkovField.fit(batches if kinds else [], len(kinds)))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a sorted ``spans`` column covering the full text: ``start`` and exclusive ``end`` in code points, ``kind``,
    and a ``by_pattern`` flag. Model spans are included only if they do not overlap a pattern span.

    Rows are processed independently, without a shuffle, so ids, duplicate rows and table size do not affect the result.
    Null and empty texts have no spans. An existing ``spans`` column is overwritten.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.field.weights)
    schema = DataType.fromDDL(SPANS_SCHEMA)
    kinds = model.kinds
    transitions = model.field.transitions
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def detect_spans(texts: pa.Array) -> pa.Array:
        crf = SemiMarkovField(broadcast_weights.value, transitions)
        model_spans = [[] for _ in range(len(texts))]
        for chunks in _iter_chunk_batches(_decode_texts(texts)):
            lattice, locations, is_owned = segments_of(chunks, crf)
            labels = crf.best_labels(lattice) * is_owned
            for (row_index, start, end), label in zip(
                locations[labels > 0].tolist(), labels[labels > 0]
            ):
                model_spans[row_index].append((start, end, kinds[label - 1], False))
        return pa.array(
            list(map(_merge_pattern_spans, _decode_texts(texts), model_spans)),
            arrow_type,
        )

    return docs.withColumn("spans", once(detect_spans(F.col("text").cast("string"))))


def mask_pii(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` with a placeholder for its kind, such as ``[EMAIL]``. Nulls stay null."""

    def mask_row(text_scalar: pa.StringScalar, row_spans: pa.ListScalar) -> str | None:
        if not text_scalar.is_valid:
            return None
        raw_text = text_scalar.as_py()
        parts = []
        cursor = 0
        for span in row_spans.as_py() or []:
            if span["start"] >= cursor:
                parts += [raw_text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, raw_text[cursor:]])

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(list(map(mask_row, texts, span_lists)), pa.string())

    return mask_batch(text, spans)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in iter_utf8(texts))


def _iter_chunk_batches(texts: Iterable[str]) -> Iterator[list[TokenChunk]]:
    """Yield the chunks of all texts in batches large enough to decode efficiently."""
    batch, num_tokens = [], 0
    for chunk in (
        chunk
        for row_index, text in enumerate(texts)
        for chunk in split_into_chunks(row_index, text)
    ):
        batch.append(chunk)
        num_tokens += len(chunk.tokens)
        if num_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch


def _merge_pattern_spans(text: str, learned: list[tuple]) -> list[tuple]:
    pattern_spans = [
        (start, end, kind, True) for kind, start, end in find_pattern_spans(text)
    ]
    covered_offsets = {
        offset for start, end, *_ in pattern_spans for offset in range(start, end)
    }
    return sorted(
        pattern_spans
        + [
            span
            for span in learned
            if covered_offsets.isdisjoint(range(span[0], span[1]))
        ]
    )
