"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a sequence of that class holds
exactly k pieces (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). The last class covers all shorter
pieces and packs as many as fit. Placement never depends on other sequences, so each task packs its own partition with
one open sequence per class, and tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetally.llm.batches import slice_by_bytes
from storetally.llm.tokens import Encoder, read_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
SEQUENCE_SCHEMA = """sequence_id long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

_MAX_BATCH_BYTES = 12 << 20
_SEQUENCES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A slice of ``length`` token ids, beginning at ``start``, from a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    classes: int = 20,
    max_gap: int = 24,
    in_order: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, as rows of ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` holds unpadded little-endian uint32 token ids. Each document ends with ``end_id``, and each of its tokens
    belongs to exactly one piece. A piece that would leave more than ``max_gap`` tokens of its class's slot unused is
    split so that its first part exactly fills a smaller slot; with ``max_gap=capacity``, only documents longer than
    ``capacity`` are split.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id;
    other columns are ignored, and empty input gives no sequences. Sequence ids are unique but not consecutive. Output
    is deterministic for a given partitioning regardless of row order, so task retries produce the same sequences.

    With ``in_order``, each task instead processes rows in input order, which preserves the order of a mix and keeps
    copies of a document apart. The input order must then be stable across reads, as it is for files.
    """
    if capacity < 1 or classes < 1 or max_gap < 0:
        raise ValueError(
            "capacity and classes must be positive, and max_gap must not be negative."
        )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(broadcast_tokenizer.value)
            for row_slice in slice_by_bytes(batch["text"], _MAX_BATCH_BYTES):
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encoder.encode(batch["text"][row_slice]),
                ):
                    yield from split_document(
                        doc_id,
                        ids.astype(TOKEN_ID_DTYPE).tobytes() + eos_bytes,
                        capacity,
                        max_gap,
                    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 33)
        for sequences in batched(
            bin_pack_pieces(iter_pieces(batches), capacity, classes),
            _SEQUENCES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _to_sequence_row(next(sequence_ids), sequence)
                    for sequence in sequences
                ],
                arrow_schema,
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not in_order:
        texts = texts.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return texts.mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position and its slice of ``ids``."""
    exploded = sequences.select("sequence_id", "ids", F.inline("pieces"))
    start_byte = F.col("offset") * TOKEN_ID_DTYPE.itemsize + 1
    num_bytes = F.col("length") * TOKEN_ID_DTYPE.itemsize
    return exploded.withColumn(
        "ids", F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


def split_document(
    doc_id: int | None, ids: bytes, capacity: int, max_gap: int
) -> Iterator[Piece]:
    """Split a document into pieces that each leave at most ``max_gap`` tokens of their class's slot unused."""
    start = 0
    num_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
    while start < num_tokens:
        length = min(num_tokens - start, capacity)
        num_slots = capacity // length
        if capacity // num_slots - length > max_gap:
            length = capacity // (num_slots + 1)
        yield Piece(
            doc_id,
            start,
            length,
            num_tokens,
            ids[
                start
                * TOKEN_ID_DTYPE.itemsize : (start + length)
                * TOKEN_ID_DTYPE.itemsize
            ],
        )
        start += length


def bin_pack_pieces(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences by size class, then repack the remaining open bins with first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = {}
    for piece in pieces:
        size_class = min(capacity // piece.length, classes)
        if (
            size_class == classes
            and _sequence_length(open_bins.get(size_class, [])) + piece.length
            > capacity
        ):
            yield open_bins.pop(size_class)
        open_bins.setdefault(size_class, []).append(piece)
        if len(open_bins[size_class]) == size_class < classes:
            yield open_bins.pop(size_class)
    repacked: list[list[Piece]] = []
    for piece in sorted(
        (piece for open_bin in open_bins.values() for piece in open_bin),
        key=lambda piece: -piece.length,
    ):
        if first_fit := next(
            (
                sequence
                for sequence in repacked
                if _sequence_length(sequence) + piece.length <= capacity
            ),
            None,
        ):
            first_fit.append(piece)
        else:
            repacked.append([piece])
    yield from repacked


def _sequence_length(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _to_sequence_row(sequence_id: int, sequence: list[Piece]) -> dict:
    offsets = accumulate((piece.length for piece in sequence), initial=0)
    piece_structs = [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(sequence, offsets)
    ]
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in sequence),
        "pieces": piece_structs,
    }
