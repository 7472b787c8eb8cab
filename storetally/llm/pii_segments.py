"""Candidate segment generation and span-level feature extraction for PII detection.

Every segment of up to ``MAX_SEGMENT_TOKENS`` tokens is a candidate, regardless of content. Long texts are decoded in
overlapping chunks to bound memory usage.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import regex

from storetally.llm.batches import splitmix64
from storetally.llm.pii_patterns import count_digits, is_ip, passes_luhn
from storetally.llm.semi_markov import NUM_HASHED_FEATURES, Lattice, SemiMarkovField

MAX_SEGMENT_TOKENS = 10
CONTEXT_TOKENS = 2
CHUNK_TOKENS = 1000
OVERLAP_TOKENS = 10 * MAX_SEGMENT_TOKENS

_TOKEN_PATTERN = regex.compile(r"(\w++(?:[.@+%'/:-]\w++)*+|\S|\n)")
_SPELLED_OUT_SYMBOLS = ("at", "dot")
_CHAR_RUN_PATTERN = regex.compile(r"([0-9]+)|(\p{Lu}\p{Ll}+)|(\p{Lu}+)|\p{L}+")


class TokenChunk(NamedTuple):
    """Consecutive tokens of the text at index ``row``, with their (start, end) offsets.

    The ``own`` mask is false for overlap tokens, which belong to an adjacent chunk.
    """

    row: int
    tokens: list[str]
    bounds: np.ndarray
    own: np.ndarray


class Segments(NamedTuple):
    """A lattice, each candidate's (row, start, end), and an ``own`` mask of those that start outside the overlap."""

    lattice: Lattice
    places: np.ndarray
    own: np.ndarray


def split_into_chunks(row_index: int, text: str) -> Iterator[TokenChunk]:
    """Tokenize a text, pad both ends with empty tokens, and yield overlapping chunks that cover it."""
    parts = _TOKEN_PATTERN.split(text)
    padding = [""] * CONTEXT_TOKENS
    tokens = [*padding, *parts[1::2], *padding]
    offsets = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[:-1]
    bounds = np.concatenate(
        [[0, 0] * CONTEXT_TOKENS, offsets, [len(text), len(text)] * CONTEXT_TOKENS]
    ).reshape(-1, 2)
    for chunk_start in range(0, len(tokens), CHUNK_TOKENS):
        start = max(chunk_start - OVERLAP_TOKENS, 0)
        stop = min(chunk_start + CHUNK_TOKENS + OVERLAP_TOKENS, len(tokens))
        indices = np.arange(start, stop)
        yield TokenChunk(
            row_index,
            tokens[start:stop],
            bounds[start:stop],
            (chunk_start <= indices) & (indices < chunk_start + CHUNK_TOKENS),
        )


def segments_of(
    stretches: Sequence[TokenChunk], field: SemiMarkovField | None = None
) -> Segments:
    """Return all candidate segments for one or more token chunks.

    If a CRF is passed as ``field``, candidates are scored and those not needed for the best labelling are pruned.
    """
    lengths = np.array([len(chunk.tokens) for chunk in stretches])
    bounds = np.concatenate([chunk.bounds for chunk in stretches])
    positions = np.arange(len(bounds)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    max_widths = np.where(
        positions >= CONTEXT_TOKENS,
        np.repeat(lengths, lengths) - CONTEXT_TOKENS - positions,
        0,
    )
    tokens = list(chain.from_iterable(chunk.tokens for chunk in stretches))
    first, last, features = map(
        np.concatenate, zip(*_iter_candidate_segments(tokens, max_widths, field))
    )
    row_indices = np.repeat([chunk.row for chunk in stretches], lengths)
    locations = np.column_stack([row_indices[last], bounds[first, 0], bounds[last, 1]])
    is_owned = np.concatenate([chunk.own for chunk in stretches])[first]
    return Segments(
        Lattice(lengths, last, last - first + 1, features), locations, is_owned
    )


def _iter_candidate_segments(
    tokens: list[str], max_widths: np.ndarray, field: SemiMarkovField | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each width, yield the first token index, last token index and features of segments within ``max_widths``."""
    vocab = {token: token_id for token_id, token in enumerate(set(tokens))}
    vocab_features = np.array(list(map(_token_features, vocab)), np.uint64).T
    word, shape, short_shape, num_digits, has_letter = vocab_features.take(
        np.fromiter(map(vocab.get, tokens), np.int64), axis=1
    )
    prev_word = np.roll(word, 1)
    start_features = _hash_feature_indices(
        100,
        (short_shape,),
        (prev_word,),
        (np.roll(word, 2), prev_word),
        (np.roll(short_shape, 1), short_shape),
    )
    end_features = _hash_feature_indices(
        200, (short_shape,), (word,), (short_shape, np.roll(short_shape, -1))
    )
    if field:
        start_scores = field.scores(start_features)
        end_scores = field.scores(end_features)
    span_shape, span_short_shape, span_digits, span_has_letter = np.zeros(
        (4, len(tokens)), np.uint64
    )
    for offset in range(MAX_SEGMENT_TOKENS):
        span_shape = splitmix64(span_shape + np.roll(shape, -offset))
        span_short_shape = splitmix64(span_short_shape + np.roll(short_shape, -offset))
        span_digits += np.roll(num_digits, -offset)
        span_has_letter |= np.roll(has_letter, -offset)
        is_candidate = max_widths > offset
        luhn_status = np.zeros(len(tokens), np.uint64)
        for start in np.flatnonzero(
            is_candidate
            & (span_has_letter == 0)
            & (span_digits >= 13)
            & (span_digits <= 19)
        ):
            luhn_status[start] = 1 + passes_luhn(
                "".join(tokens[start : start + offset + 1])
            )
        width_features = _hash_feature_indices(300, (), (np.uint64(offset),))
        composition = 8 * span_digits + 4 * span_has_letter + luhn_status
        span_features = _hash_feature_indices(
            400,
            (span_shape + luhn_status,),
            (span_short_shape + luhn_status,),
            (composition,),
            (luhn_status,),
        )
        if field:
            scores = (
                start_scores
                + np.roll(end_scores, -offset, axis=0)
                + field.scores(span_features)
                + field.scores(width_features)
            )
            is_candidate &= field.may_win(scores, offset + 1)
        first = np.flatnonzero(is_candidate)
        columns = [indices[first] for indices in (*start_features, *span_features)] + [
            indices[first + offset] for indices in end_features
        ]
        yield first, first + offset, np.column_stack(
            columns + [index.repeat(len(first)) for index in width_features]
        )


def _hash_feature_indices(salt: int, *combinations: tuple) -> list[np.ndarray]:
    """Hash each feature combination to weight indices. Each gets a distinct seed, incrementing from ``salt``."""
    indices = []
    for seed, components in enumerate(combinations, salt):
        hashed = splitmix64(np.array([seed], np.uint64))
        for component in components:
            hashed = splitmix64(hashed + component)
        indices.append((hashed & np.uint64(NUM_HASHED_FEATURES - 1)).astype(np.int32))
    return indices


def _token_features(token: str) -> tuple[int, int, int, int, bool]:
    """Return hashes of a token's lowercase form, shape and short shape, its digit count, and whether it has a letter.

    ``Ab-2024`` has shape ``Aa-9999`` and short shape ``Aa-9``. Spelled-out symbols (``at``, ``dot``) get their own shapes.
    """

    def encode_run(match: regex.Match) -> str:
        return (
            "9" * len(match[1])
            if match[1]
            else "Aa" if match[2] else "A" if match[3] else "a"
        )

    if token.lower() in _SPELLED_OUT_SYMBOLS:
        shape = f"a {token.lower()}"
    elif token.isalpha() and token.islower():
        shape = "a"
    else:
        shape = "ip" if is_ip(token) else _CHAR_RUN_PATTERN.sub(encode_run, token)
    short_shape = regex.sub("9+", "9", shape) if "99" in shape else shape
    hashes = (zlib.crc32(form.encode()) for form in (token.lower(), shape, short_shape))
    return *hashes, count_digits(token), "a" in shape.lower()
