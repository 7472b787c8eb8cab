"""Turning batches of text into the ids of a byte-level BPE tokenizer.

The ids are those that the ``tokenizers`` library gives for the same file. Such a tokenizer never merges across the
space that follows a word, so a batch is cut there and each distinct word is merged only once, by ``tiktoken``.
That is several times as fast except on very long words, which are left to ``tokenizers`` itself.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from storetally.llm.batches import to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# How byte-level tokenizers split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WORD_BYTES = 10_000


def read_tokenizer(path: str | None = None) -> str:
    """The content of a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER`` in the folder ``TOKENIZER_DIR``.

    Raises ValueError unless it is a plain byte-level BPE whose ids follow the order of its merges.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    parsed = json.loads(definition)
    model = parsed["model"]
    splitter = parsed["pre_tokenizer"] or {}
    splits_plainly = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    spaced = any(
        " " in added["content"] or added["lstrip"] or added["rstrip"]
        for added in parsed["added_tokens"]
    )
    if model["type"] != "BPE" or parsed["normalizer"] or not splits_plainly or spaced:
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged != sorted(merged):
        raise ValueError("The tokenizer's ids must follow the order of its merges.")
    return definition


class Encoder:
    """The tokenizer that ``read_tokenizer`` returned, ready for use inside a task."""

    def __init__(self, definition: str):
        self._definition = definition
        parsed = json.loads(definition)
        spelling = _unicode_to_byte_map()
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        learned = {
            token: rank
            for token, rank in parsed["model"]["vocab"].items()
            if token not in added
        }
        ranks = {
            token.translate(spelling).encode("latin-1"): rank
            for token, rank in learned.items()
        }
        self._merger = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added
        )
        self._widths = np.zeros(self._merger.n_vocab, np.int64)
        self._widths[[*ranks.values(), *added.values()]] = list(
            map(len, [*ranks, *map(str.encode, added)])
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text, with no special token added. Null and empty texts have none."""
        data, text_bounds = to_utf8_buffer(texts)
        cuts = _find_safe_split_points(data)
        cuts[text_bounds] = True
        bounds = np.flatnonzero(cuts)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._encode_each(words.dictionary).take(words.indices)
        text_starts = ids.offsets.to_numpy()[np.searchsorted(bounds, text_bounds[1:-1])]
        return np.split(ids.values.to_numpy(), text_starts)

    def _encode_each(self, words: pa.Array) -> pa.LargeListArray:
        """Neighbours that cannot merge are encoded in one call, and told apart again by the widths of their ids."""
        data, bounds = to_utf8_buffer(words)
        long_words = np.flatnonzero(np.diff(bounds) > _LONG_WORD_BYTES)
        breaks = np.union1d(
            np.flatnonzero(~_find_safe_split_points(data)[bounds]),
            [long_words, long_words + 1],
        )
        runs = (str(run, "utf-8") for run in np.split(data, bounds[breaks])[1:])
        ids = np.concatenate(
            list(map(self._encode_run, runs, np.isin(breaks, long_words)))
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._widths[ids]), bounds, "right"), ids
        )

    def _encode_run(self, text: str, is_long_word: bool) -> np.ndarray:
        if is_long_word:
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._merger.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """For each byte offset up to the end, whether a space starts there after a character that is surely no space.

    Those are visible ASCII, and the two-byte characters from U+00C0 on.
    """
    after_word = np.zeros(len(data) + 1, bool)
    after_word[1:] = (data > ord(" ")) & (data <= ord("~"))
    after_word[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return after_word & np.append(data == ord(" "), False)


def _unicode_to_byte_map() -> dict[int, int]:
    """Vocabulary files spell the invisible bytes with the code points from 256 on; this maps them back."""
    invisible = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {256 + place: byte for place, byte in enumerate(invisible)}
