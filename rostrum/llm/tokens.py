"""Tokenize text columns.

Token ids are packed into a binary column as little-endian uint32. Spark moves each value as one block, and its
built-in length, substring, concat and hash functions work on it. ``id_array`` converts it to ``array<int>``.

Words repeat often in natural text, so each worker caches token ids per word and encodes only cache misses.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length
from tokenizers import Tokenizer

from rostrum.llm.arrays import (
    as_strings,
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)
from rostrum.llm.tasks import map_column, iter_slices
from rostrum.llm.words import between, lower_ascii

DEFAULT_TOKENIZER = "word_bpe_49k.json"

ID_TYPE = "<u4"
ID_BYTES = 4

# Each text slice needs a full scan of the word cache, so large slices amortize that cost.
TEXT_SLICE_BYTES = 4 * 1024 * 1024
MAX_CACHE_BYTES = 32 * 1024 * 1024

# Normalizer and pre-tokenizer settings for which encoding word by word is known to match encoding the full text.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

EncodeFn = Callable[[pa.Array], pa.Array]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so the file only needs to exist where the job is submitted.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def supports_word_splitting(config: dict) -> bool:
    """Return whether splitting a text with ``_split_words`` preserves its token ids under this tokenizer."""
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and steps[:1] == [WORDWISE_SPLIT]
        and all(step["type"] == "ByteLevel" for step in steps[1:])
        and not any(_may_be_split(token) for token in config["added_tokens"])
    )


def _may_be_split(added_token: dict) -> bool:
    content = added_token["content"]
    return (
        added_token["single_word"]
        or content.isalpha()
        or any(char.isspace() or char in ".," for char in content)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and before a period or comma that follows an ASCII letter.

    Words containing only ASCII letters are lowercased. Together these steps roughly halve the distinct word count.
    """
    data, offsets = flatten_bytes(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct_idx = punct_idx[between(lower_ascii(data[punct_idx - 1]), "a", "z")]
    spaced_texts = binary_column(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )
    word_lists = pc.ascii_split_whitespace(spaced_texts.view(pa.string()))
    words = word_lists.flatten()
    return (
        pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words),
        word_lists.offsets.to_numpy(),
    )


class TextEncoder:
    """Encode a text column as token ids, calling ``encode`` only for uncached words.

    If the tokenizer does not support word splitting, full texts are passed to ``encode``.
    """

    def __init__(self, encode: EncodeFn, wordwise: bool):
        self._encode, self._wordwise = encode, wordwise
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._wordwise:
            return self._in_slices(texts)
        words, word_offsets = _split_words(texts)
        words = words.dictionary_encode()
        data, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return binary_column(data, id_offsets[word_offsets])

    def _in_slices(self, texts: pa.Array) -> pa.Array:
        chunks = [
            self._encode(texts[row_slice])
            for row_slice in iter_slices(texts, row_bytes=16)
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *chunks])

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Building the hash table on the slice's few words and probing with the large cache is faster than the reverse.
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._in_slices(distinct_words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Return an encoder backed by the ``tokenizers`` library, cached per process."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        # Items of a pre-tokenized input are encoded independently, at a third of the cost of batch encoding.
        encoding = tokenizer.encode(
            as_strings(texts), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return binary_column(
            np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
        )

    return TextEncoder(encode, supports_word_splitting(json.loads(definition)))


def token_ids(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Encode each full text with the ``tokenizers`` library, adding no special tokens. Null text yields no ids."""
    definition = read_tokenizer(tokenizer_path)
    return map_column(
        text,
        lambda texts: library_encoder(definition)(texts),
        "binary",
        TEXT_SLICE_BYTES,
    )


def count_ids(ids: Column | str) -> Column:
    """Count the token ids in each packed value."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def append_id(ids: Column | str, token_id: int) -> Column:
    """Append ``token_id`` to the packed ids."""
    return concat(ids, lit(token_id.to_bytes(ID_BYTES, "little")))


def flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of packed ids into a single array and its row offsets."""
    data, offsets = flatten_bytes(ids)
    return data.view(ID_TYPE), offsets // ID_BYTES


def id_array(ids: Column | str) -> Column:
    """Convert packed ids to ``array<int>``. Null becomes an empty array."""

    def unpack_ids(values: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten_ids(values)
        return list_column(flat_ids.astype(np.int32), offsets)

    return map_column(ids, unpack_ids, "array<int>", TEXT_SLICE_BYTES)
