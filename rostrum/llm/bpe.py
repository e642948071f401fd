"""Byte-pair encoding (BPE) and decoding, using a segment tree to select merges.

Each leaf of a word's tree holds the rank and position of a pair of adjacent symbols, and each internal node holds the
minimum of its children. The root is therefore the leftmost merge with the lowest rank. A merge updates three leaves,
so a word of n symbols costs O(n log n) in the worst case. Trees are stored as matrix rows to vectorize across words.

Encoding and decoding are narrow transformations and need no shuffle. Unicode normalization and pre-tokenization are
delegated to the components configured in the tokenizer file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rostrum.llm.arrays import (
    as_strings,
    binary_column,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from rostrum.llm.tasks import map_column
from rostrum.llm.tokens import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    TextEncoder,
    flatten_ids,
    supports_word_splitting,
    read_tokenizer,
)

# Sentinel for a position with no symbol: past the word's end, merged into its left neighbour, or out of vocabulary.
_GAP = -1

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, in the binary format of ``rostrum.llm.tokens``.

    Special tokens are not added, but any that appear in the text are encoded. Null and empty texts produce no ids.
    Rows are processed independently, so duplicate rows and rows with null ids are preserved, as are other columns.
    An existing ``ids`` column is overwritten.
    """
    definition = _validate_tokenizer(read_tokenizer(tokenizer_path))
    ids = map_column(
        "text",
        lambda texts: load_codec(definition).encode(texts),
        "binary",
        TEXT_SLICE_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Out-of-vocabulary ids are skipped, and null
    decodes to an empty string. An existing ``decoded`` column is overwritten.
    """
    definition = _validate_tokenizer(read_tokenizer(tokenizer_path))
    return encoded.withColumn(
        "decoded",
        map_column("ids", lambda ids: load_codec(definition).decode(ids), "string"),
    )


def _validate_tokenizer(definition: str) -> str:
    """Reject a tokenizer that this module would produce incorrect ids for, before any text is read."""
    config = json.loads(definition)
    if config["model"].get("type", "BPE") != "BPE":
        raise ValueError(f"Not a BPE tokenizer: {config['model']['type']}")
    token_options = (
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *["normalized"] * bool(config["normalizer"]),
    )
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")
    return definition


class MergeTable:
    """Lookup table of BPE merge rules, built from ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: np.ndarray):
        self.no_rank = len(merges)
        self._merged = merges[:, 2]
        pairs = np.append(merges[:, 0] << 32 | merges[:, 1], np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_rank
        )

    def merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply merges within each word until no rule matches. Modifies ``symbols`` in place, leaving gaps."""
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            words = np.flatnonzero(depths == depth)
            # The extra last column is a sentinel for both ends of a word, since index -1 wraps around to it.
            in_word = np.arange(2**depth + 1) < lengths[words, None]
            source_indices = concat_ranges(offsets[words], lengths[words])
            rows = np.full(in_word.shape, _GAP)
            rows[in_word] = symbols[source_indices]
            self._merge_rows(rows, depth)
            symbols[source_indices] = rows[in_word]

    def _merge_rows(self, symbols: np.ndarray, depth: int) -> None:
        n_words, n_leaves = len(symbols), 2**depth
        positions = np.arange(n_leaves + 1)
        prev_pos = np.tile(positions - 1, (n_words, 1))
        next_pos = np.tile(positions + 1, (n_words, 1))
        no_merge = self.no_rank << depth

        tree = np.empty((n_words, 2 * n_leaves), np.int64)
        tree[:, n_leaves:] = (
            self._rank(symbols[:, :-1], symbols[:, 1:]) << depth | positions[:-1]
        )
        for width in (n_leaves >> level for level in range(1, depth + 1)):
            children = tree[:, 2 * width : 4 * width]
            tree[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])

        words = np.arange(n_words)
        while len(words := words[tree[words, 1] < no_merge]):
            rank, left_pos = np.divmod(tree[words, 1], n_leaves)
            right_pos = next_pos[words, left_pos]
            symbols[words, left_pos], symbols[words, right_pos] = (
                self._merged[rank],
                _GAP,
            )
            next_pos[words, left_pos] = next_pos[words, right_pos]
            prev_pos[words, next_pos[words, left_pos]] = left_pos

            changed = np.concatenate(
                [left_pos, right_pos, np.maximum(prev_pos[words, left_pos], 0)]
            )
            rows = np.tile(words, 3)
            ranks = self._rank(
                symbols[rows, changed], symbols[rows, next_pos[rows, changed]]
            )
            _update_leaves(
                tree, rows, changed + n_leaves, ranks << depth | changed, depth
            )


def _update_leaves(
    tree: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    values: np.ndarray,
    depth: int,
) -> None:
    """Update the given segment tree leaves and recompute their ancestors up to the root."""
    flat = tree.ravel()
    row_offsets = rows * tree.shape[1]
    flat[row_offsets + nodes] = values
    for _ in range(depth):
        left = row_offsets + (nodes & ~1)
        nodes = nodes >> 1
        flat[row_offsets + nodes] = np.minimum(flat[left], flat[left + 1])


def _remove_gaps(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    present = symbols != _GAP
    return symbols[present], lengths_to_offsets(row_sums(present, offsets))


class BpeCodec:
    """Encodes and decodes Arrow columns using a tokenizer's vocabulary and merge rules."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tok = Tokenizer.from_str(definition)
        self._normalizer = tok.normalizer
        self._pre_tokenizer = tok.pre_tokenizer
        self._decoder = tok.decoder
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        # Map each code point to its word-internal and word-final ids. The last row covers all higher code points.
        max_code = max(ord(token[0]) for token in vocabulary if token)
        self._alphabet = np.array(
            [
                [
                    vocabulary.get(chr(code) + suffix, _GAP)
                    for suffix in ("", word_suffix)
                ]
                for code in range(max_code + 1)
            ]
            + [[_GAP, _GAP]]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        tokens = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)], pa.string()
        )
        self.encode = TextEncoder(self._encode, supports_word_splitting(config))

    def _words(self, text: str) -> Iterator[str | int]:
        """Normalize and pre-tokenize a text, yielding words as strings and added tokens as ids."""
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield self._added[part]
            elif part := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                pieces = (
                    self._pre_tokenizer.pre_tokenize_str(part)
                    if self._pre_tokenizer
                    else [(part, None)]
                )
                yield from (word for word, _ in pieces if word)

    def _encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = [], [0]
        for text in as_strings(texts):
            words.extend(self._words(text))
            word_offsets.append(len(words))
        added_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in added_ids:
            words[index] = " "

        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.minimum(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            len(self._alphabet) - 1,
        )
        symbols = self._alphabet[code_points, 0]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._alphabet[code_points[last_indices], 1]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())

        symbols, offsets = _remove_gaps(symbols, offsets)
        self._merges.merge_words(symbols, offsets)
        symbols, offsets = _remove_gaps(symbols, offsets)
        return binary_column(symbols.astype(ID_TYPE), offsets[word_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        flat, offsets = flatten_ids(ids)
        tokens = self._tokens.take(np.minimum(flat, len(self._tokens) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                row_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
            )
        rows = list_column(tokens.drop_null(), offsets)
        if self._decoder is None:
            return pc.binary_join(rows, " ")
        return pa.array(map(self._decoder.decode, rows.to_pylist()), pa.string())


@lru_cache(maxsize=1)
def load_codec(definition: str) -> BpeCodec:
    """Return the codec for a tokenizer, cached per process so that it and its word cache are reused across tasks."""
    return BpeCodec(definition)
