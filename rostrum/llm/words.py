"""Vectorized word splitting and hashing on raw UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rostrum.llm.arrays import (
    GOLDEN_RATIO_64,
    eight_byte_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# Entry n (0 to 8) selects the first n bytes of a little-endian integer.
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte offset and length of each word, and the offsets that group the words by text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive ASCII range. Unsigned wraparound excludes bytes below ``first``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data + between(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def find_words(word_mask: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of bytes selected by ``word_mask`` within each text."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return WordSpans(starts, ends - starts + 1, np.searchsorted(starts, text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full span, processing eight bytes at a time."""
    windows = eight_byte_windows(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[span_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - chunk_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_extra_chunks),
        np.uint64,
    )
    return hashes
