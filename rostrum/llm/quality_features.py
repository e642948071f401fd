"""Document-level feature extraction for the quality classifier: style features and hashed word features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rostrum.llm.arrays import (
    flatten_bytes,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from rostrum.llm.words import between, find_words, hash_spans, is_space, lower_ascii

STYLE_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "sentence_ends",
    "line_breaks",
    "short_words",
    "long_words",
    "words_without_a_leading_letter",
    "words_like_the_last",
    "repeated_word_pairs",
)

# Smooth the ratios by adding a few plain words to the denominator, so one unusual word cannot dominate a short text.
SMOOTHING_WORDS = 5
BYTES_PER_SMOOTHING_WORD = 5

MARKER_BUCKETS = 2**22

# Word prefixes of these lengths are hashed in addition to the full word, so inflected forms share features.
STEM_BYTES = (4, 7)


class QualityFeatures(NamedTuple):
    """One row of ``STYLE_FEATURES`` per text, plus the text index and hash bucket of each word and stem."""

    has_words: np.ndarray
    style: np.ndarray
    marker_texts: np.ndarray
    markers: np.ndarray


def extract_features(texts: pa.Array) -> QualityFeatures:
    """Extract features from each text. Non-ASCII bytes count as letters, and nulls are treated as empty."""
    data, offsets = flatten_bytes(texts)
    lowered = lower_ascii(data)
    non_space = ~is_space(data)
    letter = between(lowered, "a", "z") | (data >= 0x80)
    digit = between(data, "0", "9")
    period = data == ord(".")
    words = find_words(non_space, offsets)
    n_words = np.diff(words.offsets)
    n_non_space = row_sums(words.lengths, words.offsets)

    text_indices = offsets_to_row_indices(words.offsets)
    hashes = hash_spans(lowered, words.starts, words.lengths)
    has_previous = ~run_start_mask(text_indices)
    bigram_hashes = mix64(
        hashes + np.roll(hashes, 1) * has_previous * np.uint64(3)
    ) >> np.uint64(24)
    bigram_keys = np.sort(text_indices << 40 | bigram_hashes.view(np.int64))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    byte_masks = [
        data != lowered,
        digit,
        non_space & ~(letter | digit | period | (data == ord(","))),
    ]
    word_masks = [words.lengths <= 3, words.lengths > 20, ~letter[words.starts]]
    word_masks += [~run_start_mask(text_indices, hashes), ~run_start_mask(bigram_keys)]
    style = np.column_stack(
        [
            count_per_text(mask)
            / (n_non_space + SMOOTHING_WORDS * BYTES_PER_SMOOTHING_WORD)
            for mask in byte_masks
        ]
        + [
            count_per_text(mask) / (n_words + SMOOTHING_WORDS)
            for mask in (period, data == ord("\n"))
        ]
        + [
            row_sums(mask, words.offsets) / (n_words + SMOOTHING_WORDS)
            for mask in word_masks
        ]
    )

    terms = find_words(letter, offsets)
    stem_indices = [np.flatnonzero(terms.lengths > n_bytes) for n_bytes in STEM_BYTES]
    term_idx = np.concatenate([np.arange(len(terms.starts)), *stem_indices])
    lengths = np.concatenate(
        [terms.lengths, np.repeat(STEM_BYTES, list(map(len, stem_indices)))]
    )
    buckets = (
        hash_spans(lowered, terms.starts[term_idx], lengths)
        & np.uint64(MARKER_BUCKETS - 1)
    ).view(np.int64)
    return QualityFeatures(
        n_words > 0,
        np.minimum(style, 1),
        offsets_to_row_indices(terms.offsets)[term_idx],
        buckets,
    )
