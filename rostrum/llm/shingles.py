"""Per-text operations for the Jaccard similarity join: shingling, prefix selection and exact verification."""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rostrum.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    list_column,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from rostrum.llm.tasks import iter_slices
from rostrum.llm.words import find_words, hash_spans, is_space, lower_ascii

# Maximum number of shared shingles that an extended prefix can require.
MAX_MATCHES = 8

# Fixed cost of fetching and verifying a candidate pair, in joined prefix shingles. Each shingle adds another 0.5.
VERIFICATION_COST = 50

BITMAP_WORDS = 8

# A shingle key packs the frequency class above this many hash bits, so that rare shingles sort first.
HASH_BITS = 57

# The top three hash bits decrease as the shingle's mean word length grows. Long words tend to be rare, so this orders
# shingles that are too infrequent for the sketch to detect, and greatly reduces chance matches between prefixes.
_BREVITY_BITS = 3
_LONG_WORD_BYTES = 9

PROFILE_TYPE = "struct<size: bigint, prefix_length: bigint, commonness: float, prefix: array<bigint>, bitmap: array<bigint>>"


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with the per-text offsets."""
    data, offsets = flatten_bytes(texts)
    words = find_words(~is_space(data), offsets)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than n_words words yields a single shingle of all its words.
    padded_offsets = lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    lengths = np.zeros(padded_offsets[-1], np.int64)
    positions = concat_ranges(padded_offsets[:-1], word_counts)
    padded[positions], lengths[positions] = (
        hash_spans(lower_ascii(data), words.starts, words.lengths),
        words.lengths,
    )
    combined = np.zeros(padded_offsets[-1], np.uint64)
    cumulative_bytes = lengths_to_offsets(lengths)
    for shift in range(n_words):
        combined = (
            combined * GOLDEN_RATIO_64 + padded[shift : shift + padded_offsets[-1]]
        )

    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    starts = concat_ranges(padded_offsets[:-1], n_shingles)
    random_bits = HASH_BITS - _BREVITY_BITS
    mean_lengths = (
        cumulative_bytes[starts + n_words] - cumulative_bytes[starts]
    ) // n_words
    length_buckets = np.clip(_LONG_WORD_BYTES - mean_lengths, 0, 2**_BREVITY_BITS - 1)
    hashes = length_buckets << random_bits | (
        mix64(combined[starts]) >> np.uint64(64 - random_bits)
    ).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    _sort_rows(hashes, offsets)
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][n_shingles > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def frequency_classes(counters: np.ndarray) -> np.ndarray:
    """Estimate the log2 document frequency of the most frequent shingle in each sketch counter.

    Collisions with rare shingles add noise to every counter. Counters within the noise floor get class 0.
    """
    noise = np.median(counters)
    spread = max(1.5 * np.median(np.abs(counters - noise)), np.sqrt(noise))
    excess = np.where(counters > noise + 3 * spread, counters - noise, 1)
    return np.log2(np.maximum(excess, 1)).astype(np.uint8)


def profile_texts(
    texts: pa.Array, n_words: int, threshold: Fraction, classes: np.ndarray
) -> pa.Array:
    """Compute each text's set ``size``, adaptive ``prefix``, mean prefix frequency class and parity ``bitmap``."""
    hashes, offsets = shingle_hashes(texts, n_words)
    sizes = np.diff(offsets)
    n_bits = 64 * BITMAP_WORDS
    parities = (
        np.bincount(
            offsets_to_row_indices(offsets) * n_bits + (hashes >> 32) % n_bits,
            minlength=len(texts) * n_bits,
        )
        & 1
    )
    bitmaps = np.packbits(parities.astype(np.uint8)).view(np.int64)

    keys = classes[hashes & len(classes) - 1].astype(np.int64) << HASH_BITS | hashes
    _sort_rows(keys, offsets)
    lengths = prefix_lengths(keys, offsets, threshold)
    prefixes = keys[concat_ranges(offsets[:-1], lengths)]
    prefix_offsets = lengths_to_offsets(lengths)
    mean_classes = row_sums(prefixes >> HASH_BITS, prefix_offsets) / np.maximum(
        lengths, 1
    )
    columns = {
        "size": pa.array(sizes),
        "prefix_length": pa.array(lengths),
        "commonness": pa.array(mean_classes.astype(np.float32)),
        "prefix": list_column(prefixes, prefix_offsets),
        "bitmap": list_column(bitmaps, np.arange(len(texts) + 1) * BITMAP_WORDS),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def prefix_lengths(
    keys: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the prefix length with the lowest estimated cost for each row of sorted keys.

    A set of n keys shares at least ``ceil(threshold * n)`` with any similar set, so dropping that many keys minus m
    leaves m shared keys in the prefix. Each additional key adds its posting list to the join, but reduces the number
    of false positives that match m times and need verification.
    """
    sizes = np.diff(offsets)
    if not len(keys):
        return sizes
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    required_matches = np.arange(1, MAX_MATCHES + 1)
    lengths = np.minimum(
        (sizes - min_overlap)[:, None] + required_matches, sizes[:, None]
    )
    cumulative_postings = lengths_to_offsets(1 << (keys >> HASH_BITS))
    n_postings = (
        cumulative_postings[offsets[:-1, None] + lengths]
        - cumulative_postings[offsets[:-1, None]]
    )
    costs = n_postings * (
        1 + (VERIFICATION_COST + sizes[:, None] / 2) / required_matches**2
    )
    return lengths[np.arange(len(sizes)), costs.argmin(axis=1)]


def compare_texts(first: pa.Array, second: pa.Array, n_words: int) -> pa.Array:
    """Return the exact shingle intersection and union sizes for each text pair, using words rather than hashes."""

    @lru_cache(maxsize=2)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(min(n_words, len(words))))))

    def compute_overlap(left_text: bytes, right_text: bytes) -> tuple[int, int]:
        left_shingles = get_shingles(left_text)
        right_shingles = get_shingles(right_text)
        n_shared = len(left_shingles & right_shingles)
        return n_shared, len(left_shingles) + len(right_shingles) - n_shared

    first = first.cast(pa.large_binary())
    second = second.cast(pa.large_binary())
    overlaps = []
    for row_slice in iter_slices(first):
        overlaps.extend(
            map(
                compute_overlap,
                first[row_slice].to_pylist(),
                second[row_slice].to_pylist(),
            )
        )
    return pa.array(
        overlaps, pa.struct({"n_shared": pa.int64(), "n_union": pa.int64()})
    )
