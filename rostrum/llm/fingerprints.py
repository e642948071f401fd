"""Document fingerprints based on locally consistent parsing.

A text's bytes are split into short phrases, each phrase is replaced by a hash of its symbols (its "name"), and the
hashes are parsed recursively until a single root hash remains. Phrase boundaries are chosen by deterministic coin
tossing (Cole and Vishkin, 1986) and depend only on a few neighbouring symbols. A passage therefore produces the same
phrase hashes wherever it occurs, except for a few at either end on each level.

A fingerprint is the text's root hash followed by a MinHash sketch of its phrase hashes. All transformations are
narrow and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rostrum.llm.arrays import (
    GOLDEN_RATIO_64,
    matrix_to_binary_column,
    flatten_bytes,
    mix64,
    run_start_mask,
)
from rostrum.llm.tasks import map_batches, map_column, map_columns, iter_slices

# Each round reduces b-bit labels to values below 2b: from 64 bits to below 128, 14, 8 and 6.
COIN_TOSSING_ROUNDS = 4

# Skip level 1: its phrases are about three bytes long, so any two texts in the same language share most of them.
FIRST_SKETCHED_LEVEL = 2

SKETCH_BINS = 128

# A fingerprint consists of cells of four hex digits: the root hash first, then one cell per sketch bin.
_HASH_CELLS = 4
_TOTAL_CELLS = _HASH_CELLS + SKETCH_BINS
_EMPTY_CELL = np.frombuffer(b"0000", np.uint32)[0]
_EMPTY_HASH = np.iinfo(np.uint64).max

_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))

# With six distinct labels, local maxima are at most ten positions apart. Text boundaries add at most two more.
_POSITION_WEIGHTS = mix64(np.arange(256, 272, dtype=np.uint64)) | np.uint64(1)

_PARSE_SLICE_BYTES = 128 * 1024


class ParseLevel(NamedTuple):
    """The phrases at one parse level, for all texts in a batch not already reduced to a single hash."""

    number: int
    names: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    sizes: np.ndarray


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text as a fixed-length hex string.

    The result depends only on the text, so identical texts and duplicate rows get the same fingerprint. The first 16
    digits distinguish different texts. Null is treated as empty, and an empty text has an all-zero fingerprint.
    """
    return map_column(text, fingerprint_texts, "string", _PARSE_SLICE_BYTES)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``fingerprint`` column, preserving all rows and other columns."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Returns 1 for identical fingerprints, including those of two empty texts, and null if either is not a fingerprint.
    """
    return map_columns([first, second], compare_fingerprints, "double")


def extract_phrases(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Return the phrases at or above ``min_level``: ``doc_id``, ``level``, byte ``start``, ``length`` and ``name``.

    A level-n phrase is about 3**n bytes long. Join on ``name``, the phrase hash, to find passages shared by documents.
    Texts that are null, empty or too short to reach ``min_level`` produce no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, level int, start bigint, length bigint, name bigint"
    return map_batches(texts, partial(_extract_phrase_batches, min_level), schema)


def _extract_phrase_batches(
    min_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], _PARSE_SLICE_BYTES)
    ):
        data, offsets = flatten_bytes(chunk["text"])
        for level in parse_levels(data, offsets):
            if level.number >= min_level:
                text_idx = np.repeat(level.texts, level.sizes)
                stops = np.minimum(
                    np.append(level.starts[1:], len(data)), offsets[text_idx + 1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(text_idx),
                        "level": np.full(len(text_idx), level.number, np.int32),
                        "start": level.starts - offsets[text_idx],
                        "length": stops - level.starts,
                        "name": level.names.view(np.int64),
                    }
                )


def parse_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Parse a batch of texts and yield each level, starting at 1. Each is at most half the size of the previous one.

    ``starts`` holds offsets into ``data``, ``texts`` the text indices, and ``sizes`` the number of phrases per text.
    """
    text_idx = np.flatnonzero(np.diff(offsets))
    hashes = _BYTE_HASHES[data]
    starts = np.arange(len(data))
    text_starts = offsets[text_idx]
    for level_number in count(1):
        if not len(text_idx):
            return
        hashes, run_starts, text_starts = _collapse_runs(hashes, text_starts)
        boundaries = _find_landmarks(hashes, text_starts)
        positions = np.arange(len(hashes)) - np.repeat(
            boundaries, np.diff(boundaries, append=len(hashes))
        )
        hashes = mix64(
            np.add.reduceat(hashes * _POSITION_WEIGHTS[positions], boundaries)
        )
        starts = starts[run_starts[boundaries]]
        text_starts = np.searchsorted(boundaries, text_starts)
        sizes = np.diff(text_starts, append=len(hashes))
        yield ParseLevel(level_number, hashes, starts, text_idx, sizes)
        if (finished := sizes == 1).any():
            hashes = np.delete(hashes, text_starts[finished])
            starts = np.delete(starts, text_starts[finished])
            text_idx = text_idx[~finished]
            text_starts = (text_starts - np.cumsum(finished))[~finished]


def _collapse_runs(
    hashes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collapse each run of equal symbols into one, since coin tossing requires adjacent symbols to differ.

    Returns the collapsed symbols, the start index of each run, and ``text_starts`` remapped to the collapsed array.
    """
    is_run_start = run_start_mask(hashes)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    collapsed = hashes[run_starts]
    lengths = np.diff(run_starts, append=len(hashes))
    repeated = np.flatnonzero(lengths > 1)
    collapsed[repeated] = mix64(
        collapsed[repeated] + lengths[repeated].astype(np.uint64) * GOLDEN_RATIO_64
    )
    return collapsed, run_starts, np.searchsorted(run_starts, text_starts)


def _coin_tossing_round(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit that differs from its left neighbour."""
    diff_bits = np.empty_like(labels)
    np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    bit_index = np.bitwise_count(lowest_bit - labels.dtype.type(1))
    return bit_index + bit_index + ((labels & lowest_bit) != 0)


def _find_landmarks(hashes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase start indices: text starts, plus local label maxima that are not adjacent to a text boundary."""
    labels = hashes
    for _ in range(COIN_TOSSING_ROUNDS):
        labels = _coin_tossing_round(labels, text_starts)
    is_start = np.zeros(len(labels) + 1, bool)
    is_start[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_start[text_starts - 1] = is_start[text_starts + 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text in an Arrow column."""
    text_hashes = np.zeros(len(texts), ">u8")
    min_hashes = np.full(len(texts) * SKETCH_BINS, _EMPTY_HASH)
    for level in parse_levels(*flatten_bytes(texts)):
        finished = level.sizes == 1
        root_hashes = level.names[np.cumsum(level.sizes)[finished] - 1]
        text_hashes[level.texts[finished]] = root_hashes
        if level.number >= FIRST_SKETCHED_LEVEL:
            hashes = level.names
            text_idx = np.repeat(level.texts, level.sizes)
        else:
            hashes = root_hashes
            text_idx = level.texts[finished]
        np.minimum.at(
            min_hashes,
            text_idx * SKETCH_BINS + (hashes % np.uint64(SKETCH_BINS)).view(np.int64),
            hashes,
        )
    # The low bits select the bin and the high bits determine the minimum, so the middle bits best identify the hash.
    sketch = np.where(
        min_hashes == _EMPTY_HASH,
        0,
        np.maximum((min_hashes >> np.uint64(16)).astype(np.uint16), 1),
    )
    cells = np.hstack(
        [
            text_hashes.view(">u2").reshape(-1, _HASH_CELLS),
            sketch.reshape(-1, SKETCH_BINS),
        ]
    ).astype(">u2")
    hex_digits = np.frombuffer(cells.tobytes().hex().encode(), np.uint8)
    return matrix_to_binary_column(
        hex_digits.reshape(len(texts), 4 * _TOTAL_CELLS)
    ).view(pa.string())


def compare_fingerprints(first: pa.Array, second: pa.Array) -> pa.Array:
    """Estimate the row-wise similarity of two Arrow columns of fingerprints."""
    valid = np.logical_and(
        *(
            np.diff(flatten_bytes(column)[1]) == 4 * _TOTAL_CELLS
            for column in (first, second)
        )
    )
    first_sketch, second_sketch = (
        flatten_bytes(column.filter(valid))[0]
        .view(np.uint32)
        .reshape(-1, _TOTAL_CELLS)[:, _HASH_CELLS:]
        for column in (first, second)
    )
    non_empty = (first_sketch != _EMPTY_CELL) | (second_sketch != _EMPTY_CELL)
    similarity = np.zeros(len(valid))
    similarity[valid] = 1 - (first_sketch != second_sketch).sum(axis=1) / np.maximum(
        non_empty.sum(axis=1), 1
    )
    return pa.array(similarity, mask=~valid)
