"""Per-task operations for the suffix index: sample suffixes, sort and merge them, and extend matches exactly.

A *window* is ``min_length`` consecutive bytes of one text. Each window selects a minimizer: the suffix starting in it
whose first eight bytes have the smallest hash. This depends only on the window's bytes, so equal windows select
suffixes at the same offset, with the same first ``PREFIX_BYTES`` bytes. Adjacent windows usually select the same
suffix. An *entry* is such a suffix with the ``count`` windows that selected it, the first of which begins at ``start``,
``lead`` bytes before the suffix. A *segment* is the bytes that those windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rostrum.llm.arrays import (
    GOLDEN_RATIO_64,
    eight_byte_windows,
    flatten_bytes,
    mix64,
    concat_ranges,
    run_start_mask,
)

# Number of leading bytes used as a suffix's sort key. Also the minimum window length.
PREFIX_BYTES = 32

ENTRY_DTYPE = np.dtype(
    [
        ("prefix", f"S{PREFIX_BYTES}"),
        ("node", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("lead", "<i2"),
        ("state", "i1"),
    ]
)

# The index stores one entry per prefix: LONE while the prefix is unique, SHARED once it has been emitted as a match.
# Additional suffixes with that prefix are emitted as EXTRA. PERIODIC windows are known repeats and skip comparison.
LONE, SHARED, EXTRA, PERIODIC = range(4)

_BLOCK_BITS = 16
MAX_WINDOW = 2**14


def sample_suffixes(nodes: np.ndarray, texts: pa.Array, min_length: int) -> np.ndarray:
    """Return the entries for all windows of the texts, working in fixed-size blocks to support any text length."""
    data, offsets = flatten_bytes(texts)
    block_entries = [np.zeros(0, ENTRY_DTYPE)]
    for block_start in range(0, len(data) - min_length + 1, 2**_BLOCK_BITS):
        block = data[block_start : block_start + 2**_BLOCK_BITS + min_length - 1]
        low, high = np.searchsorted(
            offsets, [block_start, block_start + len(block)], "right"
        )
        entries = _sample_block(block, offsets[low:high] - block_start, min_length)
        positions = block_start + entries["start"].astype(np.int64)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        entries["node"], entries["start"] = (
            nodes[text_indices],
            positions - offsets[text_indices],
        )
        block_entries.append(entries)
    return np.concatenate(block_entries)


def _sample_block(
    block: np.ndarray, text_ends: np.ndarray, min_length: int
) -> np.ndarray:
    # Pack the hash above the position bits, so the minimum over a window identifies its leftmost minimizer.
    position_mask = np.uint64(2 ** (_BLOCK_BITS + 1) - 1)
    n_suffixes = len(block) - PREFIX_BYTES + 1
    n_candidates = min_length - PREFIX_BYTES + 1
    minima = eight_byte_windows(block)[
        :n_suffixes
    ] * GOLDEN_RATIO_64 & ~position_mask | np.arange(n_suffixes, dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    minimizers = (minima & position_mask).view(np.int64)
    boundary_windows = concat_ranges(
        text_ends - min_length + 1, np.full(len(text_ends), min_length - 1)
    )
    minimizers[
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < len(minimizers))]
    ] = -1
    starts = np.flatnonzero(run_start_mask(minimizers))
    counts = np.diff(starts, append=len(minimizers))
    is_valid = minimizers[starts] >= 0

    entries = np.zeros(is_valid.sum(), ENTRY_DTYPE)
    entries["start"], entries["count"] = starts[is_valid], counts[is_valid]
    suffix_starts = minimizers[entries["start"]]
    entries["lead"] = suffix_starts - entries["start"]
    entries["prefix"] = (
        sliding_window_view(block, PREFIX_BYTES)[suffix_starts]
        .view(ENTRY_DTYPE["prefix"])
        .ravel()
    )
    return _collapse_periodic_entries(entries, block.tobytes(), min_length)


def _collapse_periodic_entries(
    entries: np.ndarray, block: bytes, min_length: int
) -> np.ndarray:
    """Where a text repeats a short pattern, keep the first segment and collapse the rest into one PERIODIC entry."""
    start = entries["start"].astype(np.int64)
    count = entries["count"]
    is_repeat = ~run_start_mask(entries["lead"], count) & (
        start - count == np.roll(start, 1)
    )
    for i in np.flatnonzero(is_repeat).tolist():
        offset, period = int(start[i]), int(count[i])
        is_repeat[i] = block.startswith(
            block[offset - period : offset + min_length - 1], offset
        )
    run_bounds = np.flatnonzero(np.diff(is_repeat, append=False))
    collapsed = entries[run_bounds[::2]]
    run_ends = run_bounds[1::2]
    collapsed["count"], collapsed["state"] = (
        start[run_ends] + count[run_ends] - collapsed["start"],
        PERIODIC,
    )
    return np.concatenate([entries[~is_repeat], collapsed])


def prefix_hashes(entries: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each entry's prefix."""
    hashes = np.zeros(len(entries), np.uint64)
    for word in (
        np.ascontiguousarray(entries["prefix"])
        .view("<u8")
        .reshape(-1, PREFIX_BYTES // 8)
        .T
    ):
        hashes = mix64(hashes ^ word)
    return (hashes >> np.uint64(1)).view(np.int64)


def build_suffix_array(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries by prefix. Return one entry per prefix (SHARED if duplicated) and the duplicates as EXTRA."""
    entries = entries[np.argsort(entries["prefix"], kind="stable")]
    is_first = run_start_mask(entries["prefix"])
    entries["state"][:-1][~is_first[1:]] = SHARED
    entries["state"][~is_first] = EXTRA
    return entries[is_first], entries[~is_first]


def merge_scan(
    suffix_array: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching prefixes in two suffix arrays. Each search starts where the last one ended."""
    positions = np.searchsorted(level["prefix"], suffix_array["prefix"])
    indices = np.flatnonzero(positions < len(level))
    indices = indices[
        level["prefix"][positions[indices]] == suffix_array["prefix"][indices]
    ]
    return indices, positions[indices]


def merge(newer: np.ndarray, older: np.ndarray) -> np.ndarray:
    """Merge two suffix arrays. For a prefix in both, keep the newer entry, since its state records the match."""
    older = np.delete(older, merge_scan(newer, older)[1])
    return np.insert(older, np.searchsorted(older["prefix"], newer["prefix"]), newer)


def find_repeated_windows(
    segments: pa.Table, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last window of each segment that also occur in another segment, or -1 if none do.

    The segments are sorted twice: forward by the bytes of their suffix, and backward by the bytes preceding it. Two
    windows that start d bytes before their suffixes are equal if and only if every adjacent pair between them shares
    at least d bytes in the backward order, and at least the remaining bytes in the forward order.
    """
    data, offsets = flatten_bytes(segments["bytes"])
    lead = segments["lead"].to_numpy()
    count = segments["count"].to_numpy()
    padding = np.zeros(min_length, np.uint8)
    contexts = sliding_window_view(np.concatenate([padding, data, padding]), min_length)
    forward_rank, forward_lcp = _ranks_and_lcp(
        contexts[offsets[:-1] + lead + min_length]
    )
    backward_rank, backward_lcp = _ranks_and_lcp(contexts[offsets[:-1] + lead, ::-1])

    first = np.full(len(segments), -1)
    last = np.full(len(segments), -1)
    for distance, segment_indices in _windows_by_lead(lead, count):
        forward_class = np.cumsum(forward_lcp < min_length - distance)[
            forward_rank[segment_indices]
        ]
        backward_class = np.cumsum(backward_lcp < distance)[
            backward_rank[segment_indices]
        ]
        classes = forward_class * (len(segments) + 1) + backward_class
        order = np.argsort(classes)
        is_duplicate = ~run_start_mask(classes[order])
        repeated = segment_indices[order[is_duplicate | np.roll(is_duplicate, -1)]]
        first[repeated] = lead[repeated] - distance
        last[repeated] = np.maximum(last[repeated], first[repeated])
    return first, last


def _windows_by_lead(
    lead: np.ndarray, count: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distance from 0 up, with the segments that have a window starting that far before their suffix."""
    min_lead = lead - count + 1
    for distance in range(lead.max(initial=-1) + 1):
        yield distance, np.flatnonzero((min_lead <= distance) & (distance <= lead))


def _ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte string's rank, and each rank's longest common prefix (LCP) length with the previous rank."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    mismatches = rows[order] != rows[np.roll(order, 1)]
    return rank, np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
    ).astype(np.int16)
