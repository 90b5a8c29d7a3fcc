"""Depth-limited suffix sorting, and minimizer anchors for co-locating identical windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playmart.llm.batches import TextBuffer, run_start_mask, splitmix64

# Number of windows hashed per batch, sized so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class WindowRuns(NamedTuple):
    """Runs of ``counts`` consecutive windows beginning at ``starts``, with one anchor per run."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def only(self, selector: np.ndarray | slice) -> WindowRuns:
        return WindowRuns(*(column[selector] for column in self))


def group_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the `suffixes` of `data` by their first `depth` bytes, dropping those with a unique prefix.

    Returns the sorted suffixes and their group ids. Uses a most-significant-digit radix sort, where a
    digit is as many bytes as fit in a machine word alongside the group id. Each pass reorders only the
    groups that its digit splits, and singleton groups are excluded from later passes.
    """
    words = _as_uint64_words(data)
    digit_bytes = (63 - len(suffixes).bit_length()) // 8
    suffixes, groups = suffixes.astype(np.int64), np.zeros(len(suffixes), np.int64)
    for sorted_bytes in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - sorted_bytes)
        digits = words[sorted_bytes:][suffixes].byteswap(inplace=True) >> (64 - bits)
        keys = groups << bits | digits.view(np.int64)
        inversions = np.flatnonzero(keys[1:] < keys[:-1])
        if len(inversions):
            needs_sort = np.zeros(groups[-1] + 1, bool)
            needs_sort[groups[inversions]] = True
            indices = np.flatnonzero(needs_sort[groups])
            order = indices[np.argsort(keys[indices])]
            keys[indices], suffixes[indices] = keys[order], suffixes[order]
        is_group_start = run_start_mask(keys)
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[has_duplicate]
        groups = np.cumsum(is_group_start[has_duplicate]) - 1
    return suffixes, groups


def min_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return each element's group minimum, given group ids from :func:`group_suffixes_by_prefix`."""
    return np.minimum.reduceat(values, np.flatnonzero(run_start_mask(groups)))[groups]


def find_anchor_runs(texts: TextBuffer, width: int, anchor_bytes: int) -> WindowRuns:
    """Group all `width`-byte windows within each text into runs that share an anchor.

    A window's anchor is its minimizer: the smallest hash of any `anchor_bytes` consecutive bytes in it
    (Roberts et al., 2004). Identical windows have the same anchor, as do most adjacent windows.
    """
    n_windows = len(texts.data) - width + 1
    n_candidates = width - anchor_bytes + 1
    boundaries = np.sort(np.concatenate([texts.offsets, texts.offsets - width + 1]))
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for low in range(0, n_windows, _STRIDE):
        high = min(low + _STRIDE, n_windows)
        words = _as_uint64_words(texts.data[low : high + width - 1]).copy()
        min_hashes = _hash_windows(
            words, slice(high - low + n_candidates - 1), anchor_bytes
        )
        covered = 1
        while covered < n_candidates:
            shift = min(covered, n_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            covered = covered + shift
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + low)
        anchors.append(splitmix64(min_hashes[run_starts]))
    starts = np.concatenate(starts)
    runs = WindowRuns(
        starts, np.diff(starts, append=n_windows), np.concatenate(anchors)
    )
    return runs.only(starts + width <= texts.offsets[texts.holding(starts) + 1])


def build_single_window_runs(
    data: np.ndarray, starts: np.ndarray, width: int
) -> WindowRuns:
    """Build one run per window, using a hash of the whole window as its anchor."""
    return WindowRuns(
        starts,
        np.ones_like(starts),
        splitmix64(_hash_windows(_as_uint64_words(data), starts, width)),
    )


def _as_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _hash_windows(
    words: np.ndarray, starts: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the `size` bytes at each offset in `starts`."""
    hashes = (words[starts] << 8 * max(8 - size, 0)) * _GOLDEN_RATIO
    for offset in range(8, size, 8):
        hashes ^= hashes >> 32
        hashes += words[min(offset, size - 8) :][starts]
        hashes *= _GOLDEN_RATIO
    return hashes
