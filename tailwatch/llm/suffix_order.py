"""Executor-side helpers for finding repeated windows: splitting texts into phrases and sorting their suffixes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tailwatch.llm.tasks import lengths_to_offsets, concat_ranges
from tailwatch.llm.words import BYTE_MASKS, GOLDEN_RATIO_64, sliding_uint64

# Number of windows processed at a time when splitting a long text into phrases.
SLICE_WINDOWS = 2**18

# In periodic text the same anchor recurs, so its windows are merged into phrases of about this many windows.
PERIODIC_WINDOWS = 256

_COMPARE_BATCH_SIZE = 4096
_LOW_32_MASK = np.uint64(2**32 - 1)


def split_into_phrases(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Group ``length``-byte windows into phrases. Yield rows of starts, window counts, anchors and anchor counts.

    A window's anchor is its minimizer, the minimum hash of its half-length substrings, so equal windows have
    equal anchors regardless of position. A phrase is a run of windows with the same anchor. Its windows are
    all distinct unless that anchor occurs at multiple positions.
    """
    width = max(length // 2, 1)
    for slice_start in range(0, len(text) - length + 1, SLICE_WINDOWS):
        hashes = _substring_hashes(
            text[slice_start : slice_start + SLICE_WINDOWS + length - 1], width
        )
        minimizers = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, length - width + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = _run_starts(minimizers)
        anchors = hashes[minimizers[run_starts] & _LOW_32_MASK].view(np.int64)
        first_runs = _run_starts(anchors, run_starts // PERIODIC_WINDOWS)
        starts = run_starts[first_runs]
        yield np.array(
            [
                slice_start + starts,
                _run_lengths(starts, len(minimizers)),
                anchors[first_runs],
                _run_lengths(first_runs, len(run_starts)),
            ]
        )


def _substring_hashes(text: bytes, width: int) -> np.ndarray:
    initial_width = min(width, 8)
    hashes = (
        sliding_uint64(text)[: len(text) - initial_width + 1]
        & BYTE_MASKS[initial_width]
    ) * GOLDEN_RATIO_64
    for step in _doubling_steps(initial_width, width):
        left = hashes[:-step]
        hashes = (
            (left ^ (left >> 29)) * GOLDEN_RATIO_64 + hashes[step:]
        ) * GOLDEN_RATIO_64
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(columns[0]), bool)
    is_start[0] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start.nonzero()[0]


def _run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts


def longest_previous_factors(
    phrases: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest-previous-factor array and its sources for phrase suffixes of at least ``length`` bytes.

    Suffixes are indexed consecutively across the phrases. Entry ``n`` is the length of the longest prefix that
    suffix ``n`` shares with an earlier suffix, or 0 if that is shorter than ``length``. The source is the index of
    that earlier suffix, which is the previous or next smaller value in the suffix array (Crochemore and Ilie,
    "Computing longest previous factor in linear time and applications", 2008).
    """
    sizes = np.array([len(phrase) for phrase in phrases])
    counts = sizes - length + 1
    offsets = lengths_to_offsets(sizes)
    suffixes = (
        phrase[start:]
        for phrase in phrases
        for start in range(len(phrase) - length + 1)
    )
    suffix_array = (
        pc.sort_indices(pa.array(suffixes, pa.large_binary(), size=counts.sum()))
        .to_numpy()
        .astype(np.int64)
    )

    starts = concat_ranges(offsets[:-1], counts)
    lcp = _common_prefix_lengths(
        b"".join(phrases),
        starts[suffix_array],
        (np.repeat(offsets[1:], counts) - starts)[suffix_array],
    )
    lcp[lcp < length] = 0
    prev_lcp, prev_smaller = _nearest_smaller(suffix_array, np.append(0, lcp))
    next_lcp, next_smaller = (
        values[::-1]
        for values in _nearest_smaller(suffix_array[::-1], np.append(0, lcp[::-1]))
    )

    factors = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp)
    sources[suffix_array] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return factors, sources


def _common_prefix_lengths(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of consecutive substrings."""
    width = sizes.max() + 1
    windows = sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)
    lcp = np.minimum(sizes[:-1], sizes[1:])
    for batch_start in range(0, len(lcp), _COMPARE_BATCH_SIZE):
        batch = windows[starts[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]]
        is_mismatch = batch[:-1] != batch[1:]
        is_mismatch[:, -1] = True
        batch_lcp = lcp[batch_start : batch_start + _COMPARE_BATCH_SIZE]
        np.minimum(batch_lcp, is_mismatch.argmax(axis=1), out=batch_lcp)
    return lcp


def _nearest_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP length with its previous smaller value in ``suffix_array``, and that value.

    ``lcp`` initially holds the LCP with the immediate predecessor and is updated in place. Larger values are
    skipped by vectorized pointer jumping, which stops for a suffix once its LCP reaches zero.
    """
    nearest = np.arange(len(suffix_array)) - 1
    pending = np.flatnonzero(lcp)
    while len(
        pending := pending[
            (lcp[pending] > 0)
            & (suffix_array[nearest[pending]] > suffix_array[pending])
        ]
    ):
        skipped = nearest[pending]
        lcp[pending] = np.minimum(lcp[pending], lcp[skipped])
        nearest[pending] = nearest[skipped]
    return lcp, suffix_array[nearest]
