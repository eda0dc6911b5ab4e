"""Word shingle sets, with prefix filtering and exact Jaccard verification within a tile."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tailwatch.llm.tasks import lengths_to_offsets, owners, concat_ranges
from tailwatch.llm.words import GOLDEN_RATIO_64, Words, mix64


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = Words.between([text.lower() for text in texts])
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    words_remaining = np.repeat(words.bounds[1:], word_counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift in range(1, width):
        shingles *= GOLDEN_RATIO_64
        shingles[:-shift] += hashes[shift:] * (words_remaining[:-shift] > shift)
    shingles = mix64(shingles).view(np.int64)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start : start + n])
        for start, n in zip(words.bounds.tolist(), shingle_counts.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as a fraction, and the overlap and prefix bounds derived from it."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_overlap(self, size):
        """Return the minimum overlap with any similar set, which is also the minimum size of that set."""
        return -(-size * self.numerator // self.denominator)

    def prefix(self, size):
        """Return the prefix length within which similar sets must share a shingle, under any global ordering."""
        return size - self.least_overlap(size) + 1

    def is_met(self, overlap, size, other_size):
        """Return whether sets of these sizes meet the threshold when they share ``overlap`` shingles."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )


class SetTile:
    """Shingle sets of the given ``sizes``, each sorted in the same global order, prepared for pairwise comparison.

    Shingles unique to one set may be omitted and are treated as sorting first in every ordering, provided enough
    remain for the set to meet the threshold.

    A pair is verified only if it passes the prefix filter under three orderings: the input order, descending
    hash and a second hash (Rong et al., "Efficient and scalable processing of string similarity join",
    2013). Each pass also applies a positional filter: the position of the first shared shingle bounds the overlap.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Threshold,
    ):
        self._threshold = threshold
        self._bounds = offsets
        self._listed = np.diff(offsets)
        self.sizes = sizes
        distinct, self._tokens = np.unique(shingles, return_inverse=True)
        self._marks = np.zeros(len(distinct), np.int64)

        prefix_lengths = threshold.prefix(sizes) - (sizes - self._listed)
        prefix_indices = concat_ranges(offsets[:-1], prefix_lengths)
        self._prefix_bounds = lengths_to_offsets(prefix_lengths)
        self._remaining = np.repeat(offsets[1:], prefix_lengths) - prefix_indices
        self._prefixes = [self._tokens[prefix_indices]]
        set_sort_keys = owners(offsets) * len(distinct)
        for order in (
            np.arange(len(distinct))[::-1],
            np.argsort(mix64(distinct.view(np.uint64))),
        ):
            ranks = np.empty_like(order)
            ranks[order] = np.arange(len(order))
            self._prefixes.append(
                order[
                    np.sort(set_sort_keys + ranks[self._tokens])[prefix_indices]
                    % len(distinct)
                ]
            )

    def candidates(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the ``candidate_ids`` that pass the filters against set ``probe_id`` under every ordering."""
        probe_slice = slice(*self._prefix_bounds[probe_id : probe_id + 2])
        for prefixes in self._prefixes:
            if not len(candidate_ids):
                break
            starts = self._prefix_bounds[candidate_ids]
            lengths = self._prefix_bounds[candidate_ids + 1] - starts
            prefix_indices = concat_ranges(starts, lengths)
            self._marks[prefixes[probe_slice]] = self._remaining[probe_slice]
            overlap_bounds = np.minimum(
                self._marks[prefixes[prefix_indices]], self._remaining[prefix_indices]
            )
            self._marks[prefixes[probe_slice]] = 0
            max_overlaps = np.maximum.reduceat(
                overlap_bounds, lengths_to_offsets(lengths)[:-1]
            )
            candidate_ids = candidate_ids[
                self._threshold.is_met(
                    max_overlaps, self.sizes[probe_id], self.sizes[candidate_ids]
                )
            ]
        return candidate_ids

    def similar(
        self, probe_id: int, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidate_ids`` that are similar to set ``probe_id``, and their overlaps with it."""
        candidate_ids = self.candidates(probe_id, candidate_ids)
        if not len(candidate_ids):
            return candidate_ids, candidate_ids
        probe_tokens = self._tokens[slice(*self._bounds[probe_id : probe_id + 2])]
        lengths = self._listed[candidate_ids]
        self._marks[probe_tokens] = 1
        is_shared = self._marks[
            self._tokens[concat_ranges(self._bounds[candidate_ids], lengths)]
        ]
        self._marks[probe_tokens] = 0
        overlaps = np.add.reduceat(is_shared, lengths_to_offsets(lengths)[:-1])
        is_similar = self._threshold.is_met(
            overlaps, self.sizes[probe_id], self.sizes[candidate_ids]
        )
        return candidate_ids[is_similar], overlaps[is_similar]
