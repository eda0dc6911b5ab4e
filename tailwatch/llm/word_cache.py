"""A cache that encodes each distinct word once, since tokenization is slow and most words in a corpus repeat."""

from array import array
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from tailwatch.llm.tasks import lengths_to_offsets, concat_ranges
from tailwatch.llm.words import HashIndexer, Words

# The cache is cleared when full, at which point it uses about 130 MB per Python worker.
MAX_WORDS = 2_750_000
MAX_IDS = 16_000_000


class WordCache:
    """Per-worker cache of token ids, keyed by 64-bit word hash."""

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_words = encode_words
        self._clear(MAX_WORDS)

    def _clear(self, capacity: int) -> None:
        self._numbers = HashIndexer(capacity)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._ids = array("i")

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and the per-text offsets into them."""
        hashes = words.hashes()
        if (
            self._numbers.count + len(hashes) > self._numbers.capacity
            or len(self._ids) > MAX_IDS
        ):
            self._clear(max(MAX_WORDS, len(hashes)))
        cache_indices = self._numbers.find(hashes)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            cache_indices[misses] = self._numbers.count + inverse
            self._learn(
                new_hashes,
                [word.decode() for word in words.spelled(misses[first_indices])],
            )
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            np.frombuffer(self._ids, np.int32)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = self._encode_words(words)
        num_cached = self._numbers.count
        self._bounds[num_cached : num_cached + len(words) + 1] = len(
            self._ids
        ) + lengths_to_offsets(list(map(len, encoded)))
        self._ids.extend(chain.from_iterable(encoded))
        self._numbers.add(hashes)
