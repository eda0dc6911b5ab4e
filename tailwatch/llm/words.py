"""Vectorized word tokenization for batches of texts, using NumPy arrays to avoid per-word Python objects."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tailwatch.llm.tasks import lengths_to_offsets, owners

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Entry n keeps the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_LONG_WORD_BYTES = 64


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset from 0 to ``len(data)`` inclusive."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word offsets into a shared byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(cls, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> "Words":
        """Split texts into non-empty words on the bytes in ``separators``, which must include a space."""
        data = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @classmethod
    def with_leading_spaces(cls, texts: Sequence[bytes]) -> "Words":
        """Split texts before each run of spaces, preserving every byte."""
        data = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )

    def only(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, which must be in ascending order."""
        return Words(
            self.data,
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.bounds),
        )

    def distinct(self) -> "Words":
        """Deduplicate words within each text, keeping the first occurrence."""
        _, first_indices = np.unique(
            self.hashes() + owners(self.bounds).view(np.uint64), return_index=True
        )
        return self.only(np.sort(first_indices))

    def beginnings(self, length: int) -> "Words":
        """Return the ``length``-byte prefix of each word, dropping shorter words."""
        long_enough = self.only(np.flatnonzero(self.ends - self.starts >= length))
        return replace(long_enough, ends=long_enough.starts + length)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at ``indices``."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_RATIO_64
            ^ blocks[self.starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes


class HashIndexer:
    """Vectorized linear-probing hash table that assigns IDs to up to ``capacity`` hashes in insertion order."""

    def __init__(self, capacity: int):
        num_slots = 2 ** (3 * capacity // 2 + 1).bit_length()
        self.capacity, self.count = capacity, 0
        self._hashes = np.zeros(num_slots, np.uint64)
        self._numbers = np.full(num_slots, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ID of each hash, or -1 if it is not in the table."""
        return self._numbers[self._slots(hashes)]

    def add(self, hashes: np.ndarray) -> None:
        """Assign the next sequential IDs to ``hashes``, which must be distinct and not yet in the table."""
        ids = np.arange(self.count, self.count + len(hashes))
        self.count += len(hashes)
        while len(hashes):
            slots = self._slots(hashes)
            self._hashes[slots] = hashes
            inserted = self._hashes[slots] == hashes
            self._numbers[slots[inserted]] = ids[inserted]
            hashes, ids = hashes[~inserted], ids[~inserted]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slot_mask = len(self._hashes) - 1
        slots = hashes.view(np.int64) & slot_mask
        stored_hashes = self._hashes[slots]
        collisions = np.flatnonzero((stored_hashes != hashes) & (stored_hashes != 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & slot_mask
            stored_hashes = self._hashes[slots[collisions]]
            collisions = collisions[
                (stored_hashes != hashes[collisions]) & (stored_hashes != 0)
            ]
        return slots
