"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row's integers, or 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class HashIndex:
    """A sorted index of well-mixed 64-bit hashes, with a prefix bitmap that rejects most misses."""

    def __init__(self, sorted_keys: np.ndarray) -> None:
        prefix_bits = min(len(sorted_keys).bit_length() + 6, 26)
        self._keys = sorted_keys
        self._shift = 64 - prefix_bits
        self._flags = np.zeros(2**prefix_bits, dtype=bool)
        self._flags[sorted_keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash indices and key indices of all matching pairs."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        starts = np.searchsorted(self._keys, hashes[candidates])
        match_counts = (
            np.searchsorted(self._keys, hashes[candidates], side="right") - starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(starts, match_counts)
