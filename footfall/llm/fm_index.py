"""An FM-index over short passages of word IDs, with vectorized backward search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude et
al., "The Wavelet Matrix" (2015), for the layout of the wavelet tree.
"""

import numpy as np

from footfall.llm.arrays import lengths_to_offsets

# Sentinel that precedes each passage and never matches. Word IDs start at 1.
SEPARATOR = 0


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, concatenating the nodes of each level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, block_ranks, len(bits) - int(block_ranks[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the rank at each position."""
        for level, (blocks, block_ranks, num_zeros) in enumerate(self._levels):
            block_idx = positions >> 6
            mask = ~(-1 << (positions & 63))
            ones = block_ranks[block_idx] + np.bitwise_count(
                blocks[block_idx] & mask.view(np.uint64)
            )
            positions = np.where(
                symbols >> level & 1, num_zeros + ones, positions - ones
            )
        return positions


class FmIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree. The original text is not stored."""

    def __init__(self, text: np.ndarray, max_pattern_length: int) -> None:
        self._size = len(text)
        self._preceding = WaveletTree(
            text[_sort_rotations(text, max_pattern_length) - 1]
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending just before each position in `ends`.

        A match must occur at least `min_occurrences` times in the indexed text. All backward
        searches run in lockstep, each narrowing its own range of sorted rotations.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            symbols = query[ends[active] - lengths[active] - 1]
            bounds = self._preceding.sorted_places(symbols, bounds)
            is_match = (bounds[1] - bounds[0] >= min_occurrences[active]) & (
                symbols != SEPARATOR
            )
            active = active[is_match]
            bounds = bounds.compress(is_match, axis=1)
            lengths[active] += 1
        return lengths


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation indices sorted by their first `depth` symbols, which is enough for search.

    Each pass sorts on a key that packs the previous pass's ranks of several consecutive segments.
    """
    rank_bits = max(len(text), int(text.max())).bit_length()
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = np.zeros_like(ranks)
        for segment in range(63 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -segment * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * (63 // rank_bits)
        if prefix_length >= depth:
            return order
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)
