"""Vectorized byte-pair encoding (BPE) merges over batches of sequences."""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from footfall.llm.arrays import lengths_to_offsets, concat_ranges

# Sentinel symbol that never merges.
NO_MERGE = 2**31 - 1

# The vectorized path takes one pass per merge, so a heap is faster for sequences longer than this.
MAX_VECTORIZED_LENGTH = 256


class MergeRules:
    """BPE merge rules of the form (left, right, result, rank), applied lowest rank first."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        # Looking up a pair with no rule returns index -1, so the last entry is a sentinel.
        left, right, results, ranks = np.array([*rules, (NO_MERGE,) * 4], np.int64).T
        self._pairs = pd.Index(_pair_key(left, right)[:-1])
        self._results = results.astype(np.int32)
        self._ranks = ranks.copy()

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the rules to each sequence of a ragged array and return new symbols and lengths."""
        symbols, lengths, starts = (
            symbols.copy(),
            lengths.copy(),
            lengths_to_offsets(lengths)[:-1],
        )
        is_long = lengths > MAX_VECTORIZED_LENGTH
        self._merge_in_step(symbols, starts, lengths, np.flatnonzero(~is_long))
        for row in np.flatnonzero(is_long):
            sequence = symbols[starts[row] : starts[row] + lengths[row]]
            merged = self._merged_by_heap(sequence.tolist())
            sequence[: len(merged)], lengths[row] = merged, len(merged)
        return symbols[concat_ranges(starts, lengths)], lengths

    def _merge_in_step(
        self,
        buffer: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Merge the leftmost lowest-ranked pair of every sequence in each vectorized pass.

        A sequence with no merges left is written back to `buffer` at its original offset and
        dropped from the batch.
        """
        # Terminate each sequence with a sentinel so that no merge crosses a sequence boundary.
        symbols = buffer[concat_ranges(offsets[rows], lengths[rows])]
        symbols = np.insert(symbols, np.cumsum(lengths[rows]), NO_MERGE)
        rule_ids = self._rules_for(symbols, np.roll(symbols, -1))
        sizes = lengths[rows] + 1
        while len(rows):
            starts = lengths_to_offsets(sizes)[:-1]
            best = np.minimum.reduceat(
                self._ranks[rule_ids] << 32 | np.arange(len(rule_ids)), starts
            )
            done = best >> 32 == NO_MERGE
            keep = np.repeat(~done, sizes)
            lengths[rows[done]] = final_lengths = sizes[done] - 1
            buffer[concat_ranges(offsets[rows[done]], final_lengths)] = symbols[
                concat_ranges(starts[done], final_lengths)
            ]

            positions = best[~done] & 0xFFFFFFFF
            symbols[positions], keep[positions + 1] = (
                self._results[rule_ids[positions]],
                False,
            )
            keep = np.flatnonzero(keep)
            symbols, rule_ids = symbols[keep], rule_ids[keep]
            rows, sizes = rows[~done], sizes[~done] - 1

            positions += lengths_to_offsets(sizes)[:-1] - starts[~done]
            changed = np.concatenate([positions - 1, positions])
            rule_ids[changed] = self._rules_for(symbols[changed], symbols[changed + 1])

    def _merged_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long sequence using a heap, in the same order as the vectorized path."""
        end = len(symbols) + 1
        nodes = dict(enumerate([NO_MERGE, *symbols, NO_MERGE]))
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if (pair := _pair_key(nodes[pos], nodes[next_pos[pos]])) in self._pairs:
                rule_id = self._pairs.get_loc(pair)
                heapq.heappush(heap, (self._ranks.item(rule_id), pos, pair, rule_id))

        for pos in range(1, end):
            push_candidate(pos)
        while heap:
            _, pos, pair, rule_id = heapq.heappop(heap)
            if pos in nodes and _pair_key(nodes[pos], nodes[next_pos[pos]]) == pair:
                nodes[pos] = self._results.item(rule_id)
                del nodes[next_pos[pos]]
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return list(nodes.values())[1:-1]

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_key(left.astype(np.int64), right))


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    # The multiplier exceeds every symbol, and is odd so that keys spread across hash buckets.
    return left * 0x9E3779B1 + right
