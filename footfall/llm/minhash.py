"""Shingle sets, MinHash signatures, and the sequential Bayesian comparison of signatures.

The comparison is from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), in the variant that ends with exact verification.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from footfall.llm.words import PhraseHashes, split_words

# Number of signature hashes compared in each pruning round.
HASHES_PER_BATCH = 32

# Signatures store only one byte per minimum, so distinct minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingles reaches `threshold`.
    `miss_probability` bounds the false negative rate for a pair at the threshold, and is split
    evenly between banding and pruning. More hashes per band give fewer false positive candidates
    but require more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_hashes: int = 6


class MinHasher:
    """Shingling, MinHash signatures, LSH banding and pair comparison for a `SimilarityConfig`."""

    def __init__(self, config: SimilarityConfig) -> None:
        threshold = config.threshold
        miss_rate = config.miss_probability / 2
        if not 0 < threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")
        self._shingle_words = config.shingle_words
        self.band_hashes = config.band_hashes
        self._least_share = Fraction(str(threshold)).as_integer_ratio()
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(threshold**self.band_hashes))
        )
        self.size = self.bands * self.band_hashes
        self._factors = (
            mix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

        batch_ends = [*range(HASHES_PER_BATCH, self.size, HASHES_PER_BATCH), self.size]
        match_rate = threshold + (1 - threshold) * _COLLISION_PROBABILITY
        self._hurdles = [
            compute_min_matches(end, match_rate, miss_rate / len(batch_ends))
            for end in batch_ends
        ]

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as a ragged array of sorted 64-bit hashes.

        Only ASCII letters are lowercased. A text shorter than the shingle size is a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = np.clip(words.counts, 1, self._shingle_words)
        counts = words.counts - lengths + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        hashes = PhraseHashes(words.hashes()).of(starts, np.repeat(lengths, counts))
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.append(np.diff(hashes, prepend=np.uint64(0)) != 0, True)
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a MinHash signature for each shingle set, with one byte per hash function."""
        is_nonempty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        minima = np.zeros((self.size, len(is_nonempty)), np.uint64)
        minima[:, is_nonempty] = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in self._factors
        ]
        return mix64(minima).T.astype(np.uint8, order="C")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return an integer key per signature band. Keys match if and only if the bands do."""
        bands = signatures.view(f"V{self.band_hashes}")
        return (
            np.unique(bands, return_inverse=True)[1]
            .reshape(bands.shape)
            .astype(np.int32)
        )

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that pass every pruning round, sorted by descending match count."""
        matches = np.zeros(len(pairs), np.int64)
        for batch_idx, min_matches in enumerate(self._hurdles):
            batch = signatures[
                :, batch_idx * HASHES_PER_BATCH : (batch_idx + 1) * HASHES_PER_BATCH
            ]
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs[np.argsort(-matches, kind="stable")]

    def alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        num_shared = len(np.intersect1d(left, right, assume_unique=True))
        numerator, denominator = self._least_share
        return (
            num_shared * denominator
            >= (len(left) + len(right) - num_shared) * numerator
        )


def compute_min_matches(num_hashes: int, match_rate: float, epsilon: float) -> int:
    """Return the minimum number of matching hashes a pair needs to pass pruning.

    With fewer matches, the posterior probability of reaching `match_rate` is below `epsilon`.
    Under a uniform prior, that probability after m matches in n hashes equals the probability of
    at most m successes in n + 1 trials at that rate.
    """
    trials, cdf = num_hashes + 1, 0.0
    for matches in range(num_hashes):
        log_comb = math.log(math.comb(trials, matches))
        cdf += math.exp(
            log_comb
            + matches * math.log(match_rate)
            + (trials - matches) * math.log1p(-match_rate)
        )
        if cdf >= epsilon:
            return matches
    return num_hashes
