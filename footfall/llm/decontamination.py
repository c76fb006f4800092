"""Detect benchmark contamination in a corpus using approximate word-level matching.

An item allowed k word edits is split into k + 1 n-grams, at least one of which must appear intact
in any match. Documents are scanned for exact n-grams, and only the words around a hit are compared
with the item, using Myers' bit-parallel edit distance ("A Fast Bit-Vector Algorithm for Approximate
String Matching Based on Dynamic Programming", 1999).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.llm.arrays import HashIndex, concat_ranges
from footfall.llm.batches import split_batches
from footfall.llm.columns import (
    document_key,
    join_lookup,
    text_or_empty,
    unique_column_name,
)
from footfall.llm.words import PhraseHashes, Words, split_normalized_words
from footfall.operators.joins import lookup_side
from footfall.sources.scratch import materialize

# The corpus is scanned once for each block of about this much benchmark text.
BLOCK_BYTES = 8 * 1024 * 1024

_MATCH_SCHEMA = "n_words long, distance long, end_word long"


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_line_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
    column: str = "leaks",
) -> DataFrame:
    """Add or replace an array of the `benchmark` items (`item_id`, `text`) found in each `text`.

    Words are compared ignoring case and punctuation. An item of n words matches if at most
    `error_rate * n` words must be inserted, deleted or replaced. Its lines with at least
    `min_line_words` words are also matched individually, as earlier cleaning may have removed the
    other lines.

    Each match contains `item_id`, `line` (null for the whole item), the passage's `n_words`, the
    minimum edit `distance`, and `end_word`, the exclusive end word offset of the first best match.
    Null or empty texts and items never match. IDs may be null or duplicated, duplicate items count
    once, and other columns are unchanged.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1")
    passages = _extract_passages(benchmark)
    num_blocks = math.ceil(
        (passages.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64(*passages.columns), lit(num_blocks))
    texts = documents.select(document_key().alias("key"), text_or_empty())
    block_matches = [
        _search_passage_block(
            texts, passages.filter(block_id == block), error_rate, min_line_words
        )
        for block in range(num_blocks)
    ]
    match_struct = struct(*block_matches[0].drop("key").columns)
    per_document = reduce(DataFrame.union, block_matches).groupBy("key")
    matches = per_document.agg(sort_array(collect_set(match_struct)).alias("leaks"))
    joined, match_column = join_lookup(documents, document_key(), matches, lookup_side)
    return joined.withColumn(
        column, coalesce(col(match_column)["leaks"], array())
    ).drop(match_column)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents in which `with_benchmark_matches` finds a match, preserving all columns."""
    match_column = unique_column_name(documents, "leaks")
    return (
        with_benchmark_matches(documents, benchmark, column=match_column)
        .filter(size(match_column) == 0)
        .drop(match_column)
    )


class PassageIndex:
    """An index of passage n-grams, hashed and sorted separately for each n-gram length."""

    def __init__(
        self, passages: Words, search_mask: np.ndarray, error_rate: float
    ) -> None:
        self.lengths = passages.counts
        self._starts = passages.offsets
        self._words = passages.hashes()
        self._budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)
        ngram_lengths = np.where(search_mask, self.lengths // (self._budgets + 1), 0)
        phrases = PhraseHashes(self._words)
        self._pieces = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]):
            selected = np.flatnonzero(ngram_lengths == length)
            passage_indices = np.repeat(selected, self._budgets[selected] + 1)
            ngram_offsets = length * concat_ranges(0, self._budgets[selected] + 1)
            hashes = phrases.of(self._starts[passage_indices] + ngram_offsets, length)
            order = np.argsort(hashes)
            self._pieces.append(
                (
                    length,
                    HashIndex(hashes[order]),
                    passage_indices[order],
                    ngram_offsets[order],
                )
            )

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return a (text index, passage index, distance, end word) row for each matching pair."""
        words = split_normalized_words(texts)
        hashes, best_matches = words.hashes(), {}
        for passage_idx, text_idx, start, end in self._stretches(
            words, PhraseHashes(hashes)
        ):
            pattern = self._words[
                self._starts[passage_idx] : self._starts[passage_idx + 1]
            ]
            distance, match_end = find_closest_match(
                pattern.tolist(), hashes[start:end].tolist()
            )
            if distance <= self._budgets[passage_idx]:
                match = distance, start + match_end - words.offsets[text_idx]
                best_matches[text_idx, passage_idx] = min(
                    match, best_matches.get((text_idx, passage_idx), match)
                )
        return np.array(
            [pair + match for pair, match in best_matches.items()], np.int64
        ).reshape(-1, 4)

    def _stretches(self, words: Words, phrases: PhraseHashes) -> list[list[int]]:
        """Return each passage's candidate spans around n-gram hits, merging overlapping spans."""
        hits = [np.empty((4, 0), np.int64)]
        for length, index, passage_indices, ngram_offsets in self._pieces:
            starts, _ = words.windows(length)
            window_idx, ngram_idx = index.find(phrases.of(starts, length))
            passage_idx = passage_indices[ngram_idx]
            text_idx = words.text_of(starts[window_idx])
            aligned_start = starts[window_idx] - ngram_offsets[ngram_idx]
            max_edits = self._budgets[passage_idx]
            start = np.maximum(aligned_start - max_edits, words.offsets[text_idx])
            end = np.minimum(
                aligned_start + self.lengths[passage_idx] + max_edits,
                words.offsets[text_idx + 1],
            )
            hits.append(np.stack([passage_idx, text_idx, start, end]))
        hits = np.hstack(hits)
        passage_idx, text_idx, start, end = hits[:, np.lexsort(hits[::-1])]
        is_boundary = np.ones(len(passage_idx) + 1, dtype=bool)
        is_boundary[1:-1] = (passage_idx[1:] != passage_idx[:-1]) | (
            start[1:] >= end[:-1]
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return np.column_stack(
            [passage_idx[is_first], text_idx[is_first], start[is_first], end[is_last]]
        ).tolist()


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the span's end.

    Bit i of each vertical mask encodes the delta from row i to row i + 1 of the dynamic programming
    matrix.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_bit) - bool(
            horizontal_neg & last_row_bit
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        best_match = min(best_match, (distance, end))
    return best_match


def _extract_passages(benchmark: DataFrame) -> DataFrame:
    """Return every benchmark item, plus the individual lines of multiline items."""
    items = benchmark.select(
        "item_id", lit(None).cast("int").alias("line"), text_or_empty()
    )
    multiline_items = items.filter(col("text").contains("\n"))
    lines = multiline_items.select("item_id", posexplode(split("text", "\n")))
    return items.union(lines).filter(col("text") != "").distinct()


def _search_passage_block(
    texts: DataFrame, passages: DataFrame, error_rate: float, min_line_words: int
) -> DataFrame:
    """Broadcast one block of passages, scan all texts for them, then destroy the broadcast."""
    broadcast_block = texts.sparkSession.sparkContext.broadcast(passages.toArrow())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, lines, passage_texts = (
            column.combine_chunks() for column in broadcast_block.value.columns
        )
        words = split_normalized_words(passage_texts)
        search_mask = lines.is_null().to_numpy(zero_copy_only=False) | (
            words.counts >= min_line_words
        )
        index = PassageIndex(words, search_mask, error_rate)
        for batch in split_batches(batches):
            text_idx, passage_idx, distance, end_word = index.search(batch["text"]).T
            columns = [
                batch["key"].take(text_idx),
                item_ids.take(passage_idx),
                lines.take(passage_idx),
            ]
            yield pa.record_batch(
                [*columns, index.lengths[passage_idx], distance, end_word], column_names
            )

    schema = StructType(
        [texts.schema[0], *passages.schema[:2], *StructType.fromDDL(_MATCH_SCHEMA)]
    )
    column_names = schema.names
    matches = materialize(texts.mapInArrow(scan, schema))
    broadcast_block.destroy()
    return matches
