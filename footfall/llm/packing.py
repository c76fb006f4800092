"""Pack documents into fixed-length training sequences with sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It
keeps the gaps (remaining capacity) of open sequences as varied as possible, so that most pieces
find an exact fit. The algorithm alone decides placement; pieces are ordered to help it close gaps.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from footfall.llm.batches import SHARING_BYTES, split_batches
from footfall.llm.columns import text_or_empty
from footfall.llm.token_ids import TokenEncoder

DEFAULT_CAPACITY = 2048

# Shards are packed independently, and each wastes at most a few sequences' worth of capacity.
PIECES_PER_SHARD = 16_384

# Maximum number of pieces the packer considers at once. A typical shard fits in one batch.
_PIECES_PER_BATCH = 4 * PIECES_PER_SHARD

# Only used to estimate the number of pieces before tokenization.
_BYTES_PER_TOKEN = 4


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and split documents with `cut_into_pieces`, then pack them with `pack_pieces`."""
    pieces = cut_into_pieces(documents, tokenizer_path, capacity, eos_id)
    return pack_pieces(pieces, estimate_num_shards(documents, capacity), capacity)


def estimate_num_shards(documents: DataFrame, capacity: int = DEFAULT_CAPACITY) -> int:
    """Estimate the shard count that gives about `PIECES_PER_SHARD` pieces per shard."""
    num_docs, total_bytes = documents.agg(
        F.count("*"), F.sum(octet_length("text"))
    ).first()
    num_pieces = num_docs + (total_bytes or 0) / (_BYTES_PER_TOKEN * capacity)
    return max(math.ceil(num_pieces / PIECES_PER_SHARD), 1)


def cut_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32); other columns are dropped. A null or empty text yields one piece
    containing only `eos_id`. Every row is a separate document, even if its ID is null or duplicated.
    """
    encoder = TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SHARING_BYTES):
            for rows, token_ids in encoder.encode(batch["text"]):
                yield _pieces(batch["doc_id"][rows], token_ids, capacity, eos_id)

    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    texts = documents.select("doc_id", text_or_empty())
    return texts.mapInArrow(
        tokenize_and_split, StructType([texts.schema[0], *piece_fields])
    )


def pack_pieces(
    pieces: DataFrame, shards: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, preserving other columns.

    Pieces are hash-partitioned into shards, which also shuffles the corpus. Ties are broken by
    `doc_id` and `piece`, so the result doesn't depend on the input partitioning. The packer only
    receives bounded batches of lengths, while the full rows stay in Spark's spillable buffers.
    """
    # Until a piece is placed, `sequence_id` holds the first sequence ID of its shard.
    shard_id = pmod(F.hash("doc_id", "piece", "length"), lit(shards))
    sharded = pieces.repartitionById(shards, shard_id).withColumn(
        "sequence_id", shard_id * 2**32
    )
    sorted_pieces = sharded.sortWithinPartitions(
        "sequence_id", "doc_id", "piece", "length"
    )

    @arrow_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        rows = (
            row
            for ids, lengths in batches
            for row in zip(ids.tolist(), lengths.tolist())
        )
        for first_id, shard_rows in groupby(rows, itemgetter(0)):
            packer = SumOfSquaresPacker(capacity, first_id)
            while lengths := [
                length for _, length in islice(shard_rows, _PIECES_PER_BATCH)
            ]:
                placements = packer.place_all(lengths)
                yield pa.StructArray.from_arrays(
                    list(placements), ["sequence_id", "offset"]
                )

    # Placement depends on the shard's other rows, so the optimizer must not filter or reorder them.
    placed = sorted_pieces.withColumn(
        "offset", place.asNondeterministic()("sequence_id", "length")
    )
    return placed.withColumns(
        {name: col("offset")[name] for name in ("sequence_id", "offset")}
    )


class SumOfSquaresPacker:
    """A greedy bin packer that minimizes the sum of squared open-sequence counts per gap size."""

    def __init__(self, capacity: int, first_id: int = 0) -> None:
        self._next_id = first_id
        self._capacity = capacity
        self._open: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a sequence is removed from, or added to, each gap size.
        # New sequences (whose gap is the capacity) and full sequences aren't counted.
        self._leaving = np.append(np.full(capacity, np.inf), 0)
        self._arriving = np.append(0, np.ones(capacity))

    def place_all(self, lengths: Sequence[int]) -> np.ndarray:
        """Place all pieces and return a (2, n) array of their sequence IDs and offsets.

        Pieces are placed longest first, except that a piece or pair of pieces that would exactly
        fill the gap left by the previous placement takes priority.
        """
        pending_by_length = defaultdict(list)
        for piece_idx, length in enumerate(lengths):
            pending_by_length[length].append(piece_idx)
        counts = np.bincount(lengths, minlength=self._capacity + 1)
        placements = np.empty((2, len(lengths)), np.int64)
        fill_length = None
        for longest in sorted(pending_by_length, reverse=True):
            while fill_length or counts[longest]:
                length = fill_length or longest
                sequence_id, offset = self.place(length)
                placements[:, pending_by_length[length].pop()] = sequence_id, offset
                counts[length] -= 1
                fill_length = _find_fill_length(
                    self._capacity - offset - length, counts
                )
        return placements

    def place(self, length: int) -> tuple[int, int]:
        """Place one piece and return its sequence ID and offset, breaking ties by tightest fit."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        remaining = int(np.argmin(self._leaving[length:] + self._arriving[:-length]))
        gap = remaining + length
        if gap == self._capacity:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        else:
            sequence_id = self._open[gap].pop()
            self._reprice(gap)
        if remaining:
            self._open[remaining].append(sequence_id)
            self._reprice(remaining)
        return sequence_id, self._capacity - gap

    def _reprice(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap] = 1 - 2 * count if count else np.inf
        self._arriving[gap] = 1 + 2 * count


def _find_fill_length(gap: int, counts: np.ndarray) -> int | None:
    """Return an available piece length that exactly fills the gap, alone or as part of a pair.

    Prefers a single piece, then the longer length of the most frequent pair. Returns None if
    neither exists.
    """
    if counts[gap]:
        return gap
    complement_counts = counts[gap::-1] - (2 * np.arange(gap + 1) == gap)
    pair_counts = counts[: gap + 1] * complement_counts
    return gap - int(pair_counts.argmax()) if pair_counts.any() else None


def _pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = lengths_to_row_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    buffers = (
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * token_ids.itemsize),
        pa.py_buffer(token_ids),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            ).cast(pa.binary()),
        }
    )
