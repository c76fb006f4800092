"""Exact token counts for a SentencePiece BPE model, using vectorized merges on batches of words."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import lengths_to_offsets, row_sums
from footfall.llm.batches import SHARING_BYTES, map_slices, iter_text_slices
from footfall.llm.columns import text_or_empty
from footfall.llm.merging import NO_MERGE, MergeRules
from footfall.llm.words import (
    to_utf8_bytes,
    to_code_points,
    dictionary_encode,
    from_utf8_bytes,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_FIRST_OF_UTF8_WIDTH = (0, 0x80, 0x800, 0x10000)


def with_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add `n_tokens`, the number of token ids SentencePiece would produce for the full `text`.

    BOS and EOS tokens are not counted, and a null or empty text has 0 tokens. Rows are processed
    independently without a shuffle, so ids may be duplicated or null. An existing `n_tokens` is
    replaced; other columns are preserved. Executors do not need access to `model_file`.
    """
    counter = PieceCounter(Path(model_file).read_bytes())

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield map_slices(counter.count, texts, SHARING_BYTES)

    return documents.withColumn("n_tokens", count_tokens(text_or_empty()))


class PieceCounter:
    """Counts tokens for a BPE model with byte fallback whose pieces don't span words."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in piece_ids],
            return_inverse=True,
        )
        self._rules = MergeRules(
            (
                vocab[piece[:split_idx]],
                vocab[piece[split_idx:]],
                piece_id,
                ranks[piece_id],
            )
            for piece, piece_id in vocab.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in vocab and piece[split_idx:] in vocab
        )
        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._symbol_of = np.full(max(code_point_to_id) + 2, NO_MERGE, np.int32)
        self._symbol_of[list(code_point_to_id)] = list(code_point_to_id.values())

        probe_text = "".join(list(vocab)[::8]) + "\U0010fffd"
        if self.count(pa.array([probe_text]))[0].as_py() != len(
            processor.encode(probe_text)
        ):
            raise ValueError(
                "The model must be BPE with byte fallback, and split at spaces"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        chunks = [self._pre_tokens(texts[rows]) for rows in iter_text_slices(texts)]
        distinct_pre_tokens, indices = dictionary_encode(
            [pre_tokens for pre_tokens, _ in chunks]
        )
        token_counts = map_slices(
            self._count_pre_tokens, distinct_pre_tokens
        ).to_numpy()
        pre_tokens_per_text = [
            count for _, chunk_counts in chunks for count in chunk_counts
        ]
        return pa.array(
            row_sums(token_counts[indices], lengths_to_offsets(pre_tokens_per_text))
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens (words with their leading spaces) and their count per text."""
        normalized = pa.array(self._library.normalize(texts.to_pylist()), pa.string())
        data, text_starts = to_utf8_bytes(
            pc.replace_substring(normalized, SPACE_MARK, " ")
        )
        is_start = np.zeros(len(data) + 1, dtype=bool)
        is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        return from_utf8_bytes(data, starts), np.diff(
            np.searchsorted(starts, text_starts)
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(pre_tokens)
        symbols = self._symbol_of.take(code_points, mode="clip")
        # Byte fallback: an out-of-vocabulary character becomes one token per UTF-8 byte.
        symbols_per_char = np.where(
            symbols == NO_MERGE, np.digitize(code_points, _FIRST_OF_UTF8_WIDTH), 1
        )
        return pa.array(
            self._rules.apply(
                np.repeat(symbols, symbols_per_char),
                row_sums(symbols_per_char, offsets),
            )[1]
        )
