"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Lookup tables marking which byte values are part of a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Matches a character from a script written without spaces, or non-ASCII punctuation.
_STANDALONE_CHAR_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN\x00-\x7f]"
)

_HASH_BASE = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array(
    [256**num_bytes - 1 for num_bytes in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` has the words `offsets[t]:offsets[t + 1]`.

    In `data`, text `t` begins at `text_starts[t]` and is followed by one separator space.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words, in order, as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return from_utf8_bytes(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        sizes = self.ends - self.starts
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sums = uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
        sums += sizes.view(np.uint64) * _HASH_BASE

        long_words = np.flatnonzero(sizes > 8)
        num_blocks = (sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, num_blocks)
        byte_offsets = 8 * concat_ranges(1, num_blocks)
        tail_blocks = uint64_view[self.starts[word_ids] + byte_offsets]
        tail_blocks &= _PREFIX_MASKS[np.minimum(sizes[word_ids] - byte_offsets, 8)]
        np.add.at(
            sums,
            word_ids,
            mix64(tail_blocks + byte_offsets.view(np.uint64) * _HASH_BASE),
        )
        return mix64(sums)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word n-gram within a text, and per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def text_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_ids, side="right") - 1


class PhraseHashes:
    """Constant-time polynomial hashing of any n-gram, using prefix sums of the word hashes."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * _powers(_HASH_BASE, len(word_hashes)), out=self._sums[1:]
        )
        self._shifts = _powers(pow(_HASH_BASE, -1, 2**64), len(self._sums))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the phrases that start at the given word indices."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    return _runs(texts, _NOT_SPACE)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, ignoring whitespace and punctuation.

    In scripts that are written without spaces, each character is a word.
    """
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _STANDALONE_CHAR_PATTERN, r" \1 "
    )
    return _runs(spaced, _LETTER_OR_DIGIT)


def dictionary_encode(strings: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings across all arrays, and each string's dictionary index."""
    chunks = pa.chunked_array(strings, pa.large_string()).dictionary_encode().chunks
    if not chunks:
        return pa.array([], pa.large_string()), np.empty(0, np.int32)
    return chunks[-1].dictionary, np.concatenate([chunk.indices for chunk in chunks])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of UTF-8 bytes. The input must not contain nulls."""
    _, offsets, data = texts.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of code points. The input must not contain nulls."""
    utf32 = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of `to_utf8_bytes`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _runs(texts: pa.Array, word_byte_table: bytes) -> Words:
    data, text_starts = to_utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), dtype=bool)
    bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
