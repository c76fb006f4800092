"""Encode texts as token ids using a `tokenizers` file, encoding each distinct word only once."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from footfall.llm.batches import map_slices, iter_text_slices
from footfall.llm.merging import MergeRules
from footfall.llm.words import to_code_points, dictionary_encode, split_words

# Trailing punctuation is encoded separately, which greatly reduces the number of distinct words.
_CLOSING_PUNCTUATION = r"([a-zA-Zà-öø-ÿ])([.,;:!?])"

# A tokenizer is assumed to ignore whitespace if it encodes this the same whole and word by word.
_PROBE_TEXT = " One two,  three.\n\tFour: it's 56; (seven)?! Élan... a.b c,d Unheardof Слово ΟΔΟΣ\r\n"

# Latin, Greek and Cyrillic letters are below this code point, and no two of them combine.
_PLAIN_LETTERS_END = 0x500


class TokenEncoder:
    """Encodes whole texts without added special tokens, truncation or padding.

    A BPE tokenizer that ignores whitespace is applied to the distinct words of a batch, which is
    several times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(self._tokenizer.to_str())["model"]
        self._by_word = (
            model["type"] == "BPE" and not model["continuing_subword_prefix"]
        )
        if self._by_word:
            self._learn_plain_words(model)
            ((_, probe_ids),) = self.encode(pa.array([_PROBE_TEXT]))
            self._by_word = probe_ids == self._ask_library(pa.array([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield consecutive row slices of `texts` with the token ids of each text in the slice."""
        slices = list(iter_text_slices(texts))
        if not self._by_word:
            yield from ((rows, self._ask_library(texts[rows])) for rows in slices)
            return
        chunks = [_words(texts[rows]) for rows in slices]
        distinct_words, indices = dictionary_encode([words for words, _ in chunks])
        token_ids_by_word = map_slices(self._encode_words, distinct_words)
        for rows, (words, offsets) in zip(slices, chunks, strict=True):
            chunk_indices, indices = np.split(indices, [len(words)])
            yield rows, _concat_selected_lists(
                token_ids_by_word, chunk_indices, offsets
            )

    def _learn_plain_words(self, model: dict) -> None:
        """Load the BPE merge rules and precompute the initial symbol ids for each plain letter."""
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._rules = MergeRules(
            (vocab[left], vocab[right], vocab[left + right], rank)
            for rank, (left, right) in enumerate(model["merges"])
        )
        self._at_word_end, ids_by_code_point = (
            np.zeros(max(vocab.values()) + 1, np.int32),
            [],
        )
        for character in map(chr, range(_PLAIN_LETTERS_END)):
            is_plain = (
                character.isalpha() and len(self._pre_tokens(f"a{character}a")) == 1
            )
            symbols = "".join(self._pre_tokens(character)) if is_plain else ""
            if not all(
                symbol in vocab and symbol + suffix in vocab for symbol in symbols
            ):
                symbols = ""
            ids_by_code_point.append([vocab[symbol] for symbol in symbols])
            self._at_word_end[ids_by_code_point[-1]] = [
                vocab[symbol + suffix] for symbol in symbols
            ]
        self._spellings = pa.array([*ids_by_code_point, []], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain-letter words with vectorized merges; fall back to `tokenizers` for the rest."""
        code_points, offsets = to_code_points(words)
        is_unmapped = (
            np.diff(self._spellings.offsets.to_numpy()).take(code_points, mode="clip")
            == 0
        )
        is_plain = row_sums(is_unmapped, offsets) == 0

        word_symbols = _concat_selected_lists(
            self._spellings, *to_code_points(words.filter(is_plain))
        )
        symbols = word_symbols.values.to_numpy().copy()
        offsets = word_symbols.offsets.to_numpy()
        symbols[offsets[1:] - 1] = self._at_word_end[symbols[offsets[1:] - 1]]
        token_ids, lengths = self._rules.apply(symbols, np.diff(offsets))

        plain_encodings = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), token_ids
        )
        all_encodings = pa.concat_arrays(
            [plain_encodings, self._ask_library(words.filter(~is_plain))]
        )
        return all_encodings.take(
            np.where(
                is_plain,
                np.cumsum(is_plain),
                len(plain_encodings) + np.cumsum(~is_plain),
            )
            - 1
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        token_ids = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(
        pc.replace_substring_regex(texts, _CLOSING_PUNCTUATION, r"\1 \2")
    )
    return words.strings(), words.offsets


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather and concatenate the lists referenced by each row of the ragged array `indices`."""
    list_offsets = lists.offsets.to_numpy()
    starts = list_offsets[indices]
    lengths = list_offsets[indices + 1] - starts
    values = lists.values.to_numpy()[concat_ranges(starts, lengths)]
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths)[offsets], values)
