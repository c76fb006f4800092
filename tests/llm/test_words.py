"""Tests for the word splitting, hashing and batching helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.batches import iter_text_slices, rebatch_by_key
from footfall.llm.words import PhraseHashes, split_normalized_words, split_words

TEXTS = st.lists(st.text("abcdefgh\x00é日 \t\n\u00a0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_regex_reference_and_hash_uniquely(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    all_words = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_phrase_hash_depends_on_word_order_but_not_position():
    hashes = [
        PhraseHashes(split_words(pa.array([text])).hashes()).of(np.array([start]), 3)[0]
        for text, start in [("a b c", 0), ("x y a  b\nc z", 2), ("a c b", 0)]
    ]
    assert hashes[0] == hashes[1] != hashes[2]


def test_normalization_lowercases_and_strips_punctuation_in_any_script():
    words = split_normalized_words(pa.array(["“ÉLAN”—it's 42,日本!"]))
    assert words.strings().to_pylist() == ["élan", "it", "s", "42", "日", "本"]


def test_slices_cover_all_texts_including_oversized_ones():
    texts = pa.array(["a" * 4, "", "b" * 100, "c", "d"])
    assert list(iter_text_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_text_slices(texts[:0])) == []


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 2, 2], [2], [2, 3, 4, 5, 5], [6])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 2)
    ]
    assert rebatched == [[1, 2, 2, 2, 2], [3, 4], [5, 5], [6]]
