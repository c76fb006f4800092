"""Tests that passage deduplication removes exactly the words covered by repeated n-grams."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.fm_index import FmIndex
from footfall.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_rows_equal, to_records
from tests.llm import corpus


def expected_deduplicated_words(texts, window):
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(tokenized, ngrams):
        removed = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed]


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.repeated_words(spark, sample_data)
    corpus.assert_equals_statement(
        result, "words_in_repeated_runs", documents=sample_data
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("1235", min_size=1, max_size=40), min_size=1), st.integers(1, 3)
)
def test_matching_statistics_match_brute_force(passages, occurrences):
    text = "".join(f"0{passage}" for passage in passages)
    symbols = np.array(list(map(int, text)))
    ends = np.arange(1, len(text) + 1)
    index = FmIndex(symbols, max(map(len, passages)))
    actual = index.matching_statistics(symbols, ends, np.full(len(ends), occurrences))
    counts = Counter(
        p[a:b] for p in passages for b in range(len(p) + 1) for a in range(b)
    )
    assert actual.tolist() == [
        sum(counts[text[a:b]] >= occurrences for a in range(b)) for b in ends
    ]


@pytest.mark.parametrize(
    ("window", "shard_passages"), [(35, 8192), (35, 3), (6, 100), (1, 64)]
)
def test_edge_case_texts_and_skewed_anchors_match_brute_force(
    spark, window, shard_passages
):
    rng = random.Random(window)
    shared_words = corpus.generate_text(90, seed=0).split()
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "same " * 300,
        "a b " * 18,
        "c " * 35,
        corpus.generate_text(40, 1) * 3,
    ]
    for seed in range(2, 80):
        start = rng.randrange(50)
        excerpt = " ".join(shared_words[start : start + rng.randrange(25, 45)])
        texts.append(
            f"{corpus.generate_text(seed % 20, seed)}\n{excerpt}\t{corpus.generate_text(9, -seed)}"
        )
    long_text = corpus.generate_text(20_000, seed=99)
    texts += [long_text, corpus.apply_random_edits(long_text, 400, seed=1)]

    result = remove_repeated_passages(
        corpus.documents(spark, enumerate(texts)), window, shard_passages
    )
    rows = sorted(to_records(result), key=lambda row: row["doc_id"])
    for row, text, expected in zip(
        rows, texts, expected_deduplicated_words(texts, window), strict=True
    ):
        assert (row["text"] or "").encode().split() == expected
        assert (
            row["n_words"]
            == len((text or "").encode().split())
            == len(expected) + row["n_removed"]
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["spans"]
        )
        assert row["n_removed"] or row["text"] == text


def test_preserves_whitespace_and_reports_spans_with_null_and_duplicate_ids(spark):
    rows = [(1, "x\n\na b  c\ny"), (1, "a b c"), (None, "p q r s"), (None, "z")]
    rows += [(2, "k l m")] * 2
    df = corpus.with_clashing_columns(corpus.documents(spark, rows), "spans")
    result = remove_repeated_passages(df, window=3)
    full_span = [{"start": 0, "end": 3}]
    expected = [
        (1, "x\n\ny", [{"start": 1, "end": 4}]),
        (1, "", full_span),
        *[(2, "", full_span)] * 2,
    ]
    unchanged = [(None, "p q r s", []), (None, "z", [])]
    assert_rows_equal(result.select("doc_id", "text", "spans"), expected + unchanged)
    corpus.assert_extra_columns_preserved(to_records(result))
    assert remove_repeated_passages(df.limit(0)).collect() == []
