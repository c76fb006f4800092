"""Tests that token counts match the SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import queries
from footfall.llm.token_counts import PieceCounter, with_token_counts
from tests.compare import assert_rows_equal, get_physical_plan, to_records
from tests.llm import corpus


@pytest.fixture(scope="module")
def model_file():
    return corpus.tokenizer_path(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return PieceCounter(Path(model_file).read_bytes())


def test_query_counts_tokens_for_all_documents_without_shuffle(
    spark, sample_data, library
):
    result = queries.token_counts(spark, sample_data)
    sizes = [
        (len(t.encode()), len(library.encode(t)))
        for t in corpus.sample_texts(sample_data)
    ]
    assert_rows_equal(
        result,
        [(n, size, count, count > 4096) for n, (size, count) in enumerate(sizes)],
    )
    assert "Exchange" not in get_physical_plan(result)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("aet ▁\n=-*"), min_size=1, max_size=8))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


@pytest.mark.parametrize("length", [255, 257, 30_000])
def test_counts_match_sentencepiece_for_long_runs_and_tied_ranks(
    counter, library, length
):
    word = corpus.generate_text(length, seed=1).replace(" ", "")[:length]
    texts = [word, "a" * length, " " * length + "end", "=" * length, "日本" * length]
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, library.encode(texts))
    )


def test_counts_tokens_for_edge_case_rows(spark, model_file, library):
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, corpus.generate_text(200_000, 2)]),
        (None, "no id"),
        (4, "one"),
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows), "n_tokens")
    records = to_records(with_token_counts(df, model_file))
    assert [row["n_tokens"] for row in records] == [
        len(library.encode(t or "")) for _, t in rows
    ]
    corpus.assert_extra_columns_preserved(records)
    assert with_token_counts(df.limit(0), model_file).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark, model_file, library):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    (row,) = with_token_counts(invalid_df, model_file).select("n_tokens").collect()
    assert row.n_tokens == len(library.encode("a\ufffdb"))
