"""Tests for each corpus pipeline stage on typical and edge-case inputs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from footfall.llm import queries
from footfall.sources.parquet import overwrite_table
from tests.compare import make_df, to_records
from tests.llm import corpus

CORPUS_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_ITEM = corpus.generate_text(25, seed=-1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write documents with a shared footer: 0-19 have a synthetic toxic phrase, 20-59 are clean."""
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        corpus.generate_text(60, n) + " grok blarg" * (n < 20) + "\nSee our terms."
        for n in range(60)
    ]
    tables = {
        "documents": make_df(
            spark, [(n, t, f"site{n}") for n, t in enumerate(texts)], CORPUS_SCHEMA
        ),
        "labels": make_df(
            spark, [(n, int(n < 20)) for n in range(60)], "doc_id long, toxic int"
        ),
        "benchmark": make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, data_dir, tmp_path):
    extra_rows = [
        *(
            (doc_id, corpus.generate_text(40, 80), f"site{doc_id}")
            for doc_id in range(80, 100)
        ),
        (101, corpus.generate_text(60, 25) + " again", "a"),
        (
            102,
            f"{corpus.generate_text(40, 102)} {corpus.apply_random_edits(BENCHMARK_ITEM, 2, seed=1)}",
            "a",
        ),
        *[(103, corpus.generate_text(40, 103), None)] * 2,
        (104, None, None),
        (105, "", "a"),
        (106, corpus.generate_text(50_000, 106), "a"),
        (None, corpus.generate_text(40, 107), "a"),
    ]
    df = queries.read_table(spark, data_dir, "documents").union(
        make_df(spark, extra_rows, CORPUS_SCHEMA)
    )
    df = corpus.with_clashing_columns(df, "score", "n_lines", "kept", "leaks", "offset")
    drops_by_stage = [range(20), [], [*range(81, 100), 101, 103], [102]]
    stages = corpus_pipeline.STAGES
    ids = Counter(row["doc_id"] for row in to_records(df))
    for (name, stage), dropped_ids in zip(stages, drops_by_stage):
        dtypes, df = df.dtypes, overwrite_table(
            stage(spark, df, data_dir), f"{tmp_path}/{name}"
        )
        ids -= Counter(dropped_ids)
        assert (
            Counter(row["doc_id"] for row in to_records(df)) == ids
            and df.dtypes == dtypes
        )
    corpus.assert_extra_columns_preserved(
        to_records(df), "score", "n_lines", "kept", "leaks", "offset"
    )
    assert df.filter(col("text").contains("terms")).isEmpty()
    pieces_df = stages[-1][1](spark, df, data_dir)
    assert (
        Counter(row["doc_id"] for row in to_records(pieces_df.filter("piece = 0")))
        == ids
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, [], CORPUS_SCHEMA), data_dir).collect() == []


def test_run_packs_clean_documents(spark, data_dir):
    pieces = to_records(corpus_pipeline.run(spark, data_dir))
    assert sorted(piece["doc_id"] for piece in pieces) == list(range(20, 60))
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in pieces)
