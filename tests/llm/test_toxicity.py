"""Tests for the toxicity classifier: held-out accuracy, sparsity and label leakage."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from footfall.llm import queries
from footfall.llm.toxicity import (
    FtrlProximal,
    Training,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.compare import assert_rows_equal, assert_frames_equal, make_df, to_records
from tests.llm import corpus


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def generate_comment(doc_id):
    """Generate a synthetic comment that is toxic only if "grok" closely precedes "blarg"."""
    pair = ["grok", "blarg"] if doc_id % 4 == 0 else ["blarg", "grok"]
    filler = corpus.generate_text(random.Random(doc_id).randint(1, 2), -doc_id)
    return f"{corpus.generate_text(30, doc_id)} {pair[0]} {filler} {pair[1]}"


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    texts = [(doc_id, generate_comment(doc_id)) for doc_id in range(600)] + [
        (600, None),
        (None, "no id"),
    ]
    edge_case_labels = [(None, 1), (5, None), (0, 0), (600, 0), (700, 1)]
    input_dfs = corpus.documents(spark, texts * 2), labels(
        spark, label_rows + edge_case_labels
    )
    documents_df, labels_df = map(
        corpus.with_clashing_columns, input_dfs, ("toxic", "text")
    )
    return train_toxicity(
        documents_df, labels_df, Training(max_examples=500, shard_bytes=40_000)
    )


def test_classifier_is_accurate_on_held_out_documents(spark, large_data):
    scores_df = queries.toxicity_scores(spark, large_data)
    rows = to_records(
        scores_df.join(queries.read_table(spark, large_data, "labels"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    clean_scores, toxic_scores = (
        np.array(
            [row["score"] for row in rows if row["held_out"] and row["toxic"] == label]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.7).mean() > 0.92 and (clean_scores >= 0.7).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    scores_df = queries.toxicity_scores(spark, sample_data)
    flipped = (
        when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic")).alias("toxic")
    )
    labels_df = queries.read_table(spark, sample_data, "labels").join(
        scores_df, "doc_id"
    )
    labels_df.select("doc_id", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    assert_frames_equal(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


def test_learns_skip_grams_with_sparse_weights(spark, model):
    unseen_df = corpus.documents(
        spark, [(doc_id, generate_comment(doc_id)) for doc_id in range(1000, 1100)]
    )
    clean_df = drop_toxic(unseen_df, model, threshold=0.7).select("doc_id")
    assert_rows_equal(
        clean_df, [(doc_id,) for doc_id in range(1000, 1100) if doc_id % 4]
    )
    assert len(model.weights) < 100


def test_distinguishes_toxic_stem_from_benign_words_with_same_prefix(spark):
    def make_document(doc_id):
        """Build a row with an inflection of the synthetic toxic stem "grokbl" or benign "grokna"."""
        stem = "grokna" if doc_id % 4 else "grokbl"
        return (
            doc_id,
            f"{corpus.generate_text(30, doc_id)} {stem}{corpus.generate_text(1, -doc_id)}",
        )

    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)])
    model = train_toxicity(
        corpus.documents(spark, map(make_document, range(400))), labels_df
    )
    clean_df = drop_toxic(
        corpus.documents(spark, map(make_document, range(400, 500))), model, 0.7
    )
    assert_rows_equal(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id in range(400, 500) if doc_id % 4],
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, corpus.generate_text(200_000, 1)]),
        (None, "one"),
        (4, "one"),
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows), "score")
    scores = [row["score"] for row in to_records(with_toxicity(df, model))]
    assert all(0 <= score < 0.7 for score in scores)
    assert scores[0] == scores[1] and scores[4] == scores[-1] == scores[-2]
    corpus.assert_extra_columns_preserved(
        to_records(drop_toxic(df, model, 0.7)), "score"
    )
    assert with_toxicity(df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.2)]
)
def test_trains_with_no_labels_or_single_class(spark, known, low, high):
    df = corpus.documents(spark, [(1, ""), (2, "some words")])
    scores_df = with_toxicity(df, train_toxicity(df, labels(spark, known)))
    assert all(low <= row.score <= high for row in scores_df.collect())


def test_first_ftrl_update_matches_hand_computed_weights():
    learner = FtrlProximal(l1=np.array([0.25, 0.25, 1.0]), l2=0.5, learning_rate=2.0)
    learner.learn(np.array([0, 1, 2]), np.array([1.0, 4.0, 1.0]), label=1, weight=1.0)
    assert learner.weights() == pytest.approx([0.25 / 1.25, 1.75 / 2.0, 0.0])
