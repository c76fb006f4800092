"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.minhash import MinHasher, SimilarityConfig, compute_min_matches
from footfall.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal, make_df, to_records, settings
from tests.llm import corpus

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.near_duplicate_documents(spark, sample_data)
    corpus.assert_equals_statement(result, "near_copy_groups", documents=sample_data)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    words = corpus.generate_text(101, seed=1).split()
    long_text = corpus.generate_text(30_000, seed=2)
    other_words = corpus.generate_text(101, seed=3).split()
    at_threshold = (words, words[:81])
    below_threshold = (other_words, other_words[:80])
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        "ONE",
        "TWO words",
        "élan",
        "Élan",
        long_text,
        long_text + " more",
    ]
    df = corpus.documents(
        spark, enumerate([*texts, *map(" ".join, at_threshold + below_threshold)])
    )
    result = find_near_duplicate_groups(
        corpus.with_clashing_columns(df, "kept"), BIGRAM_SIMILARITY
    )
    corpus.assert_equals_statement(result, "near_copy_groups", documents=df)


def test_splitting_buckets_preserves_components(spark):
    rng = random.Random(4)
    texts = [corpus.generate_text(120, seed) for seed in range(2)]
    for seed in range(250):
        texts.append(
            corpus.apply_random_edits(rng.choice(texts[:12]), rng.randrange(5), seed)
        )
    rng.shuffle(texts)
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    expected = corpus.brute_force_components(
        range(len(texts)),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    assert 10 < len(set(expected.values())) < 100

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_near_duplicate_groups(
            corpus.documents(spark, enumerate(texts)), block=4
        )
        assert_rows_equal(result.select("doc_id", "component_id"), expected.items())


def test_handles_null_and_duplicate_ids(spark):
    text1, text2, text3 = (corpus.generate_text(60, seed) for seed in range(3))
    rows = [
        ("b", text1),
        ("b", text1),
        ("b", text2),
        ("a", text2 + " x"),
        (None, text1),
        ("c", text3),
    ]
    rows += [("d", text3), ("d", text1), ("e", "other words")]
    result = find_near_duplicate_groups(
        make_df(spark, rows, "doc_id string, text string")
    )
    assert_rows_equal(
        result.drop("n_shingles"),
        [
            *((doc_id, "a", doc_id == "a") for doc_id in "abbbcdd"),
            (None, None, True),
            ("e", "e", True),
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text1 = corpus.generate_text(60, seed=1)
    text2 = corpus.generate_text(60, seed=2)
    expected = [(1, text1), (4, text2), (5, None), (6, None), (7, ""), (None, text1)]
    rows = [*expected, (2, text1), (3, text1 + " more"), (4, text2)]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows), "kept")
    result = drop_near_duplicates(df)
    corpus.assert_extra_columns_preserved(to_records(result), "kept")
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "survivors"), [(160, 300), (90, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    hasher = MinHasher(SimilarityConfig(shingle_words=1))
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(300)
        for size in (200, shared)
    ]
    signatures = hasher.signatures(*hasher.shingles(pa.array(texts)))
    assert len(hasher.plausible(signatures, np.arange(600).reshape(-1, 2))) == survivors


def test_min_matches_agrees_with_numerically_integrated_posterior():
    rates = np.linspace(0, 1, 200_001)
    min_matches = compute_min_matches(64, 0.8, 1e-4)
    densities = [
        rates**k * (1 - rates) ** (64 - k) for k in (min_matches - 1, min_matches)
    ]
    below, above = (
        density[rates >= 0.8].sum() / density.sum() for density in densities
    )
    assert below < 1e-4 <= above


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHasher(SimilarityConfig(threshold=0))
