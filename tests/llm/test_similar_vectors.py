"""Tests that the vector range join finds the same pairs as a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.similar_vectors import PivotPartitioner, similar_vector_groups
from tests.compare import assert_rows_equal, make_df
from tests.llm import corpus


def embeddings(spark, rows, element_type="float"):
    return make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.near_duplicate_embeddings(spark, sample_data)
    corpus.assert_equals_statement(
        result, "close_vector_groups", embeddings=sample_data
    )


@pytest.mark.parametrize(("width", "block"), [(3, 4096), (6, 16), (32, 50)])
def test_finds_pairs_across_cells_and_tiles(spark, width, block):
    rng = np.random.default_rng(width)
    random_vectors = rng.normal(size=(20 if width == 3 else 400, width))
    cluster = random_vectors[0] + rng.normal(scale=0.3, size=(200, width))
    vectors = rng.permutation(
        [*random_vectors, *cluster, *[cluster[0]] * 100, cluster[1] * 4]
    ).tolist()
    invalid = [
        [value, *[1.0] * (width - 1)] for value in (None, math.nan, math.inf, -math.inf)
    ]
    df = embeddings(spark, enumerate(vectors + [None, [0.0] * width, *invalid] * 2))
    result = similar_vector_groups(
        corpus.with_clashing_columns(df, "kept"), block=block
    )
    corpus.assert_equals_statement(result, "close_vector_groups", embeddings=df)


def test_handles_mixed_dimensions_extreme_magnitudes_and_edge_case_ids(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, -0.0]), (4, [1e300, 1e299]), (6, [1e-300, 0.0])]
    rows += [
        (None, [1.0, 0.0]),
        (7, [1.0, 0.0, 0.0]),
        (8, [2.0, 0.1, 0.0]),
        (9, []),
        (10, [1.0]),
    ]
    assert_rows_equal(
        similar_vector_groups(embeddings(spark, rows, "double")),
        [(4, 3, 4, True), (5, 3, 4, False), (5, 3, 4, False), (6, 3, 4, False)]
        + [(None, 0, None, True), (7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True)]
        + [(10, 0, 10, True)],
    )
    assert similar_vector_groups(embeddings(spark, [])).collect() == []


def test_only_vectors_near_a_boundary_are_replicated():
    partitioner = PivotPartitioner(np.eye(2), max_distance=0.2)
    assignments = partitioner.visits(
        pa.array([[1.0, 0.1], [0.1, 1.0], [1.0, 0.9], [0.9, 1.0]])
    ).to_pylist()
    assert [[entry["cell"] for entry in row] for row in assignments] == [
        [0],
        [1],
        [0],
        [0, 1],
    ]
