"""Exact cosine similarity range join on embeddings, using pivot-based partitioning.

For unit vectors, a minimum cosine is equivalent to a maximum distance. Each vector is assigned to
the cell of its nearest pivot (its home cell) and replicated to cells where the triangle inequality
cannot rule out a neighbour. Cells are then joined independently, with large cells split into tiles.
See Das Sarma et al., "ClusterJoin" (2014). Pruning depends on the data: unclustered vectors have to
be replicated to most cells.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    inline,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.columns import index_range, evaluate_once
from footfall.llm.links import find_component_roots, merge_components, with_components
from footfall.operators.joins import join_salted
from footfall.operators.partitions import repartition_for_compute
from footfall.sources.scratch import materialize

# A tile compares about this many build-side vectors with twice as many probe-side vectors.
BLOCK_VECTORS = 4096

# Bounds on the number of pivots, which is chosen so that a cell holds about half a block.
MIN_PIVOTS, MAX_PIVOTS = 16, 2048

# Added to every distance bound; well above any floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-6

_ROW_BATCH_SIZE = 256
_CELL_ASSIGNMENTS_TYPE = "array<struct<cell: long, distance: double, home: boolean>>"


def similar_vector_groups(
    embeddings: DataFrame, min_cosine: float = 0.9, block: int = BLOCK_VECTORS
) -> DataFrame:
    """Group similar vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if their `embedding` values have the same dimension and a double-precision
    cosine similarity of at least `min_cosine`. `component_id` is the smallest id in the connected
    component. A vector that is null, empty or zero, or has a null or non-finite element, has no
    links. A row with a null id also has no links; it is kept and has a null component. Duplicate
    rows are linked to each other, and rows that share an id share a component.
    """
    if not -1 <= min_cosine <= 1 - _DISTANCE_TOLERANCE:
        raise ValueError("The least cosine must be at least -1 and below 1")
    keyed_rows = embeddings.select(
        "vec_id", "embedding", evaluate_once(_vector_key()).alias("key")
    )
    rows_by_vector = keyed_rows.filter(col("key").isNotNull()).groupBy(
        "key", "embedding"
    )
    distinct_vectors = rows_by_vector.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    replicated = _replicate_to_tiles(materialize(distinct_vectors), min_cosine, block)
    schema = replicated.select(
        "key", "node", col("node").alias("root"), "copies"
    ).schema
    tiles = repartition_for_compute(replicated, "tile").groupBy("tile")
    matches = materialize(
        tiles.applyInArrow(lambda tile: _join_tile(tile, min_cosine), schema)
    )

    # Match counts include the vector's own copies, so subtract one for the self-match.
    link_counts = matches.groupBy("key", "node").agg(
        (F.sum("copies") - 1).alias("n_links")
    )
    keyed_rows = keyed_rows.drop("embedding")
    keyed_rows = materialize(
        join_salted(
            keyed_rows, materialize(link_counts), ["key"], "left", spread_by="vec_id"
        )
    )
    edges = matches.select("node", "root").union(keyed_rows.select("vec_id", "node"))
    with_counts = keyed_rows.select(
        "vec_id", coalesce("n_links", lit(0)).alias("n_links")
    )
    return with_components(with_counts, "vec_id", find_component_roots(edges))


class PivotPartitioner:
    """Assigns each vector to its home cell and to the other cells it must be replicated to."""

    def __init__(self, pivots: np.ndarray, max_distance: float) -> None:
        self._vectors = pivots
        self._max_distance = max_distance
        self._apart = _pairwise_distances(pivots, pivots) + _DISTANCE_TOLERANCE
        # Replicate in only one direction per cell pair; each cell targets about half of the others.
        source_cell, target_cell = np.indices(self._apart.shape, sparse=True)
        self._sends = (source_cell < target_cell) == (
            (source_cell + target_cell) % 2 == 0
        )

    def visits(self, embeddings: pa.ListArray) -> pa.ListArray:
        """Return each vector's cells. Vectors not of the pivots' dimension share a fallback cell."""
        n_pivots, dim = self._vectors.shape
        dim_matches = embeddings.value_lengths().to_numpy() == dim
        distances = np.zeros((len(embeddings), n_pivots + 1))
        home_cell = np.full(len(embeddings), n_pivots)
        is_assigned = np.zeros(distances.shape, dtype=bool)

        pivot_dist = _pairwise_distances(
            _normalize_vectors(embeddings.filter(dim_matches), dim), self._vectors
        )
        home_dist, home_cell[dim_matches], distances[dim_matches, :-1] = (
            pivot_dist.min(1, keepdims=True),
            pivot_dist.argmin(1),
            pivot_dist,
        )
        # By the triangle inequality, pivot_dist - home_dist <= 2 * max_distance for any cell with a
        # neighbour. In Euclidean space this tightens by the factor _apart / (pivot_dist + home_dist).
        pruning_bound = 2 * self._max_distance * self._apart[home_cell[dim_matches]]
        is_assigned[dim_matches, :-1] = (
            (pivot_dist - home_dist) * (pivot_dist + home_dist) <= pruning_bound
        ) & self._sends[home_cell[dim_matches]]
        is_assigned[np.arange(len(home_cell)), home_cell] = True

        row, cell = np.nonzero(is_assigned)
        fields = {
            "cell": cell.copy(),
            "distance": distances[is_assigned],
            "home": cell == home_cell[row],
        }
        assignments = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_assigned.sum(axis=1)), assignments
        )


def _replicate_to_tiles(vectors: DataFrame, min_cosine: float, block: int) -> DataFrame:
    """Replicate each vector to the build or probe side of every tile that needs it.

    A cell's build side ("host") holds its home vectors; its probe side ("guest") holds those plus
    the replicas from other cells. Both sides are hash-partitioned into blocks, and every pair of a
    build block and a probe block forms a tile.
    """
    max_distance = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(
        _sample_pivots(vectors, block)
    )

    @arrow_udf(_CELL_ASSIGNMENTS_TYPE)
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        partitioner = PivotPartitioner(broadcast_pivots.value, max_distance)
        for batch in batches:
            starts = range(0, len(batch), _ROW_BATCH_SIZE)
            yield pa.concat_arrays(
                [
                    partitioner.visits(batch.slice(start, _ROW_BATCH_SIZE))
                    for start in starts
                ]
            )

    with_cells = materialize(vectors.withColumn("visits", assign_cells("embedding")))
    assignments = with_cells.select(*vectors.columns, inline("visits"))
    # Small enough to broadcast: one row per pivot, plus one for the fallback cell.
    cell_stats = assignments.groupBy("cell").agg(
        F.max(when(col("home"), col("distance"))).alias("radius"),
        ceil(count_if("home") / block).alias("host_blocks"),
        ceil(count("*") / (2 * block)).alias("guest_blocks"),
    )
    assignments = assignments.join(broadcast(cell_stats), "cell")
    assignments = assignments.filter(col("distance") <= col("radius") + max_distance)

    def assign_tile(build_block: Column, probe_block: Column, is_build: bool) -> Column:
        tile_id = xxhash64("cell", size("embedding"), build_block, probe_block)
        return struct(tile_id.alias("tile"), lit(is_build).alias("host"))

    n_build_blocks, n_probe_blocks = (
        col(name) for name in ("host_blocks", "guest_blocks")
    )
    own_build_block = pmod("key.high", n_build_blocks)
    own_probe_block = pmod("key.low", n_probe_blocks)
    probe_tiles = transform(
        index_range(n_build_blocks),
        lambda block_idx: assign_tile(block_idx, own_probe_block, False),
    )
    build_tiles = transform(
        index_range(n_probe_blocks),
        lambda block_idx: assign_tile(own_build_block, block_idx, True),
    )
    tiles = when(col("home"), concat(probe_tiles, build_tiles)).otherwise(probe_tiles)
    return assignments.select(*vectors.columns, "home", inline(tiles))


def _sample_pivots(vectors: DataFrame, block: int) -> np.ndarray:
    """Sample pivots of the most common dimension. Random sampling gives dense regions more cells."""
    n_pivots = min(max(2 * vectors.count() // block, MIN_PIVOTS), MAX_PIVOTS)
    sample = [
        row[0] for row in vectors.orderBy("key").select("embedding").take(n_pivots)
    ] or [[1.0]]
    dim = Counter(map(len, sample)).most_common(1)[0][0]
    return _normalize_vectors(
        pa.array([vector for vector in sample if len(vector) == dim]), dim
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched vector's count of matching rows and its component root within the tile.

    The root is the smallest connected node. Two vectors with the same home cell are compared twice,
    once with each on the probe side, so only the probe side counts those matches.
    """
    tile = tile.sort_by("node").combine_chunks()
    embeddings = tile["embedding"].chunk(0)
    vectors = _normalize_vectors(embeddings, len(embeddings[0]))
    copy_counts, is_build, is_home = (
        tile[name].to_numpy() for name in ("copies", "host", "home")
    )
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    build_matrix = vectors[is_build].T
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for probe_batch in np.array_split(
        probe_rows, len(probe_rows) // _ROW_BATCH_SIZE + 1
    ):
        match_idx = np.flatnonzero(vectors[probe_batch] @ build_matrix >= min_cosine)
        probe_idx = probe_batch[match_idx // len(build_rows)]
        build_idx = build_rows[match_idx % len(build_rows)]
        np.add.at(match_counts, probe_idx, copy_counts[build_idx])
        np.add.at(match_counts, build_idx, copy_counts[probe_idx] * ~is_home[probe_idx])
        roots = merge_components(roots, probe_idx, build_idx)
    with_roots = tile.select(["key", "node"]).append_column(
        "root", tile["node"].take(roots)
    )
    has_match = (match_counts > 0) | (roots != np.arange(len(tile)))
    return with_roots.append_column("copies", pa.array(match_counts)).filter(has_match)


def _normalize_vectors(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().reshape(-1, dim).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairwise_distances(
    left_unit_vectors: np.ndarray, right_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left_unit_vectors @ right_unit_vectors.T), 0))


def _vector_key() -> Column:
    """Return a 128-bit hash of the vector, or null if the row is not eligible for matching."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    hash_halves = (
        xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")
    )
    return when(col("vec_id").isNotNull() & is_valid, struct(*hash_halves))
