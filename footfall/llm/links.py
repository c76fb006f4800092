"""Group rows into connected components from an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from footfall.operators.components import connected_components
from footfall.sources.scratch import materialize

# Edges per in-memory star contraction. Contracting locally avoids most passes over the full graph.
LINKS_AT_ONCE = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's minimum ID."""
    edges = materialize(
        edges.toDF("node", "root").filter(F.col("node") != F.col("root"))
    )
    num_partitions = max(math.ceil(edges.count() / LINKS_AT_ONCE), 1)
    star_edges = edges.coalesce(num_partitions).mapInArrow(
        _contract_to_stars, edges.schema
    )
    return connected_components(star_edges, "node", "root")


def with_components(rows: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add `component_id` (the root ID) and a `kept` flag that is true for the root itself."""
    row_id = F.col(id_column)
    component = coalesce("root", row_id)
    return rows.join(roots, row_id == F.col("node"), "left").select(
        *rows.columns,
        component.alias("component_id"),
        row_id.eqNullSafe(component).alias("kept"),
    )


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into `roots` and return the minimum index in each row's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        num_edges = len(first_batch)
        while num_edges < LINKS_AT_ONCE and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_edges += len(batch)
        endpoints = pa.concat_batches(buffered).columns
        ids = pa.concat_arrays(endpoints).unique().sort()
        roots = merge_components(
            np.arange(len(ids)),
            *(pc.index_in(col, ids).to_numpy() for col in endpoints),
        )
        yield pa.record_batch({"node": ids, "root": ids.take(roots)})
