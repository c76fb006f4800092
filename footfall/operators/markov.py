"""Removal effects: each state's contribution to reaching a goal in an absorbing Markov chain."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from footfall.operators.joins import with_group_aggregates
from footfall.sources.scratch import materialize

# Approximate number of states per side in each square block of the transition matrix.
BLOCK_STATES = 512

# Iteration stops once the probability that a walk is not yet absorbed falls below this.
CONVERGENCE_TOLERANCE = 1e-15

_BLOCK_SCHEMA = "is_sum boolean, row_block long, column_block long, cells binary"
_ENTRY_SCHEMA = (
    "row_block long, column_block long, row long, column long, weight double"
)


def compute_removal_effects(
    transitions_df: DataFrame,
    start: str,
    goal: str,
    states_per_block: int = BLOCK_STATES,
) -> DataFrame:
    """Compute the removal `effect` per `state`: the fraction of start-to-goal walks that visit it.

    `transitions_df` has one row per `source` and `target` with a `count`, and every walk must
    terminate. Let V[a, b] be the expected visits to b on a walk from a (the fundamental matrix). A
    walk reaches state m with probability V[start, m] / V[m, m] and continues to the goal with
    probability V[m, goal], so V is solved once rather than once per removed state. Effects are null
    if the goal is unreachable.
    """
    # Self-loops make walks longer but don't change which states they reach.
    edges_df = materialize(transitions_df.filter(col("source") != col("target")))
    totals_df = with_group_aggregates(
        edges_df, ["source"], "target", total=F.sum("count")
    )
    states_df = _index_states(edges_df, states_per_block)
    row_index_df = states_df.toDF("source", "row_block", "row")
    col_index_df = states_df.toDF("target", "column_block", "column")
    probabilities_df = totals_df.withColumn("weight", expr("count / total")).join(
        row_index_df, "source"
    )
    block_size = states_df.agg(F.max("place") + 1).first()[0] or 1
    power_sum_df = _sum_matrix_powers(
        _build_matrix_blocks(probabilities_df.join(col_index_df, "target"), block_size),
        block_size,
    )

    endpoint_offsets = [
        row.place for row in states_df.filter(col("state").isin(start, goal)).collect()
    ]
    entries_df = _extract_entries(power_sum_df, block_size, endpoint_offsets)
    visits_df = entries_df.join(row_index_df, ["row_block", "row"]).join(
        col_index_df, ["column_block", "column"]
    )
    identity_df = states_df.select("state", "state", lit(1.0))
    by_pair = (
        visits_df.select("source", "target", "weight")
        .union(identity_df)
        .groupBy("source", "target")
    )
    return _effects_from_visits(
        materialize(by_pair.agg(F.sum("weight").alias("weight"))), start, goal
    )


def _index_states(edges_df: DataFrame, states_per_block: int) -> DataFrame:
    """Assign each `state` a `block` and an offset (`place`) within that block."""
    state = explode(array("source", "target")).alias("state")
    states_df = materialize(edges_df.select(state).distinct())
    num_blocks = max(math.ceil(states_df.count() / states_per_block), 1)
    offset = row_number().over(Window.partitionBy("block").orderBy("state")) - 1
    bucketed_df = states_df.withColumn(
        "block", pmod(xxhash64("state"), lit(num_blocks))
    )
    return materialize(bucketed_df.withColumn("place", offset))


def _build_matrix_blocks(probabilities_df: DataFrame, block_size: int) -> DataFrame:
    """Build the non-zero blocks of transition matrix Q, as both the initial power and sum."""

    def build_block(key: tuple, entries: pa.Table) -> pa.Table:
        cells = np.zeros((block_size, block_size))
        cells[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
            "weight"
        ]
        block = {"row_block": key[0], "column_block": key[1], "cells": cells.tobytes()}
        return pa.Table.from_pylist(
            [{"is_sum": is_sum, **block} for is_sum in (False, True)]
        )

    return probabilities_df.groupBy("row_block", "column_block").applyInArrow(
        build_block, _BLOCK_SCHEMA
    )


def _sum_matrix_powers(blocks_df: DataFrame, block_size: int) -> DataFrame:
    """Compute Q + Q^2 + Q^3 + ... by repeated squaring.

    Given the current power P and the partial sum S, each iteration computes P @ P and S + S @ P.
    """
    block_keys = ["is_sum", "row_block", "column_block"]

    def to_matrix(cells: pa.Scalar) -> np.ndarray:
        return np.frombuffer(cells.as_py()).reshape(block_size, block_size)

    def sum_products(terms: pa.Table) -> pa.Table:
        total = np.zeros((block_size, block_size))
        for cells, factor in zip(terms["cells"], terms["factor"], strict=True):
            total += (
                to_matrix(cells) @ to_matrix(factor)
                if factor.is_valid
                else to_matrix(cells)
            )
        block = terms.select(block_keys)[:1].append_column(
            "cells", pa.array([total.tobytes()])
        )
        return block if total.max() > CONVERGENCE_TOLERANCE else block[:0]

    blocks_df = materialize(blocks_df)
    while not (power_df := blocks_df.filter("NOT is_sum").drop("is_sum")).isEmpty():
        left_df = blocks_df.withColumnRenamed("column_block", "via")
        products_df = left_df.join(
            power_df.toDF("via", "column_block", "factor"), "via"
        ).drop("via")
        terms_df = products_df.unionByName(
            blocks_df.filter("is_sum"), allowMissingColumns=True
        )
        blocks_df = materialize(
            terms_df.groupBy(block_keys).applyInArrow(sum_products, _BLOCK_SCHEMA)
        )
    return blocks_df


def _extract_entries(
    blocks_df: DataFrame, block_size: int, offsets: list[int]
) -> DataFrame:
    """Extract non-zero entries from each block's diagonal and its rows and columns at `offsets`."""

    def extract_block_entries(key: tuple, block: pa.Table) -> pa.Table:
        cells = np.frombuffer(block["cells"][0].as_py()).reshape(block_size, block_size)
        mask = np.eye(block_size, dtype=bool)
        mask[offsets] = mask[:, offsets] = True
        row, column = np.nonzero(mask & (cells > 0))
        values = [
            *(pa.repeat(block_id, len(row)) for block_id in key),
            row,
            column,
            cells[row, column],
        ]
        return pa.table(
            values, ["row_block", "column_block", "row", "column", "weight"]
        )

    return blocks_df.groupBy("row_block", "column_block").applyInArrow(
        extract_block_entries, _ENTRY_SCHEMA
    )


def _effects_from_visits(visits_df: DataFrame, start: str, goal: str) -> DataFrame:
    def select_weights(condition: Column, state_col: str, output_col: str) -> DataFrame:
        return (
            visits_df.filter(condition)
            .select(state_col, "weight")
            .toDF("state", output_col)
        )

    from_start = col("source") == start
    to_goal = col("target") == goal
    goal_prob = visits_df.filter(from_start & to_goal).agg(F.sum("weight")).first()[0]
    per_state_df = (
        select_weights(col("source") == col("target"), "source", "returns")
        .join(select_weights(from_start, "target", "arrivals"), "state", "left")
        .join(select_weights(to_goal, "source", "success"), "state", "left")
    )
    via_state_prob = coalesce(
        col("arrivals") / col("returns") * col("success"), lit(0.0)
    )
    return per_state_df.select(
        "state", (via_state_prob / lit(goal_prob).cast("double")).alias("effect")
    )
