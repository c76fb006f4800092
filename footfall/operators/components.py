"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in the length of the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from footfall.operators.joins import with_group_aggregates
from footfall.sources.scratch import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Root nodes and nodes with only self-loops have no row in the result.
    """
    graph_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    graph_df = materialize(graph_df.distinct())
    while not _has_converged(graph_df):
        graph_df = materialize(_small_star(materialize(_large_star(graph_df))))
    return graph_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _neighbours(edges_df), ["node"], "other", least=F.min("other")
    )
    return neighbours_df.filter(col("other") > col("node")).select(
        col("other").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], "root", least=F.min("root")
    )
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours_df.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _neighbours(edges_df).groupBy("node")
    stats_df = by_node.agg(F.min("other").alias("least"), count("*").alias("degree"))
    return stats_df.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.select("node", col("root").alias("other")).union(
        edges_df.select("root", "node")
    )
