"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and the edge count never grows. Each step is an
aggregation and a join, so no task has to hold a node's adjacency list in memory.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.operators.frames import record, explode_records
from repairlens.operators.joins import HotKeyHashes, lookup
from repairlens.operators.skew import find_hot_keys
from repairlens.storage.scratch import materialize, stage, temporary_folder


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_records([record(node=high, other=low), record(node=low, other=high)])
    )


def _large_star(edges: DataFrame, hot: HotKeyHashes) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup(edges, min_neighbors, ["low"], hot).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, hot: HotKeyHashes) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = lookup(edges, min_neighbors, ["high"], hot).select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbor has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("other").alias("smallest")
    )
    return node_stats.where(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(
    pairs_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return each connected ``node`` and its ``component``, identified by its smallest node.

    Self-loops and pairs containing a null are ignored.
    """
    edges = (
        pairs_df.where(F.col(left_col) != F.col(right_col))
        .select(
            F.greatest(left_col, right_col).alias("high"),
            F.least(left_col, right_col).alias("low"),
        )
        .distinct()
    )
    with temporary_folder(pairs_df.sparkSession, "components") as folder:
        for iteration in itertools.count():
            edges = stage(edges, f"{folder}/{iteration}")
            if _has_converged(edges):
                break
            hot_low_keys, hot_high_keys = find_hot_keys(edges, ["low"]), find_hot_keys(
                edges, ["high"]
            )
            edges = _small_star(_large_star(edges, hot_low_keys), hot_high_keys)
        components_df = _symmetrize_edges(edges).select(
            "node", F.least("node", "other").alias("component")
        )
        return materialize(components_df.distinct())
