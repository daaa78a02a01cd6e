"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import join_dimension
from cartloom.session import ScratchSpace


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite (high, low) edges until each node points directly to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014); the number of iterations is logarithmic in the path length.
    Each step is a min aggregation and a join, so adjacency lists are never collected. Each
    iteration is materialized in the shared directory and released once the next one is written.
    """
    scratch = ScratchSpace(edges.sparkSession)
    edges = scratch.materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = ScratchSpace(edges.sparkSession)
        with previous_scratch:
            edges = scratch.materialize(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_dimension(edges, min_neighbours_df, "low", "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    child = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_dimension(edges, _smallest_neighbours(edges), "high")
    return joined_df.select(
        child.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("down") == 1) & (F.col("n") > 1)).isEmpty()
