"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and each iteration at least halves the length of a chain. Neighbours
are aggregated with ``min`` and joined back, never collected, so a high-degree node is just a hot
join key.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starsift.operators.joins import lookup
from starsift.sources.scratch import IterationCheckpoint

# Pickle ``local_roots`` by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(
    rows: DataFrame, node: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the minimum node in each row's connected component.

    Isolated nodes map to themselves. ``edges`` is undirected, with two columns of the node's type.
    """
    roots = _contract_to_stars(edges).select(
        col("high").alias(node), col("low").alias(name)
    )
    return lookup(rows, roots, [node], "left").withColumn(name, coalesce(name, node))


def local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component, within a single task.

    Emitting these roots instead of the original edges limits a task's output to one edge per row.
    """
    parent = np.arange(size)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Iterate until every edge connects a node directly to the minimum node of its component."""
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    checkpoint = IterationCheckpoint()
    edges = checkpoint.store(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1. Cheaper than an iteration."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("down"), count("*").alias("edges")
    )
    return degrees.filter("down = 1 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_not_min = col("low") != col("lowest")
    rewired = lookup(edges, min_neighbours, ["high"]).select(
        when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
    )
    return rewired.distinct()
