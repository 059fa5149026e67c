"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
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

from closebook.operators.skew import salted_join
from closebook.sources.scratch import checkpoint_dataframe

# Each salt replicates only one pair of ids, so a high-degree node's edges can be split into small buckets.
_EDGES_PER_SALT = 100


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with the minimum node of its component as `root`.

    Root nodes get no row of their own. The number of iterations is logarithmic in component size, regardless of
    diameter, and adjacency lists are never collected.
    """
    node_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*node_cols).alias("larger"), least(*node_cols).alias("smaller")
    )
    edges = checkpoint_dataframe(
        oriented.filter(col("larger") != col("smaller")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def merge_components_locally(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> None:
    """Merge linked components within one task, updating `roots` in place to each component's minimum node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("larger").alias(join_key)).agg(
        F.min("smaller").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges,
        _find_min_neighbours(edges, "smaller"),
        ["smaller"],
        "left",
        ["larger"],
        _EDGES_PER_SALT,
    )
    return joined.select(
        "larger", coalesce("least", "smaller").alias("smaller")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(
        edges,
        _find_min_neighbours(edges, "larger"),
        ["larger"],
        "inner",
        ["smaller"],
        _EDGES_PER_SALT,
    )
    relinked_node = when(col("smaller") == col("least"), col("larger")).otherwise(
        col("smaller")
    )
    return joined.select(
        relinked_node.alias("larger"), col("least").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    return (
        edges.select(posexplode(array("smaller", "larger")).alias("is_larger", "node"))
        .groupBy("node")
        .agg(((F.max("is_larger") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
