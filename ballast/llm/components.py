"""Connected components of an edge list, computed by alternating large-star and small-star steps."""

from __future__ import annotations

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

from ballast.llm.joins import lookup_join
from ballast.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given two id columns.

    Root nodes have no output row. The iteration count is logarithmic in the size of the largest
    component. Neighbours are aggregated or joined with salting, so the edges of a high-degree node
    are never collected in a single task.
    """
    id_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _find_min_neighbours(edges_df, "root"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df, "node"), ["node"])
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined_df.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 AND degree > 1").count() == 0
