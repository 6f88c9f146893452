"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from sightline.operators.joins import lookup_join
from sightline.sources.scratch import materialize


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots don't get a row of their own.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. This
    takes a logarithmic number of steps and never increases the edge count. Neighbors are reduced by
    aggregation and skewed nodes are salted, so no task has to collect a whole component.
    """
    endpoint_cols = input_edges_df.columns
    oriented_df = input_edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = materialize(oriented_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(materialize(_small_star(edges_df))))
    return edges_df


def _find_min_neighbors(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(
        edges_df, _find_min_neighbors(edges_df, "node"), ["node"], "inner"
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    joined_df = lookup_join(edges_df, _find_min_neighbors(edges_df, "root"), ["root"])
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, up, down)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg((F.sum("up") + F.max("down")).alias("ways"))
        .filter("ways > 1")
        .isEmpty()
    )
