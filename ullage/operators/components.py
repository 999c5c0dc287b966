"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration at
least halves the length of a path, and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from ullage.operators.keyed import join_large
from ullage.storage.scratch import materialize


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined = join_large(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of those neighbours."""
    joined = join_large(edges, _find_min_neighbours(edges, "high"), "high")
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max(col("end") == "high").alias("has_lower")
    )
    return degrees.where(col("has_lower") & (col("degree") > 1)).isEmpty()


def find_connected_components(
    links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = links.select(*endpoints).where(col("high") != col("low"))
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.select(col("high").alias("node"), col("low").alias("root"))
