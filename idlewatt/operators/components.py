"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the edge count, and shortens paths geometrically rather than one edge at a time.
"""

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

from idlewatt.operators.joins import lookup_join
from idlewatt.session import materialize


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges_df, _find_min_neighbours(edges_df, "high"), ["high"], "inner"
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees_df.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(
    pairs_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges_df = materialize(
        pairs_df.where(col(left_col) != col(right_col))
        .select(
            greatest(left_col, right_col).alias("high"),
            least(left_col, right_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))
