"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

Each node's minimum neighbour is computed by aggregation and joined back with a salted join, so the
edges of a high-degree node are never concentrated in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.skew import salted_join, with_group_aggregates
from hearthmark.sources.folders import ScratchSpace


def connected_components(links_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column edge list ``links_df``.

    The root is the smallest node in the component. The result is materialized in ``scratch``.
    """
    edges_df = scratch.save(_canonicalize_edges(links_df))
    while not _is_star_forest(edges_df):
        edges_df = scratch.save(
            _large_star_step(scratch.save(_small_star_step(edges_df)))
        )
    return edges_df


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = with_group_aggregates(
        edges_df, "node", F.min("root").alias("smallest"), by="root"
    )
    return _canonicalize_edges(
        joined_df.selectExpr("if(root = smallest, node, root)", "smallest")
    )


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    joined_df = salted_join(edges_df, min_neighbour_df, "root", "node", "left")
    return _canonicalize_edges(joined_df.select("node", F.coalesce("smallest", "root")))


def _canonicalize_edges(links_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    edges_df = links_df.toDF("a", "b").filter("a != b")
    return edges_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0
