"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.shuffles import join_skewed_aggregate
from wardlight.session import checkpoint


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum id in its component.

    Roots themselves get no row. The iteration count is logarithmic in the longest path. Adjacency
    lists are never collected, so nodes can have any degree.
    """
    src, dst = id_pairs.columns
    edges = _deduplicate_edges(id_pairs.select(F.greatest(src, dst), F.least(src, dst)))
    while True:
        # Iterate again if any node is both a parent and a child, or has multiple parents.
        symmetric_edges = edges.union(edges.select("root", "node"))
        has_smaller_neighbour = F.col("root") < F.col("node")
        nodes = checkpoint(
            symmetric_edges.groupBy("node").agg(
                F.least("node", F.min("root")).alias("least"),
                (F.bool_or(has_smaller_neighbour) & (F.count("*") > 1)).alias(
                    "is_open"
                ),
            )
        )
        if not nodes.filter("is_open").count():
            return edges
        large_star_edges = checkpoint(
            edges.join(nodes.withColumnRenamed("node", "root"), "root").select(
                "node", "least"
            )
        )
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min("least").alias("lowest")
        )
        child = F.when(F.col("least") > F.col("lowest"), F.col("least")).otherwise(
            F.col("node")
        )
        edges = _deduplicate_edges(
            join_skewed_aggregate(large_star_edges, min_neighbours, ["node"]).select(
                child, "lowest"
            )
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.toDF("node", "root").filter("node != root").distinct())
