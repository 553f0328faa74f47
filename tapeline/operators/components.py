"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.scratch import materialize


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    The edge count never grows and long paths shrink geometrically, so the number of iterations is
    logarithmic in the component size.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = edges.join(
        _materialize_min_roots(edges).toDF("via", "least"),
        F.col("root") == F.col("via"),
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = edges.join(_materialize_min_roots(edges), "node").select(
        F.explode(F.array("node", "root")), "least"
    )
    return new_edges.toDF("node", "root").filter("node != root").distinct()


def _materialize_min_roots(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum root: Spark can split skewed partitions in a join with a table, but not an aggregate."""
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least-roots"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("as_root", "member")
    )
    node_stats = endpoints.groupBy("member").agg(
        F.count("*").alias("edges"), F.min("as_root").alias("only_root")
    )
    return node_stats.filter((F.col("edges") > 1) & (F.col("only_root") == 0)).isEmpty()
