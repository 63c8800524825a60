"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from gaugeline.operators.joins import join_salted_lookup
from gaugeline.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the minimum node. Edge columns are `node` and `other`.

    Large-star and small-star steps alternate until every component is a star around its minimum node (Kiveris et al.,
    2014). The number of iterations grows logarithmically with path length.
    """
    edges = materialize(_canonicalize_edges(edges.select("node", "other")))
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.union(edges.select("other", "other").distinct()).toDF(
        "node", "component"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, directing each edge from the larger `node` to the smaller `other`."""
    pairs = edges.toDF("one", "two").filter(col("one") != col("two"))
    return pairs.select(
        greatest("one", "two").alias("node"), least("one", "two").alias("other")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_node = least("node", F.min("other")).alias("least")
    return join_salted_lookup(
        edges,
        edges.groupBy("node").agg(min_node, count("*").alias("degree")),
        ["node"],
        "degree",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.union(edges.select("other", "node")))
    return _canonicalize_edges(
        neighbours.filter(col("other") > col("node")).select("other", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(explode(array("node", "other")), "least")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "end"))
    nodes = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return nodes.filter((col("points") == 1) & (col("degree") > 1)).count() == 0
