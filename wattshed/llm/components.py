"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.skew import salted_lookup_join
from wattshed.session import settled


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves have no row. In each iteration, every node takes its smallest neighbour as parent.
    The edge to the parent is redirected to the grandparent, and any other edge to the parents of both
    endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components").
    Path lengths halve and the edge count never grows. Both endpoints are looked up with salted joins,
    as either may be a hot key. Each iteration is materialized to shared storage, so losing an executor
    only requires recomputing part of one iteration.
    """
    edges_df = settled(_canonicalize_edges(pairs_df.withColumn("moved", F.lit(True))))
    while not edges_df.filter("moved").isEmpty():
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        with_parent_df = salted_lookup_join(
            edges_df, parents_df, ["node"], spread_by="root"
        )
        endpoints_df = salted_lookup_join(
            with_parent_df,
            parents_df.toDF("root", "onward"),
            ["root"],
            spread_by="node",
            how="left",
        )
        is_parent_edge = F.col("root") == F.col("parent")
        relinked_df = endpoints_df.select(
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("onward", "root").alias("b"),
            (~is_parent_edge | F.col("onward").isNotNull()).alias("moved"),
        )
        edges_df = settled(_canonicalize_edges(relinked_df))
    return edges_df.drop("moved")


def build_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to a minimal edge list that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack((nodes, nodes[roots]))[roots != np.arange(len(nodes))]


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger endpoint to its smaller one, and deduplicate."""
    endpoint_cols = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    return (
        pairs_df.filter("a != b")
        .groupBy(*endpoint_cols)
        .agg(F.max("moved").alias("moved"))
    )
