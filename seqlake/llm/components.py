"""Connected components of a large graph, by repeated stars.

Every round links each vertex's neighbours to the smallest of them, first the
larger neighbours and then the smaller ones, until only stars remain.  Edges
never multiply, and a vertex with very many neighbours is only ever summed up or
joined, which Spark splits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlake.sources.sinks import materialize


def _stars(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("v"), F.least("a", "m").alias("m"))
    large = both.filter("b > a").join(least, F.col("a") == F.col("v")).select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "v")
    return large.join(least, F.col("a") == F.col("v")).select(
        F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
        F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(member, root) of the graph with edges (a, b); the root is the smallest member and its own."""
    edges, before = materialize(edges.filter("a != b").distinct()), None
    while True:
        edges = materialize(_stars(edges))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
            .union(edges.select("b", "b").distinct()))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index in the component of each vertex of a symmetric adjacency matrix."""
    roots = np.arange(len(linked))
    while True:
        near = np.where(linked, roots[None, :], len(roots)).min(1, initial=len(roots))
        new = np.minimum(roots, near)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
