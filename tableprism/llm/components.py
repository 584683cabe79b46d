"""Connected components of a link table, for operators that group near-duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one; component is the smallest reachable id.

    ``links`` holds undirected pairs of ids in two columns of one orderable type; null ends, loops
    and repeats are ignored. A node that is missing from the result is the smallest of its component
    or has no link, so callers take its own id. Alternating star contractions need a number of rounds
    that grows with the logarithm of the longest chain. Each round is stored in the shared checkpoint
    folder, and no component is ever held by one task.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = materialize(edges, "links")
    while not _are_stars(edges):
        edges = materialize(_to_smaller(_to_larger(edges)), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it has a larger one."""
    ends = edges.select("u", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("u").agg(F.sum("smaller").alias("n"), F.max("larger").alias("larger")).where("n + larger > 1").isEmpty()


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` (rows by columns) connects: at most one per row and column."""
    out, todo = [], np.ones(len(left), bool)
    cols = np.ones(len(right), bool)
    while todo.any():
        start = int(np.flatnonzero(todo)[0])
        todo[start], wave = False, [start]
        while wave:
            row = wave.pop()
            new = np.flatnonzero(linked[row] & cols)
            cols[new] = False
            out += [(int(left[row]), int(right[c])) for c in new]
            if len(new):
                more = np.flatnonzero(linked[:, new].any(axis=1) & todo)
                todo[more] = False
                for r in more:
                    out.append((int(left[r]), int(right[new[np.flatnonzero(linked[r, new])[0]]])))
                wave += more.tolist()
    return out
