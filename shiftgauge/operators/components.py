"""Connected components by randomised contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each iteration merges every node into its neighbour with the lowest random priority, shrinking any
graph by a constant factor. A path of length n therefore takes O(log n) iterations. Contraction
continues until no edges remain, so no task needs to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shiftgauge.operators.joins import broadcast_if_small
from shiftgauge.session import checkpoint_and_count, coalesce_for_rows

# Each task sorts both endpoints of all its edges, so limiting the edge count bounds its memory.
EDGES_PER_TASK = 150_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative of its `component`.

    The result is checkpointed, with a broadcast hint if it is small.
    """
    edges, n_edges = checkpoint_and_count(edges.select("a", "b"))
    levels = []
    while n_edges or not levels:
        edges = _repartition_edges(edges, n_edges)
        labels = _lowest_neighbours(edges, seed=len(levels))
        levels.append(broadcast_if_small(coalesce_for_rows(labels, n_edges)))
        edges, n_edges = checkpoint_and_count(
            coalesce_for_rows(_contract_edges(edges, levels[-1]), n_edges)
        )

    resolved = levels.pop()
    for labels in reversed(levels):
        resolved = labels.join(
            resolved.toDF("component", "_root"), "component", "left"
        ).select("node", coalesce("_root", "component").alias("component"))
        resolved = broadcast_if_small(resolved)
    return resolved


def _repartition_edges(edges: DataFrame, size: int) -> DataFrame:
    """Balance edges across partitions of bounded size, regardless of the input partition count."""
    if size <= EDGES_PER_TASK:
        return coalesce_for_rows(edges, size)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return edges.repartition(max(cores, size // EDGES_PER_TASK + 1))


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(column, lit(seed)), col(column).alias("node"))
        for column in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
    )
    return candidates.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "from"), "a")
        .join(labels.toDF("b", "to"), "b")
        .select(least("from", "to").alias("a"), greatest("from", "to").alias("b"))
        .filter("a != b")
        .distinct()
    )
