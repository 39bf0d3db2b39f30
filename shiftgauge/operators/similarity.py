"""Approximate nearest-neighbour search for each query's most correlated targets.

An inverted file (IVF) index (Jegou, Douze and Schmid, 2011) clusters the targets into cells, and
each query probes only its nearest cells. The number of cells grows with the number of targets. The
required probe depth depends on the data, so it is calibrated by running an exact search on a small
audit sample and choosing the depth that reaches the requested recall. Queries with too few matches
are retried at increasing depths.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    desc,
    explode,
    expr,
    pandas_udf,
    pmod,
    row_number,
    xxhash64,
)

from shiftgauge.operators.clustering import nearest_centroids, train_centroids
from shiftgauge.session import checkpoint, checkpoint_and_count, create_small_df

# Approximate limits on the targets and queries compared per task, regardless of cell skew.
TARGETS_PER_SHARD = 2000
QUERIES_PER_LANE = 20_000

_EXPANSION_FACTOR = 4

_MATCHES_SCHEMA = "query string, target string, n long, r double, depth int"


class SearchResult(NamedTuple):
    """The `matches` and the fraction of all query-target pairs compared to find them."""

    matches: DataFrame
    compared_share: float


def find_most_correlated(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    min_overlap: int,
    recall: float = 0.95,
    audit_size: int = 128,
    shard_size: int = TARGETS_PER_SHARD,
) -> SearchResult:
    """Find the top `k` targets per query, with their rank `place`, overlap `n` and exact `r`.

    Both tables have a string `id` and a `vector` of the same length, with nulls for missing values.
    Correlation uses pairwise-complete observations: a pair needs at least `min_overlap` of them,
    and neither vector may be constant over them.
    """
    non_null = array_compact("vector")
    eligible = (F.size(non_null) >= min_overlap) & (
        array_min(non_null) < array_max(non_null)
    )
    queries, n_queries = checkpoint_and_count(queries.where(eligible))
    targets, n_targets = checkpoint_and_count(targets.where(eligible))
    if not n_queries or not n_targets:
        empty_df = create_small_df(
            queries.sparkSession, [], f"{_MATCHES_SCHEMA}, place int"
        )
        return SearchResult(empty_df.drop("depth"), 0.0)

    index = _build_index(targets, n_targets, shard_size, k, min_overlap)
    n_cells = len(index.centroids)
    sample = checkpoint(queries.orderBy(xxhash64("id"), "id").limit(audit_size))
    audit_matches, n_compared = index.search(sample, n_cells)
    depths = [depth for (depth,) in audit_matches.select("depth").collect()] or [0]
    depth = 1 + int(np.quantile(depths, recall, method="higher"))

    results = [audit_matches]
    pending, n_pending = checkpoint_and_count(
        queries.join(broadcast(sample), "id", "left_anti")
    )
    while n_pending:
        candidates, n_pairs = index.search(pending, depth)
        n_compared += n_pairs
        if depth >= n_cells:
            results.append(candidates)
            break
        completed = candidates.where(F.col("place") == k).select("query")
        results.append(candidates.join(completed, "query"))
        pending, n_pending = checkpoint_and_count(
            pending.join(completed.toDF("id"), "id", "left_anti")
        )
        depth *= _EXPANSION_FACTOR
    matches = reduce(DataFrame.unionByName, results).drop("depth")
    return SearchResult(matches, n_compared / n_queries / n_targets)


@dataclass(frozen=True)
class _Index:
    """IVF index of targets by `cell` and `shard`. Small cells share a shard; large ones are split.

    Each query is sent to a shard only once, even if it probes several cells in that shard.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    shards: list[range]
    targets: DataFrame
    k: int
    min_overlap: int

    def search(self, queries: DataFrame, depth: int) -> tuple[DataFrame, int]:
        """Probe each query's `depth` nearest cells; return the top matches and comparison count."""
        centroids = self.centroids
        sizes = self.sizes
        shards = self.shards

        @pandas_udf("cells array<int>, shards array<long>, pairs long")
        def route(vectors: pd.Series) -> pd.DataFrame:
            nearest = nearest_centroids(
                _unit_vectors(np.stack(vectors)), centroids, depth
            )
            shard_ids = [
                list(set().union(*(shards[cell] for cell in cells)))
                for cells in nearest
            ]
            n_pairs = sizes[nearest].sum(axis=1)
            return pd.DataFrame(
                {"cells": list(nearest), "shards": shard_ids, "pairs": n_pairs}
            )

        routed = queries.withColumn("route", route("vector")).select(
            "id", "vector", "route.*"
        )
        routed = checkpoint(routed)
        n_queries, n_pairs = routed.agg(F.count("*"), F.sum("pairs")).first()
        n_salts = math.ceil(n_queries / QUERIES_PER_LANE)
        salt = pmod(xxhash64("id"), n_salts).alias("lane")
        probes = routed.select(
            "id", "vector", "cells", explode("shards").alias("shard"), salt
        )
        replicas = self.targets.withColumn(
            "lane", expr(f"explode(sequence(0L, {n_salts - 1}))")
        )
        matches = (
            probes.groupBy("shard", "lane")
            .cogroup(replicas.groupBy("shard", "lane"))
            .applyInPandas(
                partial(_search_shard, self.k, self.min_overlap), _MATCHES_SCHEMA
            )
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("r"), "target")
        )
        return (
            checkpoint(
                matches.withColumn("place", rank).where(F.col("place") <= self.k)
            ),
            n_pairs,
        )


def _build_index(
    targets: DataFrame, count: int, shard_size: int, k: int, min_overlap: int
) -> _Index:
    n_cells = math.ceil(4 * math.sqrt(count))
    centroids = train_centroids(targets, "id", "vector", n_cells, _unit_vectors)

    @pandas_udf("int")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            nearest_centroids(_unit_vectors(np.stack(vectors)), centroids)[:, 0]
        )

    assigned = checkpoint(
        targets.select("id", "vector", assign_cell("vector").alias("cell"))
    )
    counts = dict(assigned.groupBy("cell").count().collect())
    sizes = np.array([counts.get(cell, 0) for cell in range(len(centroids))])
    starts = (np.cumsum(sizes) - sizes) // shard_size
    shards = [
        range(start, start + math.ceil(size / shard_size))
        for start, size in zip(starts, sizes)
    ]
    layout = [
        (cell, shard_ids.start, len(shard_ids)) for cell, shard_ids in enumerate(shards)
    ]
    layout = create_small_df(
        targets.sparkSession, layout, "cell int, first long, shards long"
    )
    shard = (F.col("first") + pmod(xxhash64("id"), "shards")).alias("shard")
    sharded = assigned.join(layout, "cell").select("cell", shard, "id", "vector")
    return _Index(centroids, sizes, shards, sharded, k, min_overlap)


def _search_shard(
    k: int, min_overlap: int, queries: pd.DataFrame, targets: pd.DataFrame
) -> pd.DataFrame:
    """Return each query's top `k` targets from the cells it probes in this shard."""
    if queries.empty or targets.empty:
        return pd.DataFrame()
    targets = targets.sort_values("id", ignore_index=True)
    query_vecs = np.stack(queries["vector"])
    target_vecs = np.stack(targets["vector"])
    routes = np.stack(queries["cells"])
    query_rows, depths = np.isin(routes, targets["cell"]).nonzero()
    probed_cells = routes[query_rows, depths]

    top_r = np.full((len(query_vecs), k), np.nan)
    top_idx = np.zeros((len(query_vecs), k), int)
    for cell, cell_targets in targets.groupby("cell").indices.items():
        cell_queries = query_rows[probed_cells == cell]
        for rows in (
            cell_queries[i : i + 500] for i in range(0, len(cell_queries), 500)
        ):
            n, r = _masked_correlations(query_vecs[rows], target_vecs[cell_targets])
            r = np.hstack([top_r[rows], np.where(n < min_overlap, np.nan, r.round(12))])
            candidates = np.hstack(
                [top_idx[rows], np.tile(cell_targets, (len(rows), 1))]
            )
            order = np.lexsort((candidates, -r))[:, :k]
            top_r[rows], top_idx[rows] = (
                np.take_along_axis(v, order, 1) for v in (r, candidates)
            )

    row = np.nonzero(~np.isnan(top_r))[0]
    col = top_idx[~np.isnan(top_r)]
    # Recompute the top matches on their overlap to avoid the one-pass formula's rounding error.
    missing = np.isnan(query_vecs[row]) | np.isnan(target_vecs[col])
    y = np.where(missing, np.nan, query_vecs[row])
    x = np.where(missing, np.nan, target_vecs[col])
    return pd.DataFrame(
        {
            "query": queries["id"].to_numpy()[row],
            "target": targets["id"].to_numpy()[col],
            "n": (~missing).sum(axis=1),
            "r": (_unit_vectors(y) * _unit_vectors(x)).sum(axis=1),
            "depth": (routes[row] == targets["cell"].to_numpy()[col, None]).argmax(
                axis=1
            ),
        }
    )


def _unit_vectors(values: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise rows, zero-filling NaNs, so that dot products are correlations."""
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _masked_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlap counts and pairwise-complete correlations between two sets of rows.

    The correlation is NaN if either row is constant over the overlap.
    """
    mask_a = (~np.isnan(left)).astype(float)
    mask_b = (~np.isnan(right)).astype(float).T
    a, b = _unit_vectors(left), _unit_vectors(right).T
    n = mask_a @ mask_b
    sum_a = a @ mask_b
    sum_b = mask_a @ b
    sum_sq_a, sum_sq_b = a**2 @ mask_b, mask_a @ b**2
    with np.errstate(all="ignore"):
        sq_dev_a = sum_sq_a - sum_a**2 / n
        sq_dev_b = sum_sq_b - sum_b**2 / n
        r = (a @ b - sum_a * sum_b / n) / np.sqrt(sq_dev_a * sq_dev_b)
    return n, np.where(
        (sq_dev_a > 1e-13 * sum_sq_a) & (sq_dev_b > 1e-13 * sum_sq_b), r, np.nan
    )
