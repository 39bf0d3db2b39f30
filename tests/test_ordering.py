"""Tests comparing medians, running totals, nearest matches and skew joins with brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, struct, when

from shiftgauge.errors import DuplicateKeyError
from shiftgauge.operators import joins, ordering
from shiftgauge.operators.components import connected_components
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = np.random.default_rng(3)
SAMPLES = {
    "one": [4.0],
    "even": [1.0, 2.0, 4.0, 9.0],
    "distinct odd": RNG.normal(size=3001),
    "distinct even": RNG.lognormal(size=3000),
    "a third are copies": np.append(RNG.normal(size=2000), np.full(1000, 0.8)),
    "two values": np.repeat([-1.0, 5.0], 500),
    "huge": [1.7e308, 1.5e308, -1.7e308, 1.6e308],
}


@pytest.mark.parametrize(
    "limits", [{}, {"accuracy": 20, "max_collected": 10}], ids=["direct", "distributed"]
)
@pytest.mark.parametrize("name", SAMPLES)
def test_median_is_exact(spark, name, limits):
    df = create_df(spark, [(None,), *zip(SAMPLES[name])], "x double")
    assert ordering.exact_median(df, "x", **limits) == 2 * np.median(
        np.divide(SAMPLES[name], 2)
    )


def test_median_is_exact_when_approximate_bounds_exclude_it(spark, monkeypatch):
    percentile_approx = F.percentile_approx

    def miss_on_first_pass(col, percentiles, accuracy):
        return percentile_approx(
            col, [0.1, 0.2] if accuracy == 1000 else percentiles, accuracy
        )

    monkeypatch.setattr(F, "percentile_approx", miss_on_first_pass)
    assert ordering.exact_median(spark.range(100), "id") == 49.5


def test_median_split_labels_ties_high_and_nulls_low(spark):
    df = create_df(spark, zip([1.0, 2.0, 2.0, 9.0, None]), "x double")
    labels = [label for (label,) in df.select(ordering.median_split(df, "x")).collect()]
    assert labels == ["low", "high", "high", "high", "low"]
    nulls_df = df.where("x IS NULL")
    assert collect_sorted_tuples(
        nulls_df.select(ordering.median_split(nulls_df, "x"))
    ) == [("low",)]


def test_running_totals_span_partitions(spark):
    rows = [(int(RNG.integers(5)), f"{key:03d}", float(key % 7)) for key in range(300)]
    df = create_df(spark, rows, "level int, key string, w double")
    totals_df = ordering.with_running_total(df, ["level", "key"], F.col("w"), "total")
    result = collect_sorted_tuples(
        ordering.with_position(totals_df, ["level", "key"], "position")
    )
    assert [row[3] for row in result] == list(
        np.cumsum([row[2] for row in sorted(rows)])
    )
    assert [row[4] for row in result] == list(range(1, 301))


def test_nearest_values_breaks_ties_within_tolerance_by_name(spark):
    positions = RNG.integers(0, 60, 80) + RNG.choice([0, 3e-10, -4e-10, 5e-9], 80)
    candidates = [(float(pos), f"n{RNG.integers(1000):03d}") for pos in positions]
    queries = [float(value) for value in np.arange(-5, 70, 0.5)]
    result = ordering.nearest_values(
        create_df(spark, zip(queries * 2), "at double"),
        create_df(spark, candidates, "at double, name string"),
        *("at", "name", 1e-9),
    )

    def find_nearest(value):
        min_distance = min(abs(pos - value) for pos, _ in candidates)
        return min(
            name for pos, name in candidates if abs(pos - value) - min_distance <= 1e-9
        )

    assert collect_sorted_tuples(result) == [
        (value, find_nearest(value)) for value in queries
    ]


def test_nearest_values_is_empty_without_candidates(spark):
    queries_df = create_df(spark, [(1.0,)], "at double")
    candidates_df = create_df(spark, [], "at double, name string")
    assert ordering.nearest_values(
        queries_df, candidates_df, "at", "name", 1e-9
    ).isEmpty()


@pytest.mark.parametrize("limit", [2, 100])
def test_skew_join_matches_inner_join(spark, limit):
    df = create_df(
        spark,
        [(min(key, 20), key) for key in range(60)] + [(None, 0), (77, 0)],
        "k int, v int",
    )
    lookup_df = df.where("k <= 20").groupBy("k").count()
    joined_df = joins.skew_join(df, lookup_df, "k", "count", limit)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "k")
    )


def test_require_unique_rejects_duplicate_keys(spark):
    with pytest.raises(DuplicateKeyError, match="'k': 2"):
        joins.require_unique(
            create_df(spark, zip([1, 2, 2]), "k int"), ["k"], "the lookup"
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(200)]
    edges += (
        [("star", f"star{i}") for i in range(100)]
        + [("pair1", "pair2")] * 3
        + [("self", "self")]
    )
    labels = connected_components(
        create_df(spark, edges, "a string, b string")
    ).collect()
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[:4] == component[:4] for node, component in labels)
    assert len({component for _, component in labels}) == 4


def test_running_sums_distribute_hot_key_across_partitions(spark, many_partitions):
    key = struct(when(F.col("id") % 10 > 0, 5).otherwise(F.col("id") % 7).alias("k"))
    df = spark.range(1_000_000).select(
        key.alias("key"), "id", lit(1).cast("long").alias("n")
    )
    sums_df = ordering.with_running_sums(df, "key", ["id"], ["n"])
    result = sums_df.select(
        "key.k", "id", "n", spark_partition_id().alias("task")
    ).toPandas()
    assert (result.n == result.groupby("k").id.rank()).all()
    assert result.task.value_counts().max() < 0.5 * len(result)


def test_nearest_marks_are_computed_per_key(spark):
    rows = [(min(pos % 7, 3), pos, pos % 53 == 0 and pos % 7 > 0) for pos in range(500)]
    result = ordering.with_nearest_marks(
        create_df(spark, rows, "key int, at long, marked boolean"),
        ["key"],
        "at",
        F.col("marked"),
    )
    marks_by_key = {
        key: [pos for k, pos, marked in rows if marked and k == key] for key in range(4)
    }
    assert collect_sorted_tuples(result.select("at", "before", "after")) == [
        (
            pos,
            max((mark for mark in marks_by_key[key] if mark <= pos), default=None),
            min((mark for mark in marks_by_key[key] if mark >= pos), default=None),
        )
        for key, pos, _ in rows
    ]
