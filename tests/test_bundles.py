"""Bundled rows must produce the same grouping and matching results as individual rows."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from shiftgauge.operators import bundles, ordering
from shiftgauge.operators.bundles import BUNDLE, BundlePlan
from shiftgauge.streaming import matching
from tests.support import assert_same_rows, create_df


def test_groups_edge_case_keys_across_chunks_and_splits_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_TASK", 40)
    values = [None, float("nan"), 0.0, -0.0, 1.5]
    rows = [(name, value, 1) for name, value in product([None, "", "A"], values * 2)]
    rows += [("crowd", float(i % 50), 1) for i in range(100)]
    rows = create_df(spark, rows, "name string, value double, n long")
    plan = BundlePlan(rows, ["name"])
    counts_df = plan.group(rows, ["value"], n=("n", "sum")).sum("n").drop(BUNDLE)
    actual = counts_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(
        actual.drop_columns("task"), rows.groupBy("name", "value").sum("n")
    )
    assert (
        len({row["task"] for row in actual.to_pylist() if row["name"] == "crowd"}) > 1
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_checkpoints_readings_only_for_skewed_markets(spark, monkeypatch, is_crowded):
    arrivals = (
        0,
        1,
        matching.MATCH_WINDOW_MICROS,
        matching.MATCH_WINDOW_MICROS + 1,
        3 * matching.MATCH_WINDOW_MICROS,
    )
    combinations = product(("waiting", "fresh"), ("postings", "shares"), arrivals)
    rows = [
        (age, "A", 1, date(2024, 1, 1), side, arrival, 1, float(i))
        for i, (age, side, arrival) in enumerate(combinations)
    ]
    expected_pairs = [
        (posting[7], share[7] / 100)
        for posting, share in product(rows, rows)
        if (posting[4], share[4]) == ("postings", "shares")
        and "fresh" in (posting[0], share[0])
        and abs(posting[5] - share[5]) <= matching.MATCH_WINDOW_MICROS
    ]
    if is_crowded:
        monkeypatch.setattr(bundles, "ROWS_PER_TASK", 10)
    else:
        for module in (matching, ordering):
            monkeypatch.setattr(
                module, "checkpoint", lambda _: pytest.fail("readings were stored")
            )
    readings_df = create_df(
        spark, rows, f"age string, {matching.PENDING_READINGS_SCHEMA}"
    )
    (sums,) = matching._aggregate_new_matches(readings_df).collect()
    assert sums.n_matches == len(expected_pairs)
    assert sums.remote == pytest.approx(
        sum(value * share for value, share in expected_pairs)
    )
    assert sums.onsite == pytest.approx(
        sum(value * (1 - share) for value, share in expected_pairs)
    )
