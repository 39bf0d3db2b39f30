"""Tests for fitted models and similarity search on synthetic data with known results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from shiftgauge.functions.dates import shift_months
from shiftgauge.operators import similarity
from shiftgauge.operators.forecasting import fit_forecaster, forecast
from shiftgauge.operators.imputation import fit_imputer, impute
from shiftgauge.operators.word_rules import apply_word_rules, fit_word_rules
from tests.support import (
    assert_same_rows,
    create_df,
    from_pandas,
    collect_sorted_tuples,
)

LAST_MONTH = date(2025, 12, 1)


def create_vectors_df(spark, matrix, prefix="v", vector_col="vector"):
    rows = [
        (f"{prefix}{i:04d}", [None if np.isnan(v) else v for v in row])
        for i, row in enumerate(matrix)
    ]
    return create_df(spark, rows, f"id string, {vector_col} array<double>")


def test_imputer_uses_available_features(spark):
    a = np.linspace(0, 1, 30)
    train_df = from_pandas(
        spark, pd.DataFrame({"a": a, "b": np.cos(9 * a), "c": np.nan})
    )
    train_df = train_df.withColumn("target", 1 + 2 * train_df.a)
    rows = [(0.5, 0.0, None), (0.25, None, None), (0.25, None, 9.0), (None, None, 9.0)]
    test_df = create_df(spark, rows, "a double, b double, c double")
    features = ["a", "b", "c"]

    def fit_predict(examples_df):
        result = impute(
            test_df, fit_imputer(examples_df, "target", features), features, "guess"
        )
        return [row.guess for row in result.collect()]

    assert fit_predict(train_df) == pytest.approx([2, 1.5, 1.5, 2])
    assert fit_predict(train_df.limit(1)) == [1] * 4
    assert fit_predict(train_df.limit(0)) == [None] * 4


def test_word_rules_classify_by_most_predictive_word(spark):
    titles = [
        ("Senior Nurse", "care"),
        ("Nurse, night", "care"),
        ("Senior Welder", "metal"),
        ("Aide", "care"),
    ]
    train_df = create_df(spark, titles, "title string, sector string")
    test_df = create_df(
        spark,
        enumerate(["SENIOR WELDER", "senior nurse", "Unheard of", ""]),
        "id int, title string",
    )

    def fit_predict(examples_df):
        rules = fit_word_rules(examples_df, "title", "sector")
        return [
            label
            for _, label in collect_sorted_tuples(
                apply_word_rules(test_df, rules, "id", "title", "label")
            )
        ]

    assert fit_predict(train_df) == ["metal", "care", "care", "care"]
    assert fit_predict(train_df.limit(0)) == [None] * 4


def create_seasonal_panel(spark):
    rows = [
        (
            unit,
            shift_months(LAST_MONTH, step),
            100 * np.exp(0.08 * np.sin(unit + step * np.pi / 6)),
        )
        for unit in range(30)
        for step in range(-65, 4)
    ]
    rows += [(30, LAST_MONTH, 0.0), (31, LAST_MONTH, -5.0), (32, date(2020, 1, 1), 1.0)]
    return create_df(spark, rows, "unit int, month_start date, mean_value double")


def predict(panel):
    return forecast(
        panel, fit_forecaster(panel, "unit", LAST_MONTH, 3), "unit", LAST_MONTH, 3
    )


def test_forecast_captures_per_entity_seasonality(spark):
    panel = create_seasonal_panel(spark)
    result = predict(panel).join(panel, ["unit", "month_start"], "left").toPandas()
    assert set(result.unit) == set(range(32)) and np.isfinite(result.forecast).all()
    assert (result.forecast - result.mean_value).abs().max() < 0.1


def test_forecast_does_not_leak_future_data(spark):
    panel = create_seasonal_panel(spark)
    assert_same_rows(
        predict(panel), predict(panel.where(col("month_start") <= LAST_MONTH))
    )
    without_history = predict(panel.where(col("month_start") == LAST_MONTH))
    assert all(row.forecast == row.baseline for row in without_history.collect())


def test_search_maintains_recall_on_noise_with_duplicate_targets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "QUERIES_PER_LANE", 150)
    rng = np.random.default_rng(8)
    queries, targets = rng.normal(size=(2, 300, 20))
    targets[:100] = targets[0]
    queries[rng.uniform(size=queries.shape) < 0.05] = np.nan
    exact_corr = (
        pd.DataFrame(np.vstack([queries, targets]).T)
        .corr(min_periods=14)
        .to_numpy()[:300, 300:]
    )

    matches = similarity.find_most_correlated(
        create_vectors_df(spark, queries, "q"),
        create_vectors_df(spark, targets, "t"),
        3,
        14,
        shard_size=40,
    ).matches.toPandas()
    query_idx, target_idx = (
        matches[side].str[1:].astype(int) for side in ("query", "target")
    )
    assert len(matches) == len(set(zip(query_idx, target_idx))) == 900
    np.testing.assert_allclose(matches.r, exact_corr[query_idx, target_idx])
    assert (matches.r >= np.sort(exact_corr)[query_idx, -3] - 1e-9).mean() >= 0.93


def test_search_comparisons_scale_sublinearly_with_target_count(spark):
    rng = np.random.default_rng(12)
    compared_fractions = []
    factors = rng.normal(size=(8, 30))
    for n_targets in (1000, 10_000):
        vectors = rng.normal(size=(1500 + n_targets, 8)) @ factors
        vectors += rng.normal(size=vectors.shape)
        queries = create_vectors_df(spark, vectors[:1500], "q")
        targets = create_vectors_df(spark, vectors[1500:], "t")
        matches_df, compared_fraction = similarity.find_most_correlated(
            queries, targets, 3, 20
        )
        matches = matches_df.toPandas()
        unit_vectors = similarity._unit_vectors(vectors)
        third_best = np.partition(unit_vectors[:1500] @ unit_vectors[1500:].T, -3)[
            :, -3
        ]
        assert len(matches) == 4500
        assert (
            matches.r >= third_best[matches["query"].str[1:].astype(int)] - 1e-9
        ).mean() >= 0.9
        compared_fractions.append(compared_fraction - 128 / 1500)
    assert compared_fractions[1] < 0.6 * compared_fractions[0]


def test_search_finds_only_eligible_candidate_in_distant_cell(spark):
    rng = np.random.default_rng(9)
    centers = np.repeat(rng.normal(size=(60, 20)), 4, axis=0)
    targets = centers + 0.01 * rng.normal(size=centers.shape)
    queries = centers.copy()
    targets[1:, :5] = np.nan
    queries[0], queries[1] = np.append(-targets[0, :15], [np.nan] * 5), 2.0
    result = similarity.find_most_correlated(
        create_vectors_df(spark, queries, "q"),
        create_vectors_df(spark, targets, "t"),
        3,
        15,
    )
    rows = collect_sorted_tuples(result.matches.where("query <= 'q0001'"))
    assert rows == [("q0000", "t0000", 15, pytest.approx(-1), 1)]
