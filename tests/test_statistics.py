"""Tests for PCA, regression, resampling and time series operators on small synthetic datasets."""

from datetime import date
from itertools import batched

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from shiftgauge.functions.dates import shift_months
from shiftgauge.operators import regression, resampling, series, sliding
from shiftgauge.operators.principal import Component, fit_component
from shiftgauge.operators.robust import fit_huber_lines
from tests.support import (
    assert_same_rows,
    create_df,
    from_pandas,
    collect_sorted_tuples,
)

JANUARY = date(2020, 1, 1)


def column(df, expression):
    return [value for (value,) in df.select(expression).collect()]


def create_points_df(spark, xs, ys):
    rows = [(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return create_df(spark, rows, "key string, x double, y double")


def create_monthly_series_df(spark, **values):
    rows = [
        (name, shift_months(JANUARY, i), v)
        for name in values
        for i, v in enumerate(values[name])
    ]
    return create_df(spark, rows, "series_id string, month_start date, value double")


def test_principal_component_matches_svd_after_round_trip(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(50, 1)) * [-1, 2, 3] + rng.normal(size=(50, 3))
    z = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
    projection = z @ np.linalg.svd(z)[2][0]
    expected = projection / projection.std() * np.sign(projection @ z[:, 0])

    df = create_df(
        spark, [*values.tolist(), (1e6, None, 1e6)], "a double, b double, c double"
    )
    component = Component.from_table(
        fit_component(df, ["a", "b", "c"], "a").to_table(spark)
    )
    assert column(df, component.score()) == pytest.approx([*expected, None])


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0)], [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)]]
)
def test_principal_component_is_undefined_without_variance(spark, rows):
    df = create_df(spark, rows, "a double, b double")
    component = fit_component(df, ["a", "b"], "a")
    assert (component.n, component.variance_share) == (len(rows), None)
    assert column(df, component.score()) == [None] * len(rows)


def test_regression_report_matches_worked_example(spark):
    # Fourteen monthly index closes and posting levels, with their rounded regression summary.
    closes = [2704.1, 2784.49, 2834.4, 2945.83, 2752.06, 2941.76, 2980.38]
    closes += [2926.46, 2976.74, 3037.56, 3140.98, 3230.78, 3225.52, 2954.22]
    levels = [
        170.741935,
        175.607143,
        170.967742,
        166.733333,
        166.258065,
        166.833333,
        173.064516,
    ]
    levels += [172.0, 175.066667, 180.354839, 183.7, 188.870968, 188.741935, 194.551724]
    expected_summary = """
        intercept 64.2583  intercept_se 35.820  intercept_t 1.794  intercept_p 0.098
        intercept_low -13.787  intercept_high 142.304
        slope 0.0380  slope_se 0.012  slope_t 3.143  slope_p 0.00849
        slope_low 0.012  slope_high 0.064
        r2 0.451  adj_r2 0.406  f_stat 9.877  log_likelihood -46.129  aic 96.26  bic 97.54
        omnibus 8.898  omnibus_p 0.012  skew 1.129  kurtosis 4.863
        durbin_watson 0.848  jarque_bera 4.996  jarque_bera_p 0.0823
    """
    rows = [("only", month, x, y) for month, (x, y) in enumerate(zip(closes, levels))]
    sample_df = create_df(spark, rows, "pair string, month int, x double, y double")
    residuals = regression.with_residuals(sample_df, ["pair"])
    inference = regression.with_inference(regression.fit_lines(sample_df, ["pair"]))
    result = inference.join(
        regression.residual_diagnostics(residuals, ["pair"], "month"), "pair"
    )
    (row,) = result.collect()
    for name, expected in batched(expected_summary.split(), 2):
        assert round(row[name], len(expected.partition(".")[2])) == float(
            expected
        ), name
    assert round(row.condition_number, -2) == 56300


def test_inference_excludes_degenerate_fits(spark):
    for xs, ys in [
        ([1, 2, 3, 4], [0.1, 0.2, 0.3, 0.4]),
        ([1, 2], [5, 3]),
        ([1, 1, 1], [1, 2, 4]),
    ]:
        assert regression.with_inference(
            regression.fit_lines(create_points_df(spark, xs, ys))
        ).isEmpty()


def test_line_points_span_the_range_of_x(spark):
    result = regression.line_points(
        regression.fit_lines(create_points_df(spark, [1, 3, 7], [3, 7, 15])), []
    )
    grid = np.linspace(1, 7, 100)
    assert_same_rows(
        result, pd.DataFrame({"point": range(100), "x": grid, "y": 2 * grid + 1})
    )


def test_influence_is_undefined_when_leverage_is_one(spark):
    *others, outlier = regression.with_influence(
        create_points_df(spark, [0.1, 0.1, 0.1, 7], [1, 2, 4, 9])
    ).collect()
    assert (outlier.leverage, outlier.slope_without, outlier.cooks_distance) == (
        1,
        None,
        None,
    )
    assert others[0].slope_without == pytest.approx(6 / 6.9)
    assert regression.with_influence(
        create_points_df(spark, [1, 2, 3], [1, 2, 4])
    ).isEmpty()


def test_huber_fit_is_robust_to_outlier(spark):
    xs = np.arange(60)
    ys = 2 * xs + np.sin(xs) + 500 * (xs == 59)
    (fit,) = fit_huber_lines(create_points_df(spark, xs, ys), [], 24).collect()
    assert fit.converged and abs(fit.slope - 2) < abs(np.polyfit(xs, ys, 1)[0] - 2) / 10
    assert (
        not fit_huber_lines(create_points_df(spark, xs, ys), [], 24, max_iterations=0)
        .first()
        .converged
    )


def test_huber_keeps_initial_fit_when_most_residuals_are_zero(spark):
    xs = np.arange(-15, 16) / 10
    ys = 3 * xs + 2.0 * (xs == 0) - 1.0 * (abs(xs) == 1)
    (fit,) = fit_huber_lines(create_points_df(spark, xs, ys), [], 24).collect()
    assert (fit.scale, fit.loss, fit.slope) == (0, 0, pytest.approx(3))


def test_resampling_is_independent_of_row_order(spark, many_partitions):
    sample_df = create_points_df(spark, np.arange(40), np.sin(np.arange(40)))
    fit = regression.fit_lines(sample_df).first()
    for resample in (resampling.bootstrap_slopes, resampling.permuted_correlations):
        reordered_df = sample_df.orderBy(desc("y")).repartition(3)
        assert_same_rows(
            resample(sample_df, "key", fit, 50), resample(reordered_df, "key", fit, 50)
        )


def test_permuted_correlations_follow_null_distribution(spark):
    xs, ys = np.random.default_rng(4).normal(size=(2, 2000))
    sample_df = create_points_df(spark, xs, xs + ys)
    fit = regression.fit_lines(sample_df).first()
    correlations = (
        resampling.permuted_correlations(sample_df, "key", fit, 999).toPandas().r
    )
    assert correlations.std() == pytest.approx(1999**-0.5, rel=0.1)
    assert abs(correlations.mean()) < 0.25 * correlations.std()


def test_permutation_moves_values_across_entire_sample(spark, many_partitions):
    n_points, n_draws = 10_000, 200
    sample_df = create_points_df(spark, np.arange(n_points) == 0, np.arange(n_points))
    fit = regression.fit_lines(sample_df).first()
    correlations = (
        resampling.permuted_correlations(sample_df, "key", fit, n_draws).toPandas().r
    )
    # Only one x is nonzero, so each permutation's correlation identifies the point it moved to.
    target_idx = np.rint(correlations * np.sqrt(fit.sxx * fit.syy) + (n_points - 1) / 2)
    assert (
        target_idx.nunique() > 0.95 * n_draws
        and np.histogram(target_idx, 4)[0].min() > 25
    )
    targets_df = sample_df.where(col("y").isin(target_idx.tolist()))
    assert targets_df.select(pmod(xxhash64("key", lit(0)), 12)).distinct().count() == 12


def test_resample_monthly_keeps_empty_months(spark):
    df = (
        create_monthly_series_df(spark, a=[1.0, 5.0, 3.0])
        .where("value != 5")
        .withColumnRenamed("month_start", "day")
    )
    resampled = [
        row[2:] for row in collect_sorted_tuples(series.resample_monthly(df, "day"))
    ]
    assert resampled == [(1, 1), (None, 0), (3, 1)]


def test_align_series_rejects_duplicate_months(spark):
    df = create_monthly_series_df(spark, a=[1.0, 2.0], b=[3.0])
    assert [row[2] for row in collect_sorted_tuples(series.align_series(df))] == [
        1,
        2,
        3,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="series b has a month twice"):
        series.align_series(df.union(df.where("value = 3"))).collect()


def test_rolling_fit_is_unaffected_by_outlier_outside_window(spark):
    df = create_monthly_series_df(
        spark,
        x=[1e15, 1.0, 2.0, None, 4.0, 4.0, 4.0],
        y=[-1e15, 0.1, 0.1, 7.0, 0.3, 0.4, 0.5],
    )
    fits_df = sliding.fit_rolling_lines(
        df, create_df(spark, [("x", "y")], "x_id string, y_id string"), 3
    )
    result = [(fit.n, fit.slope) for fit in fits_df.orderBy("month_start").collect()]
    expected_slopes = [
        None,
        pytest.approx(-1),
        pytest.approx(-1),
        pytest.approx(0.1),
        None,
        None,
    ]
    assert result == list(zip([1, 2, 3, 2, 2, 3], expected_slopes))


def test_positive_lag_means_x_leads_y(spark):
    noise = np.random.default_rng(6).normal(size=40).tolist()
    pairs_df = create_df(spark, [("x", "y")], "x_id string, y_id string")
    fits_df = sliding.fit_lagged_lines(
        create_monthly_series_df(spark, x=noise, y=[None, None, *noise]), pairs_df, 4
    )
    best_fit = fits_df.orderBy(desc("r")).first()
    assert (best_fit.lag_months, best_fit.n, best_fit.r) == (2, 40, pytest.approx(1))
