"""Tests comparing the pair jobs with NumPy reference results on the sample tables."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from shiftgauge.plans import pairs, series
from tests import dense
from tests.support import assert_same_rows, report, run_reference_query


@pytest.fixture(scope="module")
def samples(duck):
    """Return the key, design matrix and response of each non-degenerate pair, in time order."""
    pair_months = run_reference_query(
        duck, "pair_months", "month_start < '2020-03-01'"
    ).sort_values("month_start")
    return [
        (
            {"x_id": x_id, "y_id": y_id, "n_months": len(group)},
            np.column_stack([np.ones(len(group)), group.x]),
            group.y.to_numpy(),
        )
        for (x_id, y_id), group in pair_months.groupby(["x_id", "y_id"])
        if len(group) >= 3
        and min(group.x.nunique(), group.y.nunique()) > 1
        and group.x.corr(group.y) ** 2 < 1 - 1e-10
    ]


def test_regression_report(spark, data_dir, samples):
    expected, t_critical = [], cache(dense.t_limit)
    for key, design, y in samples:
        n, row = len(y), dict(key)
        coefs, (ssr,), *_ = np.linalg.lstsq(design, y)
        std_errors = np.sqrt(ssr / (n - 2) * (np.linalg.pinv(design) ** 2).sum(axis=1))
        for term, estimate, se in zip(("intercept", "coefficient"), coefs, std_errors):
            row |= {
                f"{term}_se": se,
                f"{term}_t": estimate / se,
                f"{term}_p": dense.f_survival_function((estimate / se) ** 2, 1, n - 2),
                f"{term}_low": estimate - t_critical(n - 2) * se,
                f"{term}_high": estimate + t_critical(n - 2) * se,
            }
        r2 = 1 - ssr / (n * y.var())
        log_likelihood = -n / 2 * (np.log(2 * np.pi * ssr / n) + 1)
        row |= {
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * (n - 1) / (n - 2),
            "f_stat": row["coefficient_t"] ** 2,
            "log_likelihood": log_likelihood,
            "aic": 4 - 2 * log_likelihood,
            "bic": 2 * np.log(n) - 2 * log_likelihood,
            "condition_number": np.linalg.cond(design),
        }
        expected.append(row)
    assert_same_rows(pairs.pair_fit_inference(spark, data_dir), expected, 1e-7, 1e-300)


def test_residual_diagnostics(spark, data_dir, samples):
    expected = []
    for key, design, y in samples:
        n, resid = len(y), dense.residualise(y, design)
        skew = np.mean(resid**3) / resid.std() ** 3
        kurtosis = np.mean(resid**4) / resid.std() ** 4
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        omnibus = dense.dagostino_k_squared(n, skew, kurtosis) if n >= 8 else None
        expected.append(
            key
            | {
                "durbin_watson": np.sum(np.diff(resid) ** 2) / (resid @ resid),
                "skew": skew,
                "kurtosis": kurtosis,
                "jarque_bera": jarque_bera,
                "jarque_bera_p": np.exp(-jarque_bera / 2),
                "omnibus": omnibus,
                "omnibus_p": omnibus and np.exp(-omnibus / 2),
            }
        )
    assert_same_rows(pairs.pair_residual_diagnostics(spark, data_dir), expected, 1e-7)


def test_huber_fits_converge_to_minimum_loss(spark, data_dir, samples, tmp_path):
    expected = []
    for key, design, y in samples:
        if len(y) >= 24:
            scale, coefs, loss = dense.fit_huber(design, y)
            expected.append(
                key
                | {
                    "scale": scale,
                    "intercept": coefs[0],
                    "coefficient": coefs[1],
                    "loss": loss,
                }
            )
    assert_same_rows(
        pairs.robust_pair_fit(spark, data_dir, out_dir=tmp_path), expected, 1e-7
    )
    assert report(tmp_path, "robust_pair_fit")["unconverged_pairs"] == 0


def test_saved_parameters_keep_full_precision(spark, small_dir, tmp_path):
    fits_df = pairs.pre_cutoff_fit(spark, small_dir, out_dir=tmp_path)
    files = [
        path
        for path in tmp_path.glob("pair_parameters.json/part-*")
        if path.stat().st_size
    ]
    saved_params = pd.concat(
        pd.read_json(path, lines=True, precise_float=True) for path in files
    )
    assert_same_rows(fits_df, saved_params, 0, 0)
