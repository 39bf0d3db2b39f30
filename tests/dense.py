"""Reference statistics for the tests, using dense dummy matrices and numerical integration."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd

EXPOSURE_MEASURES = ["ability", "observed", "applicability", "task_share", "rating"]


def one_hot_encode(*factors):
    """Return a matrix with one indicator column per level of each factor."""
    return np.hstack(
        [pd.get_dummies(np.asarray(factor), dtype=float) for factor in factors]
    )


def residualise(values, design):
    """Return the least-squares residuals from regressing `values` on the design matrix."""
    values = np.asarray(values, dtype=float)
    return values - design @ np.linalg.lstsq(design, values, rcond=1e-10)[0]


def f_survival_function(statistic, df1, df2):
    """Compute P(F > statistic) by applying Simpson's rule to the density of ln F."""
    a, b = df1 / 2, df2 / 2
    grid = np.linspace(0, 1, 40_001)
    u = math.log(statistic * a / b) + 120 * grid**4
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    density = np.exp(a * u - (a + b) * np.logaddexp(0, u) - log_beta) * 480 * grid**3
    return (density[:-2:2] + 4 * density[1::2] + density[2::2]).sum() * grid[1] / 3


def t_limit(df):
    """Find the two-sided 95% critical value of Student's t by bisection."""
    low, high = 1.9, 13.0
    for _ in range(45):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if f_survival_function(middle**2, 1, df) > 0.05
            else (low, middle)
        )
    return low


def sum_by_cluster(scores, clusters):
    """Sum the rows of `scores` within each cluster."""
    return pd.DataFrame(scores).groupby(np.asarray(clusters)).sum().to_numpy()


def fit_two_way_fixed_effects(
    panel, terms, entity="sector_name", period="week", outcome="value"
):
    """Fit OLS with entity and period fixed effects; `estimate` is None if not identified."""
    n = len(panel)
    g = panel[entity].nunique()
    t = panel[period].nunique()
    fit = SimpleNamespace(
        n=n, g=g, t=t, df=n - len(terms) - g - t + 1, estimate=None, se=None
    )
    if fit.df < 1:
        return fit
    demeaned = residualise(
        panel[[*terms, outcome]], one_hot_encode(panel[entity], panel[period])
    )
    x, y = demeaned[:, :-1], demeaned[:, -1]
    if np.linalg.eigvalsh(x.T @ x)[0] < 1e-9:
        return fit
    xtx_inv = np.linalg.inv(x.T @ x)
    fit.estimate = xtx_inv @ x.T @ y
    residual = y - x @ fit.estimate
    scores = sum_by_cluster(x * residual[:, None], panel[entity])
    fit.covariance = n / fit.df * xtx_inv @ scores.T @ scores @ xtx_inv
    fit.se, fit.ssr, fit.total = (
        np.sqrt(np.diag(fit.covariance)),
        residual @ residual,
        y @ y,
    )
    return fit


def event_study(
    panel, outcome, exposure, reference="2022-11", weight=None, entity="sector_name"
):
    """Fit the event study on the full dummy design matrix, with cluster-robust covariance."""
    month = pd.to_datetime(panel["month_start"]).dt.strftime("%Y-%m").to_numpy()
    months = [label for label in sorted(set(month)) if label != reference]
    indicators = np.column_stack([month == label for label in months]).astype(float)
    fixed_effects = np.hstack([one_hot_encode(panel[entity]), indicators])
    sqrt_weights = np.sqrt(
        panel[weight].to_numpy() / panel[weight].mean()
        if weight
        else np.ones(len(panel))
    )
    x = (
        np.hstack([fixed_effects, indicators * panel[[exposure]].to_numpy()])
        * sqrt_weights[:, None]
    )
    y = panel[outcome].to_numpy() * sqrt_weights

    x_pinv = np.linalg.pinv(x)
    residual = y - x @ (x_pinv @ y)
    n, k, g, q = *x.shape, panel[entity].nunique(), len(months)
    cluster_influence = sum_by_cluster(x_pinv[-q:].T * residual[:, None], panel[entity])
    covariance = (
        g / (g - 1) * (n - 1) / (n - k) * cluster_influence.T @ cluster_influence
    )
    beta = (x_pinv @ y)[-q:]
    restricted_residual = residualise(y, fixed_effects * sqrt_weights[:, None])
    table = pd.DataFrame(
        {"month": months, "beta": beta, "se": np.sqrt(np.diag(covariance))}
    )
    summary = {
        "n_sectors": g,
        "n_cells": n,
        "first_month": min(month),
        "last_month": max(month),
        "pre_avg_beta": table.beta[table.month < reference].mean(),
        "post_avg_beta": table.beta[table.month > reference].mean(),
        "partial_r2": 1
        - residual @ residual / (restricted_residual @ restricted_residual),
    }
    return SimpleNamespace(table=table, covariance=covariance, summary=summary)


def fit_poisson(y, x, *factors):
    """Fit a fixed-effects Poisson regression by IRLS and return the slope and deviance."""
    design = np.column_stack([x, one_hot_encode(*factors)])
    mu = y + y.mean() / 10
    for _ in range(25):
        xtwx = design.T * mu @ design
        weighted_response = mu * np.log(mu) + y - mu
        coefficients = np.linalg.pinv(xtwx, rcond=1e-12, hermitian=True) @ (
            design.T @ weighted_response
        )
        mu = np.exp(design @ coefficients)
    return coefficients[0], 2 * np.sum(y * np.log(np.where(y > 0, y, 1) / mu) - y + mu)


def fit_huber(design, y):
    """Fit a fixed-scale Huber regression by IRLS and return the scale, coefficients and loss."""
    coefficients = np.linalg.lstsq(design, y)[0]
    scale = np.median(np.abs(y - design @ coefficients)) / 0.6745
    c = 1.345 * scale
    for _ in range(300):
        sqrt_weights = np.sqrt(c / np.maximum(np.abs(y - design @ coefficients), c))
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], y * sqrt_weights
        )[0]
    abs_residual = np.abs(y - design @ coefficients)
    return (
        scale,
        coefficients,
        np.where(
            abs_residual <= c, abs_residual**2 / 2, c * abs_residual - c**2 / 2
        ).sum(),
    )


def dagostino_k_squared(n, skew, kurtosis):
    """Compute K-squared, using the notation of D'Agostino, Belanger and D'Agostino (1990)."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / (n - 2)
        / (n + 5)
        / (n + 7)
        / (n + 9)
    )
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(math.log(math.sqrt(w2)))
    alpha = math.sqrt(2 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))

    variance = 24 * n * (n - 2) * (n - 3) / (n + 1) ** 2 / (n + 3) / (n + 5)
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n**2 - 5 * n + 2) / (n + 7) / (n + 9)
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / n / (n - 2) / (n - 3))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    ratio = (1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))
    z2 = (1 - 2 / (9 * a) - math.cbrt(ratio)) / math.sqrt(2 / (9 * a))
    return z1**2 + z2**2
