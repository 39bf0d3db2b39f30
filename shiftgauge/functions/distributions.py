"""Tail probabilities and test statistics for fitted models.

Spark SQL has no t or F distribution, so these run as vectorised UDFs. They process one row per
model, never the underlying observations.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, pandas_udf, when
from pyspark.sql.types import DoubleType

# Smaller probabilities are reported as 0: they are too close to underflow to be accurate.
MIN_P_VALUE = 1e-300

# Above this, the continued fraction's rounding error exceeds the gap to the limiting distribution.
_MAX_DEGREES_OF_FREEDOM = 1e9


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ln B(a, b), using Stirling's series to avoid cancellation of large log-gammas."""
    small, large = np.minimum(a, b), np.maximum(a, b)
    total = small + large
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    stirling = (
        small * (1 - np.log(total))
        - (large - 0.5) * np.log1p(small / large)
        + small / (12 * large * total)
    )
    return log_gamma(small) + np.where(
        large > 1e4, stirling, log_gamma(large) - log_gamma(total)
    )


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) by backward recurrence."""
    depth, previous = 16, np.zeros_like(x)
    while True:
        tail = np.ones_like(x)
        for m in range(depth, 0, -1):
            even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            odd = (
                -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
            )
            tail = 1 + odd / (1 + even / tail)
        if np.allclose(tail, previous, rtol=1e-13, atol=0) or depth > math.sqrt(
            _MAX_DEGREES_OF_FREEDOM
        ):
            return tail
        depth, previous = 2 * depth, tail


def f_survival(statistic: np.ndarray, df1: np.ndarray, df2: np.ndarray) -> np.ndarray:
    """Return P(F > statistic) element-wise for the given degrees of freedom; NaN if undefined."""
    statistic, df1, df2 = np.broadcast_arrays(statistic, df1, df2)
    defined = (df1 > 0) & (df2 > 0) & ~np.isnan(statistic)
    result = np.where(defined, statistic <= 0, np.nan)
    interior = defined & (statistic > 0) & np.isfinite(statistic)

    a = np.minimum(df2[interior], _MAX_DEGREES_OF_FREEDOM) / 2
    b = np.minimum(df1[interior], _MAX_DEGREES_OF_FREEDOM) / 2
    odds = statistic[interior] * b / a
    x = 1 / (1 + odds)
    prefactor = np.exp(-a * np.log1p(odds) - b * np.log1p(1 / odds) - _log_beta(a, b))
    # The fraction converges quickly only below the mean, so use the symmetry relation above it.
    swap = x > (a + 1) / (a + b + 2)
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, odds * x, x)
    area = prefactor / (a * _beta_continued_fraction(a, b, x))
    result[interior] = np.where(swap, 1 - area, area)
    return result


def t_quantile(alpha: float, df: np.ndarray) -> np.ndarray:
    """Return the two-sided critical t value for `alpha`, using Newton's method from zero.

    The tail probability is convex on the positive axis, so the iteration converges monotonically.
    """
    result = np.full(len(df), np.nan)
    unique_dof, inverse = np.unique(
        np.minimum(df[df > 0], _MAX_DEGREES_OF_FREEDOM), return_inverse=True
    )
    log_peak = (
        -_log_beta(unique_dof / 2, np.full_like(unique_dof, 0.5))
        - np.log(unique_dof) / 2
    )
    t = np.zeros_like(unique_dof)
    step = np.ones_like(unique_dof)
    while np.any(step > 1e-7 * t):
        density = np.exp(log_peak - (unique_dof + 1) / 2 * np.log1p(t * t / unique_dof))
        step = (f_survival(t * t, 1.0, unique_dof) - alpha) / (2 * density)
        t = t + step
    result[df > 0] = t[inverse]
    return result


def is_positive_definite(matrix: np.ndarray, scale: np.ndarray | None = None) -> bool:
    """Check that a symmetric matrix is positive definite, relative to `scale` or its diagonal."""
    scale = np.diag(matrix) if scale is None else scale
    return len(scale) > 0 and bool(are_positive_definite(matrix[None], scale[None])[0])


def are_positive_definite(matrices: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Check each matrix in a batch for numerical positive definiteness, relative to its scale."""
    is_valid = (scales > 0).all(axis=1) & np.isfinite(matrices).all(axis=(1, 2))
    sqrt_scales = np.sqrt(scales[is_valid])
    scaled = matrices[is_valid] / sqrt_scales[:, :, None] / sqrt_scales[:, None, :]
    is_valid[is_valid] = np.linalg.eigvalsh(scaled)[:, 0] > 1e-11
    return is_valid


@pandas_udf(DoubleType())
def f_p_value(statistic: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    """Return the upper-tail p-value of an F statistic."""
    p = f_survival(*(column.to_numpy(float) for column in (statistic, df1, df2)))
    return pd.Series(np.where(p < MIN_P_VALUE, 0.0, p))


@pandas_udf(DoubleType())
def t_critical(df: pd.Series) -> pd.Series:
    """Return the Student's t critical value for a 95% confidence interval."""
    return pd.Series(t_quantile(0.05, df.to_numpy(float)))


@pandas_udf(DoubleType())
def wald_statistic(estimates: pd.Series, covariances: pd.Series) -> pd.Series:
    """Return b' V^-1 b for estimates b and covariance V, or null if b is empty or V is singular."""
    result = np.full(len(estimates), np.nan)
    for row, (estimate, covariance) in enumerate(zip(estimates, covariances)):
        if estimate is not None and len(estimate):
            matrix = np.stack(covariance)
            if is_positive_definite(matrix):
                result[row] = estimate @ np.linalg.solve(matrix, estimate)
    return pd.Series(result)


def t_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_p_value(t * t, lit(1), df)


def chi2_2_p_value(statistic: Column) -> Column:
    """Return the upper-tail p-value of a chi-squared statistic with two degrees of freedom."""
    p = exp(-statistic / 2)
    return when(p < MIN_P_VALUE, 0.0).otherwise(p)
