"""Outlier-robust Huber regression over many short series."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, pandas_udf, struct

from shiftgauge.operators.regression import is_testable, line_statistics

# The median absolute value of a standard normal, and Huber's threshold for 95% efficiency.
NORMAL_MAD = 0.6745
HUBER_THRESHOLD = 1.345

_FIT_SCHEMA = "scale double, intercept double, slope double, loss double, iterations int, converged boolean"


def fit_huber_lines(
    points: DataFrame, by: Sequence[str], min_points: int, max_iterations: int = 500
) -> DataFrame:
    """Fit a Huber regression line to each testable group with at least `min_points` points.

    `scale` is estimated from the least-squares residuals and held fixed. Each group is a time
    series small enough to collect into one row, so the iterations need no further shuffles.
    """

    @pandas_udf(_FIT_SCHEMA)
    def fit_groups(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        fits = [_huber_line(x, y, max_iterations) for x, y in zip(xs, ys)]
        return pd.DataFrame(fits, columns=range(6))

    groups = points.groupBy(*by).agg(
        *line_statistics(), collect_list(struct("x", "y")).alias("points")
    )
    fitted = groups.where(is_testable() & (col("n") >= min_points)).select(
        *by, "n", fit_groups("points.x", "points.y").alias("fit")
    )
    return fitted.select(*by, "n", "fit.*")


def _huber_line(x: np.ndarray, y: np.ndarray, max_iterations: int) -> tuple:
    """Minimise the Huber loss for one series.

    Newton steps are tried first because they converge exactly. If one increases the loss, fall
    back to an iteratively reweighted least squares (IRLS) step, which guarantees descent.
    """
    design = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std()])
    target = y - y.mean()
    noise_floor = 1e-14 * np.abs(target).max()
    coef = design.T @ target / len(x)
    mad = np.median(np.abs(target - design @ coef))
    scale = mad / NORMAL_MAD if mad > noise_floor else 0.0
    threshold = HUBER_THRESHOLD * scale

    def huber_loss(candidate: np.ndarray) -> float:
        abs_residual = np.abs(target - design @ candidate)
        clipped = np.minimum(abs_residual, threshold)
        return clipped @ (abs_residual - clipped / 2)

    for iterations in range(max_iterations + 1):
        residual = target - design @ coef
        gradient = design.T @ residual.clip(-threshold, threshold)
        converged = np.abs(gradient).max() <= len(x) * max(
            1e-11 * threshold, noise_floor
        )
        if converged or iterations == max_iterations:
            break
        irls_weights = threshold / np.maximum(np.abs(residual), threshold)
        for weights in (
            np.where(irls_weights == 1, 1, 1e-9 * irls_weights),
            irls_weights,
        ):
            candidate = coef + np.linalg.solve(design.T * weights @ design, gradient)
            if huber_loss(candidate) <= huber_loss(coef):
                break
        coef = candidate

    slope = coef[1] / x.std()
    return (
        scale,
        y.mean() + coef[0] - slope * x.mean(),
        slope,
        huber_loss(coef),
        iterations,
        converged,
    )
