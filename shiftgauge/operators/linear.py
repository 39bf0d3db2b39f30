"""Linear regression models for a small, fixed number of groups, fitted in a single pass."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from shiftgauge.session import create_small_df

MODEL_SCHEMA = "variant int, intercept double, coefficients array<double>"


class Predictor(NamedTuple):
    """A fitted linear model and its estimated out-of-sample MSE (Akaike's FPE)."""

    intercept: float
    coefficients: list[float]
    expected_error: float


def fit_predictors(
    df: DataFrame, target: str, features: Sequence[str], ridge: float = 0.0
) -> dict[int, Predictor]:
    """Fit a least-squares model for each value of the integer column `variant`."""
    columns = ["1", *(f"`{name}`" for name in (*features, target))]
    products = [f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)]
    moments = df.groupBy("variant").agg(expr(f"array({', '.join(products)})"))
    predictors = {}
    for variant, sums in moments.collect():
        upper = np.zeros((len(columns),) * 2)
        upper[np.triu_indices(len(columns))] = sums
        n, means = upper[0, 0], upper[0, 1:] / upper[0, 0]
        scatter = (upper + np.triu(upper, 1).T)[1:, 1:] - n * np.outer(means, means)
        penalised = scatter[:-1, :-1] + np.diag(ridge + 1e-12 * np.diag(upper)[1:-1])
        slopes, _, rank, _ = np.linalg.lstsq(penalised, scatter[:-1, -1])
        mse = max(scatter[-1, -1] - slopes @ scatter[:-1, -1], 0.0) / n
        error = mse * (n + rank + 1) / (n - rank - 1) if n > 3 * (rank + 1) else np.inf
        predictors[variant] = Predictor(
            means[-1] - slopes @ means[:-1], slopes.tolist(), error
        )
    return predictors


def model_table(spark: SparkSession, predictors: Mapping[int, Predictor]) -> DataFrame:
    """Convert the predictors to a DataFrame that can be saved and passed to `with_prediction`."""
    rows = [
        (variant, fit.intercept, fit.coefficients)
        for variant, fit in predictors.items()
    ]
    return create_small_df(spark, rows, MODEL_SCHEMA)


def with_prediction(
    df: DataFrame, model: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add a prediction from the model for each row's `variant`, or null if there is no model."""
    terms = [f"coefficients[{i}] * `{feature}`" for i, feature in enumerate(features)]
    joined = df.join(broadcast(model), "variant", "left")
    return joined.select(
        *df.columns, expr(" + ".join(["intercept", *terms])).alias(output_col)
    )
