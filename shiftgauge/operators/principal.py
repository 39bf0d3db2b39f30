"""A composite index based on the first principal component of standardised measures."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_samp, lit

from shiftgauge.functions.aggregates import varies
from shiftgauge.functions.arithmetic import sum_columns
from shiftgauge.session import create_small_df

_COMPONENT_SCHEMA = "measure string, n bigint, mean double, sd double, loading double, variance_share double"


@dataclass(frozen=True)
class Component:
    """A fitted principal component. Loadings and scores are null if any measure was constant."""

    measures: Sequence[str]
    n: int
    means: Sequence[float | None]
    sds: Sequence[float | None]
    loadings: Sequence[float | None]
    variance_share: float | None

    def score(self) -> Column:
        """Return the score, scaled to mean 0 and population variance 1 on the training rows."""
        if self.variance_share is None:
            return lit(None).cast("double")
        score_sd = math.sqrt(
            self.variance_share * len(self.measures) * (self.n - 1) / self.n
        )
        return sum_columns(
            (col(name) - mean) * (loading / sd / score_sd)
            for name, mean, sd, loading in zip(
                self.measures, self.means, self.sds, self.loadings
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame with one row per measure, readable by `from_table`."""
        rows = [
            (name, self.n, mean, sd, loading, self.variance_share)
            for name, mean, sd, loading in zip(
                self.measures, self.means, self.sds, self.loadings
            )
        ]
        return create_small_df(spark, rows, _COMPONENT_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Component":
        """Load a component from the output of `to_table`, for scoring new rows."""
        measures, counts, means, sds, loadings, variance_shares = zip(*table.collect())
        return cls(measures, counts[0], means, sds, loadings, variance_shares[0])


def fit_component(df: DataFrame, measures: Sequence[str], anchor: str) -> Component:
    """Fit the first principal component on complete rows, signed so `anchor` loads positively.

    One aggregation computes the covariance matrix, and only that small matrix is decomposed.
    """
    n_measures = len(measures)
    pairs = combinations_with_replacement(measures, 2)
    n, means, has_variance, covariances = (
        df.dropna(subset=list(measures))
        .agg(
            count("*"),
            array(*map(avg, measures)),
            array(*map(varies, measures)),
            array(*[covar_samp(a, b) for a, b in pairs]),
        )
        .first()
    )
    nulls = [None] * n_measures
    if n < 2:
        return Component(measures, n, means, nulls, nulls, None)

    upper = np.zeros((n_measures, n_measures))
    upper[np.triu_indices(n_measures)] = covariances
    sds = np.where(has_variance, np.sqrt(np.abs(np.diag(upper))), 0.0)
    if not sds.all():
        return Component(measures, n, means, sds.tolist(), nulls, None)

    eigenvalues, vectors = np.linalg.eigh(upper / np.outer(sds, sds), UPLO="U")
    loadings = vectors[:, -1] * math.copysign(
        1.0, vectors[list(measures).index(anchor), -1]
    )
    variance_share = float(eigenvalues[-1] / n_measures)
    return Component(
        measures, n, means, sds.tolist(), loadings.tolist(), variance_share
    )
