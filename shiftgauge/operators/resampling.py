"""Bootstrap, permutation and sign-flip resampling.

Random values are derived by hashing each point's key, so draws are deterministic regardless of
task retries, row order or partitioning.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from shiftgauge.functions.aggregates import varies
from shiftgauge.operators.ordering import with_position
from shiftgauge.session import repartition_across_cores

# A Poisson(1) count exceeds this about once in 10^15 draws.
_MAX_POISSON_COUNT = 16


def bootstrap_slopes(
    points: DataFrame, key: str, fit: Row, draws: int, seed: int = 0
) -> DataFrame:
    """Compute the `slope` of each bootstrap resample, skipping those with a constant x.

    `fit` is a row from `fit_lines`. The Poisson bootstrap samples each point's weight
    independently, so all resamples are aggregated map-side in a single pass.
    """
    replicated = _with_draws(_centre_points(points, key, fit), key, draws, seed)
    resamples = replicated.withColumn("w", _poisson_count(col("random"))).filter(
        "w > 0"
    )
    slope = expr(
        "try_divide(sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y),"
        " sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x))"
    )
    return (
        resamples.groupBy("draw").agg(when(varies("x"), slope).alias("slope")).dropna()
    )


def permuted_correlations(
    points: DataFrame, key: str, fit: Row, draws: int, seed: int = 0
) -> DataFrame:
    """Compute the correlation `r` for each random permutation of x; `fit` is from `fit_lines`.

    Each draw ranks the x values by hash and pairs the k-th with the k-th point in key order.
    Ranking uses range partitions, so the permutation is global without moving all rows to one task.
    """
    centred = _centre_points(points, key, fit)
    ranked_y = with_position(centred.select(key, "y"), [key], "seat").drop(key)
    replicated = _with_draws(centred.select(key, "x"), key, draws, seed)
    ranked_x = with_position(replicated, ["draw", "random", "x"], "position")
    paired = ranked_x.withColumn("seat", (col("position") - 1) % fit.n + 1).join(
        ranked_y, "seat"
    )
    r = expr("sum(x * y)") / math.sqrt(fit.sxx * fit.syy)
    return paired.groupBy("draw").agg(r.alias("r"))


def sign_flipped_sums(
    scores: DataFrame, key: str, draws: int, seed: int = 0
) -> DataFrame:
    """For each draw, randomly flip the sign of each key's `score` and sum them into `total`."""
    replicated = _with_draws(scores, key, draws, seed)
    return replicated.groupBy("draw").agg(
        expr("sum(if(random < 0, -score, score))").alias("total")
    )


def _with_draws(df: DataFrame, key: str, draws: int, seed: int) -> DataFrame:
    """Replicate each row once per `draw`, replacing its key with a uniform 64-bit `random` hash."""
    hashed = repartition_across_cores(df, key).withColumn(key, xxhash64(key, lit(seed)))
    replicated = hashed.withColumn("draw", explode(sequence(lit(1), lit(draws))))
    return replicated.withColumn("random", xxhash64(key, "draw")).drop(key)


def _centre_points(points: DataFrame, key: str, fit: Row) -> DataFrame:
    y_mean = fit.intercept + fit.slope * fit.x_mean
    return points.select(
        key, (col("x") - fit.x_mean).alias("x"), (col("y") - y_mean).alias("y")
    )


def _poisson_count(hashed: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = [
        when(hashed < int((p - 0.5) * 2**64), count) for count, p in enumerate(cdf)
    ]
    return coalesce(*cases, lit(_MAX_POISSON_COUNT))
