"""Straight-line regressions of `y` on `x`, many at once, as grouped aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    cbrt,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shiftgauge.functions.aggregates import fit_line
from shiftgauge.functions.arithmetic import confidence_interval, normal_log_likelihood
from shiftgauge.functions.distributions import chi2_2_p_value, t_critical, t_p_value
from shiftgauge.operators.descriptive import column_pairs

# A fit that leaves less than this share of the variance is exact, and has nothing to test.
EXACT_FIT_TOLERANCE = 1e-10


def line_statistics() -> list[Column]:
    """The aggregates that describe a fit: `n`, the line, `r`, moments and the range of x."""
    n = count("x")
    return [
        n.alias("n"),
        *fit_line("y", "x"),
        avg("x").alias("x_mean"),
        (var_pop("x") * n).alias("sxx"),
        (var_pop("y") * n).alias("syy"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
    ]


def fit_lines(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One least-squares fit per group of complete points."""
    return points.groupBy(*by).agg(*line_statistics())


def fit_column_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One fit per (`x_name`, `y_name`) pair of columns, each on the rows that have both."""
    return fit_lines(column_pairs(df, pairs), ["x_name", "y_name"])


def is_testable() -> Column:
    """Whether a fit has residual variation to draw inferences from."""
    return (col("n") >= 3) & (col("r") ** 2 < 1 - EXACT_FIT_TOLERANCE)


def predicted() -> Column:
    """The fitted value of a point that has been joined to its fit."""
    return expr("intercept + slope * x")


def inverse_predict(y: Column, intercept: Column, slope: Column) -> Column:
    """The x at which a line reaches y, which puts y on the scale of x."""
    return try_divide(y - intercept, slope)


def line_points(fits: DataFrame, keys: Sequence[str], points: int = 100) -> DataFrame:
    """Each fitted line at evenly spaced points from `x_min` to `x_max`, ready to be drawn."""
    steps = explode(sequence(lit(0), lit(points - 1)))
    x = expr(f"x_min + (x_max - x_min) * point / {points - 1}")
    drawn = fits.dropna(subset="slope").withColumn("point", steps).withColumn("x", x)
    return drawn.select(*keys, "point", "x", predicted().alias("y"))


def with_inference(fits: DataFrame) -> DataFrame:
    """The classical regression report of every testable fit.

    Adds `_se`, `_t`, `_p`, `_low` and `_high` for `intercept` and `slope`, and the fit measures.
    """
    base = fits.filter(is_testable()).selectExpr(
        "*",
        "n - 2 AS df",
        "r * r AS r2",
        "syy * (1 - r) * (1 + r) AS ssr",
        "sxx + n * x_mean * x_mean AS raw_xx",
    )
    errors = base.selectExpr(
        "*",
        "sqrt(ssr / df * raw_xx / (n * sxx)) AS intercept_se",
        "sqrt(ssr / df / sxx) AS slope_se",
    )
    df, columns = col("df"), {}
    for term in ("intercept", "slope"):
        estimate, se = col(term), col(f"{term}_se")
        t = estimate / se
        low, high = confidence_interval(estimate, se, t_critical(df))
        suffixed = {"t": t, "p": t_p_value(t, df), "low": low, "high": high}
        columns |= {f"{term}_{suffix}": column for suffix, column in suffixed.items()}

    log_likelihood = normal_log_likelihood(col("ssr"), col("n"))
    # The smaller eigenvalue of X'X is lost to rounding, but it is the determinant over the larger.
    condition = "(n + raw_xx + hypot(n - raw_xx, 2 * n * x_mean)) / 2 / sqrt(n * sxx)"
    return errors.withColumns(
        {
            **columns,
            "adj_r2": expr("1 - (1 - r2) * (n - 1) / df"),
            "f_stat": columns["slope_t"] ** 2,
            "log_likelihood": log_likelihood,
            "aic": 4 - 2 * log_likelihood,
            "bic": 2 * (log("n") - log_likelihood),
            "condition_number": expr(condition),
        }
    )


def with_residuals(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """The points of every testable group, with their `residual`."""
    fits = fit_lines(points, by).filter(is_testable()).select(*by, "intercept", "slope")
    return points.join(fits, list(by)).withColumn("residual", col("y") - predicted())


def residual_diagnostics(
    residuals: DataFrame, by: Sequence[str], time: str
) -> DataFrame:
    """Durbin-Watson, skew, kurtosis and two normality tests for each group's `residual`.

    A group is a time series, with one row per value of `time`.
    """
    previous = lag("residual").over(Window.partitionBy(*by).orderBy(time))
    steps = residuals.select(
        *by,
        "residual",
        expr("residual * residual").alias("square"),
        (col("residual") - previous).alias("step"),
    )
    shape = steps.groupBy(*by).agg(
        count("*").alias("n"),
        expr("sum(step * step) / sum(square)").alias("durbin_watson"),
        expr("avg(square * residual) / pow(avg(square), 1.5)").alias("skew"),
        expr("avg(square * square) / pow(avg(square), 2)").alias("kurtosis"),
    )
    n = col("n").cast("double")
    skew = col("skew")
    kurtosis = col("kurtosis")
    tests = {
        "jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        "omnibus": when(
            n >= 8, _skew_score(skew, n) ** 2 + _kurtosis_score(kurtosis, n) ** 2
        ),
    }
    p_values = {f"{name}_p": chi2_2_p_value(col(name)) for name in tests}
    return shape.withColumns(tests).withColumns(p_values)


def _skew_score(skew: Column, n: Column) -> Column:
    """The normal score of sample skewness (D'Agostino, Belanger and D'Agostino, 1990)."""
    scaled = skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    peak = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (peak - 1)) - 1
    return try_divide(
        asinh(scaled * sqrt((w_squared - 1) / 2)), sqrt(log(w_squared) / 2)
    )


def _kurtosis_score(kurtosis: Column, n: Column) -> Column:
    """The normal score of sample kurtosis (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    scaled = try_divide(kurtosis - 3 * (n - 1) / (n + 1), sqrt(variance))
    tail = sqrt(try_divide(6 * (n + 3) * (n + 5), n * (n - 2) * (n - 3)))
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * tail
    shape = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / skew**2))
    root = cbrt(try_divide(1 - 2 / shape, 1 + scaled * sqrt(2 / (shape - 4))))
    spread = 2 / (9 * shape)
    return (1 - spread - root) / sqrt(spread)


def with_influence(points: DataFrame) -> DataFrame:
    """Add each point's `residual`, `leverage`, leave-one-out `slope_without` and `cooks_distance`.

    All follow in closed form from one fit. Fewer than four points, or a constant x, give no rows.
    """
    fit = fit_lines(points).first()
    if fit.n < 4 or fit.slope is None:
        names = ("residual", "leverage", "slope_without", "cooks_distance")
        return points.withColumns(
            dict.fromkeys(names, lit(None).cast("double"))
        ).filter("false")

    x = col("x")
    residual = col("y") - (fit.intercept + fit.slope * x)
    ssr, n_lowest, n_highest = points.agg(
        F.sum(residual**2), count_if(x == fit.x_min), count_if(x == fit.x_max)
    ).first()
    # When all other points share one x, this one alone fixes the slope: its leverage is exactly 1.
    extremes = ((fit.x_min, n_highest), (fit.x_max, n_lowest))
    alone = [value for value, opposite in extremes if opposite == fit.n - 1]
    offset = x - fit.x_mean
    leverage = when(x.isin(alone), 1.0).otherwise(1 / fit.n + offset**2 / fit.sxx)
    left_out = try_divide(residual, 1 - leverage)
    variance = ssr / (fit.n - 2) if ssr > EXACT_FIT_TOLERANCE**2 * fit.syy else 0.0
    return points.withColumns(
        {
            "residual": residual,
            "leverage": leverage,
            "slope_without": fit.slope - offset * left_out / fit.sxx,
            "cooks_distance": try_divide(left_out**2 * leverage, lit(2 * variance)),
        }
    )
