"""Regress y on x before the cutoff for each catalog series pair, and track the fit over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    max_by,
    when,
)

from shiftgauge.errors import NotConvergedError
from shiftgauge.operators.regression import (
    inverse_predict,
    fit_lines,
    is_testable,
    predicted,
    residual_diagnostics,
    with_inference,
    with_residuals,
)
from shiftgauge.operators.robust import fit_huber_lines
from shiftgauge.operators.series import PAIR_KEY, pair_months
from shiftgauge.operators.sliding import fit_lagged_lines, fit_rolling_lines
from shiftgauge.plans.series import SERIES_TABLES, monthly_series, store_aligned_series
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.settings import Settings
from shiftgauge.sources.tables import SCHEMAS

PARAMETERS_FILE = "pair_parameters.json"

# Minimum sample size for robust, rolling and lagged fits.
MIN_MONTHS = 24
ROLLING_MONTHS = 60
MAX_LAG_MONTHS = 12


def declared_pairs(catalog: DataFrame) -> DataFrame:
    """Explode the catalog to one row per series (`y_id`) and distinct comparison series (`x_id`)."""
    x_id = explode(array_distinct("compare_with")).alias("x_id")
    return catalog.select(x_id, col("series_id").alias("y_id")).dropna()


def training_months(series: DataFrame, settings: Settings) -> DataFrame:
    """Filter to months strictly before the cutoff."""
    return series.filter(col("month_start") < settings.cutoff)


def training_points(
    series: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return each pair's training data: the pre-cutoff months in which both series have a value."""
    return pair_months(training_months(series, settings), declared_pairs(catalog))


def training_fits(
    series: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the linear fit and moments of every catalog pair, or nulls if data is insufficient."""
    points = training_points(series, catalog, settings)
    return fit_lines(
        points.unionByName(declared_pairs(catalog), allowMissingColumns=True), PAIR_KEY
    )


def fit_pairs(series: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return the regression parameters of every catalog pair, or nulls if data is insufficient."""
    return parameters_of(training_fits(series, catalog, settings))


def parameters_of(fits: DataFrame) -> DataFrame:
    """Select the `fit_pairs` columns from the output of `training_fits`."""
    return fits.selectExpr(
        *PAIR_KEY, "n AS n_months", "intercept", "slope AS coefficient"
    )


def report_inference(
    series: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute standard errors, tests, intervals and goodness of fit for pairs with residuals."""
    return inference_of(fit_lines(training_points(series, catalog, settings), PAIR_KEY))


def inference_of(fits: DataFrame) -> DataFrame:
    """Compute the `report_inference` statistics from the output of `training_fits`."""
    stats = with_inference(fits)
    suffixes = ("se", "t", "p", "low", "high")
    return stats.selectExpr(
        *PAIR_KEY,
        "n AS n_months",
        *[f"intercept_{suffix}" for suffix in suffixes],
        *[f"slope_{suffix} AS coefficient_{suffix}" for suffix in suffixes],
        "r2",
        "adj_r2",
        "f_stat",
        "log_likelihood",
        "aic",
        "bic",
        "condition_number",
    )


def diagnose_residuals(
    series: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Test each pair's residuals for autocorrelation and normality."""
    residuals = with_residuals(training_points(series, catalog, settings), PAIR_KEY)
    normality_cols = ["jarque_bera", "jarque_bera_p", "omnibus", "omnibus_p"]
    return residual_diagnostics(residuals, PAIR_KEY, "month_start").selectExpr(
        *PAIR_KEY, "n AS n_months", "durbin_watson", "skew", "kurtosis", *normality_cols
    )


def compare_trends(series: DataFrame, parameters: DataFrame) -> DataFrame:
    """Join each pair's series on month and rescale y to the units of x."""
    paired = pair_months(series, parameters.filter("coefficient != 0"))
    last_month = F.max("month_start").over(Window.partitionBy(*PAIR_KEY))
    return paired.select(
        *PAIR_KEY,
        "month_start",
        col("x").alias("x_value"),
        col("y").alias("y_value"),
        inverse_predict(col("y"), col("intercept"), col("coefficient")).alias(
            "y_on_x_scale"
        ),
        (col("month_start") == last_month).alias("is_latest"),
    )


def write_parameters(fits: DataFrame, path: str) -> None:
    """Write pair fits to a new JSON directory, keeping missing parameters as explicit nulls."""
    fits.write.json(path, ignoreNullFields=False)


def save_parameters(run: Run, series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit every pair, overwrite the JSON parameters and read them back."""
    fits = fit_pairs(series, catalog, run.settings)
    run.replace(PARAMETERS_FILE, lambda path: write_parameters(fits, path))
    return read_parameters(run)


def read_parameters(run: Run) -> DataFrame:
    """Read the saved pair parameters from the run's output directory."""
    return run.spark.read.json(
        run.path(PARAMETERS_FILE), SCHEMAS["pre_cutoff_fit"], mode="FAILFAST"
    )


def pre_cutoff_fit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit a linear regression to each pair's pre-cutoff data and save the parameters as JSON.

    Returns one row per catalog pair, fitting `y = intercept + coefficient * x` over their
    overlapping months. The parameters are null if x is constant in that sample.
    """
    run = Run(spark, data_dir, **options)
    series = run.stored_or("merge_series", lambda: store_aligned_series(run))
    return save_parameters(run, series, run.read("series_catalog"))


def pair_fit_inference(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute inference statistics for each pair's regression.

    Returns one row per pair with residual variance: classical standard errors, t-tests and 95%
    confidence intervals for both terms, R-squared, information criteria and the condition number
    of the design matrix.
    """
    run = Run(spark, data_dir, **options)
    return report_inference(*load_series(run), run.settings)


def pair_residual_diagnostics(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Test the assumptions behind each pair's classical standard errors.

    A `durbin_watson` well below 2 indicates positive autocorrelation. A small `jarque_bera_p` or
    `omnibus_p` indicates non-normal residuals. The omnibus test requires at least eight months.
    """
    run = Run(spark, data_dir, **options)
    return diagnose_residuals(*load_series(run), run.settings)


def trend_comparison(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rescale each pair's y to the units of x so that both can be plotted on one axis.

    Returns one row per pair and overlapping month, excluding pairs with zero slope. The fit uses
    only pre-cutoff data, so a later gap between `y_on_x_scale` and `x_value` indicates a break in
    the relationship. Reads `merge_series` and `pre_cutoff_fit` from `locations` when configured.
    """
    run = Run(spark, data_dir, **options)
    series = _get_or_build_series(run)
    parameters = run.stored_or(
        "pre_cutoff_fit",
        lambda: save_parameters(run, series, run.read("series_catalog")),
    )
    return run.store("trend_comparison", compare_trends(series, parameters))


def trend_divergence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise each pair's prediction error before the cutoff, up to the event, and after it.

    Returns one row per pair and `era` (`fit`, `shock` or `after`), with actual and predicted means,
    the RMSE, and the era's last month.
    """
    run = Run(spark, data_dir, **options)
    series, catalog = load_series(run)
    fits = fit_lines(training_points(series, catalog, run.settings), PAIR_KEY).filter(
        is_testable()
    )
    month = col("month_start")
    era = when(month < run.settings.cutoff, "fit").when(
        month <= run.settings.event_month, "shock"
    )
    paired = pair_months(series, fits.select(*PAIR_KEY, "intercept", "slope"))
    return (
        paired.withColumns({"era": era.otherwise("after"), "predicted": predicted()})
        .groupBy(*PAIR_KEY, "era")
        .agg(
            count("*").alias("n_months"),
            avg("y").alias("mean_actual"),
            avg("predicted").alias("mean_predicted"),
            expr("sqrt(avg(pow(y - predicted, 2)))").alias("rmse"),
            F.max(month).alias("last_month"),
            max_by("y", month).alias("last_actual"),
            max_by("predicted", month).alias("last_predicted"),
        )
    )


def rolling_pair_fit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit each pair over a monthly rolling five-year window to find when the relationship changed.

    Windows span trailing calendar months and ignore the cutoff. A month is included only if its
    window contains at least two years of data.
    """
    series, catalog = load_series(Run(spark, data_dir, **options))
    fits = fit_rolling_lines(series, declared_pairs(catalog), ROLLING_MONTHS)
    valid_fits = fits.filter(col("n") >= MIN_MONTHS)
    return valid_fits.selectExpr(
        *PAIR_KEY, "month_start", "n AS n_months", "slope", "intercept", "r"
    )


def pair_lead_lag(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each pair's cross-correlation at lags of up to a year to find the leading series.

    Returns one row per pair and lag with at least two years of matched pre-cutoff months. A
    positive lag pairs y with an earlier x.
    """
    run = Run(spark, data_dir, **options)
    series, catalog = load_series(run)
    training_series = training_months(series, run.settings)
    fits = fit_lagged_lines(training_series, declared_pairs(catalog), MAX_LAG_MONTHS)
    valid_fits = fits.filter(col("n") >= MIN_MONTHS)
    return valid_fits.selectExpr(*PAIR_KEY, "lag_months", "n AS n_months", "r")


def robust_pair_fit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit a Huber regression to each pair to limit the influence of erroneous monthly values.

    Returns one row per testable pair with at least two years of pre-cutoff data. A large difference
    from `pre_cutoff_fit` suggests outliers. Raises `NotConvergedError` unless all pairs converge.
    """
    run = Run(spark, data_dir, **options)
    points = training_points(*load_series(run), run.settings)
    fits = checkpoint(fit_huber_lines(points, PAIR_KEY, MIN_MONTHS))
    iterations, n_unconverged = fits.agg(
        F.max("iterations"), count_if(~col("converged"))
    ).first()
    run.report(
        "robust_pair_fit", iterations=iterations, unconverged_pairs=n_unconverged
    )
    if n_unconverged:
        raise NotConvergedError(
            f"{n_unconverged} pairs did not converge in {iterations} iterations"
        )
    return fits.selectExpr(
        *PAIR_KEY, "n AS n_months", "scale", "intercept", "slope AS coefficient", "loss"
    )


def load_series(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the monthly series (stored or newly built) and the series catalog."""
    series, catalog = run.concurrently(
        lambda: _get_or_build_series(run), lambda: run.read("series_catalog")
    )
    return series, catalog


def _get_or_build_series(run: Run) -> DataFrame:
    return run.stored_or(
        "merge_series", lambda: monthly_series(*run.read_all(*SERIES_TABLES))
    )
