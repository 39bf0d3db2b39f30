"""Difference-in-differences estimates of the average post-event effect of exposure."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, log, percentile, sqrt, when

from shiftgauge.errors import NotConvergedError
from shiftgauge.functions.dates import months_since
from shiftgauge.operators.fixed_effects import (
    Absorbed,
    TwoWayModel,
    absorb,
    clustered_variances,
    pooled_slope,
    single_rows,
)
from shiftgauge.operators.panels import monthly_means
from shiftgauge.operators.poisson import fit_poisson
from shiftgauge.operators.resampling import sign_flipped_sums
from shiftgauge.plans.event_studies import load_total_panel
from shiftgauge.plans.exposure import get_or_build_exposure
from shiftgauge.plans.feeds import sector_months, filter_valid_rows
from shiftgauge.run import Run
from shiftgauge.session import checkpoint, create_small_df
from shiftgauge.settings import Settings

MODEL = TwoWayModel("log_value", ["treatment"], entity="sector_name", period="month")
SIGN_DRAWS = 999

# Maximum relative residual allowed in the normal equations of the fixed effects.
MAX_IMBALANCE = 1e-8


def exposure_did(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the average post-event effect of exposure on the event study panel.

    Returns one row, with standard errors clustered by sector, by month, by cell, and two-way as in
    Cameron, Gelbach and Miller (2011).
    """
    absorbed = _load_absorbed_panel(Run(spark, data_dir, **options))
    slope = pooled_slope(absorbed)
    clusters = {
        "sector": ["sector_name"],
        "month": ["month"],
        "cell": ["sector_name", "month"],
    }
    two_way_variance = expr("variance_sector + variance_month - variance_cell")
    return clustered_variances(absorbed, MODEL, slope, clusters).select(
        col("n_cell").alias("n_cells"),
        lit(slope.estimate).alias("estimate"),
        *[sqrt(f"variance_{name}").alias(f"se_{name}") for name in clusters],
        when(two_way_variance >= 0, sqrt(two_way_variance)).alias("se_two_way"),
    )


def exposure_did_sign_test(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test the null of no average effect by randomly flipping the signs of sector-level scores.

    Clustered t tests over-reject when sectors are few or unbalanced. This score bootstrap
    (Kline and Santos, 2012) does not rely on having many sectors, and needs no refit per draw.
    """
    absorbed = _load_absorbed_panel(Run(spark, data_dir, **options))
    slope = pooled_slope(absorbed)
    sector_score = expr("sum(treatment * log_value)") / slope.sxx
    scores = checkpoint(
        absorbed.cells.groupBy("sector_name").agg(sector_score.alias("score"))
    )
    n_extreme = count_if(F.abs("total") >= abs(slope.estimate) * (1 - 1e-9))
    return sign_flipped_sums(scores, "sector_name", SIGN_DRAWS).agg(
        lit(scores.count()).cast("long").alias("n_sectors"),
        lit(slope.estimate).alias("estimate"),
        lit(SIGN_DRAWS).alias("n_draws"),
        ((1 + n_extreme) / (1 + SIGN_DRAWS)).alias("p_value"),
        percentile(F.abs("total"), 0.95).alias("critical_estimate"),
    )


def area_month_did(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the average effect by comparing sectors only within the same area and month.

    This controls for local economic shocks. Both sets of fixed effects are nested within area, so
    each area is solved independently, in one pass over the data. Returns one row, with a standard
    error clustered by sector.
    """
    run = Run(spark, data_dir, **options)
    postings = filter_valid_rows(
        run.read("sector_postings").dropna(subset="area_id"), run.settings.panel_start
    )
    months = monthly_means(postings, ["sector_name", "area_id"], "report_date", "value")
    cells = _with_exposure(run, months.filter("mean_value > 0"))
    model = replace(MODEL, by=["area_id"])
    absorbed = absorb(
        single_rows(cells.withColumn("log_value", log("mean_value"))), model
    )
    slope = pooled_slope(absorbed)
    run.report("area_month_did", iterations=1, imbalance=slope.imbalance)
    if math.isnan(slope.imbalance) or slope.imbalance > MAX_IMBALANCE:
        raise NotConvergedError(
            f"the effects leave a relative imbalance of {slope.imbalance:g}"
        )
    return clustered_variances(
        absorbed, model, slope, {"sectors": ["sector_name"]}
    ).select(
        lit(slope.n_rows).cast("long").alias("n_cells"),
        "n_sectors",
        lit(slope.estimate).alias("estimate"),
        sqrt("variance_sectors").alias("se"),
    )


def poisson_exposure_did(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the average effect by Poisson regression, including months with zero postings.

    A log transform drops those months, which can hide the most affected sectors. Returns one row;
    `estimate` is on the same log scale as in `exposure_did`.
    """
    run = Run(spark, data_dir, **options)
    months = sector_months(run.read("adjusted_postings"), run.settings.panel_start)
    cells = _with_exposure(run, months.filter("mean_value >= 0"))
    *stats, iterations = fit_poisson(
        cells, "mean_value", "treatment", "sector_name", "month"
    )
    run.report("poisson_exposure_did", iterations=iterations)
    schema = "n_cells long, n_zero_cells long, n_sectors long, estimate double, deviance double"
    return create_small_df(spark, [stats], schema)


def _treatment(settings: Settings) -> dict[str, Column]:
    """Build the columns `month` (event time) and `treatment` (exposure after the event, else 0)."""
    month = months_since("month_start", settings.event)
    return {"month": month, "treatment": when(month > 0, col("pc1")).otherwise(0.0)}


def _load_absorbed_panel(run: Run) -> Absorbed:
    """Load the event study panel and absorb the sector and month fixed effects."""
    cells = load_total_panel(run).cells.withColumns(_treatment(run.settings))
    return absorb(single_rows(cells), MODEL)


def _with_exposure(run: Run, months: DataFrame) -> DataFrame:
    cells, exposure = run.concurrently(
        lambda: checkpoint(months), lambda: get_or_build_exposure(run)
    )
    exposure_scores = exposure.select("sector_name", "pc1").dropna()
    return cells.join(exposure_scores, "sector_name").withColumns(
        _treatment(run.settings)
    )
