"""Monthly event studies of log postings on exposure, for total, on-site and remote postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from shiftgauge.functions.aggregates import weighted_mean
from shiftgauge.functions.arithmetic import confidence_interval, log_share_components
from shiftgauge.functions.dates import (
    month_from_label,
    month_label,
    shift_months,
    within,
)
from shiftgauge.operators.event_study import (
    EventPanel,
    Specification,
    event_coefficients,
    event_panel,
    event_summary,
    fit_event_studies,
    joint_tests,
    build_sparse_design_matrix,
)
from shiftgauge.operators.joins import require_unique, union_with_label
from shiftgauge.operators.scaling import z_scores
from shiftgauge.plans.exposure import get_or_build_exposure
from shiftgauge.plans.feeds import load_monthly_panel, sector_months
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.settings import MEASURES, Settings
from shiftgauge.sources.delimited import read_delimited
from shiftgauge.sources.tables import SCHEMAS

# Maps each triple-difference outcome to its column in the decomposition.
REMOTE_OUTCOMES = {"onsite": "log_onsite", "remote": "log_remote", "gap": "gap"}


def split_by_remote_share(
    postings: DataFrame, shares: DataFrame, settings: Settings
) -> DataFrame:
    """Compute log on-site postings, log remote postings and their `gap` from two monthly panels.

    The gap is null unless both amounts are positive.
    """
    join_keys = ["sector_name", "month_start"]
    cells = postings.select(*join_keys, col("mean_value").alias("postings")).join(
        shares.select(*join_keys, col("mean_value").alias("share")), join_keys
    )
    in_panel = col("month_start").between(
        settings.panel_start, settings.share_panel_end
    )
    log_onsite, log_remote = log_share_components(col("postings"), col("share"))
    return cells.filter(in_panel).withColumns(
        {
            "log_onsite": log_onsite,
            "log_remote": log_remote,
            "gap": log_remote - log_onsite,
        }
    )


def build_total_panel(
    postings: DataFrame,
    exposure: DataFrame,
    settings: Settings,
    attributes: Sequence[str] = (),
) -> EventPanel:
    """Build a `log_value` panel from cells with positive postings whose sector has a `pc1`.

    `attributes` lists additional columns to keep from the exposure table.
    """
    cells = postings.filter(col("month_start") >= settings.panel_start).select(
        "sector_name", "month_start", log("mean_value").alias("log_value")
    )
    cells = cells.join(
        exposure.select("sector_name", "pc1", *attributes), "sector_name", "left"
    )
    return event_panel(cells, "sector_name", "log_value", "pc1", attributes)


def build_remote_panel(split: DataFrame, exposure: DataFrame) -> EventPanel:
    """Build a panel from the on-site/remote decomposition, for sectors that have a `pc1`."""
    lookup = require_unique(exposure, ["sector_name"], "the exposure table")
    outcomes = split.select("sector_name", "month_start", *REMOTE_OUTCOMES.values())
    cells = outcomes.join(lookup.select("sector_name", "pc1"), "sector_name", "left")
    return event_panel(cells, "sector_name", "gap", "pc1")


def fit_total(
    panel: EventPanel, settings: Settings, weight: str | None = None
) -> DataFrame:
    """Fit the event study of log postings on `pc1`, naming the model `total`."""
    specifications = {"total": Specification("log_value", "pc1")}
    return fit_event_studies(panel, specifications, settings.event_month, weight)


def fit_remote(panel: EventPanel, settings: Settings) -> DataFrame:
    """Fit the three triple-difference event studies, with `pc1` standardised over cells."""
    scaled = panel.with_attributes(z_scores(panel.cells, ["pc1"]))
    specifications = {
        name: Specification(column, "pc1") for name, column in REMOTE_OUTCOMES.items()
    }
    return fit_event_studies(scaled, specifications, settings.event_month)


def total_coefficients(model: DataFrame) -> DataFrame:
    """Return one row per `month`, with `beta` and `se`."""
    return event_coefficients(model).select(
        month_label("month_start").alias("month"), "beta", "se"
    )


def remote_coefficients(models: DataFrame) -> DataFrame:
    """Pivot the three outcomes' coefficients and standard errors to one row per `month`."""
    columns = [
        F.max(when(col("name") == outcome, col(stat))).alias(f"{stat}_{outcome}")
        for outcome in REMOTE_OUTCOMES
        for stat in ("beta", "se")
    ]
    month = month_label("month_start").alias("month")
    return event_coefficients(models).groupBy(month).agg(*columns)


def summarise(models: DataFrame) -> DataFrame:
    """Return sample sizes, mean pre/post-event coefficients and partial R-squared per `outcome`."""
    return event_summary(models).withColumnsRenamed(
        {"name": "outcome", "n_entities": "n_sectors"}
    )


def banded_paths(total: DataFrame, remote: DataFrame) -> DataFrame:
    """Union both coefficient tables into a time series per `outcome`, with 95% confidence bands."""
    outcomes = {
        name: remote.selectExpr("month", f"beta_{name} AS beta", f"se_{name} AS se")
        for name in REMOTE_OUTCOMES
    }
    low, high = confidence_interval(col("beta"), col("se"))
    return union_with_label({"total": total, **outcomes}, "outcome").select(
        "outcome",
        month_from_label("month").alias("month_start"),
        "beta",
        "se",
        low.alias("band_low"),
        high.alias("band_high"),
    )


def load_total_panel(run: Run, *attributes: str) -> EventPanel:
    """Load the main event study panel from the run's inputs and report the dropped cell count."""
    postings, exposure = run.concurrently(
        lambda: load_monthly_panel(run, "adjusted_postings", run.settings.panel_start),
        lambda: get_or_build_exposure(run),
    )
    return _report_dropped_cells(
        run,
        "event_study",
        build_total_panel(postings, exposure, run.settings, attributes),
    )


def event_study(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate monthly effects of exposure, showing when sectors' postings began to diverge.

    Returns one row per month. `beta` is the difference in log postings per unit of `pc1`, relative
    to the omitted event month; `se` is clustered by sector. The table is exported as CSV.
    """
    run = Run(spark, data_dir, **options)
    model = fit_total(load_total_panel(run), run.settings)
    return run.export("event_study", total_coefficients(model), ["month"])


def event_study_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise the event study's sample size and mean pre- and post-event coefficients.

    Returns one row, which is exported along with the coefficients. `partial_r2` is the share of
    variance explained by exposure after removing sector and month fixed effects.
    """
    run = Run(spark, data_dir, **options)
    model = fit_total(load_total_panel(run), run.settings)
    summary, _ = run.concurrently(
        lambda: run.export("event_study_summary", summarise(model).drop("outcome")),
        lambda: run.export("event_study", total_coefficients(model), ["month"]),
    )
    return summary


def remote_decomposition(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Decompose monthly postings into on-site and remote work using the remote share.

    Returns one row per sector and month in which both components are positive, with their logs and
    the `gap` (log remote minus log on-site).
    """
    return _load_split(Run(spark, data_dir, **options)).dropna(subset="gap")


def triple_difference(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate whether exposure affected remote postings more than on-site postings.

    Returns one row per month, with event study coefficients for both outcomes and for their gap,
    which differences out sector-wide shocks. The table is exported as CSV.
    """
    run = Run(spark, data_dir, **options)
    return run.export(
        "triple_difference", remote_coefficients(_fit_remote_models(run)), ["month"]
    )


def triple_difference_summary(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Summarise the three triple-difference event studies.

    Returns one row per outcome, with the same statistics as `event_study_summary`. The summary is
    exported along with the coefficients.
    """
    run = Run(spark, data_dir, **options)
    models = _fit_remote_models(run)
    summary, _ = run.concurrently(
        lambda: run.export("triple_difference_summary", summarise(models)),
        lambda: run.export("triple_difference", remote_coefficients(models), ["month"]),
    )
    return summary


def event_study_bands(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the event study chart data: each coefficient with its 95% confidence interval.

    Returns one row per outcome (`total`, `onsite`, `remote`, `gap`) and month. Reads the exported
    coefficient files, or the `event_study` and `triple_difference` tables given in `locations`.
    """
    run = Run(spark, data_dir, **options)
    names = ("event_study", "triple_difference")
    all_stored = run.locations.keys() >= set(names)
    tables = run.read_all(*names) if all_stored else _export_coefficients(run)
    return run.store("event_study_bands", banded_paths(*tables))


def event_study_by_measure(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check whether the event study is robust to the choice of exposure measure.

    Returns one row per measure and month, using the same cells as `event_study`. Each measure is
    standardised over the panel's sectors.
    """
    run = Run(spark, data_dir, **options)
    panel = load_total_panel(run, *MEASURES)
    models = fit_event_studies(
        panel.with_attributes(z_scores(panel.entities, MEASURES)),
        {measure: Specification("log_value", measure) for measure in MEASURES},
        run.settings.event_month,
    )
    return event_coefficients(models).select(
        col("name").alias("measure"),
        month_label("month_start").alias("month"),
        "beta",
        "se",
    )


def weighted_event_study(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the event study for the average job rather than the average sector.

    Fits by weighted least squares, weighting each sector by its employment. The output has the
    same layout as `event_study`.
    """
    run = Run(spark, data_dir, **options)
    panel = load_total_panel(run, "weight")
    # Centring changes no slope, but keeps the design well conditioned when one sector dominates.
    (mean_pc1,) = panel.cells.agg(weighted_mean(col("pc1"), col("weight"))).first()
    centred = panel.with_attributes({"pc1": col("pc1") - lit(mean_pc1)})
    return total_coefficients(fit_total(centred, run.settings, weight="weight"))


def pretrend_test(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test whether exposed sectors were already diverging before the event.

    Returns two rows, each a joint F test of the coefficients: one for all pre-event months and one
    for the last 12. A test result is null if there are too few sectors to compute it.
    """
    run = Run(spark, data_dir, **options)
    event_month = run.settings.event_month
    period_filters = {
        "all": lambda month: month < event_month,
        "last_year": lambda month: within(
            month, shift_months(event_month, -12), event_month
        ),
    }
    tests = joint_tests(fit_total(load_total_panel(run), run.settings), period_filters)
    return tests.drop("name").withColumnRenamed("n_entities", "n_sectors")


def event_design_matrix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the event study's sparse design matrix for use with other estimators.

    Returns one row per cell and non-empty column. Each cell has at most four entries: the
    intercept, a sector dummy, a month dummy and the exposure-by-month interaction.
    """
    run = Run(spark, data_dir, **options)
    return build_sparse_design_matrix(
        load_total_panel(run), "pc1", run.settings.event_month, "sector"
    )


def _export_coefficients(run: Run) -> list[DataFrame]:
    """Return both coefficient tables, exporting and reading back any that is not already stored."""
    settings = run.settings
    postings, exposure = run.concurrently(
        lambda: load_monthly_panel(run, "adjusted_postings", settings.panel_start),
        lambda: get_or_build_exposure(run),
    )

    def round_trip_csv(name: str, coefficients: DataFrame) -> DataFrame:
        path = run.write_csv(name, coefficients.orderBy("month"))
        return read_delimited(run.spark, path, SCHEMAS[name]).rows

    def export_total() -> DataFrame:
        model = fit_total(build_total_panel(postings, exposure, settings), settings)
        return round_trip_csv("event_study", total_coefficients(model))

    def export_remote() -> DataFrame:
        shares = sector_months(run.read("remote_shares"), settings.panel_start)
        panel = build_remote_panel(
            split_by_remote_share(postings, shares, settings), exposure
        )
        return round_trip_csv(
            "triple_difference", remote_coefficients(fit_remote(panel, settings))
        )

    return run.concurrently(
        lambda: run.stored_or("event_study", export_total),
        lambda: run.stored_or("triple_difference", export_remote),
    )


def _load_split(run: Run) -> DataFrame:
    bounds = run.settings.panel_start, run.settings.share_panel_end
    panels = [
        sector_months(feed, *bounds)
        for feed in run.read_all("adjusted_postings", "remote_shares")
    ]
    return split_by_remote_share(*panels, run.settings)


def _fit_remote_models(run: Run) -> DataFrame:
    inputs = run.concurrently(
        lambda: checkpoint(_load_split(run)), lambda: get_or_build_exposure(run)
    )
    return fit_remote(
        _report_dropped_cells(run, "triple_difference", build_remote_panel(*inputs)),
        run.settings,
    )


def _report_dropped_cells(run: Run, name: str, panel: EventPanel) -> EventPanel:
    run.report(name, n_cells=panel.n_cells, n_dropped_cells=panel.n_dropped)
    return panel
