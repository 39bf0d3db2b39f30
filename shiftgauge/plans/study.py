"""End-to-end study pipeline, from raw input tables to published outputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.operators.fixed_effects import coefficient_table
from shiftgauge.plans import changes, cohorts, event_studies, exposure, pairs, two_way
from shiftgauge.plans.feeds import sector_months
from shiftgauge.plans.occupations import map_sectors
from shiftgauge.plans.publishing import OutputSpec, publish
from shiftgauge.plans.series import SERIES_TABLES, aligned_series
from shiftgauge.run import Run
from shiftgauge.session import create_small_df
from shiftgauge.settings import Settings


def _build_exposure_index(*arguments: DataFrame | Settings) -> DataFrame:
    return exposure.with_exposure_index(exposure.compute_sector_measures(*arguments))


def _fit_total_model(
    postings: DataFrame, sectors: DataFrame, settings: Settings
) -> DataFrame:
    return event_studies.fit_total(
        event_studies.build_total_panel(postings, sectors, settings), settings
    )


def _summarise_total_model(model: DataFrame) -> DataFrame:
    return event_studies.summarise(model).drop("outcome")


def _fit_remote_models(
    postings: DataFrame, shares: DataFrame, sectors: DataFrame, settings: Settings
) -> DataFrame:
    split_df = event_studies.split_by_remote_share(postings, shares, settings)
    return event_studies.fit_remote(
        event_studies.build_remote_panel(split_df, sectors), settings
    )


def _fit_composite_regressions(points: DataFrame) -> DataFrame:
    return changes.regress_on_composite(points).drop("x_min", "x_max")


def _build_halves_index(
    postings: DataFrame, sectors: DataFrame, settings: Settings
) -> DataFrame:
    return cohorts.index_halves(postings, cohorts.split_halves(sectors), settings)


_SERIES_INPUTS = ["merge_series", "series_catalog"]
_WINDOW_SETTINGS = ["event", "window_years"]
_CHANGE_INPUTS = ["pre_post_change", "exposure_index"]
_MONTHLY_INPUTS = ["work/posting_months", "exposure_index"]
_REMOTE_INPUTS = ["work/posting_months", "work/share_months", "exposure_index"]

# Names under `work/` are intermediate tables that let outputs share a scan or a fitted model.
OUTPUTS = {
    "merge_series": OutputSpec(aligned_series, SERIES_TABLES),
    "work/pair_fits": OutputSpec(pairs.training_fits, _SERIES_INPUTS, ["cutoff"]),
    "pre_cutoff_fit": OutputSpec(pairs.parameters_of, ["work/pair_fits"]),
    "pair_fit_inference": OutputSpec(pairs.inference_of, ["work/pair_fits"]),
    "pair_residual_diagnostics": OutputSpec(
        pairs.diagnose_residuals, _SERIES_INPUTS, ["cutoff"]
    ),
    "trend_comparison": OutputSpec(
        pairs.compare_trends, ["merge_series", "pre_cutoff_fit"]
    ),
    "sector_mapping": OutputSpec(
        map_sectors, ["occupation_employment", "sector_rules"], ["default_sector"]
    ),
    "exposure_index": OutputSpec(
        _build_exposure_index, exposure.EXPOSURE_TABLES, ["default_sector"]
    ),
    "measure_agreement": OutputSpec(exposure.compare_measures, ["exposure_index"]),
    "measure_histograms": OutputSpec(exposure.bin_measures, ["exposure_index"]),
    "pre_post_change": OutputSpec(
        changes.sector_changes, ["sector_postings"], _WINDOW_SETTINGS
    ),
    "change_vs_measures": OutputSpec(changes.regress_on_measures, _CHANGE_INPUTS),
    "composite_points": OutputSpec(changes.average_exposure, _CHANGE_INPUTS),
    "change_vs_composite": OutputSpec(_fit_composite_regressions, ["composite_points"]),
    "work/weekly_cells": OutputSpec(
        two_way.window_cells, ["sector_postings"], _WINDOW_SETTINGS
    ),
    "work/post_model": OutputSpec(two_way.fit_post_model, ["work/weekly_cells"]),
    "work/exposure_model": OutputSpec(
        two_way.fit_exposure_model, ["work/weekly_cells", "exposure_index"]
    ),
    "postings_twfe": OutputSpec(coefficient_table, ["work/post_model"]),
    "postings_twfe_fit": OutputSpec(two_way.describe_post_fit, ["work/post_model"]),
    "exposure_twfe": OutputSpec(coefficient_table, ["work/exposure_model"]),
    "exposure_twfe_fit": OutputSpec(
        two_way.describe_exposure_fit, ["work/exposure_model", "work/post_model"]
    ),
    "work/posting_months": OutputSpec(sector_months, ["adjusted_postings"]),
    "work/share_months": OutputSpec(sector_months, ["remote_shares"]),
    "work/total_model": OutputSpec(
        _fit_total_model, _MONTHLY_INPUTS, ["panel_start", "event_month"]
    ),
    "work/remote_models": OutputSpec(
        _fit_remote_models,
        _REMOTE_INPUTS,
        ["panel_start", "share_panel_end", "event_month"],
    ),
    "event_study": OutputSpec(event_studies.total_coefficients, ["work/total_model"]),
    "event_study_summary": OutputSpec(_summarise_total_model, ["work/total_model"]),
    "triple_difference": OutputSpec(
        event_studies.remote_coefficients, ["work/remote_models"]
    ),
    "triple_difference_summary": OutputSpec(
        event_studies.summarise, ["work/remote_models"]
    ),
    "event_study_bands": OutputSpec(
        event_studies.banded_paths, ["event_study", "triple_difference"]
    ),
    "exposure_halves_index": OutputSpec(
        _build_halves_index, _MONTHLY_INPUTS, ["index_start", "event_month"]
    ),
    "like_for_like": OutputSpec(
        cohorts.compare_office_sectors,
        _REMOTE_INPUTS,
        ["event_month", "late_start", "late_end", "office_start", "office_end"],
    ),
}

RESULTS = tuple(name for name in OUTPUTS if not name.startswith("work/"))


def study_build(
    spark: SparkSession, data_dir: str, targets: Iterable[str] = RESULTS, **options
) -> DataFrame:
    """Publish all study outputs, or the given `targets`, and return each output's row count.

    Each output is published atomically. To resume an interrupted run, rerun with the same
    `out_dir`: completed outputs are left unchanged and only the remaining ones are built.
    """
    return study_refresh(spark, data_dir, targets, **options).drop("rebuilt")


def study_refresh(
    spark: SparkSession, data_dir: str, targets: Iterable[str] = RESULTS, **options
) -> DataFrame:
    """Rebuild stale study outputs and return a manifest with a `rebuilt` flag per output.

    Automatically detects which input files and settings have changed since the outputs in
    `out_dir` were built. The manifest is also exported as CSV.
    """
    run = Run(spark, data_dir, **options)
    output_names = list(dict.fromkeys(targets))
    published = publish(run, OUTPUTS, output_names)
    counts = run.concurrently(*(published[name].rows.count for name in output_names))
    rows = [
        (name, published[name].rebuilt, count)
        for name, count in zip(output_names, counts)
    ]
    manifest_df = create_small_df(
        spark, rows, "output_name string, rebuilt boolean, n_rows long"
    )
    return run.export("manifest", manifest_df.coalesce(1))
