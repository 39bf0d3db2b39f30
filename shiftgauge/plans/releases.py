"""Export study results, build plot data from them and compare two releases."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from shiftgauge.functions.dates import month_label
from shiftgauge.operators.joins import union_with_label
from shiftgauge.operators.regression import line_points
from shiftgauge.plans import changes, event_studies, exposure, pairs, two_way
from shiftgauge.plans.feeds import with_validation_status
from shiftgauge.plans.occupations import unknown_codes
from shiftgauge.plans.publishing import publish
from shiftgauge.plans.reports import write_model_reports
from shiftgauge.plans.study import OUTPUTS, RESULTS
from shiftgauge.run import Run
from shiftgauge.session import create_small_df
from shiftgauge.sources.delimited import read_delimited, write_delimited
from shiftgauge.sources.replacing import recover_pending_replacements
from shiftgauge.sources.versioned import VersionedTable
from shiftgauge.sources.wide import read_wide, write_wide

# Stored results required to plot all figures.
FIGURE_INPUTS = (
    "merge_series",
    "pre_cutoff_fit",
    "pre_post_change",
    "exposure_index",
    "event_study",
    "triple_difference",
)

# Maps each compared output to its (item column, value column).
COMPARED_METRICS = {
    "merge_series": ("series_id", "value"),
    "pre_post_change": ("sector_name", "pct_change"),
    "event_study_bands": ("outcome", "beta"),
    "exposure_halves_index": ("half", "index_value"),
}
COMPARISON_TOLERANCE = 1e-6

_INVENTORY_SCHEMA = (
    "output_name string, column_name string, n_rows long, n_values long, "
    "abs_sum double, n_chars long"
)


def study_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the full study and export its tables as human-readable files under `export/`.

    Each output is a CSV directory named after it, except the pair parameters, which are JSON. The
    single-row coefficient tables and fitted lines are exported too, and reports go to `reports/`.
    Each overwrite is all-or-nothing, and a run first completes any that were interrupted.
    Returns statistics read back from the files, one row per output and column, to verify copies.
    """
    run = Run(spark, data_dir, **options)
    for folder in ("export", "reports"):
        recover_pending_replacements(run.files, run.path(folder))
    tables = {
        name: output.rows for name, output in publish(run, OUTPUTS, RESULTS).items()
    }
    post_model = tables["work/post_model"]
    exposure_model = tables["work/exposure_model"]
    extra_tables = {
        "postings_twfe_coefficients": two_way.post_parameters(post_model),
        "exposure_twfe_coefficients": two_way.exposure_parameters(
            exposure_model, post_model
        ),
        "fitted_lines": fitted_lines(
            tables["pre_post_change"], tables["exposure_index"]
        ),
    }
    results = run.concurrently(
        *(partial(_export_output, run, name, tables[name]) for name in RESULTS),
        *(partial(_export_csv, run, name, df) for name, df in extra_tables.items()),
        lambda: _report_study(run, tables),
        lambda: write_model_reports(run, "reports/models", tables),
    )
    return create_small_df(
        spark,
        [row for rows in results[: len(RESULTS)] for row in rows],
        _INVENTORY_SCHEMA,
    )


def figures_from_stored(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the plot data for every line in the study's figures from stored results.

    `FIGURE_INPUTS` listed in `locations` are read-only. If all are listed, no raw table is needed.
    The rest are built and stored first, with the pair parameters fitted from the aligned series.
    Returns one row per point, numbered within its line and stored under `figures/`, partitioned by
    figure.
    """
    run = Run(spark, data_dir, **options)
    missing_inputs = [name for name in FIGURE_INPUTS if name not in run.locations]
    publish(run, OUTPUTS, missing_inputs)
    run.locations |= {name: run.path(f"study/{name}") for name in missing_inputs}
    series, parameters, change, sectors, total, remote = run.read_all(*FIGURE_INPUTS)

    trends = pairs.compare_trends(series, parameters).selectExpr(
        "'trend_comparison' AS figure",
        *(
            "x_id AS x_name",
            "y_id AS y_name",
            "month_start",
            "x_value AS x",
            "y_on_x_scale AS y",
        ),
    )
    bands = event_studies.banded_paths(total, remote).selectExpr(
        "'event_study_bands' AS figure",
        *("'month' AS x_name", "outcome AS y_name", "month_start", "beta AS y"),
        *("band_low", "band_high"),
    )
    line_key = ["figure", "x_name", "y_name"]
    point_no = row_number().over(Window.partitionBy(*line_key).orderBy("month_start"))
    time_series = trends.unionByName(bands, allowMissingColumns=True).withColumn(
        "point_no", point_no
    )
    points = time_series.unionByName(
        fitted_lines(change, sectors), allowMissingColumns=True
    )
    columns = [*line_key, "point_no", "month_start", "x", "y", "band_low", "band_high"]
    return run.store("figures", points.select(columns), partition_by=["figure"])


def release_comparison(
    spark: SparkSession,
    data_dir: str,
    old: str | None = None,
    new: str | None = None,
    **options,
) -> DataFrame:
    """Diff two study releases, marking each metric as added, removed, revised or the same.

    `old` and `new` are read-only `study_build` output directories. An omitted release is built
    under `releases/`: the old one from rows received before `release_date`, the new one from all
    rows. Returns one row per output, item and period, and reports the counts by status.
    """
    run = Run(spark, data_dir, **options)

    def load_metrics(folder: str | None, name: str, **overrides) -> DataFrame:
        if folder is None:
            folder = run.path(f"releases/{name}")
            release_run = Run(
                spark, data_dir, **(options | overrides | {"out_dir": folder})
            )
            publish(release_run, OUTPUTS, COMPARED_METRICS)
        return _read_stored_metrics(run, folder).withColumnRenamed(
            "value", f"{name}_value"
        )

    old_metrics, new_metrics = run.concurrently(
        lambda: load_metrics(old, "old", as_of=run.settings.release_date),
        lambda: load_metrics(new, "new"),
    )
    tolerance = COMPARISON_TOLERANCE * greatest(lit(1.0), F.abs("old_value"))
    is_close = expr("old_value = new_value") | (
        expr("abs(new_value - old_value)") <= tolerance
    )
    status = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .when(is_close, "same")
        .otherwise("revised")
    )
    joined = old_metrics.join(new_metrics, ["output_name", "item", "period"], "full")
    result = run.store("release_comparison", joined.withColumn("status", status))
    counts = sorted(result.groupBy("output_name", "status").count().collect())
    run.report("release_comparison", figures=[row.asDict() for row in counts])
    return result


def fitted_lines(change: DataFrame, sectors: DataFrame) -> DataFrame:
    """Evaluate each regression line in the exposure figures at evenly spaced points."""
    measure_fits = changes.regress_on_measures(change, sectors)
    composite_fits = changes.regress_on_composite(
        changes.average_exposure(change, sectors)
    )
    fits = {
        "measure_agreement": exposure.compare_measures(sectors),
        "change_vs_measures": measure_fits.withColumn("y_name", lit("pct_change")),
        "change_vs_composite": composite_fits.withColumn("y_name", lit("pct_change")),
    }
    renames = {
        "x_measure": "x_name",
        "y_measure": "y_name",
        "measure": "x_name",
        "fit": "x_name",
    }
    lines = {
        figure: line_points(df.withColumnsRenamed(renames), ["x_name", "y_name"])
        for figure, df in fits.items()
    }
    return (
        union_with_label(lines, "figure")
        .withColumn("point_no", col("point") + 1)
        .drop("point")
    )


def _read_stored_metrics(run: Run, folder: str) -> DataFrame:
    outputs = {}
    for name, (item_col, value_col) in COMPARED_METRICS.items():
        df = VersionedTable(
            run.spark, run.files.require(f"{folder}/study/{name}")
        ).read()
        period = (
            month_label("month_start") if "month_start" in df.columns else lit("all")
        )
        outputs[name] = df.select(item_col, period, value_col).toDF(
            "item", "period", "value"
        )
    return union_with_label(outputs, "output_name").filter(isnotnull("value"))


def _export_csv(run: Run, name: str, rows: DataFrame) -> str:
    sort_keys = {
        "pre_post_change": [desc_nulls_last("pct_change"), "sector_name"],
        "event_study": ["month"],
        "triple_difference": ["month"],
        "event_study_bands": ["month_start", "outcome"],
    }
    rows = rows.orderBy(sort_keys[name]) if name in sort_keys else rows
    return run.replace(f"export/{name}.csv", partial(write_delimited, rows))


def _export_output(run: Run, name: str, rows: DataFrame) -> list[tuple]:
    """Export one study result, read it back and return its column statistics."""
    if name == "merge_series":
        name, series_per_sheet = "wide_series_export", run.settings.series_per_sheet
        path = run.replace(
            f"export/{name}.csv", lambda path: write_wide(rows, path, series_per_sheet)
        )
        rows = read_wide(run.spark, path, ordered=False)
    elif name == "pre_cutoff_fit":
        path = run.replace(f"export/{name}.json", partial(pairs.write_parameters, rows))
        rows = run.spark.read.json(path, rows.schema, mode="FAILFAST")
    else:
        rows = read_delimited(run.spark, _export_csv(run, name, rows), rows.schema).rows
    return [
        (name, *stats) for stats in rows.agg(*map(_column_stats, rows.schema)).first()
    ]


def _column_stats(field: StructField) -> Column:
    value, null = col(field.name), lit(None)
    is_string, is_numeric = (
        isinstance(field.dataType, dtype) for dtype in (StringType, NumericType)
    )
    return struct(
        lit(field.name),
        count("*"),
        count(nullif(value, lit("")) if is_string else value),
        zeroifnull(F.sum(F.abs(value.cast("double")))) if is_numeric else null,
        zeroifnull(F.sum(length(value))) if is_string else null,
    )


def _report_study(run: Run, tables: Mapping[str, DataFrame]) -> None:
    """Report unmatched codes, the index's explained variance ratio and dropped row counts."""
    code_tables = run.read_all(
        "occupation_scores", "code_crosswalk", "occupation_employment"
    )
    run.write_csv("reports/unknown_codes", unknown_codes(*code_tables))
    feeds = ("sector_postings", "adjusted_postings", "remote_shares")
    validated = with_validation_status(
        union_with_label(dict(zip(feeds, run.read_all(*feeds))), "feed")
    )
    dropped_counts = (
        validated.filter("verdict != 'ok'").groupBy("feed", "verdict").count()
    )
    postings = tables["work/posting_months"]
    sectors = tables["exposure_index"]
    split = event_studies.split_by_remote_share(
        postings, tables["work/share_months"], run.settings
    )
    run.report(
        "study",
        settings=asdict(run.settings),
        variance_share=exposure.fit_exposure(sectors).variance_share,
        dropped_rows=[row.asDict() for row in sorted(dropped_counts.collect())],
        dropped_cells={
            "event_study": event_studies.build_total_panel(
                postings, sectors, run.settings
            ).n_dropped,
            "triple_difference": event_studies.build_remote_panel(
                split, sectors
            ).n_dropped,
        },
    )
