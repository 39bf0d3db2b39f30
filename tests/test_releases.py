"""Tests for exports and for jobs that run from stored results without the raw tables."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shiftgauge.catalog import JOBS
from shiftgauge.errors import SchemaError
from shiftgauge.plans import releases
from shiftgauge.plans.study import RESULTS
from shiftgauge.run import Run
from shiftgauge.sources.files import Files
from shiftgauge.sources.versioned import VersionedTable
from tests.support import assert_same_rows, connect_duckdb, report, stop_at_call


@pytest.fixture(scope="module")
def exported(spark, data_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("study")
    return out_dir, releases.study_export(spark, data_dir, out_dir=out_dir).toPandas()


@pytest.fixture(scope="module")
def stored(exported):
    out_dir = exported[0]
    csv_paths = {
        name: f"{out_dir}/export/{name}.csv" for name in releases.FIGURE_INPUTS
    }
    return csv_paths | {
        "merge_series": f"{out_dir}/study/merge_series",
        "pre_cutoff_fit": f"{out_dir}/export/pre_cutoff_fit.json",
    }


def read_published_table(spark, out_dir, name):
    return VersionedTable(spark, f"{out_dir}/study/{name}").read()


def test_export_inventory_matches_published_tables(spark, exported):
    out_dir, inventory = exported
    expected = []
    for name in RESULTS:
        df = read_published_table(spark, out_dir, name)
        if name == "merge_series":
            wide_stats = inventory[
                inventory.output_name == "wide_series_export"
            ].set_index("column_name")
            assert wide_stats.n_rows["value"] == df.count()
            assert wide_stats.abs_sum["value"] == pytest.approx(
                df.toPandas().value.abs().sum()
            )
            continue
        pdf = df.toPandas()
        for column, dtype in df.dtypes:
            values = pdf[column].dropna()
            abs_sum = (
                values.abs().sum() if dtype in ("int", "bigint", "double") else None
            )
            n_chars = sum(map(len, values)) if dtype == "string" else None
            expected.append(
                (name, column, len(pdf), sum(v != "" for v in values), abs_sum, n_chars)
            )
    other_stats = inventory[inventory.output_name != "wide_series_export"]
    assert_same_rows(other_stats, pd.DataFrame(expected, columns=inventory.columns))


def test_interrupted_export_preserves_previous_files(spark, data_dir, exported):
    out_dir = exported[0]
    dirs_before = sorted(path.parent for path in out_dir.glob("export/*/_SUCCESS"))
    with stop_at_call(releases, "write_wide"):
        releases.study_export(spark, data_dir, out_dir=out_dir)
    assert (
        sorted(path.parent for path in out_dir.glob("export/*/_SUCCESS")) == dirs_before
    )


def test_interrupted_swap_stays_readable_and_recovers_on_rerun(
    spark, exported, stored, monkeypatch
):
    run = Run(spark, "absent", out_dir=exported[0], locations=stored)
    name = "event_study"
    expected = read_published_table(spark, exported[0], name)
    monkeypatch.setattr(Files, "exchange", lambda *_: False)
    with stop_at_call(Files, "rename", 3):
        run.export(f"export/{name}", expected)
    assert not Path(stored[name]).exists()
    assert_same_rows(run.read(name), expected)
    with pytest.raises(SchemaError):
        releases.study_export(spark, "absent", out_dir=exported[0])
    assert_same_rows(
        spark.read.csv(stored[name], expected.schema, header=True), expected
    )


@pytest.mark.parametrize(
    "name",
    ["event_study_bands", "trend_comparison"],
)
def test_jobs_run_from_stored_results_without_raw_tables(spark, exported, stored, name):
    result = JOBS[name](spark, "absent", locations=stored)
    assert_same_rows(result, read_published_table(spark, exported[0], name))


def test_pairs_are_fitted_from_stored_series(spark, data_dir, exported, stored):
    catalog_path = f"{data_dir}/series_catalog.parquet"
    locations = {"merge_series": stored["merge_series"], "series_catalog": catalog_path}
    result = JOBS["pre_cutoff_fit"](spark, "absent", locations=locations)
    assert_same_rows(result, read_published_table(spark, exported[0], "pre_cutoff_fit"))


@pytest.mark.parametrize("name", ["event_study", "pre_cutoff_fit"])
def test_missing_stored_result_or_columns_raises_schema_error(
    spark, stored, tmp_path, name
):
    path = tmp_path / Path(stored[name]).name
    with pytest.raises(SchemaError, match="does not exist"):
        releases.figures_from_stored(spark, "absent", locations=stored | {name: path})
    path.write_text('{"x_id": "a"}')
    with pytest.raises(SchemaError, match="lacks the columns"):
        releases.figures_from_stored(spark, "absent", locations=stored | {name: path})
