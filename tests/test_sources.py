"""Tests for input schema validation, delimited file I/O and versioned tables."""

from datetime import datetime
from math import inf, nan

import pandas as pd
import pytest
from pyspark.sql.functions import col

from shiftgauge.errors import SchemaError
from shiftgauge.operators.series import align_series
from shiftgauge.run import Run
from shiftgauge.sources.delimited import read_delimited, write_delimited
from shiftgauge.sources.versioned import VersionedTable
from tests.odd_rows import EDGE_CASE_NAMES
from tests.support import (
    assert_same_rows,
    create_df,
    stop_at_call,
    collect_sorted_tuples,
)


def test_inputs_are_validated_against_schemas(spark, tmp_path):
    create_df(spark, [(1, "x")], "old_code int, note string").write.parquet(
        f"{tmp_path}/code_crosswalk.parquet"
    )
    run = Run(spark, tmp_path)
    with pytest.raises(
        SchemaError, match="old_code should be string but is int; new_code .* absent"
    ):
        run.read("code_crosswalk")
    with pytest.raises(SchemaError, match="no table named sector_rules"):
        run.read("sector_rules")
    with pytest.raises(SchemaError, match="rules.csv does not exist"):
        Run(spark, tmp_path, locations={"sector_rules": "rules.csv"}).read(
            "sector_rules"
        )


def test_read_ignores_extra_columns_and_column_order(spark, tmp_path):
    df = create_df(
        spark, [("new", 1, "old")], "new_code string, extra int, old_code string"
    )
    df.write.parquet(f"{tmp_path}/code_crosswalk.parquet")
    assert collect_sorted_tuples(Run(spark, tmp_path).read("code_crosswalk")) == [
        ("old", "new")
    ]


def test_csv_columns_resolve_by_name_and_headers_must_match(spark, tmp_path):
    csv_dir = tmp_path / "code_crosswalk.csv"
    run = Run(spark, tmp_path)
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("new_code,note\na,b\n")
    with pytest.raises(SchemaError, match="old_code"):
        run.read("code_crosswalk")
    (csv_dir / "a.csv").write_text("new_code,note,old_code\na,,b\n")
    assert collect_sorted_tuples(run.read("code_crosswalk")) == [("b", "a")]
    (csv_dir / "b.csv").write_text("old_code,note,new_code\na,,b\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        run.read("code_crosswalk").collect()


@pytest.mark.parametrize("multiline", [[], ["daily_series"]])
def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, multiline):
    malformed = ["D,2020-01-01,1,234.5,2020-01-02T00:00:00", "D,2020-01-02,7"]
    lines = [
        "series_id,date_string,value,received_at",
        *malformed,
        "D,2020-01-03,5,2020-01-04T00:00:00",
    ]
    (tmp_path / "daily_series.csv").write_text("\n".join(lines))
    df = Run(spark, tmp_path, tmp_path / "out", multiline=multiline).read(
        "daily_series"
    )
    assert (df.count(), collect_sorted_tuples(df.select("value"))) == (1, [(5,)])
    assert (
        sorted(pd.read_parquet(tmp_path / "out/quarantine/ragged/daily_series").record)
        == malformed
    )


def test_large_csv_is_splittable_and_multiline_is_opt_in(spark, tmp_path):
    (tmp_path / "code_crosswalk.csv").write_text(
        "old_code,new_code\n" + f"{'a' * 97},b\n" * 150_000
    )
    df = Run(spark, tmp_path).read("code_crosswalk")
    assert df.count() == 150_000 and df.rdd.getNumPartitions() > 1
    (tmp_path / "code_crosswalk.csv").write_text('old_code,new_code\n"a\nb",c\n')
    multiline_run = Run(spark, tmp_path, multiline=["code_crosswalk"])
    assert collect_sorted_tuples(multiline_run.read("code_crosswalk")) == [
        ("a\nb", "c")
    ]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_round_trip_is_lossless(spark, tmp_path, separator):
    texts = [
        *EDGE_CASE_NAMES,
        None,
        '"',
        '""',
        "\r",
        "a\rb",
        "\n",
        " x ",
        "\\",
        '\\"',
        "null",
        "\0",
        "a\0b",
        "\ufeff",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, nan, inf, -inf, None]
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 123456)
    rows = [(text, number, timestamp, text) for text in texts for number in numbers] + [
        (None,) * 4
    ]
    source_df = create_df(
        spark, rows, "first string, number double, moment timestamp_ntz, last string"
    )
    write_delimited(source_df, str(tmp_path / "text"), separator)
    rows, malformed_df = read_delimited(
        spark, str(tmp_path / "text"), source_df.schema, separator
    )
    assert_same_rows(rows, source_df, 0, 0)
    assert malformed_df.isEmpty()


def test_versioned_table_replaces_partitions_atomically(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    partition_col = col("month")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace_parts(
        create_df(spark, [("jan", 1), ("feb", 2)], "month string, n int"),
        partition_col,
        "first",
    )
    jan_dir = table.folders["jan"]
    updates_df = create_df(spark, [("feb", 3)], "month string, n int")

    with stop_at_call(VersionedTable, "_commit"):
        table.replace_parts(updates_df, partition_col, "second")
    assert (
        collect_sorted_tuples(table.read()) == [("feb", 2), ("jan", 1)]
        and table.label == "first"
    )

    table.replace_parts(updates_df, partition_col, "second")
    assert (
        collect_sorted_tuples(table.read()) == [("feb", 3), ("jan", 1)]
        and table.label == "second"
    )
    assert (
        collect_sorted_tuples(table.read(["jan", "mar"])) == [("jan", 1)]
        and table.folders["jan"] == jan_dir
    )
