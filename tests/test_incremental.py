"""Merges and study builds must produce the same tables after failures, reruns and reordering."""

import shutil
from datetime import date, datetime

import pytest
from shiftgauge.errors import JobError, SchemaError
from shiftgauge.plans import incremental, study
from shiftgauge.sources.tables import SCHEMAS
from shiftgauge.sources.versioned import VersionedTable
from tests.support import (
    connect_duckdb,
    create_df,
    stop_at_call,
    collect_sorted_tuples,
    write_tables,
)

FEED_ROWS = [
    ("A", 1, "2024-01-05", 1.0, datetime(2024, 1, 6)),
    ("A", 1, "2024-02-05", 2.0, datetime(2024, 2, 6)),
    ("A", 1, "2024-02-05", 4.0, datetime(2025, 1, 1)),
    ("A", 1, "2024-02-05", 3.0, datetime(2025, 1, 1)),
    ("A", 1, "2024-01-05", None, datetime(2026, 1, 1)),
    ("A", None, "2024-02-05", 7.0, datetime(2026, 1, 1)),
    ("B", 1, "2026-01-01", 5.0, datetime(2026, 1, 2)),
]


def test_upsert_resumes_without_rewriting_unaffected_partitions(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "in", sector_postings=FEED_ROWS)
    table = VersionedTable(spark, f"{tmp_path}/current_postings")
    with stop_at_call(VersionedTable, "_commit", 3):
        incremental.postings_upsert(spark, tables_dir, out_dir=tmp_path)
    assert [row[3] for row in collect_sorted_tuples(table.read())] == [1, 2]
    january_partition = table.folders["2024-01"]

    for _ in range(2):
        result = incremental.postings_upsert(spark, tables_dir, out_dir=tmp_path)
        assert [row[3] for row in collect_sorted_tuples(result)] == [1, 4, 5]
    assert (table.version, table.folders["2024-01"]) == (4, january_partition)
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/postings")
    assert collect_sorted_tuples(quarantined.select("verdict")) == [
        ("no_area",),
        ("no_value",),
    ]


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create(incremental.READINGS_SCHEMA)
    rows = [
        (name, area, date.fromisoformat(day), *rest)
        for name, area, day, *rest in FEED_ROWS[1:4]
    ]
    for row in [*reversed(rows), *rows]:
        incremental.merge_readings(
            table, create_df(spark, [row], incremental.READINGS_SCHEMA), "any"
        )
    assert collect_sorted_tuples(table.read()) == [rows[1]]


def test_panel_refresh_applies_each_batch_exactly_once(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "in", sector_postings=FEED_ROWS)
    with stop_at_call(VersionedTable, "_commit", 3):
        incremental.monthly_panel_refresh(spark, tables_dir, out_dir=tmp_path)
    assert [
        row[2]
        for row in collect_sorted_tuples(
            VersionedTable(spark, f"{tmp_path}/refreshed_panel").read()
        )
    ] == [1, 3]

    # Remove the historical rows from the input so the result can only come from the stored panel.
    write_tables(tmp_path / "in", sector_postings=FEED_ROWS[4:])
    for _ in range(2):
        result = incremental.monthly_panel_refresh(spark, tables_dir, out_dir=tmp_path)
        assert [row[2:] for row in collect_sorted_tuples(result)] == [
            (1, 1, 1, "kept"),
            (4, 4, 3, "updated"),
            (1, 5, None, "new"),
        ]

    new_rows = [("A", 1, "2024-01-06", 3.0, datetime(2026, 3, 1))]
    write_tables(tmp_path / "in", sector_postings=FEED_ROWS + new_rows)
    result = incremental.monthly_panel_refresh(spark, tables_dir, out_dir=tmp_path)
    expected = [(2, 2, 1, "updated"), (4, 4, 4, "kept"), (1, 5, 5, "kept")]
    assert [row[2:] for row in collect_sorted_tuples(result)] == expected


def test_upsert_merges_revised_input_of_same_size(spark, tmp_path):
    for value, day in ((1.0, 6), (5.0, 7)):
        feed = [("A", 1, "2024-01-05", value, datetime(2024, 1, day))] * 2
        tables_dir = write_tables(tmp_path / "in", sector_postings=feed)
        result = incremental.postings_upsert(spark, tables_dir, out_dir=tmp_path)
        assert [row[3] for row in collect_sorted_tuples(result)] == [value]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_panel_refresh_matches_full_rebuild_with_late_arriving_rows(
    spark, tmp_path, mode
):
    def write_and_refresh(rows, mode):
        feed_df = create_df(spark, rows, SCHEMAS["sector_postings"])
        feed_df.write.parquet(f"{tmp_path}/sector_postings.parquet", mode=mode)
        return collect_sorted_tuples(
            incremental.monthly_panel_refresh(spark, tmp_path, out_dir=tmp_path / "out")
        )

    write_and_refresh(FEED_ROWS, "append")
    late_rows = [
        ("C", *FEED_ROWS[-1][1:]),
        ("D", 1, "2024-01-05", 2.0, datetime(2024, 1, 6)),
        FEED_ROWS[0],
        FEED_ROWS[-1],
    ]
    refreshed = write_and_refresh(
        late_rows if mode == "append" else FEED_ROWS + late_rows, mode
    )
    rebuilt = collect_sorted_tuples(incremental.monthly_panel_refresh(spark, tmp_path))
    assert [row[:4] for row in refreshed] == [row[:4] for row in rebuilt]
    assert [row[-1] for row in refreshed] == [
        "updated",
        "kept",
        "updated",
        "new",
        "new",
    ]
    assert write_and_refresh(late_rows + FEED_ROWS, "overwrite") == refreshed


def test_study_build_fails_before_writing_on_invalid_input_or_target(
    spark, small_dir, tmp_path
):
    wrong_schema_path = shutil.copyfile(
        f"{small_dir}/sector_rules.parquet", f"{tmp_path}/wrong.parquet"
    )
    with pytest.raises(SchemaError, match="remote_shares"):
        study.study_build(
            spark,
            small_dir,
            out_dir=tmp_path / "out",
            locations={"remote_shares": wrong_schema_path},
        )
    with pytest.raises(JobError, match="no such outputs"):
        study.study_build(spark, small_dir, ["nothing"], out_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()
