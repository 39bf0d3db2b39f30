"""Tests that streaming results match batch results across micro-batches, restarts and retries."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from shiftgauge.errors import JobError
from shiftgauge.sources.versioned import VersionedTable
from shiftgauge.streaming import jobs
from shiftgauge.streaming.keyed_state import KeyedStateTable
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    report,
    run_reference_query,
    stop_at_call,
    collect_sorted_tuples,
    write_tables,
)

START = datetime(2024, 1, 2)


def test_interrupted_replay_resumes_only_with_same_settings(spark, small_dir, tmp_path):
    with stop_at_call(VersionedTable, "_commit", 3):
        jobs.stream_monthly_panel(spark, small_dir, out_dir=tmp_path)
    n_committed_rows = (
        VersionedTable(spark, f"{tmp_path}/live_monthly_panel").read().count()
    )
    expected = run_reference_query(connect_duckdb(small_dir), "stream_monthly_panel")
    assert 0 < n_committed_rows < len(expected)
    assert_same_rows(
        jobs.stream_monthly_panel(spark, small_dir, out_dir=tmp_path), expected
    )
    with pytest.raises(JobError, match="other settings"):
        jobs.stream_monthly_panel(spark, small_dir, out_dir=tmp_path, window_years=2)


def test_rejected_shares_are_quarantined(spark, tmp_path):
    values = [0.0, 100.0, 100.5, None]
    input_dir = write_tables(
        tmp_path / "in",
        remote_shares=[("A", None, "2024-01-01", v, START) for v in values],
    )
    assert [
        row[3]
        for row in collect_sorted_tuples(
            jobs.stream_clean_shares(spark, input_dir, out_dir=tmp_path)
        )
    ] == [0, 100]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/shares").select(
        "value", "verdict"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        (None, "no_value"),
        (100.5, "out_of_range"),
    ]


def test_stream_join_matches_across_batches_and_evicts_expired_state(spark, tmp_path):
    def write_batch(batch_id, **feeds):
        for table, readings in feeds.items():
            rows = [
                ("A", 1, "2024-01-01", value, START + timedelta(days))
                for value, days in readings
            ]
            write_tables(tmp_path / "inbox" / table / str(batch_id), **{table: rows})

    def run_stream():
        result = jobs.stream_remote_split(
            spark, "", inbox=f"{tmp_path}/inbox", out_dir=tmp_path
        )
        return [row[2:] for row in collect_sorted_tuples(result)]

    write_batch(
        0, adjusted_postings=[(100.0, 0)] * 50_000, remote_shares=[(10.0, 7)] * 50_000
    )
    assert run_stream() == [(50_000**2, 10, 90)]

    write_batch(
        1,
        adjusted_postings=[(200.0, 30)],
        remote_shares=[(30.0, 7)] * 50_000 + [(99.0, 7.001), (99.0, 20)],
    )
    with stop_at_call(VersionedTable, "_commit", 2):
        run_stream()
    assert run_stream() == [(2 * 50_000**2, 20, 80)]
    join_state_df = VersionedTable(spark, f"{tmp_path}/remote_split/waiting").read()
    assert collect_sorted_tuples(join_state_df.select("side", "total")) == [
        ("postings", 200)
    ]
    assert report(tmp_path, "stream_remote_split") == {"n_out_of_order": 0}

    write_batch(2, remote_shares=[(50.0, 1)] * 3)
    run_stream()
    assert report(tmp_path, "stream_remote_split") == {"n_out_of_order": 3}


def test_small_batch_rewrites_only_affected_bucket(spark, tmp_path):
    def process_batch(batch_id, rows):
        write_tables(
            tmp_path / "inbox" / "sector_postings" / str(batch_id), sector_postings=rows
        )
        options = {
            "inbox": f"{tmp_path}/inbox",
            "out_dir": tmp_path,
            "rows_per_bucket": 35,
        }
        latest_df = jobs.stream_latest_postings(spark, "", **options)
        return {row[:2]: row[3::2] for row in latest_df.collect()}

    table = VersionedTable(spark, f"{tmp_path}/latest_postings")
    initial = process_batch(
        0, [("A", area, "2024-01-01", 1.0, START) for area in range(300)]
    )
    dirs_before = table.folders
    assert process_batch(1, [("A", 7, "2024-01-02", 2.0, START)]) == initial | {
        ("A", 7): (2, 1)
    }
    assert len(dirs_before) == len(table.folders) == 16
    assert len(table.folders.items() - dirs_before.items()) == 1


def test_buckets_split_on_growth_and_updates_are_idempotent(spark, tmp_path):
    def merge_totals(state_df, batch_df):
        return state_df.union(batch_df).groupBy("key").sum("total").toDF("key", "total")

    def create_batch(size):
        return spark.range(size).selectExpr("id AS key", "1L AS total")

    table = VersionedTable(spark, str(tmp_path))
    table.replace(create_batch(2), "not yet in buckets")
    state = KeyedStateTable(table, ["key"], rows_per_bucket=40)
    batch_sizes = (3, 0, 310, 5, 700)
    for batch_id, size in enumerate(batch_sizes):
        if size == 310:
            with stop_at_call(VersionedTable, "_commit"):
                state.update(create_batch(size), merge_totals, str(batch_id))
        for _ in range(2):
            state.update(create_batch(size), merge_totals, str(batch_id))
    expected_totals = [
        sum(key < size for size in (2, *batch_sizes)) for key in range(700)
    ]
    assert collect_sorted_tuples(table.read()) == list(enumerate(expected_totals))
    assert len({len(bucket) for bucket in table.folders}) > 1
    assert all(
        len(pq.read_table(tmp_path / folder)) < 60 for folder in table.folders.values()
    )
