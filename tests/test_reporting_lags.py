"""Tests that the lag profile finds first arrivals and revisions without shuffling raw rows."""

from datetime import date, datetime

from shiftgauge.plans.feeds import reporting_lag_profile
from tests.support import count_shuffled_rows, write_tables


def test_lags_and_revisions_are_computed_without_shuffling_raw_rows(spark, tmp_path):
    rows = [
        ("A", None, f"2024-01-{day:02}", 1.0, datetime(2024, 1, day + 1))
        for day in range(1, 31)
    ]
    last_received_at = datetime(2024, 3, 3)
    rows += [
        ("A", None, f"2024-01-{day:02}", float(day), last_received_at)
        for day in (1, 2, 31)
    ]
    input_dir = write_tables(
        tmp_path, sector_postings=rows, adjusted_postings=[], remote_shares=[]
    )
    result = reporting_lag_profile(spark, input_dir)
    assert result.collect() == [
        ("raw", date(2024, 1, 1), 31, 1, 1, 2.0, 32, last_received_at)
    ]
    assert 0 < count_shuffled_rows(result) < 5
