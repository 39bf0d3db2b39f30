"""Validation must count duplicates exactly without shuffling every row in full."""

from datetime import datetime

import pytest

from shiftgauge.operators import copies
from shiftgauge.plans.feeds import panel_validation
from tests.support import count_shuffled_rows, write_tables


@pytest.mark.parametrize("is_filter_full", [False, True])
def test_compares_only_candidate_duplicates(
    spark, tmp_path, monkeypatch, is_filter_full
):
    if is_filter_full:
        monkeypatch.setattr(copies, "FILTER_WORDS", 1)
    values = [
        *map(float, [*range(3000), *range(1, 101)]),
        -0.0,
        *[None, float("nan"), -1.0] * 2,
    ]
    rows = [("A", None, "2024-01-01", value, datetime(2024, 1, 2)) for value in values]
    tables_dir = write_tables(
        tmp_path, sector_postings=rows, adjusted_postings=[], remote_shares=[]
    )
    result = panel_validation(spark, tables_dir)
    assert sorted(map(tuple, result.collect())) == [
        ("raw", "no_value", 4, 2),
        ("raw", "ok", 3101, 3000),
        ("raw", "out_of_range", 2, 1),
    ]
    assert (count_shuffled_rows(result) > 200) == is_filter_full
