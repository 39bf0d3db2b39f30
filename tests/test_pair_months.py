"""Tests that series pairs are joined on common months without shuffling individual monthly rows."""

from datetime import date

from shiftgauge.operators.series import pair_months
from tests.support import create_df, count_shuffled_rows


def test_join_series_pairs_avoids_shuffling_monthly_rows(spark, many_partitions):
    months = [date(2000 + i // 12, i % 12 + 1, 1) for i in range(300)]
    rows = [
        ("x", month, float(i) if i != 7 else None)
        for i, month in enumerate(months[:-1])
    ]
    rows += [("y", month, -float(i)) for i, month in enumerate(months) if i]
    series_df = create_df(
        spark, rows, "series_id string, month_start date, value double"
    )
    pairs_df = create_df(
        spark, [("x", "y"), ("absent", "y"), (None, "y")], "x_id string, y_id string"
    )
    result = pair_months(series_df, pairs_df).select(
        "x_id", "y_id", "month_start", "x", "y"
    )
    expected = [("x", "y", months[i], i, -i) for i in range(1, 299) if i != 7]
    assert sorted(map(tuple, result.collect())) == expected
    assert 0 < count_shuffled_rows(result) < 100
