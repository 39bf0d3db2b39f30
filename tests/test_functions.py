"""Tests for the parsing, date, arithmetic, aggregate and distribution functions."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from shiftgauge.functions import aggregates, arithmetic, dates, distributions, parsing
from tests import dense
from tests.odd_rows import BAD_DATES, BAD_NUMBERS
from tests.support import create_df


def apply(spark, function, values, dtype="string"):
    df = create_df(spark, [(value,) for value in values], f"a {dtype}")
    return [value for (value,) in df.select(function(col("a"))).collect()]


def test_iso_date_requires_exact_format_and_valid_date(spark):
    parsed = apply(
        spark, parsing.iso_date, ["2024-02-29", "0001-01-01", *BAD_DATES, None]
    )
    assert parsed[:2] == [date(2024, 2, 29), date.min]
    assert set(parsed[2:]) == {None}


def test_spelled_date_requires_exact_format_and_valid_date(spark):
    invalid = [
        "dec 1, 2025",
        "DEC 1, 2025",
        "Dec 1 2025",
        "Feb 29, 2025",
        "Dec 1, 25",
        "Sept 1, 2025",
    ]
    parsed = apply(
        spark, parsing.spelled_date, ["Dec 1, 2025", "Feb 09, 2024", *invalid]
    )
    assert parsed == [date(2025, 12, 1), date(2024, 2, 9)] + [None] * len(invalid)


def test_number_parsers_require_strict_formats(spark):
    assert apply(spark, parsing.plain_decimal, ["5.", ".25", "-007"]) == [5, 0.25, -7]
    assert set(apply(spark, parsing.plain_decimal, [*BAD_NUMBERS, "1,230", ""])) == {
        None
    }
    assert apply(spark, parsing.grouped_decimal, ["6,827.41", ",", "-"]) == [
        6827.41,
        None,
        None,
    ]
    assert apply(spark, parsing.whole_number, ["1" + "0" * 25, "1.0", "**"]) == [
        1e25,
        None,
        None,
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(spark, parsing.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_iso_week_at_year_boundaries(spark):
    days = [date(2021, 1, 1), date(2022, 1, 1), date(2024, 12, 30)]
    assert apply(spark, dates.iso_week, days, "date") == [53, 52, 1]


def test_month_labels_round_trip(spark):
    def round_trip(day):
        return dates.month_from_label(dates.month_label(day))

    assert apply(spark, round_trip, [date(2018, 11, 4)], "date") == [date(2018, 11, 1)]


def test_calendar_shifts_clamp_to_month_end():
    assert dates.shift_months(date(2022, 11, 30), 3) == date(2023, 2, 28)
    assert dates.event_window(date(2024, 2, 29), 1) == (
        date(2023, 2, 28),
        date(2025, 2, 28),
    )
    assert dates.count_months(date(2022, 1, 1), date(2026, 6, 1)) == 54


@pytest.mark.parametrize(
    ("inclusive", "flags"), [(False, [0, 0, 1]), (True, [0, 1, 1])]
)
def test_post_flag_includes_event_day_only_when_inclusive(spark, inclusive, flags):
    days = [date(2022, 11, 29), date(2022, 11, 30), date(2022, 12, 1)]
    assert (
        apply(spark, lambda day: dates.post_flag(day, days[1], inclusive), days, "date")
        == flags
    )


def test_row_formulas_handle_nulls_and_zeros(spark):
    df = create_df(
        spark, [(2.0, 3.0), (0.0, 3.0), (None, 3.0), (None, None)], "a double, b double"
    )
    result = df.select(
        arithmetic.row_mean(["a", "b"]),
        arithmetic.percent_change(df.a, df.b),
        arithmetic.regime_value(df.a, df.b, lit(1)),
    )
    expected = [(2.5, 50, 3), (1.5, None, 3), (3, None, None), (None, None, None)]
    assert list(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    ("missing", "result"), [("skip", 10), ("zero", 2.5), ("propagate", None)]
)
def test_weighted_mean_null_policies(spark, missing, result):
    df = create_df(spark, [(10.0, 1.0), (None, 3.0)], "x double, w double")
    assert df.agg(aggregates.weighted_mean(df.x, df.w, missing)).first()[0] == result


def test_means_of_constant_column_are_exact(spark):
    df = create_df(spark, [(0.1, 3.0)] * 7, "x double, w double")
    builtin_mean, exact_mean, weighted_mean = df.agg(
        avg("x"), aggregates.mean("x"), aggregates.weighted_mean(df.x, df.w)
    ).first()
    assert builtin_mean != exact_mean == weighted_mean == 0.1


def test_fit_line_handles_constant_columns(spark):
    df = create_df(
        spark, [(0.1, float(step)) for step in range(7)], "flat double, rising double"
    )
    assert tuple(df.agg(*aggregates.fit_line("flat", "rising")).first()) == (
        0,
        0.1,
        None,
    )
    assert tuple(df.agg(*aggregates.fit_line("rising", "flat")).first()) == (
        None,
        None,
        None,
    )


@settings(deadline=None, derandomize=True)
@given(st.floats(1e-3, 300), st.integers(1, 500), st.integers(1, 1_000_000))
def test_f_survival_matches_numerical_integration(statistic, df1, df2):
    (p_value,) = distributions.f_survival(np.array([statistic]), df1, df2)
    assert p_value == pytest.approx(
        dense.f_survival_function(statistic, df1, df2), rel=1e-7, abs=1e-300
    )


def test_f_survival_edge_cases():
    statistics = np.array([0, math.inf, math.nan, 1, 1.959963984540054**2])
    p_values = distributions.f_survival(statistics, 1, np.array([5, 5, 5, 0, 1e15]))
    np.testing.assert_allclose(p_values, [1, 0, math.nan, math.nan, 0.05], rtol=1e-6)


def test_t_quantiles_match_reference_values():
    critical_values = distributions.t_quantile(0.05, np.array([1, 2, 12, 1e12, 0]))
    np.testing.assert_allclose(
        critical_values, [12.70620474, 4.30265273, 2.17881283, 1.95996398, math.nan]
    )


def test_p_values_underflow_to_zero_and_preserve_nulls(spark):
    p_values = apply(
        spark, lambda t: distributions.t_p_value(t, lit(1e6)), [37.2, None], "double"
    )
    assert p_values == [0, None]
    assert apply(
        spark, distributions.chi2_2_p_value, [1390.0, 0.0, None], "double"
    ) == [0, 1, None]
