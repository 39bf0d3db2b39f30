"""Aggregate expressions. All combine map-side, so a hot key shuffles only one row per task."""

from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    every,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)


def varies(value: Column | str) -> Column:
    """Return whether the group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def preserve_constant_mean(
    estimate: Column, min_value: Column, max_value: Column
) -> Column:
    """Return the estimated mean, or the exact value when the minimum equals the maximum.

    Averaging a constant introduces floating-point error. That noise would make a constant series
    appear to vary, and give it an arbitrary slope and correlation downstream.
    """
    return when(min_value == max_value, min_value).otherwise(estimate)


def mean(value: Column | str) -> Column:
    """Return the mean of the non-null values, exact for a constant group."""
    return preserve_constant_mean(avg(value), F.min(value), F.max(value))


def weighted_mean(
    value: Column,
    weight: Column,
    missing: Literal["skip", "zero", "propagate"] = "skip",
) -> Column:
    """Return the weighted mean, or null if the included rows have no total weight.

    A null value is excluded along with its weight (`skip`), treated as 0 (`zero`), or makes the
    whole group's mean null (`propagate`).
    """
    if missing not in ("skip", "zero", "propagate"):
        raise ValueError(f"unknown treatment of missing values: {missing!r}")
    if missing == "zero":
        value = zeroifnull(value)
    included_value = when(weight != 0, value)
    ratio = try_divide(F.sum(value * weight), F.sum(when(isnotnull(value), weight)))
    result = preserve_constant_mean(ratio, F.min(included_value), F.max(included_value))
    return when(every(isnotnull(value)), result) if missing == "propagate" else result


def correlation(y: Column | str, x: Column | str) -> Column:
    """Return Pearson's r over complete rows, or null unless both columns vary."""
    r = try_divide(covar_pop(y, x), sqrt(var_pop(x)) * sqrt(var_pop(y)))
    return when(varies(x) & varies(y), r)


class LinearFit(NamedTuple):
    """Aggregate expressions for a linear fit, aliased as `slope`, `intercept` and `r`."""

    slope: Column
    intercept: Column
    r: Column


def fit_line(y: Column | str, x: Column | str) -> LinearFit:
    """Fit a least-squares regression of y on x over complete rows.

    The fit is null if x is constant. Otherwise, the slope is exactly zero if y is constant.
    """
    ratio = try_divide(covar_pop(y, x), var_pop(x))
    slope = when(varies(x), when(varies(y), ratio).otherwise(0.0))
    intercept = mean(y) - slope * avg(x)
    return LinearFit(
        slope.alias("slope"), intercept.alias("intercept"), correlation(y, x).alias("r")
    )
