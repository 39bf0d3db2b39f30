"""Row-level formulas. Division by zero returns null, never an error or infinity."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, log, pi, try_divide, zeroifnull

# Two-sided 95% critical value of the normal distribution, as conventionally rounded.
BAND_MULTIPLIER = 1.96


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the sum of the expressions, or null if any of them is null."""
    return reduce(operator.add, terms)


def count_present(columns: Iterable[str]) -> Column:
    """Count the non-null values across the given columns."""
    return sum_columns(isnotnull(name).cast("int") for name in columns)


def row_mean(columns: Iterable[str]) -> Column:
    """Return the mean across the given columns, ignoring nulls."""
    names = list(columns)
    return try_divide(
        sum_columns(zeroifnull(name) for name in names), count_present(names)
    )


def percent_change(before: Column, after: Column) -> Column:
    """Return the change from `before` to `after` as a percentage of `before`."""
    return try_divide(after - before, before) * 100


def r_squared(total_ss: Column, residual_ss: Column) -> Column:
    """Return the ordinary or partial R-squared: the fraction of the sum of squares explained."""
    return try_divide(total_ss - residual_ss, total_ss)


def normal_log_likelihood(ssr: Column, n: Column) -> Column:
    """Return the maximised log-likelihood of a least-squares fit, or null for a perfect fit."""
    return -n / 2 * (log(2 * pi() * try_divide(ssr, n)) + 1)


def confidence_interval(
    estimate: Column, se: Column, multiplier: float | Column = BAND_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper bounds at `multiplier` standard errors from the estimate."""
    margin = se * multiplier
    return estimate - margin, estimate + margin


def regime_value(before: Column, after: Column, post: Column) -> Column:
    """Return `before` where `post` is 0 and `after` where it is 1, or null if either is null.

    Requiring both keeps the same entities in the sample before and after the event.
    """
    return before * (1 - post) + after * post


def log_share_components(total: Column, percent: Column) -> tuple[Column, Column]:
    """Split `total` by `percent` and return the logs of the remainder and the share, in order."""
    share = percent / 100
    return log(total * (1 - share)), log(total * share)
