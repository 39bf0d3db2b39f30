"""Strict parsing of raw input strings. Malformed values become null.

Spark's casts accept padding, signs, exponents and partial dates, so each cast is guarded by a
regex. The patterns end in `\\z` because `$` would allow a trailing newline.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lit,
    replace,
    struct,
    try_to_date,
    when,
)

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_NAME_DATE = r"^[A-Z][a-z]{2} [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_PLAIN_DECIMAL = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_DIGITS = r"^[0-9]+\z"


def iso_date(text: Column) -> Column:
    """Parse a date formatted like `2019-03-01`, returning null for invalid dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def spelled_date(text: Column) -> Column:
    """Parse a date formatted like `Mar 1, 2019`, returning null for invalid dates."""
    return when(text.rlike(_MONTH_NAME_DATE), try_to_date(text, "MMM d, yyyy"))


def plain_decimal(text: Column) -> Column:
    """Parse a number with an optional minus sign, digits and at most one decimal point."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def grouped_decimal(text: Column) -> Column:
    """Parse a decimal with optional thousands separators, such as `1,505.69`."""
    return plain_decimal(replace(text, lit(",")))


def whole_number(text: Column) -> Column:
    """Parse a digits-only string as a double, to avoid integer overflow in sums."""
    return when(text.rlike(_DIGITS), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns for a `select` so that each is evaluated only once per row.

    The optimizer inlines an ordinary expression into every filter that references it, which would
    repeat the parsing. A generator acts as an optimization barrier, even if it yields a single row.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def first_failed_check(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or `ok` if there is none."""
    labels = [when(condition, name) for name, condition in failure_conditions.items()]
    return coalesce(*labels, lit("ok"))
