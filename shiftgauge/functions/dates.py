"""Calendar helpers. A month is represented by its first day."""

from datetime import date

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, to_date, trunc, weekofyear, year


def shift_months(day: date, months: int) -> date:
    """Shift a date by calendar months, clamping to the end of a shorter month."""
    return day + relativedelta(months=months)


def count_months(first: date, last: date) -> int:
    """Count the calendar months from `first` to `last`, inclusive."""
    return 12 * (last.year - first.year) + last.month - first.month + 1


def event_window(event: date, years: int) -> tuple[date, date]:
    """Return the half-open range spanning `years` calendar years on each side of the event."""
    return shift_months(event, -12 * years), shift_months(event, 12 * years)


def within(day: Column, start: date | Column, end: date | Column) -> Column:
    """Return whether `day` is in the half-open range [`start`, `end`)."""
    return (day >= start) & (day < end)


def post_flag(day: Column, event: date | Column, inclusive: bool = False) -> Column:
    """Return 1 after the event and 0 before it. The event date is 1 only if `inclusive` is set."""
    return (day >= event if inclusive else day > event).cast("int")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(month: Column | str) -> Column:
    """Format a month as `yyyy-MM`."""
    return date_format(month, "yyyy-MM")


def month_from_label(label: Column | str) -> Column:
    """Parse a `yyyy-MM` label into the first day of that month."""
    return to_date(label, "yyyy-MM")


def months_since(month: Column | str, origin: date = date(1970, 1, 1)) -> Column:
    """Return the number of calendar months from `origin` to `month`."""
    return year(month) * 12 + F.month(month) - (origin.year * 12 + origin.month)


def iso_week(day: Column | str) -> Column:
    """Return the ISO week number (1 to 53), without the year."""
    return weekofyear(day)
