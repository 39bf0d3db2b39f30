"""Operators for monthly series in long format: `series_id`, `month_start` and `value`.

A series has at most one row per month, so the number of months bounds its windows and arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    format_string,
    inline,
    lead,
    lit,
    pmod,
    raise_error,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftgauge.functions.aggregates import mean
from shiftgauge.functions.dates import month_of
from shiftgauge.operators.blocks import CELLS, pack

PAIR_KEY = ["x_id", "y_id"]

# Salt buckets per x series. The series is replicated to each bucket that holds one of its pairs.
_SALT_BUCKETS = 512


def last_value_by(order_cols: Sequence[str], value_col: str) -> Column:
    """Aggregate to the last value ordered by `order_cols`, breaking ties by the greatest value."""
    return F.max(struct(*order_cols, value_col))[value_col]


def resample_monthly(df: DataFrame, date_col: str) -> DataFrame:
    """Compute monthly means and `n_values`, including empty months within each series' range."""
    observed = df.groupBy("series_id", month_of(date_col).alias("observed")).agg(
        mean("value").alias("value"), count("value").alias("n_values")
    )
    next_observed = lead("observed").over(
        Window.partitionBy("series_id").orderBy("observed")
    )
    ranges = observed.withColumn(
        "until", coalesce(add_months(next_observed, -1), "observed")
    )
    months = explode(expr("sequence(observed, until, INTERVAL 1 MONTH)"))
    is_observed = col("month_start") == col("observed")
    return ranges.withColumn("month_start", months).select(
        "series_id",
        "month_start",
        when(is_observed, col("value")).alias("value"),
        when(is_observed, col("n_values")).otherwise(0).alias("n_values"),
    )


def align_series(series: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Align all series to the union of their months, filling missing values with null.

    This is a full outer join of all series on the month, in long format. It fails if a series has
    duplicate months.
    """
    all_months = series.agg(collect_set("month_start")).scalar()
    packed = series.groupBy(*keys).agg(
        collect_list(struct("month_start", "value")).alias("own")
    )
    months = col("own.month_start")
    packed = packed.withColumn("absent", array_except(all_months, months))
    null_padding = transform(
        "absent",
        lambda month: struct(
            month.alias("month_start"), lit(None).cast("double").alias("value")
        ),
    )
    has_duplicates = size(array_distinct(months)) < size(months)
    duplicate_error = raise_error(format_string("series %s has a month twice", keys[0]))
    filled = when(has_duplicates, duplicate_error).otherwise(
        concat("own", null_padding)
    )
    return packed.select(*keys, inline(filled))


def pair_months(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `x` and `y` for each pair (`x_id`, `y_id`) and month in which both have a value.

    Series are joined as arrays and exploded only after repartitioning by pair, so downstream
    per-pair operations avoid shuffling monthly rows. The join is salted to handle skew, since one
    x is often paired with most ys.
    """
    observed = series.dropna(subset=["month_start", "value"])
    histories = pack(observed, ["series_id"], ["month_start", "value"])
    salted = pairs.withColumn("_lane", pmod(xxhash64("y_id"), lit(_SALT_BUCKETS)))
    xs = histories.select("series_id", f"{CELLS}.month_start", f"{CELLS}.value")
    xs = (
        salted.select("x_id", "_lane")
        .distinct()
        .join(xs.toDF("x_id", "_months", "_xs"), "x_id")
    )
    joined = salted.join(histories.toDF("y_id", CELLS), "y_id").join(
        xs, ["x_id", "_lane"]
    )
    months = joined.repartition(*PAIR_KEY).select(
        "*", inline(CELLS).alias("month_start", "y")
    )
    x = expr("get(_xs, int(array_position(_months, month_start)) - 1)")
    return months.select(*pairs.columns, "month_start", "y", x.alias("x")).filter(
        "x IS NOT NULL"
    )


def latest_values(
    series: DataFrame, keys: Sequence[str], months_back: int
) -> DataFrame:
    """Return each series' `last_month`, `last_value` and `earlier_value` (`months_back` before)."""
    observed = series.dropna(subset="value")
    last_month = F.max("month_start").over(Window.partitionBy(*keys))

    def value_at(month: Column) -> Column:
        return F.max(when(col("month_start") == month, col("value")))

    return (
        observed.withColumn("last_month", last_month)
        .groupBy(*keys, "last_month")
        .agg(
            value_at(col("last_month")).alias("last_value"),
            value_at(add_months("last_month", -months_back)).alias("earlier_value"),
        )
    )
