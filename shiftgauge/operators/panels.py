"""Entity-by-period panels: monthly means, pre/post comparisons, rebasing and profiling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    forall,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from shiftgauge.functions.aggregates import mean, weighted_mean
from shiftgauge.functions.arithmetic import percent_change
from shiftgauge.functions.dates import (
    count_months,
    event_window,
    month_of,
    months_since,
    within,
)


def monthly_means(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `n_rows`, `mean_value` and any `extra_aggs` per key and observed `month_start`.

    Also supports streaming DataFrames.
    """
    return df.groupBy(*keys, month_of(date_col).alias("month_start")).agg(
        count("*").alias("n_rows"), mean(value_col).alias("mean_value"), *extra_aggs
    )


def pre_post_means(
    date_col: str, value_col: str, event: date, years: int
) -> list[Column]:
    """Build the `n_pre`, `n_post`, `pre_avg` and `post_avg` aggregates around an event.

    The event date belongs to the post period.
    """
    start, end = event_window(event, years)
    day, value = col(date_col), col(value_col)
    pre = when(within(day, start, event), value)
    post = when(within(day, event, end), value)
    return [
        count(pre).alias("n_pre"),
        count(post).alias("n_post"),
        mean(pre).alias("pre_avg"),
        mean(post).alias("post_avg"),
    ]


def with_change(sides: DataFrame) -> DataFrame:
    """Add `pct_change` to the `pre_post_means` output, keeping entities with pre-event data."""
    change = percent_change(col("pre_avg"), col("post_avg"))
    return sides.filter("n_pre > 0").withColumn("pct_change", change)


def change_around_events(
    df: DataFrame,
    entity: str,
    date_col: str,
    value_col: str,
    windows: Sequence[tuple[date, int]],
) -> DataFrame:
    """Compute each entity's change for every (`event_date`, `window_years`) in a single pass."""
    comparisons = [
        struct(
            lit(event).alias("event_date"),
            lit(years).alias("window_years"),
            *pre_post_means(date_col, value_col, event, years),
        )
        for event, years in windows
    ]
    wide = df.groupBy(entity).agg(array(*comparisons).alias("comparisons"))
    return with_change(wide.select(entity, inline("comparisons")))


def period_mean(first: date, last: date) -> Column:
    """Build an aggregate that averages the monthly means from `first` to `last`, inclusive."""
    return mean(when(col("month_start").between(first, last), col("mean_value")))


def change_from_base(base_month: date, first: date, last: date) -> Column:
    """Build an aggregate for a monthly panel's percent change from `base_month` to a period."""
    return percent_change(period_mean(base_month, base_month), period_mean(first, last))


def rebase(panel: DataFrame, entity: str, base_month: date) -> DataFrame:
    """Add `rebased`, a per-entity index with `base_month` = 100; null for a missing or 0 base."""
    base_month_value = when(col("month_start") == base_month, col("mean_value"))
    baseline = F.max(base_month_value).over(Window.partitionBy(entity))
    return panel.withColumn("rebased", try_divide("mean_value", baseline) * 100)


def cohort_means(rebased: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Compute the weighted mean of `rebased` and its total `based_weight` per key and month.

    Entities without a base value are excluded and counted in `n_unbased`.
    """
    return rebased.groupBy(*keys, "month_start").agg(
        weighted_mean(col("rebased"), col(weight)).alias("index_value"),
        count("rebased").alias("n_based"),
        count_if(isnull("rebased")).alias("n_unbased"),
        F.sum(when(isnotnull("rebased"), col(weight))).alias("based_weight"),
    )


def cohort_index(rebased: DataFrame, cohort: str, weight: str) -> DataFrame:
    """Compute `cohort_means` per cohort; `latest_change` is the latest month's index minus 100."""
    return _with_latest_change(
        cohort_means(rebased, [cohort], weight).drop("based_weight"), cohort
    )


def merge_cohort_index(partial_means: DataFrame, cohort: str) -> DataFrame:
    """Compute the cohort index by merging the `cohort_means` of disjoint sets of entities."""
    index = partial_means.groupBy(cohort, "month_start").agg(
        weighted_mean(col("index_value"), col("based_weight")).alias("index_value"),
        *[F.sum(name).alias(name) for name in ("n_based", "n_unbased")],
    )
    return _with_latest_change(index, cohort)


def _with_latest_change(index: DataFrame, cohort: str) -> DataFrame:
    is_latest = col("month_start") == F.max("month_start").over(
        Window.partitionBy(cohort)
    )
    return index.withColumn("latest_change", when(is_latest, col("index_value") - 100))


def profile_panels(
    df: DataFrame, by: Sequence[str], entity: str, period: str, n_obs: Column
) -> DataFrame:
    """Summarise each panel's size, span and balance. Each row represents `n_obs` observations.

    Grouping sets count rows per entity and per period in the same pass.
    """
    margins = df.groupingSets([[*by, entity], [*by, period]], *by, entity, period).agg(
        F.sum(n_obs).alias("n"), (grouping(period) == 1).alias("is_entity")
    )
    per_entity = when(col("is_entity"), col("n"))
    per_period = when(~col("is_entity"), col("n"))
    balance_stats = [
        statistic(counts).alias(f"{name}_per_{margin}")
        for margin, counts in (("entity", per_entity), ("period", per_period))
        for name, statistic in (("min", F.min), ("mean", avg), ("max", F.max))
    ]
    return margins.groupBy(*by).agg(
        F.sum(per_entity).alias("n_rows"),
        count(per_entity).alias("n_entities"),
        count(per_period).alias("n_periods"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        *balance_stats,
    )


def collect_paths(
    panel: DataFrame, keys: Sequence[str], value: Column, first: date, last: date
) -> DataFrame:
    """Collect each key's monthly values from `first` through `last` into the array `path`.

    Missing months are null.
    """
    filtered = panel.filter(col("month_start").between(first, last))
    entries = collect_list(struct(months_since("month_start", first), value))
    packed = filtered.groupBy(*keys).agg(map_from_entries(entries).alias("path"))
    offsets = sequence(lit(0), lit(count_months(first, last) - 1))
    return packed.withColumn(
        "path", transform(offsets, lambda i: try_element_at("path", i))
    )


def is_complete(path_col: str = "path") -> Column:
    """Return whether the path array contains no nulls."""
    return forall(path_col, isnotnull)
