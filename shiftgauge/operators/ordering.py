"""Exact global order statistics that avoid moving all rows to a single partition.

Spark's `median` keeps every distinct value in one buffer, and a window without a partition key
moves every row to one task. These operators compute the same results from bounded partitions.

They scan their input more than once. Materialise or checkpoint floating-point sums first, since
recomputing them can change their last digits.
"""

import operator
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    rint,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shiftgauge.session import checkpoint, create_small_df

_SLICE = "_slice"

# Running aggregate name -> (Spark aggregate, driver-side merge, column-level merge).
_SCANS = {
    "sum": (F.sum, operator.add, lambda carry, current: zeroifnull(carry) + current),
    "max": (F.max, max, greatest),
    "min": (F.min, min, least),
}


def exact_median(
    df: DataFrame, column: str, accuracy: int = 1000, max_collected: int = 50_000
) -> float | None:
    """Return the exact median of the non-null values, or None if there are none.

    The first pass uses a quantile sketch to get narrow bounds around the median. The second counts
    each distinct value within the bounds, plus the rows below and above them, to locate it exactly.
    For an even count, the two middle values are averaged.
    """
    value = col("value")
    values = df.select(col(column).alias("value")).dropna()
    quantiles = [max(0.5 - 2 / accuracy, 0.0), min(0.5 + 2 / accuracy, 1.0)]
    n, bounds = values.agg(
        count("*"), percentile_approx(value, quantiles, accuracy)
    ).first()
    if n == 0:
        return None

    side = when(value < bounds[0], -1).when(value > bounds[1], 1).otherwise(0)
    counts = values.groupBy(
        side.alias("side"), when(side == 0, value).alias("value")
    ).count()
    ranks = ((n + 1) // 2, n // 2 + 1)
    lower, upper = _values_at_ranks(
        counts, ranks, few=6 * n / accuracy <= max_collected
    )
    if lower is None or upper is None:
        # The sketch exceeded its error bound. Retry with lower accuracy to widen the bounds.
        return exact_median(df, column, max(accuracy // 10, 1), max_collected)
    return lower / 2 + upper / 2


def at_least_median(df: DataFrame, column: str) -> Column:
    """Return whether each value is at or above the column's exact median; null for null values."""
    return col(column) >= lit(exact_median(df, column))


def median_split(
    df: DataFrame, column: str, high: str = "high", low: str = "low"
) -> Column:
    """Label values at or above the median as `high` and all others, including nulls, as `low`."""
    return when(at_least_median(df, column), high).otherwise(low)


def with_running_total(
    df: DataFrame, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of `value`, including the current row. `order` must have no ties."""
    partitioned = _slice(df, order)
    return _with_running_aggregate(
        partitioned, partitioned, order, value, "sum", name
    ).drop(_SLICE)


def with_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in ascending `order`."""
    return with_running_total(df, order, lit(1), name)


def with_running_sums(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace non-null `columns` with their cumulative sums per `key`, for groups of any size.

    Only keys that span a partition boundary need a carry-over, so the broadcast table stays small.
    """
    partitioned = _slice(df, [key, *order])
    totals = struct(*[F.sum(name).alias(name) for name in columns]).alias("_carry")
    by_key = partitioned.groupBy(_SLICE, key).agg(totals)
    last_key_totals = sorted(
        by_key.groupBy(_SLICE).agg(F.max(struct(key, "_carry"))).collect()
    )
    carries = []
    for (_, (last_key, sums)), (next_partition_id, _) in pairwise(last_key_totals):
        if carries and carries[-1][1] == last_key:
            sums = map(operator.add, carries[-1][2], sums)
        carries.append((next_partition_id, last_key, tuple(sums)))
    carry_df = create_small_df(df.sparkSession, carries, by_key.schema)
    window = Window.partitionBy(_SLICE, key).orderBy(*order)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: zeroifnull(f"_carry.{name}") + F.sum(name).over(frame) for name in columns
    }
    joined = partitioned.join(broadcast(carry_df), [_SLICE, key], "left")
    return joined.withColumns(sums).select(df.columns)


def with_nearest_marks(
    df: DataFrame, keys: Sequence[str], position: str, is_marked: Column
) -> DataFrame:
    """Add `before` and `after`, the positions of the nearest marked rows with the same keys.

    A marked row gets its own position, and a direction with no marked row gives null. Groups may
    be of any size.
    """
    order = [*keys, position]
    scanned = partitioned = _slice(df, order)
    mark = when(is_marked, struct(struct(*keys).alias("keys"), position))
    for name, how in (("before", "max"), ("after", "min")):
        scanned = _with_running_aggregate(
            scanned, partitioned, order, mark, how, name, descending=how == "min"
        )
        keys_match = col(name)["keys"] == struct(*keys)
        scanned = scanned.withColumn(name, when(keys_match, col(name)[position]))
    return scanned.drop(_SLICE)


def nearest_values(
    queries: DataFrame, candidates: DataFrame, value: str, name: str, tolerance: float
) -> DataFrame:
    """Return the `name` of the nearest candidate for each distinct `value` in `queries`.

    Distances within `tolerance` of the minimum are ties, broken by the smallest name. An ordered
    scan finds the neighbours on both sides; a bucketed join around them then finds the ties.
    """
    point = col(value)
    points = (
        queries.select(value)
        .unionByName(candidates.select(value, name), allowMissingColumns=True)
        .groupBy(value)
        .agg(F.min(name).alias(name), bool_or(isnull(name)).alias("_wanted"))
    )
    partitioned = _slice(points, [value])
    candidate = when(isnotnull(name), point)
    scanned = _with_running_aggregate(
        partitioned, partitioned, [value], candidate, "max", "_below"
    )
    scanned = _with_running_aggregate(
        scanned, partitioned, [value], candidate, "min", "_above", descending=True
    )

    def to_bucket(position: Column) -> Column:
        return rint(position / (2 * tolerance))

    below, above = col("_below"), col("_above")
    buckets = array(
        to_bucket(below) - 1, to_bucket(below), to_bucket(above), to_bucket(above) + 1
    )
    probes = scanned.filter("_wanted").select(
        value,
        least(point - below, above - point).alias("_least"),
        explode(array_distinct(buckets)).alias("_square"),
    )
    lookup = partitioned.dropna(subset=name).select(
        to_bucket(point).alias("_square"), point.alias("_offer"), name
    )
    is_tied = F.abs(col("_offer") - point) - col("_least") <= tolerance
    return (
        probes.join(lookup, "_square")
        .filter(is_tied)
        .groupBy(value)
        .agg(F.min(name).alias(name))
    )


def _values_at_ranks(
    counts: DataFrame, ranks: Sequence[int], few: bool
) -> list[float | None]:
    """Return the `value` at each rank of a frequency table, collecting the table only if `few`."""
    if few:
        groups = sorted(counts.collect())
        cumulative_counts = list(accumulate(group["count"] for group in groups))
        return [groups[bisect_left(cumulative_counts, rank)].value for rank in ranks]
    ranked = with_running_total(counts, ["side", "value"], col("count"), "through")
    rank_exprs = [
        expr(f"max(if(through - count < {rank} AND {rank} <= through, value, NULL))")
        for rank in ranks
    ]
    return list(ranked.agg(*rank_exprs).first())


def _slice(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and add the partition ID. Checkpointing freezes the sampled boundaries."""
    return checkpoint(
        df.repartitionByRange(*order).withColumn(_SLICE, spark_partition_id())
    )


def _with_running_aggregate(
    df: DataFrame,
    partitioned: DataFrame,
    order: Sequence[str],
    value: Column,
    how: str,
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Add a running aggregate, merging a per-partition window with preceding partitions' totals.

    The column is added to `df`, which must be `partitioned` or the result of another scan of it.
    """
    aggregate, merge_on_driver, merge_columns = _SCANS[how]
    totals = partitioned.groupBy(_SLICE).agg(aggregate(value).alias("_carry"))
    carries, carry = [], None
    for partition_id, total in sorted(totals.collect(), reverse=descending):
        carries.append((partition_id, carry))
        if total is not None:
            carry = total if carry is None else merge_on_driver(carry, total)
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*(map(desc, order) if descending else order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_df = create_small_df(df.sparkSession, carries, totals.schema)
    return (
        df.join(broadcast(carry_df), _SLICE)
        .withColumn(name, merge_columns(col("_carry"), aggregate(value).over(window)))
        .drop("_carry")
    )
