"""Compute the LCP intervals of a distributed suffix array using only built-in expressions.

Suffixes that start with the same repeated run are contiguous, and their interval ends on either
side where the longest common prefix (LCP) drops below the run length (Abouelhoda, Kurtz and
Ohlebusch, 2004). Finding those boundaries is the all nearest smaller values problem. No step
collects an interval, so one may span most of the array, and intervals may nest to any depth.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from shiftgauge.operators.ordering import with_nearest_marks
from shiftgauge.session import (
    checkpoint,
    checkpoint_and_count,
    coalesce_for_rows,
    create_small_df,
)

# The range-minimum tree has a fan-out of 2**8. Neighbours are compared in blocks of 2**12 rows.
_FAN_BITS = 8
_NEIGHBOUR_BITS = 12


class Repeats(NamedTuple):
    """The repeated runs found in a suffix array.

    Attributes:
        maximal: One row per run that cannot be extended at either end without losing an
            occurrence, with the `place` of its first occurrence, its length in symbols (`depth`)
            and its occurrence count (`copies`).
        later: One row per `place` that starts a run with an earlier occurrence, with the `depth`
            and `copies` of the longest such run.
    """

    maximal: DataFrame
    later: DataFrame


def find_repeats(suffixes: DataFrame) -> Repeats:
    """Find the repeated runs from each suffix's `place`, `position` and `lcp`."""
    suffixes, size = checkpoint_and_count(suffixes)
    suffixes = coalesce_for_rows(suffixes, size)
    sentinel = create_small_df(
        suffixes.sparkSession, [(size + 1, 0)], "position long, value long"
    )
    boundaries = find_nearest_smaller(
        sentinel.union(suffixes.select("position", "lcp"))
    )
    boundaries = boundaries.selectExpr(
        "position", "value AS depth", "before AS low", "after - 1 AS high"
    )
    boundaries = checkpoint(coalesce_for_rows(boundaries, size))
    intervals = range_minima(
        suffixes, boundaries.drop("position").distinct(), "place", size
    )
    copies = expr("high - low + 1").alias("copies")
    intervals = checkpoint(coalesce_for_rows(intervals.select("*", copies), size))

    runs = intervals.select("place", "depth", "copies")
    maximal = runs.subtract(runs.selectExpr("place + 1", "depth - 1", "copies"))

    # A suffix is the first occurrence in a chain of nested intervals. Their parent interval has an
    # earlier occurrence, and belongs to the deeper of the two boundaries just outside the chain.
    leaves = suffixes.selectExpr("place", "position AS low", "position AS high")
    by_place = leaves.union(intervals.select(leaves.columns)).groupBy("place")
    outer_bounds = by_place.agg(array(F.min("low"), F.max("high") + 1).alias("borders"))
    outer_bounds = outer_bounds.select("place", explode("borders").alias("position"))
    outer_bounds = outer_bounds.join(boundaries, "position")
    later = outer_bounds.groupBy("place").agg(
        F.max(struct("depth", copies)).alias("run")
    )
    return Repeats(maximal, later.select("place", "run.*"))


def find_nearest_smaller(values: DataFrame) -> DataFrame:
    """For each positive `value`, find the nearest positions `before` and `after` with a lower one.

    Positions must be consecutive and values non-negative. Of two numbers, the smaller has a 0 at
    the highest bit where they differ. The values are therefore exploded to one row per bit and
    sorted by their higher bits and position, so that a single scan finds the 0s nearest to each 1.
    """
    max_value = lit(values.agg(zeroifnull(F.max("value"))).first()[0]).cast("long")
    block_window = Window.partitionBy(shiftright("position", _NEIGHBOUR_BITS)).orderBy(
        "position"
    )
    neighbours = (
        coalesce(shift_fn("value").over(block_window), max_value)
        for shift_fn in (lag, lead)
    )
    bit_rows = (
        values.withColumn("tallest", greatest("value", *neighbours))
        .withColumn("bit", expr("explode(sequence(0, length(bin(tallest)) - 1))"))
        .withColumn("higher", expr("shiftright(value, bit + 1)"))
        .withColumn("asks", expr("bit_get(value, bit) = 1"))
        # A 0 can only be the nearest to a 1 if it is adjacent to a value with a greater bit prefix.
        .filter("asks OR shiftright(tallest, bit) > shiftright(value, bit)")
        .drop("tallest")
    )
    marked = with_nearest_marks(bit_rows, ["bit", "higher"], "position", ~col("asks"))
    nearest = F.max("before").alias("before"), F.min("after").alias("after")
    return marked.filter("asks").groupBy("position", "value").agg(*nearest)


def range_minima(rows: DataFrame, ranges: DataFrame, name: str, size: int) -> DataFrame:
    """Add the minimum of column `name` to each distinct range, from `low` to `high` inclusive.

    `rows` must have `position` values from 1 to `size`. Their minima form a tree with a high
    fan-out, in which each range reads a slice of at most two nodes per level.
    """
    entries = rows.select((col("position") - 1).alias("at"), col(name).alias("least"))
    first = col("low") - 1
    last = col("high") - 1
    levels = []
    spans = []
    for level in range(size.bit_length() // _FAN_BITS + 1):
        children = sort_array(collect_list(struct("at", "least")))["least"].alias(
            "children"
        )
        nodes = entries.groupBy(shiftright("at", _FAN_BITS).alias("node")).agg(children)
        levels.append(nodes.withColumn("level", lit(level)))
        endpoints = first.alias("first"), last.alias("last")
        spans.append(struct(lit(level).alias("level"), *endpoints))
        entries = nodes.select(
            col("node").alias("at"), array_min("children").alias("least")
        )
        first = shiftright(first, _FAN_BITS) + 1
        last = shiftright(last, _FAN_BITS) - 1

    endpoints = array_distinct(
        array(*(shiftright(end, _FAN_BITS) for end in ("first", "last")))
    )
    offset = shiftleft("node", _FAN_BITS)
    start = greatest("first", offset)
    length = least(col("last") - start + 1, lit(1 << _FAN_BITS))
    child_slice = F.slice(
        "children", (start - offset + 1).cast("int"), length.cast("int")
    )
    return (
        ranges.select("*", inline(array(*spans)))
        .filter("first <= last")
        .withColumn("node", explode(endpoints))
        .join(reduce(DataFrame.union, levels), ["level", "node"])
        .groupBy(ranges.columns)
        .agg(F.min(array_min(child_slice)).alias(name))
    )
