"""A distributed suffix array with longest common prefixes (LCP), using only built-in expressions.

The input is a set of sequences with one row per element: its index `place`, which is unique and
consecutive within a sequence, the exclusive `end` index of its sequence and an integer `symbol`.
A suffix stops at the end of its sequence.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Equal prefixes are aggregated
before sorting, so a frequent prefix adds only one row to the sort. An LCP is computed directly only
when it cannot be derived from the previous suffix (Karkkainen, Manzini and Puglisi, 2009), which
bounds the comparisons by n log n even if one symbol repeats throughout.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    equal_null,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from shiftgauge.operators.ordering import with_position
from shiftgauge.session import checkpoint, checkpoint_and_count, coalesce_for_rows


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Return each suffix's `place`, its 1-based `position` in sorted order, and its `lcp`.

    `lcp` is the length of the prefix shared with the previous suffix in sorted order. A suffix
    sorts before its extensions, and ties are broken by `place`. `elements` is read several times.
    """
    elements = elements.select("place", "end", "symbol")
    ordered = with_position(_rank_prefixes(elements), ["ranks", "place"], "position")
    previous = ordered.select(
        (col("position") + 1).alias("position"),
        struct("place", "end", "ranks").alias("other"),
    )
    matching_levels = size(
        F.filter(zip_with("ranks", "other.ranks", equal_null), lambda x: x)
    )
    adjacent_pairs = ordered.join(previous, "position", "left").select(
        "place",
        "end",
        "position",
        col("other.place").alias("other"),
        least(expr("end - place"), expr("other.end - other.place")).alias("room"),
        when(isnotnull("other"), matching_levels).otherwise(0).alias("levels"),
    )
    return _with_lcp(adjacent_pairs, elements)


def assign_ordered_ids(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    """Add increasing ids, which may have gaps, to rows that are unique on `order_cols`."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def _rank_prefixes(elements: DataFrame) -> DataFrame:
    """Compute the `ranks` of each suffix's first 1, 2, 4, ... symbols, for as long as it is tied.

    The rank arrays sort in the same order as the suffixes. A sequence is excluded from further
    iterations once the prefix length exceeds its length.
    """
    sequence_window = Window.partitionBy("end")
    suffix_length = col("end") - col("place")
    total_rows, max_length = elements.agg(
        count("*"), zeroifnull(F.max(suffix_length))
    ).first()
    active = elements.select(
        "place",
        "end",
        array("symbol").alias("ranks"),
        lit(True).alias("tied"),
        count("*").over(sequence_window).alias("length"),
    )
    finished = []
    prefix_length = 1
    num_rows = total_rows
    while prefix_length < max_length:
        second_half = lead("ranks", prefix_length).over(
            sequence_window.orderBy("place")
        )
        halves = struct(
            element_at("ranks", -1).alias("first"), second_half.alias("second")
        )
        paired = coalesce_for_rows(active.withColumn("halves", halves), num_rows)
        tied = paired.filter("tied").drop("tied")
        prefix_length *= 2
        prefixes = tied.groupBy("halves").agg(
            ((count("*") > 1) & (F.max(suffix_length) > prefix_length)).alias("tied")
        )
        ranks = assign_ordered_ids(
            coalesce_for_rows(prefixes, num_rows), ["halves"], "rank"
        )
        refined = tied.join(coalesce_for_rows(ranks, num_rows), "halves")
        refined = refined.withColumn("ranks", array_append("ranks", col("rank")))
        combined = refined.select(*active.columns).unionByName(
            active.filter("NOT tied")
        )
        checkpointed, num_rows = checkpoint_and_count(
            coalesce_for_rows(combined, num_rows)
        )
        finished.append(checkpointed.filter(col("length") < prefix_length))
        active = checkpointed.filter(col("length") >= prefix_length)
    ranked = coalesce_for_rows(
        reduce(DataFrame.unionByName, finished, active), total_rows
    )
    return ranked.select("place", "end", "ranks")


def _with_lcp(adjacent_pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute the `lcp` of each suffix and `other`, given that their first `levels` ranks match."""
    window = Window.partitionBy("end").orderBy("place")
    is_implied = (lag("other").over(window) + 1 == col("other")) & (
        lag("levels").over(window) > 0
    )
    upper_bound = expr("shiftleft(1L, levels)")
    pairs = checkpoint(
        adjacent_pairs.withColumns(
            {
                "implied": coalesce(is_implied, lit(False)),
                "at_least": least(shiftright(upper_bound, 1), "room"),
                "at_most": least(upper_bound - 1, "room"),
            }
        )
    )
    offsets = explode(sequence("at_least", col("at_most") - 1)).alias("offset")
    probes = (
        pairs.filter("NOT implied AND at_least < at_most")
        .select("place", "other", offsets)
        .select(
            "place",
            "offset",
            expr("explode(array(place + offset, other + offset)) AS at"),
        )
    )
    mismatches = (
        probes.join(elements.select(col("place").alias("at"), "symbol"), "at")
        .groupBy("place", "offset")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("place")
        .agg(F.min("offset").alias("mismatch"))
    )
    match_end = when(~col("implied"), col("place") + coalesce("mismatch", "at_most"))
    lcp = last(match_end, ignorenulls=True).over(window) - col("place")
    return pairs.join(mismatches, "place", "left").select(
        "place", "position", lcp.alias("lcp")
    )
