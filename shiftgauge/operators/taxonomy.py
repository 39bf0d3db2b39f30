"""Classification, crosswalk mapping and rollups for hierarchical codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from shiftgauge.functions.aggregates import mean, weighted_mean

PREFIX_LENGTHS = (5, 4, 3, 2)


def code_prefix(code: Column | str, length: int) -> Column:
    """Return a code's parent group: its first `length` characters, including punctuation."""
    return substring(code, 1, length)


def classify_by_rules(
    codes: DataFrame,
    rules: DataFrame,
    code: str,
    label: str,
    default: str,
    prefix_lengths: Sequence[int] = PREFIX_LENGTHS,
) -> DataFrame:
    """Label each code by exact match, falling back to the first prefix length that has a rule.

    `rules` has a unique `code_pattern`, `is_exact` and `label`. All three are added to the output;
    the first two are null where the default applies. Each prefix length uses an equi-join, so the
    rule table can be of any size.
    """
    rule, candidate = col("_rule"), col("_found")
    lookup = rules.select(struct(label, "code_pattern", "is_exact").alias("_found"))
    matched = codes.withColumn("_rule", lit(None))
    for length in (None, *prefix_lengths):
        # Rows that already matched join on their full code, to avoid skew on short prefixes.
        prefix = when(isnull(rule), code_prefix(code, length)) if length else lit(None)
        joined = matched.join(
            lookup, coalesce(prefix, code) == candidate["code_pattern"], "left"
        )
        applicable_rule = when(candidate["is_exact"] == (length is None), candidate)
        matched = joined.select(
            *codes.columns, coalesce(rule, applicable_rule).alias("_rule")
        )
    return matched.select(
        *codes.columns,
        coalesce(rule[label], lit(default)).alias(label),
        "_rule.code_pattern",
        "_rule.is_exact",
    )


def recode(
    df: DataFrame,
    crosswalk: DataFrame,
    code: str,
    freq_col: str,
    applies: Column | None = None,
) -> DataFrame:
    """Map `code` from `old_code` to `new_code`, non-transitively, on rows where `applies` is true.

    A one-to-many mapping yields one row per new code, and unmapped codes are unchanged. Duplicate
    mappings multiply `freq_col` instead of adding rows, which avoids a join explosion.
    """
    mappings = crosswalk.groupBy("old_code", "new_code").agg(count("*").alias("_links"))
    join_condition = col(code) == col("old_code")
    if applies is not None:
        join_condition &= applies
    updates = {
        code: coalesce("new_code", code),
        freq_col: col(freq_col) * col("_links"),
    }
    # Unlike a left join, an inner join lets Spark split a skewed old code with many mappings.
    recoded = df.join(mappings, join_condition).withColumns(updates).select(*df.columns)
    return recoded.unionByName(
        df.join(crosswalk.select("old_code").distinct(), join_condition, "left_anti")
    )


def prefix_rollup(
    df: DataFrame, code: str, levels: Mapping[str, int], measures: Sequence[str]
) -> DataFrame:
    """Compute the count `n` and unweighted `mean` of each measure by level and code prefix."""
    groups = [
        struct(lit(level).alias("level"), code_prefix(code, length).alias("prefix"))
        for level, length in levels.items()
    ]
    return (
        df.unpivot(code, list(measures), "measure", "value")
        .dropna(subset="value")
        .select(inline(array(*groups)), "measure", "value")
        .groupBy("level", "prefix", "measure")
        .agg(count("*").alias("n"), mean("value").alias("mean"))
    )


def weighted_rollup(
    df: DataFrame, key: str, measures: Sequence[str], weight: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `extra_aggs`, weighted means of non-null measures and the total weight per key."""
    w = col(weight)
    means = [weighted_mean(col(name), w).alias(name) for name in measures]
    total_weight = zeroifnull(F.sum(w)).alias(weight)
    return df.dropna(subset=key).groupBy(key).agg(*extra_aggs, *means, total_weight)
