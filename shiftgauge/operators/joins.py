"""Join helpers for validating key uniqueness, handling skew and checking key coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, desc, isnotnull, lit

from shiftgauge.errors import DuplicateKeyError
from shiftgauge.session import checkpoint_and_count

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 50_000


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending `label_col` with the name of each row's source."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Validate that `keys` are unique and return `df`. Duplicate keys would cause join fan-out."""
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"{table_name} has a repeated key: {duplicate.asDict()}"
        )
    return df


def broadcast_if_small(
    lookup_df: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if it has at most `limit` rows."""
    checkpointed_df, n_rows = checkpoint_and_count(lookup_df)
    return broadcast(checkpointed_df) if n_rows <= limit else checkpointed_df


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    frequency: str,
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join a skewed DataFrame to a lookup table that has one row per key.

    The `limit` most frequent keys use a broadcast join, so their rows are never shuffled.
    Each remaining key accounts for at most 1/`limit` of the rows and uses a regular join.
    """
    if lookup_df.count() <= limit:
        return df.join(broadcast(lookup_df), key)
    hot_keys = broadcast(lookup_df.orderBy(desc(frequency), key).limit(limit))
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup_df, key)
    )


def find_missing_keys(
    df: DataFrame, master_df: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null keys in each group that are missing from the master table."""
    distinct_keys = df.select(*by, key).filter(isnotnull(key)).distinct()
    return distinct_keys.join(
        master_df.select(key).distinct(), key, "left_anti"
    ).select(*by, key)


def build_key_membership(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per distinct key, with a boolean membership column named after each input."""
    all_keys = union_with_label(
        {name: df.select(key) for name, df in dfs.items()}, "_frame"
    )
    return all_keys.groupBy(key).agg(
        *[bool_or(col("_frame") == n).alias(n) for n in dfs]
    )
