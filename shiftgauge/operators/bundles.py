"""Group by high-cardinality keys, bundling rows to reduce shuffle size.

When almost every key is unique, map-side aggregation spills without reducing the data, and the
shuffle repeats the same long key values in many rows. Instead, rows that share part of their key,
such as sector and area, are shuffled as one bundle that stores the shared columns once and the
rest as arrays. Map tasks bundle one chunk at a time, and the number of reduce tasks scales with
the row count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

BUNDLE = "_bundle"

ROWS_PER_TASK = 500_000
ROWS_PER_CHUNK = 700_000

_MIN_ROWS_PER_TASK = 50_000


class BundlePlan:
    """A plan for partitioning `df` by `shared_cols`, based on a single pass of row counts.

    Hot keys, those with more than `ROWS_PER_TASK` rows, are recorded in `crowded` and salted by the
    remaining key columns. If `part` names a shared column, each of its values is spread over as
    few tasks as needed.
    """

    def __init__(
        self, df: DataFrame, shared_cols: Sequence[str], part: str | None = None
    ) -> None:
        self._shared, self._part = list(shared_cols), part
        key_hash = xxhash64(*shared_cols)
        part_col = col(part) if part else lit("all")
        key_counts = df.groupBy(
            part_col.alias("part"), key_hash.alias("identity")
        ).count()
        hot_keys = collect_list(when(col("count") > ROWS_PER_TASK, col("identity")))
        part_stats = key_counts.groupBy("part").agg(F.sum("count"), hot_keys).collect()
        counts = [count for _, count, _ in part_stats] or [1]
        self.crowded = [value for *_, values in part_stats for value in values]
        self.is_crowded = key_hash.isin(self.crowded)

        cores = df.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, sum(counts) // _MIN_ROWS_PER_TASK)
        self._tasks = max(2, usable_cores, math.ceil(sum(counts) / ROWS_PER_TASK))
        # Use several slices per task to balance the hash partitioning.
        self._slices = math.ceil(4 * max(counts) / ROWS_PER_TASK)

    def gather(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        **partials: tuple[str, str],
    ) -> DataFrame:
        """Return the shared columns, `keys` and `partials`, partitioned by a new `BUNDLE` column.

        Each partial aggregate is the `sum`, `min`, `max` or `last` (by `order`) of a column, per
        key and chunk. A key may therefore still have several rows, all with the same `BUNDLE`.
        """
        salt = when(self.is_crowded, pmod(xxhash64(*keys), lit(4 * self._tasks)))
        partition_hash = xxhash64(*self._shared, salt)
        if self._part:
            partition_hash = xxhash64(
                self._part, pmod(partition_hash, lit(self._slices))
            )
        required_cols = dict.fromkeys(
            [*keys, *order, *(column for column, _ in partials.values())]
        )
        bundle_id = pmod(partition_hash, lit(64 * self._tasks)).alias(BUNDLE)
        df = df.select(bundle_id, *self._shared, *required_cols)

        shared_cols = [BUNDLE, *self._shared]
        partial_cols = (
            col(column).alias(name) for name, (column, _) in partials.items()
        )
        merge = partial(
            _merge_partial_aggregates, [*shared_cols, *keys], order, partials
        )
        bundled_df = _bundle(
            df, shared_cols, df.select(*shared_cols, *keys, *partial_cols).schema, merge
        )
        partitioned_df = bundled_df.repartition(self._tasks, BUNDLE)
        return partitioned_df.select(*shared_cols, inline(arrays_zip(*keys, *partials)))

    def group(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        **partials: tuple[str, str],
    ) -> GroupedData:
        """Group the result of `gather` by its full key, without an additional shuffle."""
        return self.gather(df, keys, order, **partials).groupBy(
            BUNDLE, *self._shared, *keys
        )


def bundle_rows(df: DataFrame, shared_cols: Sequence[str]) -> DataFrame:
    """Group each chunk by `shared_cols` and collect other columns into arrays, without a shuffle."""
    return _bundle(df, list(shared_cols), df.schema, lambda chunk: chunk)


def _bundle(
    df: DataFrame,
    shared_cols: list[str],
    merged_schema: StructType,
    merge: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    array_cols = [name for name in merged_schema.names if name not in shared_cols]
    schema = StructType(
        [StructField(name, merged_schema[name].dataType) for name in shared_cols]
        + [
            StructField(name, ArrayType(merged_schema[name].dataType))
            for name in array_cols
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    chunk_rows = ROWS_PER_CHUNK

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := _next_chunk(batches, chunk_rows):
            chunk = merge(chunk).group_by(shared_cols, use_threads=False)
            chunk = chunk.aggregate([(name, "list") for name in array_cols])
            chunk = chunk.select(
                [*shared_cols, *(f"{name}_list" for name in array_cols)]
            )
            yield from chunk.rename_columns(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return df.mapInArrow(bundle_partition, schema)


def _next_chunk(batches: Iterator[pa.RecordBatch], rows_needed: int) -> pa.Table | None:
    buffered = []
    while rows_needed > 0 and (batch := next(batches, None)) is not None:
        buffered.append(batch)
        rows_needed -= len(batch)
    return pa.Table.from_batches(buffered) if buffered else None


def _merge_partial_aggregates(
    keys: list[str],
    order: Sequence[str],
    partials: dict[str, tuple[str, str]],
    chunk: pa.Table,
) -> pa.Table:
    if order:
        chunk = chunk.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )
    aggregates = [
        (column, agg_func, pc.ScalarAggregateOptions(skip_nulls=agg_func != "last"))
        for column, agg_func in partials.values()
    ]
    merged = chunk.group_by(keys, use_threads=False).aggregate(aggregates)
    return merged.rename_columns(
        {"_".join(agg_spec): name for name, agg_spec in partials.items()}
    )
