"""Streaming sinks for versioned tables, with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shiftgauge.session import checkpoint
from shiftgauge.sources.versioned import VersionedTable


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's commit label. Spark retries only the last batch, with the same ID."""
    return f"batch {batch_id}"


def upsert(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    batch_id: int,
) -> None:
    """Upsert rows by `keys`, rewriting only affected partitions. Materialize `updates_df` first."""
    unchanged_df = table.overlapping(updates_df, partition_expr).join(
        updates_df, list(keys), "left_anti"
    )
    table.replace_parts(
        unchanged_df.unionByName(updates_df), partition_expr, batch_label(batch_id)
    )


def build_upsert_writer(
    table: VersionedTable,
    agg_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate's changed rows into their partitions."""
    table.create(agg_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(table, checkpoint(batch_df), keys, partition_expr, batch_id)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def build_overwrite_writer(
    table: VersionedTable,
    agg_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that overwrites `table` with the full transformed aggregate on each batch.

    Use this when a single input row can affect the entire result.
    """
    if table.version == 0:
        table.create(
            transform_fn(table.spark.createDataFrame([], agg_df.schema)).schema
        )

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform_fn(batch_df), batch_label(batch_id))

    return agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
