"""Counts by key over texts, pre-aggregated within each task before conversion to Spark rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.words import chunk_batches

# Number of count rows a task buffers before aggregating and emitting them.
_MAX_PENDING_ROWS = 1 << 20


def sum_counts_by_key(
    texts: DataFrame, count_fn: Callable[[pa.RecordBatch], dict], key_schema: str
) -> DataFrame:
    """Return the total `count` per key for a DataFrame with a `text` column.

    `count_fn` maps a chunk of rows to the key columns and a `count` column. `key_schema` declares
    the key columns as a DDL string, such as `lang string, word string`.
    """
    key_cols = [field.split()[0] for field in key_schema.split(",")]

    def merge_counts(pending: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(pending).group_by(key_cols, use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns([*key_cols, "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in chunk_batches(batches):
            pending.append(pa.table(count_fn(chunk)))
            if sum(map(len, pending)) >= _MAX_PENDING_ROWS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)
        # The Python worker is reused, and NumPy cannot use memory retained by Arrow's pool.
        pending.clear()
        pa.default_memory_pool().release_unused()

    partial_counts = texts.mapInArrow(count_partition, f"{key_schema}, count long")
    return partial_counts.groupBy(key_cols).agg(F.sum("count").alias("count"))
