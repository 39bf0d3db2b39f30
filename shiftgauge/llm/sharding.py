"""Assign rows to training shards by proportional stratified interleaving.

The rows of each source are ranked by a seeded hash. Sorting all rows by their fractional rank,
(rank + 1/2) / source row count, spreads every source evenly, so any contiguous range has the same
source mixture as the corpus. The sorted rows are then split into equal shards.

Neither ranking moves a whole source into one task. Each numbers the rows within a small bucket and
adds the row count of the preceding buckets, which is precomputed without reading the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shiftgauge.llm.rows import pack_rows, unpack_rows
from shiftgauge.session import checkpoint, get_shuffle_partitions

# Hash buckets (cells) per source and shuffle partition: enough to avoid skew from a dominant source.
_CELLS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, text_hash: Column | None = None
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a consecutive zero-based index within it.

    Shard sizes differ by at most one row, and each shard gets its share of every `source` to within
    two rows. Null is treated as a separate source. The result depends on ids, sources and the seed,
    not on partitioning. Every row gets a unique slot: rows with the same id, such as those repeated
    by a mixture, are ordered by text hash and spread across different shards where possible. With
    fewer rows than shards, some shards are empty, and empty input yields empty output.

    The rows are shuffled twice. To assign shards without shuffling the texts, drop `text` from
    `docs` and pass a column with its `xxhash64` as `text_hash`; the result is the same.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_slices = get_shuffle_partitions(docs.sparkSession)
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1)
    cell = _div(id_hash, lit(2**63 // (num_slices * _CELLS_PER_PARTITION)))
    tiebreaker = xxhash64("text") if text_hash is None else text_hash
    rows = pack_rows(
        docs, stratum=struct("source"), cell=cell, draw=id_hash, tie=tiebreaker
    )
    cell_counts = checkpoint(_count_cells(rows))
    offsets = _slice_offsets(cell_counts, num_slices, num_shards)

    cell_window = Window.partitionBy("stratum", "cell").orderBy(
        "draw", "row.doc_id", "tie"
    )
    fraction = _fractional_rank(
        col("before") + row_number().over(cell_window) - 1, num_shards
    )
    partitioned = (
        rows.join(cell_counts, ["stratum", "cell"])
        .select("row", "stratum", "draw", fraction.alias("fraction"))
        .withColumn("slice", _slice_index(col("fraction"), num_slices))
        .repartitionById(num_slices, "slice")
    )
    slice_window = Window.partitionBy("slice").orderBy("fraction", "draw", "stratum")
    offset = lit(offsets).cast("array<long>")[col("slice")]
    ranked = partitioned.withColumn(
        "position", offset + row_number().over(slice_window) - 1
    )

    position = col("position")
    total = lit(max(offsets[-1], 1))
    shard = _div(position * num_shards, total)
    slot = position - _div(shard * total + num_shards - 1, lit(num_shards))
    return unpack_rows(ranked, shard=shard.cast("int"), slot=slot)


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write a new Parquet table partitioned by shard, with file names sorting in slot order.

    `assign_shards` returns ordered partitions, so the write needs no additional shuffle.
    """
    sharded = assign_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def _count_cells(rows: DataFrame) -> DataFrame:
    """Return each cell's row `count`, offset within its source (`before`) and source `total`."""
    source_window = Window.partitionBy("stratum")
    offset = F.sum("count").over(source_window.orderBy("cell")) - col("count")
    counts = rows.groupBy("stratum", "cell").count()
    return counts.withColumns(
        {"before": offset, "total": F.sum("count").over(source_window)}
    )


def _slice_offsets(
    cell_counts: DataFrame, num_slices: int, num_shards: int
) -> list[int]:
    """Return each slice's start offset in the final order, followed by the total row count."""
    ranks = explode(sequence("before", col("before") + col("count") - 1)).alias("rank")
    slice_index = _slice_index(_fractional_rank(col("rank"), num_shards), num_slices)
    sizes = dict(
        cell_counts.select("total", ranks).groupBy(slice_index).count().collect()
    )
    offsets = [0]
    for index in range(num_slices):
        offsets.append(offsets[-1] + sizes.get(index, 0))
    return offsets


def _fractional_rank(rank: Column, num_shards: int) -> Column:
    """Compute the fractional rank after a round-robin over shards that separates duplicate ids."""
    total = col("total")
    num_buckets = lit(num_shards)
    bucket = rank % num_shards
    permuted_rank = (
        bucket * _div(total, num_buckets)
        + least(bucket, total % num_buckets)
        + _div(rank, num_buckets)
    )
    return (permuted_rank + 0.5) / total


def _slice_index(fraction: Column, num_slices: int) -> Column:
    return floor(fraction * num_slices).cast("int")


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
