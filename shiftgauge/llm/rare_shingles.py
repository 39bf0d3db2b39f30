"""Bucket by rarest shingles to separate sets that collide in MinHash but are not near duplicates.

Pages from the same template share most of their bands, so only their remaining content tells them
apart. With shingles sorted from rare to common, the overlap of two sets is bounded by the shorter
of their suffixes starting at the first shared shingle (the prefix and positional filters of Xiao,
Wang, Lin and Yu, 2008). This gives each shingle in a set a size bound, `reach`: the size of the
largest set that could match with that as the first shared shingle. Two matching sets satisfy each
other's bound at that shingle, so both land in its bucket. A page with enough unique text has too
low a bound at the template's shingles, so it produces no candidate pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    when,
)

from shiftgauge.llm.sketches import MinHash
from shiftgauge.llm.words import counts_to_offsets, chunk_batches
from shiftgauge.operators.joins import skew_join
from shiftgauge.session import checkpoint


def build_rare_shingle_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign nodes to buckets so that every matching pair with different labels shares a `bucket`.

    `texts` contains each `node` with its `text` and current component `label`. In the output,
    `merit` is a member's `reach` in that bucket minus its own set size.
    """
    entries = _explode_shingles(texts, minhash)
    node_count = count("*").alias("holders")
    has_multiple_labels = (F.min("label") != F.max("label")).alias("is_mixed")
    shared_shingles = (
        entries.groupBy("bucket")
        .agg(node_count, has_multiple_labels)
        .filter("is_mixed")
        .drop("is_mixed")
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    threshold_pct = minhash.percent
    prefix_entries = checkpoint(
        skew_join(entries, checkpoint(shared_shingles), "bucket", "holders")
        .withColumn("left", row_number().over(frequency_window))
        .withColumn(
            "reach", expr(f"{100 + threshold_pct}L * left div {threshold_pct} - size")
        )
        .filter(col("reach") * 100 >= col("size") * threshold_pct)
        .drop("holders", "left")
    )
    # The smaller set in a matching pair always satisfies its own size bound.
    can_be_smaller_set = col("reach") >= col("size")
    min_size = F.min(when(can_be_smaller_set, col("size"))).alias("least_size")
    max_reach = F.max(when(can_be_smaller_set, col("reach"))).alias("most_reach")
    bucket_bounds = prefix_entries.groupBy("bucket").agg(
        min_size, max_reach, node_count, has_multiple_labels
    )
    bucket_bounds = checkpoint(bucket_bounds.filter("is_mixed").dropna())
    members = skew_join(prefix_entries, bucket_bounds, "bucket", "holders")
    members = members.filter("size <= most_reach AND reach >= least_size")
    return members.select("node", "bucket", expr("reach - size").alias("merit"))


def _explode_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per node and shingle, with the shingle hash as `bucket` and the set `size`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            offsets = counts_to_offsets(list(map(len, shingle_sets)))
            hashes = np.concatenate(shingle_sets).view(np.int64)
            shingle_lists = pa.ListArray.from_arrays(offsets, hashes)
            yield chunk.select(["node", "label"]).append_column(
                "shingles", shingle_lists
            )

    shingle_sets = texts.select("node", "label", "text")
    shingle_sets = shingle_sets.mapInArrow(
        compute_shingles, "node long, label long, shingles array<long>"
    )
    sets_with_size = shingle_sets.withColumn("size", size("shingles").cast("long"))
    return sets_with_size.select(
        "node", "label", "size", explode("shingles").alias("bucket")
    )
