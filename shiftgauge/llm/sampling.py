"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from shiftgauge.llm.rows import text_or_empty
from shiftgauge.session import checkpoint, create_small_df

# Oversample by this factor before the exact selection, so that a shortfall is very unlikely.
_OVERSAMPLING_FACTOR = 3


@dataclass(frozen=True)
class Sample:
    """Untruncated sampled `texts`, with `classes` giving each text's index into `labels`.

    `population` holds the number of distinct texts per label before sampling.
    """

    texts: pa.Array
    classes: np.ndarray
    labels: list
    population: np.ndarray


def draw_stratified_sample(
    docs: DataFrame, labelled: DataFrame, max_texts: int, max_bytes: int
) -> Sample:
    """Sample at most `max_texts` distinct texts and `max_bytes` bytes, split evenly across labels.

    `labelled` has a `label` and the `text_identity` of rows of `docs`. Null labels and empty texts
    carry no training signal and are excluded. A text that exceeds its label's remaining byte budget
    is skipped. Sampling is by text hash, so it is independent of ids and partitioning.
    """
    spark = docs.sparkSession
    eligible = labelled.select("label", "identity.*").filter(
        "label IS NOT NULL AND bytes > 0"
    )
    eligible = checkpoint(eligible.distinct())
    label_counts = eligible.groupBy("label").count().limit(max_texts + 1)
    population = dict(sorted(label_counts.collect()))
    if len(population) > max_texts:
        raise ValueError(f"a sample of {max_texts} texts cannot hold every label")
    num_strata = max(len(population), 1)
    text_quota = max_texts // num_strata
    byte_quota = max_bytes // num_strata

    hash_fraction = col("text_hash") / 2.0**64 + 0.5
    broadcast_counts = broadcast(
        create_small_df(spark, population.items(), label_counts.schema)
    )
    is_candidate = hash_fraction * col("count") <= _OVERSAMPLING_FACTOR * (
        text_quota + 10
    )
    candidates = eligible.join(broadcast_counts, "label").filter(is_candidate)
    selected = []
    text_counts = Counter()
    byte_counts = Counter()
    for text_hash, label, size in sorted(
        candidates.select("text_hash", "label", "bytes").collect()
    ):
        if text_counts[label] < text_quota and byte_counts[label] + size <= byte_quota:
            text_counts[label] += 1
            byte_counts[label] += size
            selected.append((text_hash, size, label))

    selected_keys = create_small_df(
        spark, {row[:2] for row in selected}, "text_hash long, bytes int"
    )
    rows = docs.select(text_identity(), text_or_empty().alias("text")).select(
        "identity.*", "text"
    )
    selected_rows = rows.join(
        broadcast(selected_keys), ["text_hash", "bytes"], "left_semi"
    )
    text_by_hash = dict(selected_rows.select("text_hash", "text").distinct().collect())
    labels = sorted(byte_counts)
    label_to_index = {label: index for index, label in enumerate(labels)}
    return Sample(
        pa.array(
            [text_by_hash[text_hash] for text_hash, _, _ in selected], pa.string()
        ),
        np.array([label_to_index[label] for _, _, label in selected], np.int64),
        labels,
        np.array([population[label] for label in labels], np.int64),
    )


def text_identity() -> Column:
    """Build a compact key for `text`, to join and sample labels without shuffling the texts."""
    fields = xxhash64("text").alias("text_hash"), octet_length("text").alias("bytes")
    return struct(*fields).alias("identity")
