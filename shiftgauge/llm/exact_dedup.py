"""Sort-based exact deduplication on the full text content.

The normalised bytes are range-partitioned on sampled splitters, Spark's external sort makes equal
texts adjacent within each range, and every text is compared in full with the previous one. A hash
helps to choose the range but never decides equality. Only built-in expressions are used.

A splitter may fall inside a large duplicate group, spreading it over several partitions. The first
row of each partial group is sorted and compared in a second pass to merge the partial groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    get,
    lag,
    last,
    length,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from shiftgauge.llm.rows import document_key, deduplicate_by_group, text_or_empty
from shiftgauge.operators.joins import broadcast_if_small
from shiftgauge.operators.ordering import with_position
from shiftgauge.session import checkpoint, get_shuffle_partitions

WHITE_SPACE = r"[\x20\x09-\x0D]+"

_SAMPLES_PER_RANGE = 64

# A splitter consists of a text's leading bytes, a 16-hex-digit content hash, and a hash of its id.
_LEADING_BYTES = 24
_CONTENT_BYTES = _LEADING_BYTES + 16


def find_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = WHITE_SPACE
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are duplicates if they are identical after removing all matches of `ignore_pattern`; null
    is treated as empty. The row with the most code points in its original text is kept, with ties
    broken by smallest id, nulls last. Repeated rows each count towards `group_size`, and exactly one
    row per group is `kept`. The digest covers the normalised text. Empty input returns no rows.
    """
    keep_id = col("keeper.doc_id").alias("keep_id")
    return _find_duplicate_groups(docs, ignore_pattern).select(
        "key.doc_id", keep_id, "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = WHITE_SPACE
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return deduplicate_by_group(docs, _find_duplicate_groups(docs, ignore_pattern))


def _find_duplicate_groups(docs: DataFrame, ignore_pattern: str) -> DataFrame:
    splitters = _sample_splitters(docs, ignore_pattern)
    partitioned = _with_range(_normalise_texts(docs, ignore_pattern), splitters)
    partitioned = partitioned.repartitionById(len(splitters) + 1, "range").withColumn(
        "copies", lit(1)
    )
    flagged = _flag_run_starts(partitioned, "range").withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("first") & col("on_border"), col("content")),
        }
    )
    local_groups = checkpoint(_summarise_runs(flagged, "range"))

    run_key = struct("range", "run").alias("piece")
    boundary_runs = local_groups.filter("first AND on_border").select(
        run_key,
        "content",
        "length",
        "key",
        col("group_size").alias("copies"),
        _content_key().alias("border"),
    )
    merged_runs = _summarise_runs(_flag_run_starts(boundary_runs, "border"), "border")
    merged_groups = merged_runs.select(
        "piece", struct("keeper", "group_size", "first").alias("whole")
    )
    return (
        local_groups.select("*", run_key)
        .join(broadcast_if_small(merged_groups), "piece", "left")
        .select(
            "key",
            "text_sha256",
            coalesce("whole.keeper", "keeper").alias("keeper"),
            coalesce("whole.group_size", "group_size").alias("group_size"),
            (col("first") & coalesce("whole.first", lit(True))).alias("kept"),
        )
    )


def _normalise_texts(docs: DataFrame, ignore_pattern: str) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        document_key().alias("key"),
        length(text).alias("length"),
        regexp_replace(text, ignore_pattern, "").cast("binary").alias("content"),
    )


def _hash_digits(column: str) -> Column:
    return lpad(F.hex(xxhash64(column)), 16, "0").cast("binary")


def _content_key() -> Column:
    """Build a fixed-length key shared by equal texts, so splitters stay small for long texts."""
    return concat(rpad("content", _LEADING_BYTES, lit(b"\0")), _hash_digits("content"))


def _sort_key() -> Column:
    return concat(_content_key(), _hash_digits("key"))


def _sample_splitters(docs: DataFrame, ignore_pattern: str) -> list[bytes]:
    """Sample boundaries for roughly equal ranges. They affect partition balance, not the result."""
    sample_size = get_shuffle_partitions(docs.sparkSession) * _SAMPLES_PER_RANGE
    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    keys = checkpoint(
        _normalise_texts(sample, ignore_pattern).select(_sort_key().alias("sort_key"))
    )
    ordered = with_position(keys, ["sort_key"], "position")
    splitters = ordered.filter(col("position") % _SAMPLES_PER_RANGE == 0).select(
        "sort_key"
    )
    return sorted({bytes(key) for (key,) in splitters.collect()})


def _with_range(df: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Assign each row's `range` by binary search, and flag rows whose duplicates may span ranges."""
    bounds = array(*map(lit, splitters)).cast("array<binary>")
    steps = lit([2**bit for bit in reversed(range(len(splitters).bit_length() + 1))])

    def advance_search(position: Column, step: Column) -> Column:
        can_advance = get(bounds, position + step - 1) <= col("sort_key")
        return when(can_advance, position + step).otherwise(position)

    def matches_splitter(index: Column) -> Column:
        content_key = substring("sort_key", 1, _CONTENT_BYTES)
        return substring(get(bounds, index), 1, _CONTENT_BYTES).eqNullSafe(content_key)

    range_id = col("range")
    return (
        df.withColumn("sort_key", _sort_key())
        .withColumn("range", aggregate(steps, lit(0), advance_search))
        .withColumn(
            "on_border", matches_splitter(range_id - 1) | matches_splitter(range_id)
        )
        .drop("sort_key")
    )


def _flag_run_starts(df: DataFrame, partition_key: str) -> DataFrame:
    """Sort by content, descending length and key, and flag the first row of each run of equal texts."""
    window = Window.partitionBy(partition_key).orderBy("content", desc("length"), "key")
    is_run_start = ~lag("content").over(window).eqNullSafe(col("content"))
    return df.withColumns(
        {"first": is_run_start, "position": row_number().over(window)}
    )


def _summarise_runs(df: DataFrame, partition_key: str) -> DataFrame:
    """Number the runs of equal texts, and add the run's `keeper` and `group_size` to each row."""
    cumulative_window = Window.partitionBy(partition_key).orderBy("position")
    run_window = Window.partitionBy(partition_key, "run")
    kept_key = last(when(col("first"), col("key")), ignorenulls=True).over(
        cumulative_window
    )
    numbered = df.withColumns(
        {"run": count_if("first").over(cumulative_window), "keeper": kept_key}
    )
    return numbered.withColumn("group_size", F.sum("copies").over(run_window))
