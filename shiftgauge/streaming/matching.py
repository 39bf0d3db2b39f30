"""Match streaming postings to remote shares and maintain monthly sums over the matches.

A stream-stream join would emit every matching pair, which is quadratic in the duplicates per key.
To avoid materializing pairs, each posting is multiplied by the count and sum of the shares in its
match window. Readings are buffered in a state table until the other feed's watermark expires them.

Backlog files may be processed out of `received_at` order, so a feed's watermark cannot advance
beyond the earliest reading in its unprocessed files.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from shiftgauge.functions.dates import month_of
from shiftgauge.operators.bundles import BUNDLE, BundlePlan
from shiftgauge.operators.joins import union_with_label
from shiftgauge.operators.ordering import with_running_sums
from shiftgauge.plans.feeds import READING_KEY, filter_valid_rows
from shiftgauge.session import checkpoint
from shiftgauge.sources.tables import file_modification_time
from shiftgauge.sources.versioned import VersionedTable
from shiftgauge.streaming.inbox import arrival_time
from shiftgauge.streaming.sinks import batch_label

# Maximum difference in arrival time between two matching readings (inclusive).
MATCH_WINDOW_MICROS = timedelta(days=7) // timedelta(microseconds=1)

PENDING_READINGS_SCHEMA = (
    "sector_name string, area_id bigint, report_date date, side string, arrival long, "
    "n long, total double"
)
MONTHLY_SUMS_SCHEMA = (
    "sector_name string, month_start date, n_matches long, onsite double, remote double"
)

_OTHER_SIDE = {"postings": "shares", "shares": "postings"}
_SUM_COLUMNS = ("n", "total")


def match_remote_shares(
    streams: Sequence[DataFrame],
    folders: Sequence[DataFrame],
    sums_table: VersionedTable,
    waiting: VersionedTable,
) -> DataStreamWriter:
    """Return a writer that updates `sums_table` from the postings and shares `streams`.

    `folders` holds static reads of the same input directories, and `waiting` is the state table.
    Readings behind their feed's watermark may miss matches that were already evicted. They are
    matched against the remaining state and counted as `n_out_of_order` in `waiting.notes`.
    """
    sums_table.create(MONTHLY_SUMS_SCHEMA)
    waiting.create(PENDING_READINGS_SCHEMA)
    processed_mtimes = waiting.notes.get("read_through", {})
    recent_dfs = [
        df.filter(file_modification_time() >= processed_mtimes.get(side, 0))
        for side, df in zip(_OTHER_SIDE, folders)
    ]
    min_arrival = F.min("arrival").alias("arrival")
    backlog_df = checkpoint(
        _union_valid_readings(*recent_dfs)
        .groupBy("side", "file", "modified")
        .agg(min_arrival)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal backlog_df
        # Sums are committed before state, so a retried batch still sees the previous state.
        label = batch_label(batch_id)
        if waiting.label == label:
            return
        measures = lit(1).cast("long").alias("n"), col("value").alias("total")
        new_df = batch.select(*READING_KEY, "side", "arrival", *measures)
        combined_df = union_with_label(
            {"waiting": waiting.read(), "fresh": new_df}, "age"
        )
        if sums_table.label != label:
            _merge_monthly_sums(
                sums_table, checkpoint(_aggregate_new_matches(combined_df)), label
            )
        file_stats_df = checkpoint(_files(batch, waiting.notes.get("reached", {})))
        backlog_df = checkpoint(
            backlog_df.join(file_stats_df.select("file"), "file", "left_anti")
        )
        notes = _update_progress(waiting.notes, file_stats_df, backlog_df)
        waiting.replace(
            _aggregate_duplicates(
                combined_df.filter(_can_still_match(notes["reached"]))
            ),
            label,
            notes,
        )

    return _union_valid_readings(*streams).writeStream.foreachBatch(process_batch)


def _union_valid_readings(postings: DataFrame, shares: DataFrame) -> DataFrame:
    """Union the valid rows of both feeds, adding `side`, `arrival`, `file` and `modified`."""
    file_cols = {
        "file": xxhash64("_metadata.file_path"),
        "modified": file_modification_time(),
    }
    feeds = {"postings": postings, "shares": shares.filter("value BETWEEN 0 AND 100")}
    combined_df = union_with_label(
        {side: df.withColumns(file_cols) for side, df in feeds.items()}, "side"
    )
    return filter_valid_rows(combined_df.dropna(subset="area_id")).withColumn(
        "arrival", arrival_time()
    )


def _aggregate_duplicates(readings_df: DataFrame, *by: str) -> DataFrame:
    """Sum `n` and `total` over rows with the same key, side, arrival time and `by` columns."""
    grouped = readings_df.groupBy(*READING_KEY, "side", "arrival", *by)
    return grouped.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])


def _value_for_side(values: dict[str, int]) -> Column:
    return coalesce(
        *[when(col("side") == side, values.get(side)) for side in _OTHER_SIDE]
    )


def _files(batch: DataFrame, reached: dict[str, int]) -> DataFrame:
    """Return each file's max `arrival` and count of rows behind its feed's `reached` watermark."""
    return batch.groupBy("side", "file", "modified").agg(
        F.max("arrival").alias("arrival"),
        count_if(col("arrival") < _value_for_side(reached)).alias("n_late"),
    )


def _update_progress(
    notes: dict, file_stats_df: DataFrame, backlog_df: DataFrame
) -> dict:
    """Return the updated commit metadata after a batch.

    Tracks each side's latest processed file mtime (`read_through`) and watermark (`reached`),
    along with the cumulative count of out-of-order readings.
    """
    processed_mtimes, watermarks = (
        dict(notes.get(key, {})) for key in ("read_through", "reached")
    )
    n_out_of_order = notes.get("n_out_of_order", 0)
    side_stats = file_stats_df.groupBy("side").agg(
        F.max("modified"), F.max("arrival"), F.sum("n_late")
    )
    side_stats = side_stats.collect()
    processed_mtimes |= {side: mtime for side, mtime, _, _ in side_stats}
    remaining_df = backlog_df.filter(
        col("modified") >= _value_for_side(processed_mtimes)
    )
    next_arrival = dict(remaining_df.groupBy("side").agg(F.min("arrival")).collect())
    for side, _, max_arrival, n_late in side_stats:
        candidate = min(max_arrival, next_arrival.get(side, max_arrival))
        watermarks[side] = max(candidate, watermarks.get(side, candidate))
        n_out_of_order += n_late
    return {
        "read_through": processed_mtimes,
        "reached": watermarks,
        "n_out_of_order": n_out_of_order,
    }


def _aggregate_new_matches(readings_df: DataFrame) -> DataFrame:
    """Compute monthly sums over matches involving at least one reading from the current batch.

    A posting's share totals are the running sums at the end of its match window minus those just
    before the start. Non-skewed keys are shuffled once, in bundles, and are not materialized.
    """
    bundle_plan = BundlePlan(readings_df, ["sector_name", "area_id"])
    bundled_df = bundle_plan.gather(
        readings_df.filter(~bundle_plan.is_crowded).withColumns(
            {"is_share": col("side") == "shares", "is_fresh": col("age") == "fresh"}
        ),
        ["report_date", "is_share", "is_fresh", "arrival"],
        **{name: (name, "sum") for name in _SUM_COLUMNS},
    )
    postings_df = _sum_shares_within_partitions(bundled_df)
    if bundle_plan.crowded:
        skewed_df = checkpoint(
            _aggregate_duplicates(readings_df.filter(bundle_plan.is_crowded), "age")
        )
        postings_df = postings_df.unionByName(_sum_shares_across_partitions(skewed_df))
    return (
        postings_df.filter("share_n > 0")
        .groupBy("sector_name", month_of("report_date").alias("month_start"))
        .agg(
            expr("sum(n * share_n)").alias("n_matches"),
            expr("sum(total * (share_n - share_total / 100))").alias("onsite"),
            expr("sum(total * share_total / 100)").alias("remote"),
        )
    )


def _sum_shares_within_partitions(bundled_df: DataFrame) -> DataFrame:
    """Return each posting with the `share_n` and `share_total` of its newly matched shares."""
    # Put the hash first so the sort avoids most string comparisons.
    window = Window.partitionBy("hash", BUNDLE, *READING_KEY).orderBy("arrival")
    end_frame, start_frame = (
        window.rangeBetween(Window.unboundedPreceding, bound)
        for bound in (MATCH_WINDOW_MICROS, -MATCH_WINDOW_MICROS - 1)
    )

    def sum_in_window(col_name: str, condition: Column) -> Column:
        running_sum = F.sum(when(condition, col(col_name)))
        return running_sum.over(end_frame) - coalesce(
            running_sum.over(start_frame), lit(0)
        )

    is_share = col("is_share")
    is_fresh = col("is_fresh")
    share_sums = {
        f"share_{name}": when(is_fresh, sum_in_window(name, is_share)).otherwise(
            sum_in_window(name, is_share & is_fresh)
        )
        for name in _SUM_COLUMNS
    }
    windowed_df = bundled_df.withColumn("hash", xxhash64(*READING_KEY)).withColumns(
        share_sums
    )
    return windowed_df.filter(~is_share).select(
        *READING_KEY, *_SUM_COLUMNS, *share_sums
    )


def _sum_shares_across_partitions(readings_df: DataFrame) -> DataFrame:
    """Sum newly matched shares per posting, range partitioning to spread hot keys across tasks."""
    is_fresh = col("age") == "fresh"
    join_key = struct(*READING_KEY).alias("reading")
    measures = {
        **{f"all_{name}": col(name) for name in ("n", "total")},
        **{
            f"fresh_{name}": when(is_fresh, col(name)).otherwise(0)
            for name in ("n", "total")
        },
    }
    shares_df = readings_df.filter("side = 'shares'").withColumns(measures)
    shares_df = shares_df.select(join_key, col("arrival").alias("at"), *measures)
    bounds = expr(
        f"stack(2, arrival + {MATCH_WINDOW_MICROS}, 1, arrival - {MATCH_WINDOW_MICROS + 1}, -1) AS (at, sign)"
    )
    probes = readings_df.filter("side = 'postings'").groupBy(join_key, "arrival", "age")
    probes = probes.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "*", bounds
    )
    events_df = shares_df.unionByName(probes, allowMissingColumns=True).fillna(
        0, list(measures)
    )

    # Share rows have a null `sign`, so they sort before probe rows with the same timestamp.
    running_sums_df = with_running_sums(
        events_df, "reading", ["at", "sign"], list(measures)
    )
    # New postings match all shares. Buffered postings were already matched to buffered shares.
    share_sums = [
        expr(f"sum(sign * if(age = 'fresh', all_{name}, fresh_{name})) AS share_{name}")
        for name in ("n", "total")
    ]
    return (
        running_sums_df.dropna(subset="sign")
        .groupBy("reading", "arrival", "age", "n", "total")
        .agg(*share_sums)
        .select("reading.*", *_SUM_COLUMNS, "share_n", "share_total")
    )


def _merge_monthly_sums(
    table: VersionedTable, increments_df: DataFrame, label: str
) -> None:
    year = F.year("month_start").cast("string")
    combined_df = table.overlapping(increments_df, year).unionByName(increments_df)
    totals = [F.sum(name).alias(name) for name in ("n_matches", "onsite", "remote")]
    table.replace_parts(
        combined_df.groupBy("sector_name", "month_start").agg(*totals), year, label
    )


def _can_still_match(watermarks: dict[str, int]) -> Column:
    """Return a predicate for readings that can still match, given the other feed's watermark."""
    predicate = lit(True)
    for side, watermark in watermarks.items():
        predicate &= (col("side") != _OTHER_SIDE[side]) | (
            col("arrival") >= watermark - MATCH_WINDOW_MICROS
        )
    return predicate
