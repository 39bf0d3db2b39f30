"""Streaming jobs. Each processes all available input and returns its output table.

With `inbox`, a job reads unprocessed files under `<inbox>/<table>`; rerun it with the same
`out_dir` to pick up new files. Without `inbox`, it replays the archived table.
Rows can arrive over a year late and must still be included, so no watermark drops late data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from shiftgauge.functions.dates import event_window, month_label
from shiftgauge.operators.panels import monthly_means, pre_post_means, with_change
from shiftgauge.operators.regression import inverse_predict
from shiftgauge.plans.cohorts import first_needed_month, split_halves
from shiftgauge.plans.exposure import get_or_build_exposure
from shiftgauge.plans.feeds import (
    READING_KEY,
    sector_months,
    filter_valid_rows,
    with_validation_status,
)
from shiftgauge.plans.incremental import get_latest_readings
from shiftgauge.plans.pairs import (
    PARAMETERS_FILE,
    load_series,
    read_parameters,
    save_parameters,
)
from shiftgauge.plans.series import parse_observations
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.sources.versioned import VersionedTable
from shiftgauge.streaming.halves import maintain_halves_index
from shiftgauge.streaming.inbox import drain, resolve_inbox_folder, read_inbox
from shiftgauge.streaming.keyed_state import KeyedStateTable
from shiftgauge.streaming.matching import match_remote_shares
from shiftgauge.streaming.sinks import (
    batch_label,
    build_overwrite_writer,
    build_upsert_writer,
)

CLEAN_SHARES_SCHEMA = (
    "sector_name string, area_id bigint, report_date date, value double"
)
LATEST_SCHEMA = (
    "sector_name string, area_id bigint, last_date date, last_value double, "
    "previous_date date, previous_value double, "
    "readings array<struct<report_date date, value double, received_at timestamp_ntz>>"
)
CALIBRATED_SCHEMA = (
    "x_id string, y_id string, observation_date date, received_at timestamp_ntz, "
    "y_value double, y_on_x_scale double"
)


def stream_monthly_panel(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Maintain monthly means of the adjusted feed, including all late-arriving data.

    Returns one row per sector and month, with the latest `received_at` among its input rows.
    """
    run = Run(spark, data_dir, **options)
    table = VersionedTable(spark, run.path("live_monthly_panel"))

    def build_writer(feed_df: DataFrame) -> DataStreamWriter:
        last_received = F.max("received_at").alias("last_received")
        monthly_df = monthly_means(
            filter_valid_rows(feed_df),
            ["sector_name"],
            "report_date",
            "value",
            last_received,
        )
        year = F.year("month_start").cast("string")
        return build_upsert_writer(
            table, monthly_df, ["sector_name", "month_start"], year
        )

    drain(run, "monthly_panel", ["adjusted_postings"], build_writer, inbox)
    return table.read()


def stream_pre_post_change(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Maintain the pre/post comparison for the second event, whose post period is still open.

    Returns one row per sector with pre-event data. `n_pre` and `n_post` are current sample sizes.
    """
    run = Run(spark, data_dir, **options)
    table = VersionedTable(spark, run.path("live_pre_post_change"))
    event = run.settings.second_event
    years = run.settings.window_years

    def build_writer(feed_df: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_rows(feed_df, *event_window(event, years))
        means_df = valid_df.groupBy("sector_name").agg(
            *pre_post_means("report_date", "value", event, years)
        )
        return build_overwrite_writer(table, means_df, with_change)

    drain(run, "pre_post_change", ["sector_postings"], build_writer, inbox)
    return table.read()


def stream_halves_index(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Maintain `exposure_halves_index` from the adjusted feed, with exposure fixed on first run.

    Each batch recomputes the affected months. A late row for the base month affects every month
    of its sector.
    """
    run = Run(spark, data_dir, **options)
    table = VersionedTable(spark, run.path("live_halves_index"))
    if not run.has_written("exposure_halves"):
        run.store("exposure_halves", split_halves(get_or_build_exposure(run)))
    halves_df = spark.read.parquet(run.path("exposure_halves"))

    def build_writer(feed_df: DataFrame) -> DataStreamWriter:
        monthly_df = sector_months(feed_df, first_needed_month(run.settings))
        return maintain_halves_index(run, monthly_df, halves_df, table)

    drain(run, "halves_index", ["adjusted_postings"], build_writer, inbox)
    return table.read()


def stream_clean_shares(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Deduplicate and append valid remote shares, and quarantine invalid rows.

    Duplicates can arrive at any time, so streaming state would be unbounded. Instead, each batch
    is deduplicated against existing rows for the same dates, reading only those month partitions.
    Output is partitioned by month and batch ID, so a retried batch overwrites its own partitions.
    """
    run = Run(spark, data_dir, **options)
    columns = [*READING_KEY, "value"]
    base_path = run.path("clean_shares")
    run.files.make_folder(base_path)

    def read_clean_shares(*paths: str) -> DataFrame:
        reader = spark.read.schema(f"{CLEAN_SHARES_SCHEMA}, month string, batch long")
        return reader.option("basePath", base_path).parquet(*paths)

    def append_new_rows(valid_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(valid_df.select(*columns).distinct())
        month = month_label("report_date")
        dates_df = checkpoint(new_df.select("report_date").distinct())
        partitions = {
            f"month={name}" for (name,) in dates_df.select(month).distinct().collect()
        }
        if paths := [
            f"{base_path}/{p}" for p in run.files.children(base_path) if p in partitions
        ]:
            existing_df = read_clean_shares(*paths).filter(col("batch") < batch_id)
            new_df = new_df.subtract(
                existing_df.join(broadcast(dates_df), "report_date").select(*columns)
            )
        output_df = new_df.withColumns({"month": month, "batch": lit(batch_id)})
        writer = output_df.hint("rebalance", "month").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(base_path, mode="overwrite", partitionBy=["month", "batch"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter("verdict != 'ok'").drop("report_date")
        run.concurrently(
            lambda: append_new_rows(batch_df.filter("verdict = 'ok'"), batch_id),
            lambda: run.store(f"quarantine/shares/batch={batch_id}", invalid_df),
        )

    def build_writer(feed_df: DataFrame) -> DataStreamWriter:
        validated_df = with_validation_status(
            feed_df, out_of_range=~col("value").between(0, 100)
        )
        return validated_df.writeStream.foreachBatch(process_batch)

    drain(run, "clean_shares", ["remote_shares"], build_writer, inbox)
    return read_clean_shares(base_path).select(*columns)


def stream_latest_postings(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Maintain the readings for the two latest report dates per sector and area.

    A revision overwrites the value for its date, and late rows for older dates are ignored. State
    holds only two readings per key, and each batch rewrites only the buckets containing its keys.
    """
    run = Run(spark, data_dir, **options)
    table = VersionedTable(spark, run.path("latest_postings"))
    keys = ["sector_name", "area_id"]
    table.create(LATEST_SCHEMA)
    state = KeyedStateTable(table, keys, run.settings.rows_per_bucket)

    def merge_latest_readings(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined_df = state_df.select(*keys, inline("readings")).unionByName(batch_df)
        recency = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("report_date"))
        )
        latest_df = (
            get_latest_readings(combined_df)
            .withColumn("recency", recency)
            .filter("recency <= 2")
        )
        readings = collect_list(struct("report_date", "value", "received_at"))
        agg_df = latest_df.groupBy(*keys).agg(
            sort_array(readings, asc=False).alias("readings")
        )
        columns = [
            get("readings", i)[field].alias(f"{prefix}_{suffix}")
            for i, prefix in enumerate(("last", "previous"))
            for field, suffix in (("report_date", "date"), ("value", "value"))
        ]
        return agg_df.select(*keys, *columns, "readings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.update(batch_df, merge_latest_readings, batch_label(batch_id))

    def build_writer(feed_df: DataFrame) -> DataStreamWriter:
        return filter_valid_rows(
            feed_df.dropna(subset="area_id")
        ).writeStream.foreachBatch(process_batch)

    drain(run, "latest_postings", ["sector_postings"], build_writer, inbox)
    return table.read().drop("readings")


def stream_remote_split(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Maintain monthly on-site and remote postings from the two feeds' daily readings.

    Postings and shares are joined on sector, area and date if they arrive within a week of each
    other. Returns one row per sector and month with a match. Out-of-order readings may miss
    matches already evicted from state; their count is reported as `n_out_of_order`.
    """
    run = Run(spark, data_dir, **options)
    sums_table, state_table = (
        VersionedTable(spark, run.path(f"remote_split/{n}"))
        for n in ("sums", "waiting")
    )

    table_names = ["adjusted_postings", "remote_shares"]
    inbox_dir = resolve_inbox_folder(run, "remote_split", inbox)

    def build_writer(*streams: DataFrame) -> DataStreamWriter:
        static_dfs = [
            read_inbox(run, inbox_dir, name, streaming=False) for name in table_names
        ]
        return match_remote_shares(streams, static_dfs, sums_table, state_table)

    drain(run, "remote_split", table_names, build_writer, inbox)
    run.report(
        "stream_remote_split", n_out_of_order=state_table.notes.get("n_out_of_order", 0)
    )
    return sums_table.read().selectExpr(
        "sector_name",
        "month_start",
        "n_matches",
        "remote / n_matches AS mean_remote",
        "onsite / n_matches AS mean_onsite",
    )


def stream_calibrated_observations(
    spark: SparkSession, data_dir: str, inbox: str | None = None, **options
) -> DataFrame:
    """Extend the trend comparison with new observations dated on or after the cutoff.

    Appends one row per observation and matching series pair, scored with the saved parameters.
    Revisions are appended as separate rows.
    """
    run = Run(spark, data_dir, **options)
    if not run.has_written(PARAMETERS_FILE):
        save_parameters(run, *load_series(run))
    parameters_df = read_parameters(run).filter("coefficient != 0")
    output_path = run.path("calibrated_observations")

    def build_writer(observations_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_observations(observations_df).dropna(subset="number")
        post_cutoff_df = parsed_df.filter(col("day") >= run.settings.cutoff)
        on_x_scale = inverse_predict(
            col("number"), col("intercept"), col("coefficient")
        )
        scored_df = post_cutoff_df.join(
            parameters_df, col("series_id") == col("y_id")
        ).select(
            "x_id",
            "y_id",
            col("day").alias("observation_date"),
            "received_at",
            col("number").alias("y_value"),
            on_x_scale.alias("y_on_x_scale"),
        )
        return scored_df.writeStream.format("parquet").option("path", output_path)

    drain(run, "calibrated_observations", ["series_observations"], build_writer, inbox)
    return spark.read.schema(CALIBRATED_SCHEMA).parquet(output_path)
