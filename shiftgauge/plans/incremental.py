"""Incrementally update stored tables from batches with late, duplicate and revised rows."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from shiftgauge.functions.aggregates import weighted_mean
from shiftgauge.functions.dates import month_label, month_of
from shiftgauge.operators.bundles import BundlePlan
from shiftgauge.plans.feeds import (
    READING_KEY,
    TYPED_COLUMNS,
    filter_valid_rows,
    with_validation_status,
)
from shiftgauge.run import Run
from shiftgauge.session import checkpoint, checkpoint_and_count
from shiftgauge.sources.tables import (
    file_modification_time,
    list_files,
    received_before,
)
from shiftgauge.sources.versioned import VersionedTable

READINGS_SCHEMA = "sector_name string, area_id bigint, report_date date, value double, received_at timestamp_ntz"
PANEL_SCHEMA = (
    "sector_name string, month_start date, n_rows bigint, mean_value double, "
    "previous_mean double, delivery string"
)
LEDGER_SCHEMA = "received_at timestamp_ntz, digest bigint, copies bigint, load int"


def get_latest_readings(rows: DataFrame) -> DataFrame:
    """Return the last received row per sector, area and day, breaking ties by highest value."""
    return _latest(rows.groupBy(*READING_KEY))


def _latest(readings: GroupedData) -> DataFrame:
    latest = readings.agg(F.max(struct("received_at", "value")).alias("latest"))
    return latest.select(*READING_KEY, "latest.value", "latest.received_at")


def merge_readings(
    table: VersionedTable,
    updates: DataFrame,
    label: str,
    months: Iterable[str] | None = None,
    notes: Mapping[str, str] | None = None,
) -> None:
    """Upsert typed rows into a table of current readings, rewriting only affected month partitions.

    The merge is idempotent and independent of row order. Callers that already know every month in
    `updates` can pass their labels as `months` to avoid a scan.
    """
    month = month_label("report_date")
    existing = (
        table.overlapping(updates, month) if months is None else table.read(months)
    )
    combined = existing.unionByName(updates).withColumn(
        "month", month_of("report_date")
    )
    # A single shuffle co-locates each key's rows and clusters the output files by month.
    plan = BundlePlan(combined, ["month", "sector_name", "area_id"], part="month")
    order_cols = ["received_at", "value"]
    aggregations = {name: (name, "last") for name in order_cols}
    current = _latest(plan.group(combined, ["report_date"], order_cols, **aggregations))
    table.replace_parts(current, month, label, notes, rebalance=False)


def merge_into_panel(table: VersionedTable, rows: DataFrame, label: str) -> None:
    """Merge typed rows, weighted by `copies`, into a stored monthly panel.

    Each sector-month is updated from its count and mean, so earlier daily rows are never reread.
    """
    updates = rows.groupBy(
        "sector_name", month_of("report_date").alias("month_start")
    ).agg(
        F.sum("copies").alias("n_rows"),
        weighted_mean(col("value"), col("copies")).alias("mean_value"),
    )
    updates, n_updates = checkpoint_and_count(updates.withColumn("is_new", lit(True)))
    if not n_updates:
        return
    year = F.year("month_start").cast("string")
    combined = table.overlapping(updates, year).unionByName(
        updates, allowMissingColumns=True
    )
    has_updates = F.max("is_new")
    stored_mean = F.max(when(isnull("is_new"), col("mean_value")))
    merged = combined.groupBy("sector_name", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        weighted_mean(col("mean_value"), col("n_rows")).alias("mean_value"),
        when(has_updates, stored_mean)
        .otherwise(F.max("previous_mean"))
        .alias("previous_mean"),
        when(has_updates, label).otherwise(F.max("delivery")).alias("delivery"),
    )
    table.replace_parts(merged, year, label)


def postings_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert postings to maintain the latest value per sector, area and day.

    Rows are merged in batches by arrival year, rewriting only affected month partitions; invalid
    rows are quarantined. A rerun into the same output folder merges only the years whose rows have
    changed since they were last merged.
    """
    run = Run(spark, data_dir, **options)
    feed = run.read("sector_postings")
    validated = with_validation_status(feed, no_area=isnull("area_id"))
    accepted = validated.filter("verdict = 'ok'").select(*TYPED_COLUMNS)
    table = VersionedTable(spark, run.path("current_postings"))
    table.create(READINGS_SCHEMA)

    def merge_batches() -> None:
        for year, digest, months in _summarise_yearly_batches(accepted):
            label = f"delivery {year}"
            merged_digests = table.notes
            in_year = received_before(f"{year + 1:04d}") & ~received_before(
                f"{year:04d}"
            )
            if merged_digests.get(label) != digest:
                notes = merged_digests | {label: digest}
                merge_readings(table, accepted.filter(in_year), label, months, notes)

    rejected = validated.filter("verdict != 'ok'").drop("report_date")
    run.concurrently(merge_batches, lambda: run.store("quarantine/postings", rejected))
    return table.read()


def monthly_panel_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill the monthly panel from history, then incrementally merge rows received since.

    A rerun into the same output folder merges rows not yet loaded, regardless of arrival time.
    `status` and `previous_mean` show how the latest batch affected each sector-month.

    A manifest identifies new files, and a ledger of row digests identifies new rows within them,
    so files can be rewritten, renamed or archived without losing or double-counting rows.
    """
    run = Run(spark, data_dir, **options)
    files = checkpoint(list_files(spark, run.locate("sector_postings")))
    feed = run.read("sector_postings")
    table, manifest = (
        VersionedTable(spark, run.path(n)) for n in ("refreshed_panel", "panel_files")
    )
    table.create(PANEL_SCHEMA)

    def load_batch(rows: DataFrame, label: str) -> None:
        # Ledger entries take effect only after the panel commit increments the table version.
        ledger_entries = rows.select("received_at", "digest", "copies")
        run.store(f"panel_ledger/load={table.version}", ledger_entries)
        merge_into_panel(table, rows, label)

    if table.version == 1:
        history = _with_digest(feed.filter(received_before(run.settings.history_end)))
        load_batch(history.withColumn("copies", lit(1).cast("long")), "history")
        incoming = feed.filter(~received_before(run.settings.history_end))
    else:
        manifest.create(files.schema)
        (modified_since,) = (
            files.subtract(manifest.read()).agg(F.min("modified")).first()
        )
        incoming = feed.filter(file_modification_time() >= lit(modified_since))
    days = [
        day
        for (day,) in incoming.selectExpr("string(date(received_at))")
        .distinct()
        .collect()
    ]
    if days:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(run.path("panel_ledger"))
        new_rows = _find_new_rows(
            feed, ledger.filter(col("load") < table.version), days
        )
        load_batch(checkpoint(new_rows), f"delivery {table.version}")
    if run.as_of is None:
        manifest.replace(files, f"through version {table.version}")

    unchanged = (col("delivery") == "history") | (col("delivery") != table.label)
    previous_mean = when(unchanged, col("mean_value")).otherwise(col("previous_mean"))
    status = (
        when(unchanged, "kept")
        .when(isnull("previous_mean"), "new")
        .otherwise("updated")
    )
    panel = table.read().withColumns({"previous_mean": previous_mean, "status": status})
    return panel.drop("delivery")


def _with_digest(feed: DataFrame) -> DataFrame:
    return filter_valid_rows(feed).withColumn("digest", xxhash64(*TYPED_COLUMNS))


def _find_new_rows(
    feed: DataFrame, ledger: DataFrame, days: list[str | None]
) -> DataFrame:
    """Return new rows received on `days`; `copies` counts occurrences not yet in the ledger."""
    non_null_days = sorted(filter(None, days))
    date_filter = isnull("received_at") if None in days else lit(False)
    if non_null_days:
        in_days = to_date("received_at").isin(
            [date.fromisoformat(day) for day in non_null_days]
        )
        date_filter |= ~received_before(non_null_days[0]) & in_days
    rows = _with_digest(feed.filter(date_filter))
    join_key = struct("received_at", "digest").alias("identity")
    loaded_counts = (
        ledger.filter(date_filter)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("loaded"))
    )
    source_counts = rows.groupBy(*rows.columns).count().select("*", join_key)
    new_copies = col("count") - zeroifnull("loaded")
    joined = source_counts.join(loaded_counts, "identity", "left")
    return joined.withColumn("copies", new_copies).filter("copies > 0")


def _summarise_yearly_batches(accepted: DataFrame) -> list[Row]:
    """Return each arrival year in order, with a digest of its rows and their reporting months.

    The digest is a sum of row hashes, so it is independent of row order and duplicates do not
    cancel out.
    """
    keys = [F.year("received_at").alias("year"), month_of("report_date").alias("month")]
    hash_sum = F.sum(xxhash64(*TYPED_COLUMNS).cast("decimal(38, 0)")).alias("hashes")
    by_year = accepted.groupBy(*keys).agg(hash_sum).groupBy("year")
    digest = F.sum("hashes").cast("string")
    return sorted(by_year.agg(digest, collect_list(month_label("month"))).collect())
