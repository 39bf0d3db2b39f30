"""Validation, monthly aggregation and data quality checks for the daily sector feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from shiftgauge.functions.dates import iso_week, month_label, month_of, shift_months
from shiftgauge.functions.parsing import (
    finite,
    first_failed_check,
    is_finite,
    iso_date,
    evaluate_once,
)
from shiftgauge.operators.bundles import BundlePlan
from shiftgauge.operators.copies import find_duplicate_rows
from shiftgauge.operators.joins import build_key_membership, union_with_label
from shiftgauge.operators.ordering import median_split
from shiftgauge.operators.panels import monthly_means, profile_panels
from shiftgauge.operators.scaling import with_common_scales
from shiftgauge.plans.exposure import get_or_build_exposure
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.sources.tables import FEED_PARQUET_OPTIONS

FEED_TABLES = {
    "raw": "sector_postings",
    "adjusted": "adjusted_postings",
    "remote": "remote_shares",
}
READING_KEY = ["sector_name", "area_id", "report_date"]
TYPED_COLUMNS = [*READING_KEY, "value", "received_at"]

LATE_AFTER_DAYS = 7
PERCENTILES = (5, 25, 50, 75, 95)

# Sketch sizes for a rank error of 0.05% and a relative standard error of 0.8% in distinct counts.
QUANTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 14


def with_report_date(feed: DataFrame) -> DataFrame:
    """Parse `date_string` into `report_date`, which is null for invalid dates."""
    return feed.select("*", evaluate_once(report_date=iso_date(col("date_string"))))


def is_valid() -> Column:
    """Return a predicate for rows with a sector, a parsed `report_date` and a finite value."""
    return isnotnull("sector_name") & is_finite(col("value")) & isnotnull("report_date")


def with_validation_status(feed: DataFrame, **extra_checks: Column) -> DataFrame:
    """Add `report_date` and `verdict`, which holds the first failed check or `ok`."""
    status = first_failed_check(
        no_sector=isnull("sector_name"),
        bad_date=isnull("report_date"),
        no_value=isnull(finite(col("value"))),
        **extra_checks,
    )
    return with_report_date(feed).withColumn("verdict", status)


def filter_valid_rows(
    feed: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return valid, typed rows dated in [`start`, `end`), keeping duplicates and revisions.

    ISO dates sort lexicographically, so the filter uses the raw column for predicate pushdown.
    """
    if start:
        feed = feed.filter(col("date_string") >= start.isoformat())
    if end:
        feed = feed.filter(col("date_string") < end.isoformat())
    return with_report_date(feed).filter(is_valid()).drop("date_string")


def nullify_invalid_rows(feed: DataFrame) -> DataFrame:
    """Parse dates and set the sector, date and value of invalid rows to null.

    A downstream aggregation can then count invalid rows in one group without another scan.
    """
    is_valid_row = is_valid()
    masked_columns = {
        name: when(is_valid_row, col(name))
        for name in ("sector_name", "report_date", "value")
    }
    return with_report_date(feed).withColumns(masked_columns)


def report_invalid_rows(run: Run, job: str, groups: DataFrame) -> DataFrame:
    """Report the total `n_rows` of null-sector (invalid) groups and return the other groups."""
    groups = checkpoint(groups)
    (n_invalid,) = (
        groups.filter(isnull("sector_name")).agg(zeroifnull(F.sum("n_rows"))).first()
    )
    run.report(job, n_unusable=n_invalid)
    return groups.dropna(subset="sector_name")


def sector_months(
    feed: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Compute `n_rows` and `mean_value` per sector and month, from `first` to `last` inclusive."""
    rows = filter_valid_rows(feed, first, last and shift_months(last, 1))
    return monthly_means(rows, ["sector_name"], "report_date", "value")


def load_monthly_panel(
    run: Run, table: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Compute and checkpoint `sector_months` for a feed, so the feed is scanned only once."""
    return checkpoint(sector_months(run.read(table), first, last))


def panel_validation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the three sector feeds and count their rows by first failed check.

    Valid rows are stored with typed columns, and invalid rows are quarantined as received. If
    `n_rows` exceeds `n_distinct`, the feed contains exact duplicates.
    """
    run = Run(spark, data_dir, **options)
    feeds = _union_feeds(run)
    out_of_range = expr("value < 0 OR (feed = 'remote' AND value > 100)")
    validated = with_validation_status(feeds, out_of_range=out_of_range)
    valid = validated.filter("verdict = 'ok'").select("feed", *TYPED_COLUMNS)
    accepted, rejected, duplicates = run.concurrently(
        lambda: run.store("valid_rows", valid, **FEED_PARQUET_OPTIONS),
        lambda: run.store(
            "quarantine/feeds", validated.filter("verdict != 'ok'").drop("report_date")
        ),
        lambda: with_validation_status(
            find_duplicate_rows(feeds), out_of_range=out_of_range
        ),
    )
    stored = accepted.selectExpr("feed", "'ok' AS verdict").unionByName(
        rejected.select("feed", "verdict")
    )
    counts = stored.selectExpr("*", "1L AS rows", "0L AS copies").unionByName(
        duplicates.selectExpr("feed", "verdict", "0L AS rows", "count - 1 AS copies")
    )
    return counts.groupBy("feed", "verdict").agg(
        F.sum("rows").alias("n_rows"), expr("sum(rows - copies)").alias("n_distinct")
    )


def monthly_panel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store each feed's mean per sector and month, across all reporting areas.

    The table is partitioned by feed and year to allow partition pruning on either. Reports the
    number of invalid rows.
    """
    run = Run(spark, data_dir, **options)
    rows = nullify_invalid_rows(_union_feeds(run))
    groups = monthly_means(rows, ["feed", "sector_name"], "report_date", "value")
    panel = report_invalid_rows(run, "monthly_panel", groups)
    partition_cols = ["feed", "year"]
    rebalanced = panel.withColumn("year", year("month_start")).hint(
        "rebalance", *partition_cols
    )
    return run.store("monthly_panel", rebalanced, partition_by=partition_cols).drop(
        "year"
    )


def panel_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile each feed's size and panel balance before model fitting.

    Returns one row per feed, with its date range and the minimum, mean and maximum row counts per
    sector and per day.
    """
    rows = filter_valid_rows(_union_feeds(Run(spark, data_dir, **options)))
    balance_cols = [
        f"{stat}_per_{unit}"
        for unit in ("sector", "day")
        for stat in ("min", "mean", "max")
    ]
    return profile_panels(rows, ["feed"], "sector_name", "report_date", lit(1)).toDF(
        "feed", "n_rows", "n_sectors", "n_days", "first_day", "last_day", *balance_cols
    )


def reporting_lag_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute reporting lag and revision counts per feed and month.

    A reading is keyed by sector, area and date. Its lag is the days from that date to first
    arrival, and it is revised if its values differ. `last_received` is the month's latest update.
    """
    feeds = _union_feeds(Run(spark, data_dir, **options))
    grouped = BundlePlan(feeds, ["feed", "sector_name", "area_id"]).group(
        filter_valid_rows(feeds),
        ["report_date"],
        earliest=("received_at", "min"),
        latest=("received_at", "max"),
        lowest=("value", "min"),
        highest=("value", "max"),
    )
    readings = grouped.agg(
        datediff(F.min("earliest").cast("date"), "report_date").alias("lag"),
        (F.min("lowest") < F.max("highest")).alias("revised"),
        F.max("latest").alias("received_at"),
    )
    return readings.groupBy("feed", month_of("report_date").alias("month_start")).agg(
        count("*").alias("n_readings"),
        count_if(col("lag") > LATE_AFTER_DAYS).alias("n_late"),
        count_if("revised").alias("n_revised"),
        avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.max("received_at").alias("last_received"),
    )


def sector_coverage_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find sectors that some analyses will drop, and flag the inputs they are missing from.

    Returns one row per sector name that is absent from a feed, the exposure table or the index.
    This also detects misspelt names.
    """
    run = Run(spark, data_dir, **options)
    feeds = run.read_all(*FEED_TABLES.values())
    exposure = get_or_build_exposure(run)
    sources = {
        **{
            f"in_{name}": filter_valid_rows(feed)
            for name, feed in zip(FEED_TABLES, feeds)
        },
        "in_exposure": exposure,
        "has_pc1": exposure.dropna(subset="pc1"),
    }
    return build_key_membership(sources, "sector_name").filter(~least(*sources))


def standardize_postings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Standardize daily values so that outliers can be compared across sectors.

    Returns each valid row with its overall and within-sector z-scores, its ratio to the maximum
    value, and its side of the exact median.
    """
    run = Run(spark, data_dir, **options)
    rows = filter_valid_rows(run.read("sector_postings")).select(*READING_KEY, "value")
    scaled, median_bucket = run.concurrently(
        lambda: with_common_scales(rows, "sector_name", "value"),
        lambda: median_split(rows, "value"),
    )
    return scaled.withColumnRenamed("z_group", "z_sector").withColumn(
        "half", median_bucket
    )


def seasonal_factors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the seasonal factors that seasonal adjustment removed from each sector.

    Returns one row per sector and ISO week number. `factor` is the geometric mean of the ratio of
    raw to adjusted postings, over the days and areas where both are positive.
    """
    run = Run(spark, data_dir, **options)
    feeds = dict(
        zip(("raw", "adjusted"), run.read_all("sector_postings", "adjusted_postings"))
    )
    # Align the feeds and average duplicate keys in one aggregation to avoid join fan-out.
    daily_means = (
        filter_valid_rows(union_with_label(feeds, "feed").dropna(subset="area_id"))
        .groupBy(*READING_KEY)
        .agg(
            *[
                avg(when(col("feed") == name, col("value"))).alias(name)
                for name in feeds
            ]
        )
    )
    return (
        daily_means.filter("raw > 0 AND adjusted > 0")
        .groupBy("sector_name", iso_week("report_date").alias("iso_week"))
        .agg(
            count("*").alias("n_matches"),
            expr("exp(avg(ln(raw / adjusted)))").alias("factor"),
        )
    )


def approx_monthly_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute approximate monthly quantiles of daily postings to track their spread over time.

    Returns one row per month and percentile, from sketches with a rank error within 0.05%.
    """
    rows = filter_valid_rows(Run(spark, data_dir, **options).read("sector_postings"))
    quantiles = percentile_approx(
        "value", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    monthly = rows.groupBy(month_of("report_date").alias("month_start")).agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("quantiles"),
    )
    exploded = monthly.select("*", explode("quantiles").alias("percentile", "quantile"))
    return exploded.select("month_start", "percentile", "n_rows", "quantile")


def approx_panel_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate feed coverage with HyperLogLog to avoid the cost of exact distinct counts.

    Returns one row per feed and month, plus an `all` period per feed that merges its monthly
    sketches. Distinct counts of sectors and daily reports are typically accurate to within 1%.
    """
    rows = filter_valid_rows(_union_feeds(Run(spark, data_dir, **options)))
    keys = {"approx_sectors": ["sector_name"], "approx_reports": READING_KEY}
    monthly_sketches = rows.groupBy(
        "feed", month_of("report_date").alias("month_start")
    ).agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(xxhash64(*key), DISTINCT_SKETCH_BITS).alias(name)
            for name, key in keys.items()
        ],
    )
    periods = monthly_sketches.withColumn(
        "period", explode(array(month_label("month_start"), lit("all")))
    )
    return periods.groupBy("feed", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys],
    )


def _union_feeds(run: Run) -> DataFrame:
    return union_with_label(
        dict(zip(FEED_TABLES, run.read_all(*FEED_TABLES.values()))), "feed"
    )
