"""Load price, observation and daily feeds as named monthly series, and align them.

Quotes usually arrive as TSV with a header (`price_quotes.tsv`) and daily series as CSV
(`daily_series.csv`). Like all inputs, they are read with their declared schema in either format.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, zip_with

from shiftgauge.functions.arithmetic import percent_change
from shiftgauge.functions.dates import month_of, shift_months
from shiftgauge.functions.parsing import (
    finite,
    first_failed_check,
    grouped_decimal,
    iso_date,
    evaluate_once,
    plain_decimal,
    spelled_date,
)
from shiftgauge.operators.joins import union_with_label
from shiftgauge.operators.panels import collect_paths
from shiftgauge.operators.series import (
    align_series,
    last_value_by,
    latest_values,
    resample_monthly,
)
from shiftgauge.operators.similarity import find_most_correlated
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.sources.wide import read_wide, write_wide

MONTHLY_TABLES = ("series_catalog", "price_quotes", "series_observations")
SERIES_TABLES = (*MONTHLY_TABLES, "daily_series")
SERIES_COLUMNS = ("series_id", "series_name", "month_start", "value")

# Number of pre-cutoff monthly changes used in the similarity search.
SEARCH_MONTHS = 60
MIN_SHARED_CHANGES = 48
CANDIDATES_PER_SERIES = 3


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Add the parsed date (`day`), closing price (`number`) and validation status (`verdict`)."""
    return _parse_and_validate(
        quotes, spelled_date(col("quote_date")), grouped_decimal(col("close_price"))
    )


def parse_observations(observations: DataFrame) -> DataFrame:
    """Add the parsed date (`day`), value (`number`) and validation status (`verdict`)."""
    return _parse_and_validate(
        observations, iso_date(col("observation_date")), plain_decimal(col("value"))
    )


def latest_monthly_values(
    parsed: DataFrame, catalog: DataFrame, feed: str, **extra_aggs: Column
) -> DataFrame:
    """Return the latest `value` per catalog series and month, by date and then arrival time.

    `extra_aggs` are computed over each month's valid rows and added as named columns.
    """
    aggs = {"value": last_value_by(["day", "received_at"], "number"), **extra_aggs}
    latest = (
        parsed.dropna(subset=["day", "number"])
        .groupBy("series_id", month_of("day").alias("month_start"))
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return latest.join(_filter_catalog(catalog, feed), "series_id").select(
        *SERIES_COLUMNS, *extra_aggs
    )


def monthly_averages(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resample the catalog's daily series to scaled monthly means, including empty months."""
    day = evaluate_once(day=iso_date(col("date_string")))
    parsed = daily.select("series_id", day, finite(col("value")).alias("value"))
    monthly = resample_monthly(parsed.dropna(subset="day"), "day")
    enriched = monthly.join(_filter_catalog(catalog, "daily"), "series_id")
    scaled = enriched.withColumn("value", finite(col("value") * col("multiplier")))
    return scaled.select(*SERIES_COLUMNS, "n_values")


def monthly_series(
    catalog: DataFrame, quotes: DataFrame, observations: DataFrame, daily: DataFrame
) -> DataFrame:
    """Union the monthly series of all three feeds and checkpoint to avoid recomputation."""
    feeds = {
        "quotes": latest_monthly_values(parse_quotes(quotes), catalog, "quotes"),
        "observations": latest_monthly_values(
            parse_observations(observations), catalog, "observations"
        ),
        "daily": monthly_averages(daily, catalog).drop("n_values"),
    }
    return checkpoint(union_with_label(feeds, "feed").drop("feed"))


def aligned_series(*tables: DataFrame) -> DataFrame:
    """Build monthly series from the `SERIES_TABLES` and align them to a common calendar."""
    return align_series(monthly_series(*tables), ["series_id", "series_name"])


def store_aligned_series(run: Run) -> DataFrame:
    """Align the run's series and store the result."""
    return run.store("aligned_series", aligned_series(*run.read_all(*SERIES_TABLES)))


def load_price_quotes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reduce raw price histories to one closing price per series and month.

    Keeps each month's latest valid quote, breaking ties by latest arrival. Gaps are not filled.
    Dividend rows and other unparseable rows are quarantined, and the result is exported as CSV.
    """
    run = Run(spark, data_dir, **options)
    return _load_monthly_values(run, parse_quotes(run.read("price_quotes")), "quotes")


def load_observations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Deduplicate published statistics to one value per series and month.

    Agencies revise their data, so the latest valid record is kept. A suppressed value never
    overwrites an earlier one. Unparseable rows are quarantined, and the result is exported as CSV.
    """
    run = Run(spark, data_dir, **options)
    return _load_monthly_values(
        run, parse_observations(run.read("series_observations")), "observations"
    )


def load_daily_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Average daily series by month and scale them to the catalog's units.

    Months with no data are kept with a null `value` and `n_values` of 0 so that outages are
    visible. Rows without a valid date are quarantined, and the result is exported as CSV.
    """
    run = Run(spark, data_dir, **options)
    daily = run.read("daily_series")
    rejected = daily.filter(isnull(iso_date(col("date_string"))))
    result, _ = run.concurrently(
        lambda: run.export(
            "monthly_daily", monthly_averages(daily, run.read("series_catalog"))
        ),
        lambda: run.store(
            "quarantine/daily", rejected.withColumn("verdict", lit("bad_date"))
        ),
    )
    return result


def merge_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Align the series of all three feeds to a common monthly calendar and store the result.

    Returns one row per series and month, with nulls for missing values, so that any two series can
    be compared month by month.
    """
    return store_aligned_series(Run(spark, data_dir, **options))


def wide_series_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the aligned series as wide-format sheets, with one column per display name.

    Each sheet holds up to `series_per_sheet` series, listed in a manifest. The files are read back
    in long format, ordered by month, so that the result's schema does not depend on the number of
    series.
    """
    run = Run(spark, data_dir, **options)
    aligned = run.stored_or("merge_series", lambda: store_aligned_series(run))
    series_per_sheet = run.settings.series_per_sheet
    run.replace(
        "wide_series.csv", lambda path: write_wide(aligned, path, series_per_sheet)
    )
    return read_wide(spark, run.path("wide_series.csv"))


def series_conflicts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the series and months where multiple records were deduplicated during loading.

    Returns one row per affected series and month. `n_values` above 1 indicates a revision rather
    than a duplicate delivery, and `kept_value` is the value that was retained.
    """
    run = Run(spark, data_dir, **options)
    catalog, quotes, observations = run.read_all(*MONTHLY_TABLES)
    aggs = {
        "n_rows": count("*"),
        "n_values": count_distinct("number"),
        "min_value": F.min("number"),
        "max_value": F.max("number"),
    }
    monthly = latest_monthly_values(
        parse_quotes(quotes), catalog, "quotes", **aggs
    ).unionByName(
        latest_monthly_values(
            parse_observations(observations), catalog, "observations", **aggs
        )
    )
    kept_value = col("value").alias("kept_value")
    return monthly.filter("n_rows > 1").select(
        "series_id", "month_start", *aggs, kept_value
    )


def latest_series_values(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each series' latest value and year-over-year change.

    Returns one row per series with data. The change is null if the year-ago value is missing or 0.
    """
    run = Run(spark, data_dir, **options)
    series = monthly_series(*run.read_all(*SERIES_TABLES))
    latest = latest_values(series, ["series_id", "series_name"], months_back=12)
    yoy_change = percent_change(col("earlier_value"), col("last_value"))
    return latest.withColumn("pct_change", yoy_change).withColumnRenamed(
        "earlier_value", "year_ago_value"
    )


def similar_series_search(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Suggest new pairs: the three price series most correlated with each observation series.

    Similarity is the correlation `r` of monthly changes over the five years before the cutoff. Each
    `r` is exact, but the search is approximate and may occasionally miss a slightly better match.
    Reports the fraction of all pairs that were compared.
    """
    run = Run(spark, data_dir, **options)
    catalog, quotes, observations = run.read_all(*MONTHLY_TABLES)
    observed = latest_monthly_values(
        parse_observations(observations), catalog, "observations"
    )
    prices = latest_monthly_values(parse_quotes(quotes), catalog, "quotes")
    cutoff = run.settings.cutoff
    matches, compared_share = find_most_correlated(
        _build_change_vectors(observed, cutoff),
        _build_change_vectors(prices, cutoff),
        CANDIDATES_PER_SERIES,
        MIN_SHARED_CHANGES,
    )
    run.report("similar_series_search", compared_share=compared_share)
    return matches.selectExpr(
        "query AS y_id", "place", "target AS x_id", "n AS n_months", "r"
    )


def _parse_and_validate(df: DataFrame, day: Column, number: Column) -> DataFrame:
    status = first_failed_check(bad_date=isnull("day"), bad_value=isnull("number"))
    return df.select("*", evaluate_once(day=day, number=number)).withColumn(
        "verdict", status
    )


def _filter_catalog(catalog: DataFrame, feed: str) -> DataFrame:
    return catalog.filter(col("feed") == feed).select(
        "series_id", "series_name", "multiplier"
    )


def _load_monthly_values(run: Run, parsed: DataFrame, feed: str) -> DataFrame:
    rejected = parsed.filter("verdict != 'ok'").drop("day", "number")
    monthly = latest_monthly_values(parsed, run.read("series_catalog"), feed)
    result, _ = run.concurrently(
        lambda: run.export(f"monthly_{feed}", monthly),
        lambda: run.store(f"quarantine/{feed}", rejected),
    )
    return result


def _build_change_vectors(series: DataFrame, cutoff: date) -> DataFrame:
    """Return each series' pre-cutoff month-over-month differences as `id` and `vector`."""
    end_month = shift_months(cutoff.replace(day=1), -1)
    levels = collect_paths(
        series,
        ["series_id"],
        col("value"),
        shift_months(end_month, -SEARCH_MONTHS),
        end_month,
    )
    current, previous = (F.slice("path", start, SEARCH_MONTHS) for start in (2, 1))
    diffs = zip_with(current, previous, lambda curr, prev: finite(curr - prev))
    return levels.select(col("series_id").alias("id"), diffs.alias("vector"))
