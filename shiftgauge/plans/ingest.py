"""Ingest source spreadsheets and CSV files into typed tables.

Each job reads files of the matching kind from the `source_files` table, or reads `folder` if one is
given. Unreadable files are recorded with a rejection reason and do not fail the job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    when,
)

from shiftgauge.functions.parsing import first_failed_check, iso_date, plain_decimal
from shiftgauge.operators.joins import union_with_label
from shiftgauge.operators.taxonomy import weighted_rollup
from shiftgauge.plans.feeds import sector_months
from shiftgauge.plans.occupations import assign_sectors, compute_occupation_measures
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.settings import ANCHOR_MEASURE
from shiftgauge.sources import publishers
from shiftgauge.sources.deliveries import (
    Layout,
    SheetLayout,
    accepted_records,
    cell_number,
    decode_files,
    read_folder,
    rejected_files,
)
from shiftgauge.sources.versioned import VersionedTable

_PANEL_LAYOUTS = {
    "postings": publishers.SECTOR_FEED,
    "scores": publishers.REGIONAL_SCORES,
    "crosswalk": publishers.CROSSWALK,
    "employment": publishers.EMPLOYMENT,
}


def ingest_employment_workbooks(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Extract employment by occupation and industry from the first sheet of each workbook.

    Returns one row per non-empty sheet row, with its source file and row number. Codes keep their
    leading zeros, and suppressed values become null.
    """
    run = Run(spark, data_dir, **options)
    return _ingest_workbooks(
        run, "employment", folder, publishers.EMPLOYMENT, "tot_emp"
    )


def ingest_crosswalk_workbooks(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Extract old-to-new code mappings, skipping each workbook's title rows.

    Returns one row per sheet row that has either code, with its source file and row number.
    """
    run = Run(spark, data_dir, **options)
    return _ingest_workbooks(run, "crosswalk", folder, publishers.CROSSWALK)


def ingest_score_workbooks(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Extract exposure scores from the appendix sheet of each workbook.

    Returns one row per sheet row that has a code or a score, with its source file and row number.
    Non-numeric scores become null.
    """
    run = Run(spark, data_dir, **options)
    return _ingest_workbooks(run, "scores", folder, publishers.REGIONAL_SCORES, "score")


def ingest_observation_files(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Combine single-series CSV files into one typed table.

    Returns one row per well-formed record with a valid date, including its source file and record
    number. Invalid records are quarantined.
    """
    run = Run(spark, data_dir, **options)
    files = _read_source_files(run, "observations", folder)
    records = _load_records(
        run, files, publishers.OBSERVATIONS, "rejected_files/observations"
    )
    status = first_failed_check(
        malformed=isnotnull("malformed"), bad_date=isnull("day")
    )
    validated = _with_typed_columns(records, "observation_date").withColumn(
        "verdict", status
    )
    accepted = validated.filter("verdict = 'ok'").selectExpr(
        "file_name",
        "record_no",
        "series_id",
        "day AS observation_date",
        "number AS value",
    )
    result, _ = run.concurrently(
        lambda: run.store("ingested/observations", accepted),
        lambda: run.store(
            "quarantine/observation_files", validated.filter("verdict != 'ok'")
        ),
    )
    return result


def ingest_posting_files(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Incrementally load new posting CSV files and validate each record.

    Valid records are appended to a typed table and invalid ones are quarantined. Each load writes
    its own partitions and then records its files in a ledger, so a rerun skips processed files and
    overwrites an interrupted load. Returns all records loaded so far.
    """
    run = Run(spark, data_dir, **options)
    ledger = VersionedTable(spark, run.path("ingested/posting_ledger"))
    ledger.create("file_name string")
    partition = f"load={ledger.version}"
    files = _read_source_files(run, "postings", folder).join(
        ledger.read(), "file_name", "left_anti"
    )
    records = _load_records(
        run, files, publishers.SECTOR_FEED, f"rejected_files/postings/{partition}"
    )
    validated = _validate_postings(records)
    columns = [
        "file_name",
        "record_no",
        "sector_name",
        "day AS report_date",
        "number AS value",
    ]
    accepted = validated.filter("verdict = 'ok'").selectExpr(*columns)
    run.concurrently(
        lambda: run.store(f"ingested/postings/{partition}", accepted),
        lambda: run.store(
            f"quarantine/posting_files/{partition}", validated.filter("verdict != 'ok'")
        ),
    )
    ledger.replace_parts(files.select("file_name"), lit(ledger.version), partition)

    ingested = spark.read.schema(accepted.schema).parquet(run.path("ingested/postings"))
    quarantined = spark.read.schema(validated.schema).parquet(
        run.path("quarantine/posting_files")
    )
    return ingested.selectExpr(*accepted.columns, "'ok' AS verdict").unionByName(
        quarantined.selectExpr(*columns, "verdict")
    )


def panel_from_downloads(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    area_id: int = publishers.DEFAULT_AREA,
    **options,
) -> DataFrame:
    """Build the monthly panel end to end from a mix of workbooks and posting files.

    Returns one row per sector and month with postings, plus the sector's `ability` and `weight`
    where available. `folder` may mix file kinds, which are detected by header. Ingested inputs are
    stored under `tables/` for downstream jobs, with postings assigned to `area_id`.
    """
    run = Run(spark, data_dir, **options)

    def decode(kind: str) -> DataFrame:
        return checkpoint(
            decode_files(_read_source_files(run, kind, folder), _PANEL_LAYOUTS[kind])
        )

    kinds = list(_PANEL_LAYOUTS)
    decoded = dict(
        zip(kinds, run.concurrently(*(partial(decode, kind) for kind in kinds)))
    )
    failures = union_with_label(
        {kind: rejected_files(rows) for kind, rows in decoded.items()}, "kind"
    )
    # Each file in a folder is parsed with every layout and rejected only if all attempts fail.
    n_attempts = len(kinds) if folder else 1
    is_rejected = count("*").over(Window.partitionBy("file_name")) == n_attempts
    rejected = (
        failures.withColumn("rejected", is_rejected).filter("rejected").drop("rejected")
    )
    records = {
        kind: accepted_records(rows, rejected_files(rows))
        for kind, rows in decoded.items()
    }

    validated = _validate_postings(records["postings"])
    feed_columns = {
        "value": col("number"),
        "area_id": lit(area_id),
        "received_at": localtimestamp(),
    }
    employment = _parse_sheet_rows(
        records["employment"], publishers.EMPLOYMENT, "tot_emp"
    )
    job_count = when(col("tot_emp") >= 0, col("tot_emp"))
    scores = _parse_sheet_rows(records["scores"], publishers.REGIONAL_SCORES, "score")
    inputs = {
        "sector_postings": validated.filter("verdict = 'ok'").withColumns(feed_columns),
        "occupation_scores": scores.withColumn("measure", lit(ANCHOR_MEASURE)),
        "code_crosswalk": _parse_sheet_rows(records["crosswalk"], publishers.CROSSWALK),
        "sector_rules": run.read("sector_rules"),
        "occupation_employment": employment.withColumn(
            "tot_emp", job_count.try_cast("decimal(38, 0)")
        ),
    }
    postings, scores, crosswalk, rules, *_ = run.concurrently(
        *(partial(_store_input, run, table, rows) for table, rows in inputs.items()),
        lambda: run.store("rejected_files/downloads", rejected),
        lambda: run.store("quarantine/downloads", validated.filter("verdict != 'ok'")),
    )

    occupations = assign_sectors(employment, rules, run.settings, job_count)
    scored = occupations.join(
        compute_occupation_measures(scores, crosswalk), "occ_code"
    )
    sectors = weighted_rollup(scored, "sector_name", [ANCHOR_MEASURE], "weight")
    panel = sector_months(postings).join(sectors, "sector_name", "left")
    return run.store("downloads_panel", panel)


def _store_input(run: Run, table: str, rows: DataFrame) -> DataFrame:
    return run.store(
        f"tables/{table}.parquet", publishers.conform_to_schema(rows, table)
    )


def _validate_postings(records: DataFrame) -> DataFrame:
    status = first_failed_check(
        malformed=isnotnull("malformed"),
        no_sector=isnull("sector_name"),
        bad_date=isnull("day"),
        no_value=isnull("number"),
    )
    return _with_typed_columns(records, "date_string").withColumn("verdict", status)


def _read_source_files(run: Run, kind: str, folder: str | None) -> DataFrame:
    if folder:
        return read_folder(run.spark, run.files.require(folder))
    return run.read("source_files").filter(col("kind") == kind)


def _load_records(
    run: Run, files: DataFrame, layout: Layout, rejected_table: str
) -> DataFrame:
    """Decode the files once, store the rejected file list, and return accepted files' records."""
    decoded = checkpoint(decode_files(files, layout))
    return accepted_records(decoded, run.store(rejected_table, rejected_files(decoded)))


def _with_typed_columns(records: DataFrame, date_column: str) -> DataFrame:
    """Add parsed `day` and `number` columns, keeping the raw strings for quarantine output."""
    parsed = {"day": iso_date(col(date_column)), "number": plain_decimal(col("value"))}
    return (
        records.withColumns(parsed)
        .withColumnRenamed("position", "record_no")
        .drop("numeric")
    )


def _ingest_workbooks(
    run: Run, kind: str, folder: str | None, layout: SheetLayout, *numeric_cols: str
) -> DataFrame:
    records = _load_records(
        run, _read_source_files(run, kind, folder), layout, f"rejected_files/{kind}"
    )
    return run.store(
        f"ingested/{kind}", _parse_sheet_rows(records, layout, *numeric_cols)
    )


def _parse_sheet_rows(
    records: DataFrame, layout: SheetLayout, *numeric_cols: str
) -> DataFrame:
    non_empty = records.dropna("all", subset=list(layout.columns))
    typed = non_empty.withColumns({name: cell_number(name) for name in numeric_cols})
    return typed.select(
        "file_name", col("position").alias("sheet_row"), *layout.columns
    )
