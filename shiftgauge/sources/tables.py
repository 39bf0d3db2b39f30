"""Input table schemas, schema validation and read helpers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import StructType

from shiftgauge.errors import SchemaError
from shiftgauge.sources.files import Files
from shiftgauge.sources.versioned import VersionedTable

_SECTOR_FEED_SCHEMA = (
    "sector_name string, area_id bigint, date_string string, value double, "
    "received_at timestamp_ntz"
)

INPUT_SCHEMAS = {
    "sector_postings": _SECTOR_FEED_SCHEMA,
    "adjusted_postings": _SECTOR_FEED_SCHEMA,
    "remote_shares": _SECTOR_FEED_SCHEMA,
    "series_catalog": (
        "series_id string, series_name string, feed string, multiplier double, "
        "compare_with array<string>"
    ),
    "price_quotes": (
        "series_id string, quote_date string, open_price string, high_price string, "
        "low_price string, close_price string, adj_close string, volume string, "
        "received_at timestamp_ntz"
    ),
    "series_observations": (
        "series_id string, observation_date string, value string, received_at timestamp_ntz"
    ),
    "daily_series": "series_id string, date_string string, value double, received_at timestamp_ntz",
    "occupation_scores": "occ_code string, measure string, title string, score double",
    "code_crosswalk": "old_code string, new_code string",
    "occupation_employment": (
        "occ_code string, occ_title string, o_group string, naics string, tot_emp string"
    ),
    "sector_rules": "code_pattern string, is_exact boolean, sector_name string",
    "source_files": "file_name string, kind string, series_id string, content binary",
}

# Output tables. A materialized result can be used in place of its upstream inputs.
RESULT_SCHEMAS = {
    "exposure_index": (
        "sector_name string, ability double, observed double, applicability double, "
        "task_share double, rating double, weight double, pc1 double"
    ),
    "merge_series": "series_id string, series_name string, month_start date, value double",
    "pre_cutoff_fit": (
        "x_id string, y_id string, n_months bigint, intercept double, coefficient double"
    ),
    "pre_post_change": "sector_name string, pre_avg double, post_avg double, pct_change double",
    "event_study": "month string, beta double, se double",
    "triple_difference": (
        "month string, beta_onsite double, se_onsite double, beta_remote double, "
        "se_remote double, beta_gap double, se_gap double"
    ),
}

SCHEMAS = INPUT_SCHEMAS | RESULT_SCHEMAS

SEPARATORS = {"csv": ",", "tsv": "\t"}

# Parquet falls back to plain encoding if a dictionary exceeds 1 MB or saves no space on the first
# page. In an arrival-ordered feed, a name repeats only after all others, so raise both limits.
FEED_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 32 << 20,
    "parquet.page.size": 32 << 20,
    "parquet.page.row.count.limit": 500_000,
}


def locate_table(files: Files, data_dir: str, table_name: str) -> str:
    """Return the table's path, trying `.parquet`, `.csv`, `.tsv` and `.json` in that order."""
    for extension in ("parquet", *SEPARATORS, "json"):
        path = f"{data_dir}/{table_name}.{extension}"
        if files.exists(path):
            return path
    raise SchemaError(f"{data_dir} holds no table named {table_name}")


def check_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the declared columns in order, raising on missing columns or type mismatches."""
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )


def read_typed(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a JSON, versioned or Parquet table and validate it against its schema."""
    if path.endswith(".json"):
        # Manually maintained inputs may omit fields, but result tables must have every column.
        if table_name in RESULT_SCHEMAS and (
            actual_cols := spark.read.json(path).columns
        ):
            if missing := set(StructType.fromDDL(SCHEMAS[table_name]).names) - set(
                actual_cols
            ):
                raise SchemaError(f"{path} lacks the columns {sorted(missing)}")
        return spark.read.json(path, SCHEMAS[table_name], mode="FAILFAST")
    table = VersionedTable(spark, path)
    is_versioned = table_name in RESULT_SCHEMAS and table.version > 0
    return check_schema(
        table.read() if is_versioned else spark.read.parquet(path), table_name
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path`, `length` and `modified` time (epoch milliseconds) of each table file."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def file_modification_time() -> Column:
    """Return the source file's mtime in epoch milliseconds. Filtering on it prunes whole files."""
    return unix_millis("_metadata.file_modification_time")


def received_before(cutoff: date | str) -> Column:
    """Return a predicate for rows received before `cutoff`, a date (midnight) or ISO timestamp."""
    return col("received_at") < lit(str(cutoff)).cast("timestamp_ntz")
