"""Read and write CSV and TSV directories with headers, round-tripping text and numbers exactly."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, isnull, length
from pyspark.sql.types import StringType, StructField, StructType

from shiftgauge.errors import SchemaError
from shiftgauge.sources.files import Files

# Escape quotes by doubling them (RFC 4180). Don't trim whitespace, as it is significant in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark also reads a quoted empty string as null. With a null marker that never
# occurs (a Unicode noncharacter), only unquoted empty fields are read as null.
_UNUSED_NULL_MARKER = "\ufdd0"

# Marker file indicating that quoted fields in the directory contain line breaks.
MULTILINE_MARKER = "_MULTILINE"

# Multiline files are not splittable across tasks, so keep output files small.
RECORDS_PER_FILE = 500_000

_CORRUPT_RECORD_COLUMN = "_ragged_record"


class Records(NamedTuple):
    """Result of a delimited read: typed `rows` and the raw text of malformed (`ragged`) records."""

    rows: DataFrame
    ragged: DataFrame


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite a directory of delimited files with headers, writing nulls as empty fields."""
    row_text = concat_ws(
        "", *[df[name] for name, dtype in df.dtypes if dtype == "string"]
    )
    observation = Observation()
    df.observe(
        observation, count_if(row_text.rlike("[\r\n]")).alias("broken")
    ).write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(
        path, mode="overwrite", sep=sep
    )
    if observation.get["broken"]:
        Files(df.sparkSession).write_json(f"{path}/{MULTILINE_MARKER}", True)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ",",
    multiline: bool = False,
) -> Records:
    """Read the `schema` columns by name from delimited files. All files must have the same header.

    Values that cannot be cast become null. Records with the wrong field count are returned in
    `ragged`, since their values may be misaligned. Files are split across tasks unless `multiline`
    or the directory's marker file indicates quoted line breaks; each file is then read by one task.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    multiline = multiline or Files(spark).exists(f"{path}/{MULTILINE_MARKER}")
    # Disable column pruning so malformed record detection doesn't depend on the selected columns.
    options = {
        **_CSV_OPTIONS,
        "sep": sep,
        "multiLine": multiline,
        "columnPruning": False,
    }
    header = spark.read.options(**options).csv(path).columns
    if missing_columns := [name for name in target_schema.names if name not in header]:
        raise SchemaError(f"{path} lacks the columns {missing_columns}")

    raw_schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = spark.read.options(**options).csv(
        path,
        raw_schema,
        enforceSchema=False,
        nullValue=_UNUSED_NULL_MARKER,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    # Spark can't scan only the corrupt record column, so add an always-false data column check.
    is_valid = isnull(_CORRUPT_RECORD_COLUMN) | length(
        target_schema.names[0]
    ).eqNullSafe(-1)
    typed_columns = [
        col(field.name).try_cast(field.dataType) for field in target_schema
    ]
    return Records(
        raw_df.filter(is_valid).select(typed_columns),
        raw_df.filter(~is_valid).select(
            "_metadata.file_path", col(_CORRUPT_RECORD_COLUMN).alias("record")
        ),
    )
