"""Parse delivered spreadsheets and text files into DataFrames.

Spark's CSV source is not suitable: column order varies by file, records must keep their position
in the file, and one corrupt file must not fail the entire read.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, dropwhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftgauge.functions.parsing import plain_decimal
from shiftgauge.session import repartition_across_cores
from shiftgauge.sources.decoding import (
    DECODING_ERRORS,
    Record,
    sheet_records,
    text_records,
)

# Sentinel for a column whose header is the file's own series ID.
SERIES_ID_HEADER = None

RECORDS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TextLayout:
    """Delimited file layout: the source header for each output column, and the separator."""

    columns: Mapping[str, str | None]
    separator: str = ","

    def records(self, content: bytes) -> Iterator[Record]:
        """Return an iterator over the header followed by the data records."""
        return text_records(content, self.separator)


@dataclass(frozen=True)
class SheetLayout:
    """Workbook layout: source headers, worksheet (the first by default) and header row number."""

    columns: Mapping[str, str]
    tab: str | None = None
    header_row: int = 1

    def records(self, content: bytes) -> Iterator[Record]:
        """Return an iterator over the header followed by the data records."""
        rows = dropwhile(
            lambda row: row.number < self.header_row, sheet_records(content, self.tab)
        )
        header = next(rows, None)
        if header is None or header.number != self.header_row:
            raise LookupError(f"header row {self.header_row} is blank")
        return chain([header], rows)


Layout = TextLayout | SheetLayout


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory as one row per file. `series_id` is the file name without its extension."""
    files_df = spark.read.format("binaryFile").load(folder)
    non_empty_df = files_df.select(
        col("_metadata.file_name").alias("quoted"), "modificationTime", "content"
    )
    # Spark lists empty files but returns no rows for them. Add them back so they can be reported.
    empty_files_df = _list_file_names(files_df).join(
        non_empty_df, "quoted", "left_anti"
    )
    file_name = url_decode(replace("quoted", lit("+"), lit("%2B")))
    return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        file_name.alias("file_name"),
        regexp_replace(file_name, r"\.[^.]*$", "").alias("series_id"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        coalesce("content", lit(b"")).alias("content"),
    )


def decode_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Decode files into one row per record, with the layout's columns as strings.

    `position` is the record's number in its file and `numeric` lists the columns stored as
    numbers. A record with the wrong field count has all its fields in `malformed` instead.
    A file that fails to decode gets a final row with `problem` set; see `accepted_records`.
    """
    schema = pa.schema(
        [
            ("file_name", pa.string()),
            ("series_id", pa.string()),
            ("problem", pa.string()),
            ("position", pa.int32()),
            ("numeric", pa.list_(pa.string())),
            ("malformed", pa.list_(pa.string())),
            *[(name, pa.string()) for name in layout.columns],
        ]
    )
    contents_df = repartition_across_cores(
        files_df.select("file_name", "series_id", "content"), "file_name"
    )
    decoded_df = contents_df.mapInArrow(
        partial(_decode_batches, layout, schema), from_arrow_schema(schema)
    )
    # Each file must be decoded by a single task, so rebalance large files in chunks to avoid skew.
    chunked_df = decoded_df.withColumn(
        "_stretch", floor(col("position") / RECORDS_PER_BATCH)
    )
    return chunked_df.hint("rebalance", "file_name", "_stretch").drop("_stretch")


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, each with its failure reason."""
    return decoded_df.where(isnotnull("problem")).select(
        "file_name", col("problem").alias("reason")
    )


def accepted_records(decoded_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return records from fully decoded files. Partially decoded files are excluded entirely."""
    return decoded_df.join(rejected_df, "file_name", "left_anti").drop("problem")


def cell_number(name: str) -> Column:
    """Parse a decoded spreadsheet cell as a number. Text cells must contain a plain decimal."""
    is_numeric = array_contains("numeric", name)
    return when(is_numeric, col(name).try_cast("double")).otherwise(
        plain_decimal(col(name))
    )


def _list_file_names(files_df: DataFrame) -> DataFrame:
    """Return URL-encoded input file names as `quoted`, keeping Spark's file listing in the JVM."""
    spark = files_df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        files_df._jdf.inputFiles()
    ).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_jdf = spark._jsparkSession.createDataset(input_files, string_encoder).toDF()
    return DataFrame(uris_jdf, spark).select(
        substring_index("value", "/", -1).alias("quoted")
    )


def _decode_batches(
    layout: Layout, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"file_name": file["file_name"], "series_id": file["series_id"], **row}
        for batch in batches
        for index in range(len(batch))
        for file in batch.slice(index, 1).to_pylist()
        for row in _decode_file(layout, file["content"], file["series_id"])
    )
    for chunk in batched(rows, RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _decode_file(
    layout: Layout, content: bytes, series_id: str | None
) -> Iterator[dict]:
    try:
        records = layout.records(content)
        header = next(records, None)
        if header is None:
            raise ValueError("the file is empty")
        first_positions = {
            label: pos for pos, label in sorted(header.fields.items(), reverse=True)
        }
        header_labels = {
            name: series_id if label is SERIES_ID_HEADER else label
            for name, label in layout.columns.items()
        }
        if missing := [
            label for label in header_labels.values() if label not in first_positions
        ]:
            raise LookupError(f"the header lacks {missing}")
        positions = {
            name: first_positions[label] for name, label in header_labels.items()
        }
        for record in records:
            if record.width != header.width:
                row = {
                    "malformed": [
                        record.fields.get(pos, "") for pos in range(record.width)
                    ]
                }
            else:
                row = {name: record.fields.get(pos) for name, pos in positions.items()}
                row["numeric"] = [
                    name for name, pos in positions.items() if pos in record.numeric
                ]
            yield {"position": record.number, **row}
    except DECODING_ERRORS as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
