"""Job execution context: input tables, settings and output location."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shiftgauge.session import checkpoint, concurrently, new_scratch_dir
from shiftgauge.settings import Settings
from shiftgauge.sources.delimited import read_delimited, write_delimited
from shiftgauge.sources.files import Files
from shiftgauge.sources.replacing import VersionedPath
from shiftgauge.sources.tables import (
    SCHEMAS,
    SEPARATORS,
    locate_table,
    read_typed,
    received_before,
)

logger = logging.getLogger("shiftgauge")


class Run:
    """Context for a single job run. Every job forwards its keyword options to this class.

    Args:
        data_dir: Directory containing the input tables.
        out_dir: Output directory. Defaults to a new directory under `spark.checkpoint.dir`.
        locations: Path overrides for tables outside `data_dir`, keyed by table name. A stored
            result listed here is read instead of being recomputed.
        multiline: Names of CSV or TSV tables whose quoted fields contain line breaks.
        as_of: Read only rows received before this date, to reproduce an earlier run.
        settings: Fields of `Settings` to override, such as `event` or `window_years`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        locations: Mapping[str, str] | None = None,
        multiline: Sequence[str] = (),
        as_of: date | None = None,
        **settings: Any,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.out_dir = str(out_dir).rstrip("/") if out_dir else new_scratch_dir(spark)
        self.locations = {
            name: str(path).rstrip("/") for name, path in (locations or {}).items()
        }
        self.multiline = multiline
        self.as_of = as_of
        self.settings = Settings(**settings)
        self.files = Files(spark)

    def locate(self, table: str) -> str:
        """Resolve the path of an input table."""
        if table in self.locations:
            return self.files.require(
                VersionedPath(self.files, self.locations[table]).current()
            )
        return locate_table(self.files, self.data_dir, table)

    def read(self, table: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        path = self.locate(table)
        if separator := SEPARATORS.get(path.rpartition(".")[2]):
            df = self.read_text(
                table, path, SCHEMAS[table], separator, table in self.multiline
            )
        else:
            df = read_typed(self.spark, path, table)
        apply_as_of_filter = self.as_of and "received_at" in df.columns
        return df.filter(received_before(self.as_of)) if apply_as_of_filter else df

    def read_text(
        self, name: str, path: str, schema: str, sep: str, multiline: bool
    ) -> DataFrame:
        """Read delimited files, quarantining the raw text of records with the wrong field count."""
        valid_df, malformed_df = read_delimited(
            self.spark, path, schema, sep, multiline
        )
        quarantine_name = f"quarantine/ragged/{name}"
        if malformed_count := malformed_df.count():
            logger.warning(
                "%s: %d records have the wrong number of fields", name, malformed_count
            )
        if malformed_count or self.has_written(quarantine_name):
            self.store(quarantine_name, malformed_df)
        return valid_df

    def stored_or(
        self, result_name: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a stored result if it is listed in `locations`; otherwise call `build_fn`."""
        return self.read(result_name) if result_name in self.locations else build_fn()

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read and validate multiple input tables concurrently."""
        return self.concurrently(
            *(lambda table=table: self.read(table) for table in tables)
        )

    def concurrently(self, *actions: Callable[[], Any]) -> list[Any]:
        """Run independent actions concurrently and return their results in input order."""
        return concurrently(self.spark, *actions)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.out_dir}/{name}"

    def has_written(self, name: str) -> bool:
        """Return whether the named output has a `_SUCCESS` marker from this or an earlier run."""
        return self.files.exists(self.path(f"{name}/_SUCCESS"))

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: Any
    ) -> DataFrame:
        """Overwrite a Parquet table using the given writer `options`, then read it back."""
        writer = df.write.options(**options)
        self.replace(name, partial(writer.parquet, partitionBy=list(partition_by)))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        quoted_columns = (f"`{column.replace('`', '``')}`" for column in df.columns)
        return stored_df.select(*quoted_columns) if partition_by else stored_df

    def replace(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Atomically replace an output with the data written by `write_fn` and return its path."""
        return VersionedPath(self.files, self.path(name)).replace(write_fn)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV directory (with headers) without checkpointing, and return its path."""
        return self.replace(f"{name}.csv", partial(write_delimited, df))

    def export(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Checkpoint `df` to avoid recomputation, overwrite its CSV output, and return it."""
        result_df = checkpoint(df.orderBy(*order_by) if order_by else df)
        self.write_csv(name, result_df)
        return result_df

    def report(self, name: str, **figures: Any) -> None:
        """Log job metrics and write them to `reports/<name>.json`."""
        logger.info("%s: %s", name, figures)
        self.replace(
            f"reports/{name}.json", partial(self.files.write_json, document=figures)
        )
