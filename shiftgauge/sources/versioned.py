"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place loses data if the job fails mid-write. Instead, each change writes
new files and then publishes a small commit manifest listing the active directories. A failure
before the commit leaves the previous version intact. Each commit has a label that a restarted job
uses as an idempotency key. Tables support one writer at a time, and files are never deleted.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftgauge.session import create_small_df
from shiftgauge.sources.files import Files

_PARTITION_COLUMN = "part"


class VersionedTable:
    """A Parquet table with a commit log and optional per-partition overwrites (e.g. by month)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = Files(spark)
        self._log = f"{path}/commits"

    @property
    def version(self) -> int:
        """The number of commits, found by binary search to avoid listing the commit log."""
        upper_bound = 1
        while self._files.exists(f"{self._log}/{_commit_name(upper_bound)}"):
            upper_bound *= 2

        def is_missing(version: int) -> bool:
            return not self._files.exists(f"{self._log}/{_commit_name(version)}")

        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @property
    def label(self) -> str | None:
        """The label of the latest commit."""
        return self._latest().get("label")

    @property
    def notes(self) -> dict[str, Any]:
        """The custom metadata stored with the latest commit."""
        return self._latest().get("notes", {})

    @property
    def folders(self) -> dict[str, str]:
        """The active directory of each partition, relative to the table path."""
        return self._latest().get("folders", {})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        commit = self._latest()
        if not commit:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        folders = commit["folders"]
        schema = StructType.fromJson(commit["schema"])
        selected_partitions = (
            folders if partitions is None else folders.keys() & set(partitions)
        )
        if not selected_partitions:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folders[p]}" for p in selected_partitions)
        )

    def replace(
        self, df: DataFrame, label: str, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically overwrite the table with `df`."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        self._commit(label, df.schema, {"": folder}, metadata)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        label: str,
        metadata: Mapping[str, Any] | None = None,
        retired: Iterable[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Drop the `retired` partitions and overwrite those in `df`, leaving the rest unchanged.

        Disable `rebalance` if each table partition already spans only a few Spark partitions.
        """
        folder = f"data/{uuid.uuid4().hex}"
        keyed_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        # Rebalance to avoid small files and to split partitions too large for a single task.
        output_df = (
            keyed_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else keyed_df
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        written = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in self._files.children(f"{self.path}/{folder}")
        }
        current = self.folders
        retained = {
            name: current[name] for name in sorted(current.keys() - set(retired))
        }
        self._commit(label, df.schema, retained | written, metadata)

    def overlapping(self, df: DataFrame, partition_expr: Column) -> DataFrame:
        """Read the existing partitions that occur in `df`. Partitions must be calendar periods."""
        return self.read(
            name for (name,) in df.select(partition_expr).distinct().collect()
        )

    def create(self, schema: str | StructType) -> None:
        """Commit an empty initial version if the table does not exist."""
        if self.version == 0:
            struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit("created", struct, {}, None)

    def _latest(self) -> dict[str, Any]:
        version = self.version
        return (
            self._files.read_json(f"{self._log}/{_commit_name(version)}")
            if version
            else {}
        )

    def _commit(
        self,
        label: str,
        schema: StructType,
        folders: dict[str, str],
        metadata: Mapping | None,
    ) -> None:
        commit = {
            "label": label,
            "notes": dict(metadata or {}),
            "schema": schema.jsonValue(),
            "folders": folders,
        }
        self._files.publish_json(self._log, _commit_name(self.version + 1), commit)


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
