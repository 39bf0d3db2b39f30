"""Shared fixtures: a Spark session, the sample tables, and a DuckDB connection to those tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftgauge.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one with DST transitions.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_SCALES", "sf0.01").split(",")
)
def data_dir(request, data_root, tmp_path_factory):
    """Write the sample tables plus edge-case rows. `TEST_SCALES` selects the source directories."""
    output_dir = tmp_path_factory.mktemp("tables")
    for table_name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_root / request.param / f"{table_name}.parquet")
        edge_cases = [dict(zip(sample.column_names, row, strict=True)) for row in rows]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
        )
        pq.write_table(combined, output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def many_partitions(spark):
    """Simulate large data with small Arrow batches and no AQE coalescing or auto-broadcasts."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
