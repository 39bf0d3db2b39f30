"""Helpers for building inputs and comparing results."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftgauge.catalog import JOBS
from shiftgauge.crosscheck import build_crosscheck_sql
from shiftgauge.session import create_small_df
from shiftgauge.sources.tables import SCHEMAS


def create_df(spark, rows, schema):
    """Create a DataFrame from literal rows."""
    return create_small_df(spark, rows, schema)


def from_pandas(spark, pdf):
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(_as_arrow(pdf))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection


def run_reference_query(connection, name, where="true"):
    """Run the named cross-check query and return the result as a pandas DataFrame."""
    return connection.sql(
        f"SELECT * FROM ({build_crosscheck_sql(name)}) WHERE {where}"
    ).df()


def write_tables(folder, **tables):
    """Write rows as input tables with their declared schemas, and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{table}.parquet"
        )
    return str(folder)


def report(out_dir, name):
    """Load the metrics from a job's JSON report."""
    return json.loads((Path(out_dir) / "reports" / f"{name}.json").read_text())


@contextmanager
def stop_at_call(owner, method, number=1):
    """Inject a failure on the nth call to a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == number:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def run_ahead(request, spark, data_dir):
    """Submit the jobs for a module's selected tests to a thread pool and yield futures by name."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    job_names = dict.fromkeys(case["name"] for case in cases)

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def count_shuffled_rows(df):
    """Return the total shuffle records written. The DataFrame must already have been collected."""
    total = 0
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        elif plan.nodeName() == "Exchange":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        plans.extend(plan.children().apply(i) for i in range(plan.children().size()))
    return total


def assert_same_rows(actual, expected, rtol=1e-8, atol=1e-9):
    """Assert two tables match, ignoring row order: floats within tolerance, other types exactly."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema(zip(actual.column_names, actual.schema.types))
    actual = _sort_table(actual)
    expected = _sort_table(expected.cast(schema))
    for name, dtype in zip(schema.names, schema.types):
        if pa.types.is_floating(dtype):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol, atol, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _as_arrow(table):
    if isinstance(table, DataFrame):
        return table.toArrow()
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return pa.Table.from_pylist(table) if isinstance(table, list) else table


def _sort_table(table):
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = non_float_columns + [
        name for name in table.column_names if name not in non_float_columns
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])
