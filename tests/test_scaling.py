"""Tests that physical plans and session settings let the jobs scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from shiftgauge.catalog import JOBS
from shiftgauge.run import Run
from shiftgauge.session import checkpoint, get_shared_dir
from tests.support import run_ahead

UNSCALABLE_PLAN_PATTERN = "|".join(
    [
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        r"Sort .*\n.*SinglePartition",
        # Coalescing to a single partition is only allowed for driver-local data.
        r"Coalesce 1\n(?!.*LocalTableScan)",
    ]
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inspected(request, spark, small_dir):
    """Yield futures for the job results, checking the physical plan before each action."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plan = get_physical_plan(get_df(instance))
            assert not re.search(UNSCALABLE_PLAN_PATTERN, plan), plan
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                with_plan_check(getattr(DataFrame, name), lambda df: df),
            )
        for name in ("csv", "json", "parquet", "text"):
            action = getattr(DataFrameWriter, name)
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(action, lambda writer: writer._df),
            )
        with run_ahead(request, spark, small_dir) as futures:
            yield futures


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not name.startswith("stream_")]
)
def test_job_plans_have_no_unscalable_operators(inspected, name):
    inspected[name].result()


def test_pattern_detects_single_partition_plans(spark):
    df = spark.range(9)
    for single_partition_df in (
        df.coalesce(1),
        df.selectExpr("rank() OVER (ORDER BY -id)"),
    ):
        assert re.search(
            UNSCALABLE_PLAN_PATTERN, get_physical_plan(single_partition_df)
        )


def test_intermediate_results_are_written_to_shared_dir(spark, small_dir):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    rdd = checkpoint(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert shared_dir in rdd.getCheckpointFile().get()
    assert Run(spark, small_dir).out_dir.startswith(shared_dir)


def test_configured_checkpoint_dir_overrides_existing_one():
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        getCheckpointDir=lambda: "file:/old/1", setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
