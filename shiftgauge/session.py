"""SparkSession setup, shared checkpoint storage, and helpers for multi-step jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share many steps, whose generated code exceeds the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_TASK = 200_000

_CHECKPOINT_SETUP = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; under spark-submit, leave `master` unset."""
    builder = SparkSession.builder.appName("shiftgauge")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP:
        active_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="shiftgauge-")
        if (
            active_dir is None
            or urlparse(shared_dir).path.rstrip("/") not in active_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the
    # digit count doubles every iteration until planning stalls, so discard unrealistic estimates.
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.logical().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    rdd = query_execution.toRdd()
    schema = checkpointed_df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with the row count observed during the write."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_for_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce `df` based on `row_count`, assuming narrow rows, while keeping all cores in use."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_cores, 2, row_count // _ROWS_PER_TASK))


def repartition_across_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a materialised DataFrame across all cores before a compute-heavy step."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return df.repartition(num_partitions, partition_key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, e.g. fitted coefficients."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
