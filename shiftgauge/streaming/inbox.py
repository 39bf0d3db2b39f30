"""Streaming file sources over inbox directories, with replay of archived tables for backfills."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from shiftgauge.errors import JobError
from shiftgauge.functions.dates import within
from shiftgauge.operators.joins import union_with_label
from shiftgauge.run import Run
from shiftgauge.sources.tables import FEED_PARQUET_OPTIONS, SCHEMAS

REPLAY_BATCHES = 3

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def arrival_time() -> Column:
    """Return `received_at` in epoch microseconds, independent of session time zone and DST."""
    return expr(f"timestampdiff(MICROSECOND, {_EPOCH}, received_at)")


def read_inbox(
    run: Run, inbox_dir: str, table_name: str, streaming: bool = True
) -> DataFrame:
    """Read the Parquet files under `<inbox_dir>/<table_name>` using the declared schema.

    Streaming reads process the oldest files first, up to `files_per_batch` per micro-batch.
    """
    stream_reader = run.spark.readStream.option(
        "maxFilesPerTrigger", run.settings.files_per_batch
    )
    reader = (stream_reader if streaming else run.spark.read).schema(
        SCHEMAS[table_name]
    )
    return reader.option("recursiveFileLookup", True).parquet(
        f"{inbox_dir}/{table_name}"
    )


def resolve_inbox_folder(run: Run, stream_name: str, inbox: str | None) -> str:
    """Return `inbox` if provided, otherwise the stream's replay inbox path."""
    return inbox or run.path(f"replay/{stream_name}/inbox")


def drain(
    run: Run,
    stream_name: str,
    table_names: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    inbox: str | None = None,
) -> None:
    """Run the streaming query from `build_writer` until all available inbox files are processed.

    Without an inbox, backfill by replaying the run's archived tables in arrival order.
    The query restarts from its checkpoint for each replay batch, as a scheduled job would.
    """
    _require_same_settings(run, stream_name)
    inbox_dir = resolve_inbox_folder(run, stream_name, inbox)
    for table_name in table_names:
        run.files.make_folder(f"{inbox_dir}/{table_name}")

    def process_available() -> None:
        writer = build_writer(
            *[read_inbox(run, inbox_dir, name) for name in table_names]
        )
        writer = writer.option(
            "checkpointLocation", run.path(f"checkpoints/{stream_name}")
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    if inbox:
        process_available()
        return

    staging_dir = run.path(f"replay/{stream_name}/waiting")
    _split_into_arrival_batches(run, table_names, staging_dir)
    for batch_index in range(REPLAY_BATCHES):
        for table_name in table_names:
            batch_dir = f"{staging_dir}/{table_name}/delivery-{batch_index}"
            if run.files.exists(batch_dir):
                run.files.rename(
                    batch_dir, f"{inbox_dir}/{table_name}/delivery-{batch_index}"
                )
        process_available()


def _require_same_settings(run: Run, stream_name: str) -> None:
    """Refuse to go on from state that was built under other settings."""
    settings = {key: str(value) for key, value in asdict(run.settings).items()}
    del settings["files_per_batch"], settings["rows_per_bucket"]
    checkpoint_dir = run.path("checkpoints")
    file_name = f"{stream_name}.json"
    if not run.files.exists(f"{checkpoint_dir}/{file_name}"):
        run.files.publish_json(checkpoint_dir, file_name, settings)
    elif (
        not run.files.read_json(f"{checkpoint_dir}/{file_name}").items()
        <= settings.items()
    ):
        raise JobError(f"the stream in {run.out_dir} was started with other settings")


def _split_into_arrival_batches(
    run: Run, table_names: Sequence[str], staging_dir: str
) -> None:
    """Split the tables into batches on shared arrival-time boundaries, unless already staged."""
    marker_path = f"{staging_dir}/cuts.json"
    if run.files.exists(marker_path):
        return
    archives = dict(zip(table_names, run.read_all(*table_names)))
    ranges = _equal_width_arrival_ranges(archives)

    def write_batch(table_name: str, index: int) -> None:
        start, end = (
            expr(f"timestampadd(MICROSECOND, {ts}, {_EPOCH})") for ts in ranges[index]
        )
        batch_df = archives[table_name].filter(within(col("received_at"), start, end))
        writer = batch_df.write.options(**FEED_PARQUET_OPTIONS)
        writer.parquet(f"{staging_dir}/{table_name}/delivery-{index}", mode="overwrite")

    run.concurrently(
        *(
            partial(write_batch, *args)
            for args in product(table_names, range(len(ranges)))
        )
    )
    run.files.write_json(marker_path, ranges)


def _equal_width_arrival_ranges(
    archives: Mapping[str, DataFrame],
) -> list[tuple[int, int]]:
    """Return equal-width, half-open `arrival_time` ranges that cover all rows."""
    arrivals = {
        name: df.select(arrival_time().alias("at")) for name, df in archives.items()
    }
    bounds_df = union_with_label(arrivals, "table").selectExpr(
        "zeroifnull(min(at))", "zeroifnull(max(at))"
    )
    min_arrival, max_arrival = bounds_df.first()
    step = (max_arrival - min_arrival) // REPLAY_BATCHES + 1
    return list(pairwise(min_arrival + step * i for i in range(REPLAY_BATCHES + 1)))
