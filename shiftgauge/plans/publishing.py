"""Publish a DAG of outputs, rebuilding only those whose inputs or settings have changed.

An output's fingerprint covers its input files, the settings it uses and its upstream outputs, and
is stored as the label of its latest commit. Resuming an interrupted run and refreshing after new
data therefore work the same way: any output whose label differs from its fingerprint is rebuilt.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from shiftgauge import __version__
from shiftgauge.errors import JobError
from shiftgauge.run import Run
from shiftgauge.sources.tables import list_files
from shiftgauge.sources.versioned import VersionedTable


@dataclass(frozen=True)
class OutputSpec:
    """Build specification for a table. `build` receives the dependencies in `needs`, in order.

    If `settings` is non-empty, `build` also receives a final argument with only those settings.
    """

    build: Callable[..., DataFrame]
    needs: Sequence[str]
    settings: Sequence[str] = ()


class PublishedTable(NamedTuple):
    """The current state of an input or output table."""

    rows: DataFrame
    fingerprint: str
    rebuilt: bool = False


def publish(
    run: Run, outputs: Mapping[str, OutputSpec], targets: Iterable[str]
) -> dict[str, PublishedTable]:
    """Refresh the targets and their dependencies. `outputs` must be in topological order.

    A dependency listed in `run.locations` is read as an input, not built, unless it is a target.
    """
    required = set(targets)
    outputs = {
        name: outputs[name]
        for name in outputs
        if name in required or name not in run.locations
    }
    if unknown := required - outputs.keys():
        raise JobError(f"no such outputs: {sorted(unknown)}")
    for name in reversed(outputs):
        if name in required:
            required.update(outputs[name].needs)

    with_session = inheritable_thread_target(run.spark)
    with ThreadPoolExecutor(max_workers=len(required) + 1) as pool:
        futures = {
            t: pool.submit(with_session(_fingerprint_input), run, t)
            for t in required - outputs.keys()
        }
        # Every input must pass schema validation before anything is written.
        for future in futures.values():
            future.result()
        for name, output in outputs.items():
            if name in required:
                dependencies = [futures[dep] for dep in output.needs]
                futures[name] = pool.submit(
                    with_session(_refresh_output), run, name, output, dependencies
                )
        return {name: futures[name].result() for name in outputs if name in required}


def _fingerprint_input(run: Run, table: str) -> PublishedTable:
    """Read an input table and fingerprint it by file names, sizes and modification times."""
    listing = list_files(run.spark, run.locate(table))
    n_files, checksum = listing.agg(count("*"), F.hex(bit_xor(xxhash64("*")))).first()
    return PublishedTable(
        run.read(table), f"{n_files} files, {checksum}, as of {run.as_of or 'now'}"
    )


def _refresh_output(
    run: Run, name: str, output: OutputSpec, needs: Sequence[Future]
) -> PublishedTable:
    upstream = [future.result() for future in needs]
    settings = {setting: getattr(run.settings, setting) for setting in output.settings}
    lineage = {
        "inputs": {
            dep: table.fingerprint for dep, table in zip(output.needs, upstream)
        },
        "settings": settings,
        "version": __version__,
    }
    fingerprint = hashlib.sha256(json.dumps(lineage, default=str).encode()).hexdigest()
    table = VersionedTable(run.spark, run.path(f"study/{name}"))
    is_stale = table.label != fingerprint
    if is_stale:
        extra_args = [SimpleNamespace(**settings)] if settings else []
        table.replace(
            output.build(*[dep.rows for dep in upstream], *extra_args),
            fingerprint,
            lineage,
        )
    return PublishedTable(table.read(), fingerprint, is_stale)
