"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftgauge.plans import (
    average_effects,
    changes,
    cohorts,
    event_studies,
    exposure,
    feeds,
    incremental,
    ingest,
    learning,
    occupations,
    pairs,
    releases,
    reports,
    series,
    study,
    two_way,
)
from shiftgauge.streaming import jobs as streams

_MODULES = (
    study,
    releases,
    reports,
    ingest,
    series,
    pairs,
    occupations,
    exposure,
    feeds,
    incremental,
    changes,
    cohorts,
    two_way,
    event_studies,
    average_effects,
    learning,
    streams,
)

# A job is any function in these modules whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getfullargspec(member).args[:2] == ["spark", "data_dir"]
}
