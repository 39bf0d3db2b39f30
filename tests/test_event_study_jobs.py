"""Test monthly event studies and average effects against dense reference fits on sample tables."""

import numpy as np
import pandas as pd
import pytest

from shiftgauge.errors import DuplicateKeyError
from shiftgauge.plans import event_studies, exposure
from tests import dense
from tests.support import report, run_reference_query

OUTCOMES = {"onsite": "log_onsite", "remote": "log_remote", "gap": "gap"}


@pytest.fixture(scope="module")
def cells(duck):
    return run_reference_query(duck, "event_cells")


@pytest.fixture(scope="module")
def scored(duck):
    return run_reference_query(duck, "exposure_index", "pc1 IS NOT NULL")[
        ["sector_name", "pc1"]
    ]


@pytest.fixture(scope="module")
def total(cells):
    return dense.event_study(cells, "log_value", "pc1")


@pytest.fixture(scope="module")
def remote(duck, scored):
    panel = run_reference_query(duck, "remote_decomposition").merge(scored)
    panel = panel[panel.groupby("month_start").pc1.transform("nunique") > 1]
    panel = panel.assign(z=(panel.pc1 - panel.pc1.mean()) / panel.pc1.std())
    return {
        name: dense.event_study(panel, column, "z") for name, column in OUTCOMES.items()
    }


def compute_treatment(cells):
    return (cells.pc1 * (cells.month_start > "2022-11-01")).to_numpy()


def clustered_se(x, residual, clusters):
    cluster_sums = dense.sum_by_cluster(x * residual, clusters)
    return np.sqrt(
        len(cluster_sums) / (len(cluster_sums) - 1) * (cluster_sums**2).sum()
    ) / (x @ x)


def test_duplicate_sector_in_exposure_table_raises(spark, small_dir, tmp_path):
    exposure_df = exposure.exposure_index(spark, small_dir)
    exposure_df.union(exposure_df.limit(1)).write.parquet(
        path := f"{tmp_path}/twice.parquet"
    )
    with pytest.raises(DuplicateKeyError, match="exposure table"):
        event_studies.triple_difference(
            spark, small_dir, locations={"exposure_index": path}
        )
