"""Tests that sliding-window fits bound memory use by processing pairs in small batches."""

import pyarrow as pa

from shiftgauge.operators import sliding


def test_fit_batches_limits_pairs_per_output_batch():
    def make_series(slope):
        return [{"month": month, "value": float(slope * month)} for month in range(3)]

    def build_full_window(x, y):
        return x[0][-1:], x[1][None], y[1][None]

    slopes = range(2 * sliding.PAIRS_PER_BATCH + 1)
    rows = [
        {"x_id": "x", "y_id": str(b), "x": make_series(1), "y": make_series(b)}
        for b in slopes
    ]
    batches = list(
        sliding._fit_batches(
            build_full_window, iter([pa.RecordBatch.from_pylist(rows)])
        )
    )
    assert max(map(len, batches)) == sliding.PAIRS_PER_BATCH
    assert pa.Table.from_batches(batches)["slope"].to_pylist() == [[b] for b in slopes]
