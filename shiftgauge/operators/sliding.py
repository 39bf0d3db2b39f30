"""Rolling and lagged linear regressions between pairs of series.

A row-based approach would duplicate every month once per window or lag. Instead, each series is
packed into one array, bounded by the number of months, and windows are strided views of it. Each
fit is centred separately, so an outlier cannot reduce the precision of windows that exclude it.
"""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, arrays_zip, inline, lit, nanvl

from shiftgauge.functions.dates import months_since
from shiftgauge.operators.blocks import Block, pack
from shiftgauge.operators.joins import skew_join
from shiftgauge.operators.series import PAIR_KEY
from shiftgauge.session import checkpoint

# Maximum number of frequently paired series to broadcast, at a few kilobytes each.
MAX_BROADCAST_SERIES = 2000

# Limit the pairs a task fits at once, since each pair produces a row of statistics per month.
PAIRS_PER_BATCH = 128

_EPOCH = date(1970, 1, 1)
_FIT_COLUMN_TYPES = {
    "at": "int",
    "n": "long",
    "slope": "double",
    "intercept": "double",
    "r": "double",
}

# _History is a series' (month numbers, values). _Samples is a pair's (labels, x, y), a row per fit.
_History = tuple[np.ndarray, np.ndarray]
_Samples = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_rolling_lines(series: DataFrame, pairs: DataFrame, length: int) -> DataFrame:
    """Regress y on x over the trailing `length` calendar months, for each month in both series."""

    def build_windows(x: _History, y: _History) -> _Samples:
        months = np.intersect1d(x[0], y[0], assume_unique=True)
        first, last = y[0].min(), y[0].max()
        views = (
            sliding_window_view(_to_dense(s, first - length + 1, last), length)
            for s in (x, y)
        )
        return months, *(view[months - first] for view in views)

    fits = _fit_samples(series, pairs, build_windows)
    return fits.withColumn("month_start", add_months(lit(_EPOCH), "at")).drop("at")


def fit_lagged_lines(series: DataFrame, pairs: DataFrame, max_lag: int) -> DataFrame:
    """Regress y on x lagged by `lag_months`, for each lag from `-max_lag` to `max_lag`."""

    def build_lags(x: _History, y: _History) -> _Samples:
        first, last = y[0].min(), y[0].max()
        lagged = sliding_window_view(
            _to_dense(x, first - max_lag, last + max_lag), last - first + 1
        )
        return (
            np.arange(max_lag, -max_lag - 1, -1),
            lagged[:, y[0] - first],
            y[1][None, :],
        )

    return _fit_samples(series, pairs, build_lags).withColumnRenamed("at", "lag_months")


def _fit_samples(
    series: DataFrame,
    pairs: DataFrame,
    samples: Callable[[_History, _History], _Samples],
) -> DataFrame:
    """Fit a line per pair and sample, returning its label `at`, `n`, `slope`, `intercept`, `r`."""
    joined = _with_histories(pairs, series).select(*PAIR_KEY, "x", "y")
    arrays = (
        lit(None).cast(f"array<{dtype}>").alias(name)
        for name, dtype in _FIT_COLUMN_TYPES.items()
    )
    fitted = joined.mapInArrow(
        partial(_fit_batches, samples), joined.select(*PAIR_KEY, *arrays).schema
    )
    exploded = fitted.select(*PAIR_KEY, inline(arrays_zip(*_FIT_COLUMN_TYPES)))
    return exploded.withColumns(
        {name: nanvl(name, lit(None)) for name in ("slope", "intercept", "r")}
    )


def _fit_batches(
    samples: Callable[[_History, _History], _Samples], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAIRS_PER_BATCH):
            pairs = batch.slice(start, PAIRS_PER_BATCH)
            histories = zip(
                _unpack_histories(pairs["x"]), _unpack_histories(pairs["y"])
            )
            fits = [_fit_rowwise_lines(*samples(x, y)) for x, y in histories]
            offsets = np.cumsum([0, *(len(labels) for labels, *_ in fits)])
            arrays = [
                pa.ListArray.from_arrays(offsets, np.concatenate(col))
                for col in zip(*fits)
            ]
            yield pa.record_batch(
                [*pairs.select(PAIR_KEY).columns, *arrays],
                [*PAIR_KEY, *_FIT_COLUMN_TYPES],
            )


def _unpack_histories(packed: pa.ListArray) -> Iterator[_History]:
    block = Block(packed)
    split_indices = np.searchsorted(block.owner, np.arange(1, block.size))
    return zip(
        np.split(block["month"], split_indices), np.split(block["value"], split_indices)
    )


def _with_histories(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Join each pair to its packed series `x` and `y`.

    Uses a skew join because one x is often paired with most ys.
    """
    month = months_since("month_start", _EPOCH).alias("month")
    packed = checkpoint(
        pack(series.dropna(subset="value"), ["series_id"], [month, "value"])
    )
    xs = checkpoint(
        packed.toDF("x_id", "x").join(pairs.groupBy("x_id").count(), "x_id")
    )
    with_y = pairs.join(packed.toDF("y_id", "y"), "y_id").hint("rebalance", *PAIR_KEY)
    return skew_join(with_y, xs, "x_id", "count", limit=MAX_BROADCAST_SERIES)


def _to_dense(history: _History, first_month: int, last_month: int) -> np.ndarray:
    months, values = history
    in_range = (months >= first_month) & (months <= last_month)
    result = np.full(last_month - first_month + 1, np.nan)
    result[months[in_range] - first_month] = values[in_range]
    return result


def _fit_rowwise_lines(
    labels: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit y on x by least squares for each row, skipping positions where either is NaN."""
    x, y = np.broadcast_arrays(x, y)
    valid = ~(np.isnan(x) | np.isnan(y))
    n = valid.sum(axis=1)
    first_valid = valid.argmax(axis=1, keepdims=True)

    def centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the row's first valid value so that a constant row centres to exactly zero.
        reference = np.take_along_axis(values, first_valid, axis=1)
        offsets = np.where(valid, values - reference, 0.0)
        mean_offset = offsets.sum(axis=1, keepdims=True) / n[:, None]
        return (reference + mean_offset)[:, 0], (offsets - mean_offset) * valid

    with np.errstate(all="ignore"):
        (x_mean, dx), (y_mean, dy) = centre(x), centre(y)
        sxx = np.vecdot(dx, dx)
        sxy = np.vecdot(dx, dy)
        syy = np.vecdot(dy, dy)
        slope = sxy / sxx
        r = sxy / (np.sqrt(sxx) * np.sqrt(syy))
        return labels.astype(np.int32), n, slope, y_mean - slope * x_mean, r
