"""Entity and period fixed effects for panels with thousands of periods, such as calendar days.

The period-by-period matrix is too large to build in every task, so the system is solved with the
matrix-free conjugate gradient method. Each matrix-vector product is one pass over the packed
entities without shuffling cells, and only vectors with one element per period are collected.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    struct,
)

from shiftgauge.errors import NotConvergedError
from shiftgauge.operators.blocks import CELLS, Block, sum_blocks
from shiftgauge.operators.bundles import bundle_rows
from shiftgauge.session import checkpoint


class AdditiveFit(NamedTuple):
    """The cells with a `fitted` column, and the solver's iteration count."""

    cells: DataFrame
    iterations: int


def fit_additive_effects(
    cells: DataFrame,
    entity: str,
    period: str,
    value: str,
    weight: str,
    tolerance: float = 1e-10,
    max_iterations: int = 2000,
) -> AdditiveFit:
    """Fit `value` as an entity effect plus a period effect by weighted least squares.

    `period` must be an integer column. The solver stops when every period's absolute mean residual
    is at most `tolerance` times the within-entity standard deviation of `value`.
    """
    names = {period: "period", value: "value", weight: "weight"}
    packed = checkpoint(
        _pack_columns(cells.select(entity, *names).toDF(entity, *names.values()))
    )
    distinct_periods = packed.select(explode(f"{CELLS}.period")).distinct().toArrow()
    periods = np.sort(distinct_periods.column(0).to_numpy())
    effects, iterations = _conjugate_gradients(
        packed, periods, tolerance, max_iterations
    )

    schema = packed.withColumn("fitted", lit(None).cast("array<double>")).schema
    fitted = (
        packed.mapInArrow(partial(_with_fitted, periods, effects), schema)
        .select(entity, f"{CELLS}.*", "fitted")
        .select(entity, inline(arrays_zip(*names.values(), "fitted")))
    )
    return AdditiveFit(fitted.toDF(entity, *names, "fitted"), iterations)


def _pack_columns(cells: DataFrame) -> DataFrame:
    """Group by the first column and collect the remaining columns into a struct of arrays.

    Every iteration scans the result, and this layout takes half the space of an array of structs.
    """
    entity, *columns = cells.columns
    chunks = collect_list(struct(*columns)).alias(CELLS)
    flattened = [flatten(f"{CELLS}.{name}").alias(name) for name in columns]
    entities = bundle_rows(cells, [entity]).groupBy(entity).agg(chunks)
    return entities.select(entity, struct(*flattened).alias(CELLS))


def _with_fitted(
    periods: np.ndarray, effects: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block = Block(batch[CELLS])
        effect = effects[_positions(periods, block)]
        weight = block["weight"]
        entity_effects = block.totals(
            weight * (block["value"] - effect)
        ) / block.totals(weight)
        offsets = np.searchsorted(block.owner, np.arange(block.size + 1))
        fitted = pa.ListArray.from_arrays(offsets, effect + entity_effects[block.owner])
        yield pa.record_batch([*batch.columns, fitted], [*batch.schema.names, "fitted"])


def _conjugate_gradients(
    packed: DataFrame, periods: np.ndarray, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, int]:
    """Return the period effects and iteration count, using period weights as the preconditioner."""
    shape = (len(periods),)
    initial_sums = sum_blocks(
        packed,
        partial(_right_side, periods),
        {"residual": shape, "weight": shape, "squares": ()},
    )
    residual = initial_sums["residual"]
    weight = initial_sums["weight"]
    threshold = tolerance * np.sqrt(initial_sums["squares"] / max(weight.sum(), 1e-300))

    effects = np.zeros(shape)
    direction = np.zeros(shape)
    prev_norm_sq = 1.0
    for iteration in range(max_iterations + 1):
        mean_residual = residual / weight
        if np.isfinite(threshold) and np.all(np.abs(mean_residual) <= threshold):
            return effects, iteration
        norm_sq = residual @ mean_residual
        if not np.isfinite(norm_sq):
            break
        direction = mean_residual + norm_sq / prev_norm_sq * direction
        matvec = sum_blocks(
            packed,
            partial(_matrix_vector_product, periods, direction),
            {"image": shape},
        )["image"]
        step = norm_sq / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        prev_norm_sq = norm_sq
    raise NotConvergedError(f"the effects did not converge in {iteration} iterations")


def _positions(periods: np.ndarray, block: Block) -> np.ndarray:
    """Return each cell's index in sorted `periods`, via a lookup table if the range is small."""
    cell_periods = block["period"]
    first = int(periods[0])
    last = int(periods[-1])
    if last - first >= len(cell_periods):
        return np.searchsorted(periods, cell_periods)
    return np.searchsorted(periods, np.arange(first, last + 1))[
        cell_periods.astype(np.int64) - first
    ]


def _demean(block: Block, values: np.ndarray) -> np.ndarray:
    """Subtract each entity's weighted mean. Values constant within an entity become exactly 0."""
    shifted = (
        values
        - values[np.searchsorted(block.owner, np.arange(block.size))][block.owner]
    )
    weight = block["weight"]
    return (
        shifted - (block.totals(weight * shifted) / block.totals(weight))[block.owner]
    )


def _right_side(periods: np.ndarray, block: Block) -> dict[str, np.ndarray]:
    idx = _positions(periods, block)
    weight = block["weight"]
    centred = _demean(block, block["value"])
    return {
        "residual": np.bincount(idx, weight * centred, len(periods)),
        "weight": np.bincount(idx, weight, len(periods)),
        "squares": weight @ centred**2,
    }


def _matrix_vector_product(
    periods: np.ndarray, vector: np.ndarray, block: Block
) -> dict[str, np.ndarray]:
    idx = _positions(periods, block)
    return {
        "image": np.bincount(
            idx, block["weight"] * _demean(block, vector[idx]), len(periods)
        )
    }
