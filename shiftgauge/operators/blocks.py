"""Distributed matrix sums over panel data, partitioned by Spark and computed per batch in NumPy.

Estimators with period effects need a sum over entities for every pair of periods. A self-join
would emit a row for each pair. Packing each entity's periods into one row allows a matrix product
to be used instead, so each task outputs only totals whose size depends on the number of periods.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

CELLS = "cells"


def pack(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Group by `keys` and collect `columns` into an array of structs, one per cell.

    Aggregate `df` to calendar periods first so the array size stays bounded even for hot keys.
    """
    return df.groupBy(*keys).agg(collect_list(struct(*columns)).alias(CELLS))


class Block:
    """A batch of packed entities as flat arrays, with `owner` mapping each cell to its entity.

    Each entity's cells are either an array of structs or a struct of equal-length arrays.
    """

    def __init__(self, packed: pa.ListArray | pa.StructArray) -> None:
        if pa.types.is_struct(packed.type):
            columns = [list_array.flatten() for list_array in packed.flatten()]
            self._cells = pa.StructArray.from_arrays(
                columns, [field.name for field in packed.type]
            )
            packed = packed.field(0)
        else:
            self._cells = packed.flatten()
        self.size = len(packed)
        self.owner = np.repeat(np.arange(self.size), packed.value_lengths().to_numpy())

    def __getitem__(self, column: str) -> np.ndarray:
        return self._cells.field(column).to_numpy(zero_copy_only=False)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-cell `values` by entity."""
        return np.bincount(self.owner, values, self.size)

    def matrix(
        self, positions: np.ndarray, values: np.ndarray, width: int
    ) -> np.ndarray:
        """Sum per-cell `values` into an entity-by-position matrix."""
        flat = np.bincount(self.owner * width + positions, values, self.size * width)
        return flat.reshape(self.size, width)

    def repack(self, columns: Mapping[str, np.ndarray | pa.Array]) -> pa.ListArray:
        """Pack new per-cell `columns` using this block's entity grouping."""
        offsets = np.searchsorted(self.owner, np.arange(self.size + 1))
        cells = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(offsets, cells)


def to_nested_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with the first axis as rows and the rest as nested lists."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(np.arange(0, len(column) + 1, width), column)
    return column


Kernel = Callable[[Block], Mapping[str, np.ndarray | float]]


def sum_blocks(
    packed_df: DataFrame, kernel: Kernel, shapes: Mapping[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Apply `kernel` to each block and sum the named arrays it returns.

    Spark sums the per-task totals element-wise, so the amount of data collected to the driver
    depends on `shapes` rather than on the number of entities or partitions.
    """
    end_offsets = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
    entries = (
        packed_df.select(CELLS)
        .mapInArrow(
            partial(_task_totals, kernel, list(shapes)), "slot long, value double"
        )
        .groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    flat = np.zeros(end_offsets[-1])
    flat[entries["slot"].to_numpy()] = entries["value"].to_numpy()
    arrays = np.split(flat, end_offsets[:-1])
    return {name: array.reshape(shapes[name]) for name, array in zip(shapes, arrays)}


def _task_totals(
    kernel: Kernel, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1)
    for batch in batches:
        if batch.num_rows:
            arrays = kernel(Block(batch[CELLS]))
            total = total + np.concatenate([np.ravel(arrays[name]) for name in names])
    nonzero_indices = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict(
        {"slot": nonzero_indices, "value": total[nonzero_indices]}
    )
