"""Tests that the panel cells read on every iteration are packed into aligned primitive arrays."""

from shiftgauge.operators import many_effects
from shiftgauge.operators.blocks import CELLS, Block
from tests.support import create_df


def test_pack_columns_keeps_arrays_aligned_across_partitions(spark):
    rows = [(i % 3, i, i / 2) for i in range(60)]
    packed_df = many_effects._pack_columns(
        create_df(spark, rows, "unit int, period int, value double")
    )
    assert (
        dict(packed_df.dtypes)[CELLS] == "struct<period:array<int>,value:array<double>>"
    )
    sliced_cells = packed_df.toArrow().sort_by("unit")[CELLS].combine_chunks()[1:]
    block = Block(sliced_cells)
    cells = zip(block.owner + 1, block["period"], block["value"])
    assert sorted(cells) == sorted(row for row in rows if row[0])
