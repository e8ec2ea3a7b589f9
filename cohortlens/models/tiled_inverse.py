"""The inverse of a positive definite matrix that is too large for one task, by Gauss-Jordan elimination on tiles."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from cohortlens.sources.scratch import materialize


def invert_tiled_matrix(tiles: DataFrame, blocks: int) -> DataFrame:
    """The inverse of a matrix of ``blocks`` × ``blocks`` square tiles: ``row``, ``column`` and raw double ``values``.

    Each block takes one step, in which no task needs more than three tiles at a time.
    """
    row, column = col("row"), col("column")
    tiles = materialize(tiles, "tiles")
    for pivot in range(blocks):
        in_pivot_column = tiles.filter(column == pivot).select(
            "row", col("values").alias("left")
        )
        # The inverse is built in place, in the column that elimination has just used up.
        crossed = tiles.join(in_pivot_column, "row").withColumn(
            "values", when(column != pivot, col("values"))
        )
        divided = _apply_tile_udf(_solve_pivot, "left", "values").alias("values")
        tiles = materialize(
            crossed.filter(row == pivot)
            .repartition("column")
            .select(row, column, divided),
            "tiles",
        )
        if blocks > 1:
            others = crossed.filter(row != pivot).join(
                tiles.select(column, col("values").alias("top")), "column"
            )
            reduced = _apply_tile_udf(_eliminate_tile, "left", "top", "values").alias(
                "values"
            )
            tiles = materialize(
                others.repartition(row, column)
                .select(row, column, reduced)
                .union(tiles),
                "tiles",
            )
    return tiles


def as_matrix(values: pa.Scalar) -> np.ndarray | None:
    """The square matrix in a tile's ``values``."""
    if not values.is_valid:
        return None
    cells = np.frombuffer(values.as_py())
    return cells.reshape(math.isqrt(len(cells)), -1)


def _apply_tile_udf(compute, *columns: str) -> Column:
    def row_by_row(*tiles: pa.Array) -> pa.Array:
        return pa.array(
            [compute(*map(as_matrix, row)).tobytes() for row in zip(*tiles)],
            pa.binary(),
        )

    return arrow_udf(row_by_row, "binary")(*columns)


def _solve_pivot(pivot: np.ndarray, own: np.ndarray | None) -> np.ndarray:
    return np.linalg.inv(pivot) if own is None else np.linalg.solve(pivot, own)


def _eliminate_tile(
    left: np.ndarray, top: np.ndarray, own: np.ndarray | None
) -> np.ndarray:
    return (0 if own is None else own) - left @ top
