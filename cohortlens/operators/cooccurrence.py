"""Task co-occurrence: count the accounts that solved each pair of tasks, without enumerating pairs per account.

The counts are the product X^T X of the account-by-task matrix. Tasks are hashed into blocks, each Spark
partition multiplies its own accounts' rows block by block, and Spark sums the partial products. The block
size bounds the size of each account's list and of each matrix, regardless of the number of tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from cohortlens.operators.joins import lookup
from cohortlens.schemas import LONG, table
from cohortlens.sources.scratch import materialize

TASKS_PER_BLOCK = 2048

_PARTIAL_PRODUCT_SCHEMA = table(tile=LONG, slot_a=LONG, slot_b=LONG, both_solvers=LONG)


@dataclass(frozen=True)
class InteractionMatrix:
    """Sparse, block-partitioned matrix of which accounts solved which tasks.

    ``catalogue`` maps each ``task`` to its ``solvers`` count and its ``slot`` within its ``block``, in task order.
    ``baskets`` holds the solved ``slots`` per ``link`` and ``block``. No block has more than ``width`` slots.
    """

    catalogue: DataFrame
    baskets: DataFrame
    blocks: int
    width: int


def build_interaction_matrix(
    interactions: DataFrame, tasks_per_block: int = TASKS_PER_BLOCK
) -> InteractionMatrix:
    """Build the matrix from distinct ``link`` and ``task`` pairs. The input is read twice, so materialize it first."""
    solver_counts = materialize(
        interactions.groupBy("task").agg(count("*").alias("solvers")), "solvers"
    )
    num_blocks = max(math.ceil(solver_counts.count() / tasks_per_block), 1)
    catalogue = solver_counts.withColumn(
        "block", pmod(xxhash64("task"), lit(num_blocks))
    ).withColumn(
        "slot", row_number().over(Window.partitionBy("block").orderBy("task")) - 1
    )
    width = catalogue.agg(coalesce(F.max("slot"), lit(0)) + 1).first()[0]
    baskets = (
        lookup(
            interactions, catalogue.select("task", "block", "slot"), ["task"], "inner"
        )
        .groupBy("link", "block")
        .agg(collect_list("slot").alias("slots"))
    )
    return InteractionMatrix(
        catalogue, materialize(baskets, "baskets"), num_blocks, width
    )


def count_cooccurrences(matrix: InteractionMatrix) -> DataFrame:
    """Count ``both_solvers`` for each unordered pair of slots, including self-pairs. Zero counts are omitted."""
    left = matrix.baskets.withColumnsRenamed({"block": "block_a", "slots": "slots_a"})
    if matrix.blocks > 1:
        right = matrix.baskets.withColumnsRenamed(
            {"block": "block_b", "slots": "slots_b"}
        )
        tiles = left.join(right, "link").filter(col("block_a") <= col("block_b"))
    else:
        tiles = left.withColumns({"block_b": col("block_a"), "slots_b": col("slots_a")})
    num_blocks, width = matrix.blocks, matrix.width
    partial_products = (
        tiles.select(
            (col("block_a") * num_blocks + col("block_b")).alias("tile"),
            "slots_a",
            "slots_b",
        )
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: _multiply_tiles(batches, num_blocks, width),
            _PARTIAL_PRODUCT_SCHEMA,
        )
    )
    block_a = floor(col("tile") / num_blocks)
    block_b = col("tile") % num_blocks
    return partial_products.groupBy(
        block_a.alias("block_a"), "slot_a", block_b.alias("block_b"), "slot_b"
    ).agg(F.sum("both_solvers").alias("both_solvers"))


def to_multi_hot(slots: pa.Array, width: int) -> np.ndarray:
    """Encode lists of slots as the rows of a multi-hot matrix."""
    encoded = np.zeros((len(slots), width), dtype=np.float32)
    encoded[
        pc.list_parent_indices(slots).to_numpy(), pc.list_flatten(slots).to_numpy()
    ] = 1
    return encoded


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], num_blocks: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of each tile's product.

    Rows arrive sorted by tile, so only one product is in memory at a time.
    """
    chunks = (
        (tile.as_py(), batch.filter(pc.equal(batch["tile"], tile)))
        for batch in batches
        for tile in pc.unique(batch["tile"])
    )
    for tile, tile_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        product = np.zeros((width, width), dtype=np.int64)
        for _, rows in tile_chunks:
            # float32 is exact for integers up to 16 million, far more than the number of rows in a batch.
            product += (
                to_multi_hot(rows["slots_a"], width).T
                @ to_multi_hot(rows["slots_b"], width)
            ).astype(int)
        block_a, block_b = divmod(tile, num_blocks)
        indices = np.nonzero(np.triu(product) if block_a == block_b else product)
        columns = [np.full(len(indices[0]), tile), *indices, product[indices]]
        yield pa.record_batch(columns, names=_PARTIAL_PRODUCT_SCHEMA.names)
