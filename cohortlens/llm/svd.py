"""Randomised SVD of a tall sparse matrix whose rows stay distributed.

Uses subspace iteration on the Gram matrix A^T A (Halko, Martinsson and Tropp, "Finding Structure with Randomness",
2011). Only matrices of size columns x rank are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

OVERSAMPLING, POWER_STEPS = 16, 2
ROWS_PER_TASK, COLUMNS_PER_STRIPE = 4096, 512

# Every task shuffles a columns x rank partial product, so the task count scales with the cluster, not the matrix.
TASKS_PER_CORE = 2

# Multiplication gathers dense vectors for about this many entries at a time so that they fit in the CPU cache.
MAX_GATHERED_ENTRIES = 1024

MatrixEntriesFn = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def randomized_svd(
    rows: DataFrame,
    columns: int,
    rank: int,
    seed: int = 0,
    entries: MatrixEntriesFn = lambda batch: [batch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest singular values and their right singular vectors as a ``columns`` x ``rank`` matrix.

    Each row holds its entries in ``terms`` (column indices) and ``weights``; entries for the same column are summed.
    ``rows`` is scanned once per iteration, so pass a materialised DataFrame. If it has a different schema, pass an
    ``entries`` function that converts each record batch.
    """
    max_tasks = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.coalesce(
        min(max(1, math.ceil(rows.count() / ROWS_PER_TASK)), max_tasks)
    )
    sketch = np.random.default_rng(seed).standard_normal(
        (columns, min(rank + OVERSAMPLING, columns))
    )
    for _ in range(POWER_STEPS + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_by_gram_matrix(rows, entries, basis.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(eigenvalues[top_indices].clip(0)),
        basis @ eigenvectors[:, top_indices],
    )


def _multiply_by_gram_matrix(
    rows: DataFrame, entries: MatrixEntriesFn, basis: np.ndarray
) -> np.ndarray:
    """Compute A^T A times ``basis``. Each partition produces a partial product, and these are summed by stripe."""
    columns, width = basis.shape

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for chunk in (chunk for batch in batches for chunk in entries(batch)):
            lengths = chunk["terms"].value_lengths().to_numpy()
            terms = (
                chunk["terms"].flatten().to_numpy().astype(np.min_scalar_type(columns))
            )
            weights = chunk["weights"].flatten().to_numpy().astype(np.float32)
            projected = _sparse_dense_matmul(lengths, terms, weights, basis)
            column_order = np.argsort(terms, kind="stable")
            row_ids = np.repeat(np.arange(len(chunk)), lengths).take(column_order)
            product += _sparse_dense_matmul(
                np.bincount(terms, minlength=columns),
                row_ids,
                weights.take(column_order),
                projected,
            )
        stripes = range(0, columns, COLUMNS_PER_STRIPE)
        values = [
            product[start : start + COLUMNS_PER_STRIPE].tobytes() for start in stripes
        ]
        yield pa.record_batch({"stripe": list(stripes), "values": values})

    schema = "stripe long, values binary"
    sums = (
        rows.mapInArrow(multiply_partition, schema)
        .groupBy("stripe")
        .applyInArrow(_sum_stripes, schema)
        .collect()
    )
    return np.concatenate(
        [np.frombuffer(values) for _, values in sorted(sums)]
    ).reshape(columns, width)


def _sparse_dense_matmul(
    lengths: np.ndarray, places: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix, given as row ``lengths``, column indices (``places``) and ``weights``, by ``dense``."""
    product = np.zeros((len(lengths), dense.shape[1]), dense.dtype)
    starts = np.cumsum(lengths) - lengths
    rows_by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
    unique_lengths, group_starts = np.unique(lengths[rows_by_length], return_index=True)
    # Batch rows of equal length together so that no padding is needed.
    for length, row_ids in zip(
        unique_lengths.tolist(), np.split(rows_by_length, group_starts[1:])
    ):
        entry_ids, chunk_size = starts[row_ids, None] + np.arange(length), max(
            MAX_GATHERED_ENTRIES // length, 1
        )
        row_weights = weights.take(entry_ids)[:, None]
        column_ids = places.take(entry_ids)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(row_ids), chunk_size)
        ):
            product[row_ids[chunk]] = (
                row_weights[chunk] @ dense.take(column_ids[chunk], axis=0)
            )[:, 0]
    return product


def _sum_stripes(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(values.as_buffer()) for values in parts["values"])
    return pa.table({"stripe": parts["stripe"][:1], "values": [total.tobytes()]})
