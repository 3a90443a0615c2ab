"""The matrix arithmetic that the regressions run inside tasks.

In chained filling, a block of rows is a matrix of ``values``, whose last column is the constant 1,
and a matrix of flags for the ``gaps`` in the other columns. A set of ``models`` is a matrix whose
row j holds the weights that predict column j.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_BUFFER_ROWS = 100_000


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A writable matrix from a column of equally long lists. Null becomes NaN."""
    return np.array(lists.flatten().to_numpy(zero_copy_only=False)).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The inverse of :func:`to_matrix`."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def products_with_flags(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    """Cross products of the ``values`` with 0 in their gaps, their flags for gaps, and 1."""
    products = np.zeros((2 * width + 1, 2 * width + 1))
    for batch in batches:
        values = to_matrix(batch["values"], width)
        rows = np.column_stack(
            [np.nan_to_num(values), np.isnan(values), np.ones(len(values))]
        )
        products += rows.T @ rows
    return products


def impute_chained(
    values: np.ndarray, gaps: np.ndarray, history: Sequence[np.ndarray]
) -> np.ndarray:
    """Run each set of models in turn, predicting every gap from the row as filled so far."""
    values = values.copy()
    for models in history:
        for j, weights in enumerate(models):
            values[gaps[:, j], j] = values[gaps[:, j]] @ weights
    return values


def condense(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replace the rows that share their gaps by a few rows with the same cross products."""
    values = np.empty((0, width + 1))
    gaps = np.empty((0, width), dtype=bool)
    for batch in batches:
        values = np.vstack([values, to_matrix(batch["values"], width + 1)])
        gaps = np.vstack([gaps, to_matrix(batch["gaps"], width)])
        if len(values) >= _BUFFER_ROWS:
            values, gaps = _qr_reduce_block(values, gaps)
            if len(values) >= _BUFFER_ROWS // 2:
                yield _to_record_batch(values, gaps)
                values, gaps = values[:0], gaps[:0]
    if len(values):
        yield _to_record_batch(*_qr_reduce_block(values, gaps))


def products_after_refill(
    batches: Iterator[pa.RecordBatch], width: int, history: Sequence[np.ndarray]
) -> np.ndarray:
    """A task's sums after all models so far, in one flat array.

    First, for each column, the cross products of the rows in which it was observed. Then, for each
    column, the squared distance by which the last set of models moved its fills.
    """
    products = np.zeros((width, width + 1, width + 1))
    movement = np.zeros(width)
    for batch in batches:
        gaps = to_matrix(batch["gaps"], width)
        before = impute_chained(
            to_matrix(batch["values"], width + 1), gaps, history[:-1]
        )
        after = impute_chained(before, gaps, history[-1:])
        movement += np.square(after - before).sum(axis=0)[:width]
        for j in range(width):
            observed = after[~gaps[:, j]]
            products[j] += observed.T @ observed
    return np.concatenate([products.ravel(), movement])


def _qr_reduce_block(
    values: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The triangular factor R of a QR decomposition has the cross products of its matrix."""
    packed = np.packbits(gaps, axis=1)
    order = np.lexsort(packed.T)
    starts = np.flatnonzero((packed[order][1:] != packed[order][:-1]).any(axis=1)) + 1
    blocks, kept = [], []
    for rows in np.split(order, starts):
        block = values[rows]
        blocks.append(
            np.linalg.qr(block, mode="r") if len(rows) > values.shape[1] else block
        )
        kept.append(rows[: len(blocks[-1])])
    return np.vstack(blocks), gaps[np.concatenate(kept)]


def _to_record_batch(values: np.ndarray, gaps: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"values": to_lists(values), "gaps": to_lists(gaps)})
