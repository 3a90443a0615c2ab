"""Ridge regression from a Gram matrix that is computed per partition and summed in Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tableprep.models import kernels

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

_RIDGE_PENALTY = 1e-3


def add_up(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``kernel`` to each partition and return the element-wise sum of the resulting arrays.

    Elements are summed in a shuffle, so the data collected does not grow with the partition count.
    """

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"cell": np.arange(size), "amount": kernel(batches).ravel()}
        )

    sums_df = (
        df.mapInArrow(run_kernel, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    indices, totals = sums_df.toArrow().columns
    return np.bincount(indices.to_numpy(), totals.to_numpy(), minlength=size)


def solve_ridge(gram: np.ndarray, target: int) -> np.ndarray:
    """Solve for the weights that predict column ``target`` from the others. Its own weight is 0.

    The last column must be the constant 1. Its weight, the intercept, is not penalized.
    """
    predictors = np.delete(np.arange(len(gram)), target)
    penalty = np.full(len(predictors), _RIDGE_PENALTY * gram[-1, -1])
    penalty[-1] = 0
    regularized_gram = gram[np.ix_(predictors, predictors)] + np.diag(penalty)
    return np.insert(
        np.linalg.solve(regularized_gram, gram[predictors, target]), target, 0.0
    )
