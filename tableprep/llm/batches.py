"""Apply vectorized functions to a text column, slicing batches to bound worker memory.

Texts are never split across slices, so worker memory is proportional to the larger of the slice
size and the longest text.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object once per Python worker, for reuse across its tasks.

    On a cluster the package is already installed. A local session may run from a source checkout,
    so the repository root is added to the workers' ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).parents[2])]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    return sc.broadcast(value)


def apply_batch_udf(
    spark: SparkSession,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text or list column and return its output columns as a struct."""
    spark_schema = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    func_bc = broadcast_to_workers(spark, func)

    @F.arrow_udf(spark_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in _iter_slices(batch, slice_bytes):
                yield _to_record_batch(
                    func_bc.value(batch[rows]), arrow_schema
                ).to_struct_array()

    return process_batches(input_col)


def with_batch_udf_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace columns using :func:`apply_batch_udf`, sending only its input to Python."""
    result = apply_batch_udf(df.sparkSession, input_col, func, schema, slice_bytes)
    return df.withColumns(
        {name: result[name] for name in T.StructType.fromDDL(schema).names}
    )


def flat_map_batches(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each batch slice to any number of output rows.

    ``func`` receives all columns. Slice sizes are based on the first column only.
    """
    spark_schema = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    func_bc = broadcast_to_workers(df.sparkSession, func)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_slices(batch.column(0), slice_bytes):
                yield _to_record_batch(
                    func_bc.value(*batch[rows].columns), arrow_schema
                )

    return df.mapInArrow(process_batches, spark_schema)


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text array's concatenated bytes and offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_values_and_offsets(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a list array's flattened values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def from_values_and_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Build a list array. Inverse of :func:`to_values_and_offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def _iter_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_func(values).fill_null(0).to_numpy() + _ROW_BYTES
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
