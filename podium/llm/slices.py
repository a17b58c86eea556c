"""Apply vectorized functions to a column in size-bounded slices, independent of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SliceFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def map_slices(
    df: DataFrame,
    column: str,
    output_ddl: str,
    transform_factory: Callable[[], SliceFunction],
    keep_column: bool = False,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Replace a string or array ``column`` with the derived columns declared in ``output_ddl``.

    ``transform_factory`` is called once per task and returns the transform, which may keep state between slices.
    A slice holds about ``slice_size`` bytes or elements, or one larger value. Other columns pass through
    unless an output column has the same name.
    """
    result_schema = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    df = df.drop(*result_schema.names)
    column_idx = df.columns.index(column)
    passthrough_indices = [
        i for i in range(len(df.columns)) if keep_column or i != column_idx
    ]
    schema = StructType(
        [df.schema[i] for i in passthrough_indices] + result_schema.fields
    )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            for start, end in bounded_ranges(
                value_lengths(batch[column_idx]), slice_size
            ):
                batch_slice = batch[start:end]
                results = [
                    pa.array(values).cast(dtype)
                    for values, dtype in zip(
                        transform(batch_slice[column_idx]), arrow_types
                    )
                ]
                yield pa.record_batch(
                    [*batch_slice.select(passthrough_indices).columns, *results],
                    schema.names,
                )
            # Arrow's allocator would otherwise retain freed buffers for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    # Spark resolves input columns by name, which fails for names containing a dot.
    return df.toDF(*(f"column_{i}" for i in range(len(df.columns)))).mapInArrow(
        transform_partition, schema
    )


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) ranges, each totalling less than ``limit`` excluding its last element."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def to_python_strings(values: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        (value or b"").decode(errors="replace")
        for value in values.cast(pa.large_binary()).to_pylist()
    ]


def unpack_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
