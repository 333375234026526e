"""Helpers for vectorised text processing, with Arrow batches sliced to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetmetrics.llm.frames import with_struct_fields

SLICE_SIZE = 2 * 2**20


def iter_slices(array: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of at most ``limit`` bytes or list items; an oversized row gets its own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(array).fill_null(0).to_numpy())
    start = 0
    while start < len(array):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Segments may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def prefix_scan(
    items: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan in O(log n) parallel steps (Blelloch, 1990)."""
    prefixes = items.copy()
    if len(items) > 1:
        prefixes[1::2] = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
        prefixes[2::2] = compose(prefixes[1:-1:2], items[2::2])
    return prefixes


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that builds a value once per Python worker and caches it across tasks."""
    # A worker retains its copy of a broadcast variable for the lifetime of the query that uses it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def with_arrow_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    text: Column,
    *extra_columns: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` derives independently for each row.

    ``compute`` takes an Arrow array for ``text`` and for each of ``extra_columns``, and returns one
    sequence per output column. Only those inputs are sent to Python, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_size):
                columns = zip(compute(*batch[row_slice].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = F.struct(
        *(column.alias(f"_{i}") for i, column in enumerate((text, *extra_columns)))
    )
    return with_struct_fields(docs, F.arrow_udf(process_batches, result_type)(inputs))
