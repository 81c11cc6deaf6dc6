"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linepulse.functions.columns import with_column_evaluated_once
from linepulse.llm.frames import temp_column_name

SLICE_BYTES = 2**20

# Maps a slice of texts, plus any extra inputs, to one array or list per output column.
BatchFunction = Callable[..., Iterable]


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(col(column).cast("string"))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most ``SLICE_BYTES``; a longer text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start, byte_offset = 0, 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, byte_offset + SLICE_BYTES, "right")),
        )
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]


def release_memory_after[T](results: Iterator[T]) -> Iterator[T]:
    """Yield a task's results, then release unused memory to the operating system.

    Spark reuses Python workers across tasks, so idle workers would otherwise hold peak memory.
    """
    yield from results
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_results(
    df: DataFrame,
    text_column: str,
    make_batch_fn: Callable[[], BatchFunction],
    ddl: str,
    *extra_inputs: Column,
) -> DataFrame:
    """Add or replace the columns declared in ``ddl`` by applying a batch function to the text.

    ``make_batch_fn`` runs once per task and returns the batch function. Only the text and
    ``extra_inputs`` are serialized to the Python worker.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            inputs = batch.flatten()
            for row_slice in iter_slices(inputs[0]):
                outputs = batch_fn(*(values[row_slice] for values in inputs))
                arrays = [
                    pa.array(x, field.type)
                    for x, field in zip(outputs, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def text_results_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(process_batches(batches))

    result_column = temp_column_name("results")
    df = with_column_evaluated_once(
        df,
        result_column,
        text_results_udf(struct(sanitize_utf8(text_column), *extra_inputs)),
    )
    return df.withColumns(
        {name: col(result_column)[name] for name in schema.names}
    ).drop(result_column)


def flat_map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``batch_fn`` over a DataFrame with a ``text`` column, one slice at a time."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    fields = pa.schema(list(to_arrow_type(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                outputs = batch_fn(batch[row_slice])
                arrays = [
                    pa.array(x, field.type)
                    for x, field in zip(outputs, fields, strict=True)
                ]
                yield pa.record_batch(arrays, schema=fields)

    return df.mapInArrow(
        lambda batches: release_memory_after(process_batches(batches)), schema
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
