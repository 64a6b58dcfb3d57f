"""Utilities for running NumPy code on the Arrow batches of a DataFrame."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bricktape.llm.arrays import lengths_to_offsets, run_offsets, iter_batch_ranges
from bricktape.llm.corpus import quoted_columns, text_or_empty
from bricktape.storage import files
from bricktape.storage.scratch import create_temp_dir

# Bytes of text, or list elements, processed per slice. Working memory is a small multiple of this.
SLICE_SIZE = 2 << 20

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so it only needs to be installed on the driver."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = files.join(
        create_temp_dir(spark, "code"), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    files.create_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def replace_column(
    df: DataFrame,
    input_col: str,
    transform: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace a text column with the ``output_ddl`` columns that ``transform`` computes per row.

    ``transform`` receives slices of bounded size, without nulls. Existing columns with the same
    name as an output column are dropped.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_df = df.drop(input_col, *output_schema.names)
    # Use positional aliases, since mapInArrow doesn't support every valid column name.
    aliases = [f"_{i}" for i in range(len(passthrough_df.columns))]
    input_df = df.select(
        *quoted_columns(passthrough_df), text_or_empty(input_col)
    ).toDF(*aliases, "source")

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source"):
            *passthrough, texts = batch.columns
            yield pa.record_batch(
                [*passthrough, *transform(texts)],
                names=[*aliases, *output_schema.names],
            )

    result_df = input_df.mapInArrow(
        transform_batches, StructType([*input_df.schema[:-1], *output_schema])
    )
    return result_df.toDF(*passthrough_df.columns, *output_schema.names)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column_name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the given column's size is at most about ``SLICE_SIZE`` per slice."""
    for batch in batches:
        for start, end in iter_batch_ranges(
            lengths_to_offsets(value_lengths(batch[column_name])), SLICE_SIZE
        ):
            yield batch.slice(start, end - start)


def value_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each text or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return np.asarray(length_fn(column).fill_null(0), np.int64)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack_by_destination(
    destination_col: str, destinations: np.ndarray, **columns: np.ndarray | int
) -> pa.Table:
    """Pack records, already sorted by destination, into one row of lists per destination.

    A shuffle costs far more per row than per byte, so small records are batched. A column
    passed as a scalar, such as the sender, is stored as a single value in every row.
    """
    offsets = run_offsets(destinations)
    packed = {
        name: (
            list_array(column, offsets)
            if np.ndim(column)
            else np.full(len(offsets) - 1, column)
        )
        for name, column in columns.items()
    }
    return pa.table({destination_col: destinations[offsets[:-1]], **packed})
