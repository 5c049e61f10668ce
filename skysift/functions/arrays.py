"""Convert array columns between Arrow and NumPy without creating a Python object per value."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a batch of images and its intermediate arrays to fit in the CPU cache.
IMAGE_BATCH_SIZE = 16


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length arrays or packed/compressed vectors as matrix rows; nulls become NaN."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return _unpack_vectors(column)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def compress(matrix: np.ndarray) -> pa.Array:
    """Compress each row into a binary vector to reduce the data Spark sorts, buffers and transfers.

    The format is a one-byte header length, the uncompressed size, and a Zstandard frame. The header
    is padded to make the total length odd, which distinguishes it from raw float32 bytes.
    """
    codec, compressed = pa.Codec("zstd"), []
    for row in np.ascontiguousarray(matrix, "<f4"):
        frame = codec.compress(row.tobytes(), asbytes=True)
        header_size = 5 + len(frame) % 2
        compressed.append(
            bytes([header_size]) + row.nbytes.to_bytes(header_size - 1) + frame
        )
    return pa.array(compressed, pa.binary())


def _unpack_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    codec = pa.Codec("zstd")
    matrix = np.empty((0, 0), "<f4")
    for i, vector in enumerate(column):
        data = vector.as_py()
        if len(data) % 2:
            data = codec.decompress(data[data[0] :], int.from_bytes(data[1 : data[0]]))
        if not i:
            matrix = np.empty((len(column), len(data) // 4), "<f4")
        matrix[i] = np.frombuffer(data, "<f4")
    return matrix


def unnest(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten an array column, returning the parent row indices and the elements."""
    return np.repeat(np.arange(len(column)), column.value_lengths()), column.flatten()


def to_arrow_array(values: np.ndarray | Sequence, dtype: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array of ``dtype``; matrix rows become lists or packed vectors."""
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
    if not isinstance(values, np.ndarray) or values.ndim == 1:
        return pa.array(values, dtype)
    if pa.types.is_binary(dtype):
        return pa.array(
            [row.tobytes() for row in np.ascontiguousarray(values, "<f4")], dtype
        )
    flat_values = np.ascontiguousarray(
        values, dtype.value_type.to_pandas_dtype()
    ).ravel()
    offsets = np.arange(len(values) + 1, dtype=np.int32) * int(
        np.prod(values.shape[1:])
    )
    return pa.ListArray.from_arrays(offsets, flat_values, dtype)


def to_record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from columns accepted by :func:`to_arrow_array`."""
    return pa.record_batch(
        [to_arrow_array(columns[f.name], f.type) for f in schema], names=schema.names
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Mapping[str, object]]],
    schema: StructType | str,
    batch_size: int = IMAGE_BATCH_SIZE,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches; ``func`` yields dictionaries of output columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                for columns in func(batch.slice(start, batch_size)):
                    yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def extend_schema(
    df: DataFrame, keep_cols: Sequence[str], extra_ddl: str
) -> StructType:
    """Return a schema of ``keep_cols`` from ``df`` followed by the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(extra_ddl)]
    )
