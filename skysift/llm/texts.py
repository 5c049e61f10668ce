"""Utilities for processing text in size-bounded Arrow chunks, with words stored as byte offsets."""

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skysift.llm.hashing import hash_spans, mix64, concat_ranges
from skysift.session import limit_arrow_batch_size

# Per-document work is fastest in chunks that fit in the CPU cache. Work that is shared across the
# documents of a chunk, such as pre-aggregating before a shuffle, benefits from larger chunks.
SMALL_CHUNK_BYTES = 1 << 19
LARGE_CHUNK_BYTES = 1 << 22


def release_memory() -> None:
    """Release unused allocator memory so that peak usage does not accumulate in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sanitize_text(text_col: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit("")).alias(
        text_col
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Iterate over slices of whole texts, each at most ``chunk_bytes`` plus one text in size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    bounds = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise(bounds))


def chunked_udf(
    func: Callable[..., Mapping], schema: str, chunk_bytes: int = SMALL_CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps column chunks (text first) to struct fields."""
    limit_arrow_batch_size(SparkSession.active())
    output_schema = arrow_schema(schema)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        release_memory()
        batches = [
            pa.record_batch(
                func(*(column[rows] for column in columns)), schema=output_schema
            )
            for rows in iter_chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(apply_in_chunks, StructType.fromDDL(schema))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_texts(
    data: np.ndarray, bounds: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(bounds) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


class Words:
    """The whitespace-delimited words of a chunk of texts, indexed consecutively across the chunk.

    ``data`` holds the newline-terminated texts, delimited by the ``text_bounds`` offsets.
    ``starts`` and ``ends`` are the byte offsets of each word. Text ``t`` has ``counts[t]`` words
    starting at word index ``bounds[t]``, and ``owners`` maps each word to the index of its text.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.text_bounds = texts_to_bytes(terminated)
        is_whitespace = (self.data == 32) | (self.data - 9 < 5)
        self._edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, word_idx: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        return bytes_to_texts(self.data, np.append(self._edges, len(self.data))).take(
            2 * word_idx
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def per_text(
        self, text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count items by text index, or sum their ``weights`` if given."""
        return np.bincount(text_idx, weights, len(self.counts)).astype(np.int64)

    def within_text(self, hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Salt hashes with their text index so that they only match within the same text."""
        return hashes + mix64(np.arange(len(self.counts)))[text_idx]

    def continuation_bytes(self) -> np.ndarray:
        """Return the offsets of UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)
