"""Word-level caching that speeds up tokenization, since most words in a corpus are repeats.

Token ids are packed as 4-byte little-endian integers, the format that trainers memory-map.
"""

import itertools
import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from skysift.errors import MissingInputError
from skysift.llm.texts import texts_to_bytes, bytes_to_texts
from skysift.sources import files

ID_TYPE = np.dtype("<u4")
# Together these limit a worker's memory use to a few hundred megabytes.
MAX_CACHED_WORDS = 450_000
TOKENIZED_BYTES = 1 << 20


class WordCache:
    """Cache of the token ids ``encode`` returns for each word. Its size does not affect results."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def encode(self, words: pa.Array, bounds: np.ndarray) -> pa.Array:
        """Return the packed token ids of each text; consecutive ``bounds`` delimit its words."""
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries: frequent words appear early, so older ones get more hits.
            self._known = dict(
                itertools.islice(self._known.items(), MAX_CACHED_WORDS // 2)
            )
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self._known.get, unique_words)), object)
        is_miss = np.equal(ids, None)
        ids[is_miss] = np.fromiter(self._encode(unique_words[is_miss].tolist()), object)
        self._known.update(zip(unique_words[is_miss], ids[is_miss]))
        data, word_bounds = texts_to_bytes(
            pa.array(ids, pa.large_binary()).take(encoded.indices)
        )
        return bytes_to_texts(data, word_bounds[bounds], pa.binary())


def cache_per_worker[T](
    spark: SparkSession, model: bytes, load: Callable[[bytes], T]
) -> Callable:
    """Broadcast ``model`` and return a getter that caches ``load(model)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_model() -> T:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(broadcast.value["model"])
        return broadcast.value["loaded"]

    return get_model


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from the driver's local disk or any storage accessible to Spark."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    if not files.exists(spark, path):
        raise MissingInputError(f"no tokenizer file at {path}")
    return files.read_bytes(spark, path)


def unpack_ids(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, bounds = texts_to_bytes(packed)
        return pa.ListArray.from_arrays(bounds // ID_TYPE.itemsize, data.view("<i4"))

    return arrow_udf(unpack, "array<int>")(token_ids)
