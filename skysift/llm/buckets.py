"""Hash bucketing to co-locate identical n-grams in a corpus with one n-gram per word.

One Spark row per n-gram would make the shuffle several times larger than the text. Instead, each
chunk of documents pre-aggregates its duplicates and emits one row of arrays per hash bucket.
The bucket count scales with the corpus to keep buckets small, and even a very frequent n-gram is
shuffled at most twice per chunk.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from skysift.llm.hashing import HashGroups, mix64, run_starts
from skysift.llm.rows import total_text_bytes
from skysift.llm.texts import arrow_schema, iter_chunks, release_memory, sanitize_text
from skysift.operators.execution import task_count
from skysift.session import limit_arrow_batch_size

TEXT_BYTES_PER_CHUNK = 2 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
MAX_BUCKETS_PER_TASK = 64

Columns = Mapping[str, np.ndarray]


def bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of buckets for ``n_bytes`` of text, as a multiple of the task count."""
    n_tasks = task_count(spark)
    return n_tasks * (1 + n_bytes // (n_tasks * TEXT_BYTES_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort entries by bucket, and the sorted bucket IDs."""
    buckets = (hashes & 0xFFFFFFFF) * n_buckets >> 32
    order = HashGroups(buckets << 32).order
    return order, buckets[order].astype(np.int32)


def nest_by_key(
    key_col: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Return one row per run of equal ``keys``, collecting each column's values into an array."""
    starts = run_starts(keys)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    arrays = {
        column: pa.ListArray.from_arrays(offsets, columns[column]) for column in columns
    }
    return {key_col: pa.array(keys[starts]), **arrays}


def flat(arrays: pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return pc.list_flatten(arrays).to_numpy()


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by ``bucket``, assigning buckets round-robin to avoid hash partitioning skew."""
    n_partitions = max(task_count(df.sparkSession), n_buckets // MAX_BUCKETS_PER_TASK)
    return df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def compare_in_buckets(
    docs: DataFrame,
    chunk_fn: Callable[[np.ndarray, pa.Array], tuple[Columns, np.ndarray, Columns]],
    bucket_fn: Callable[[pa.Table], Columns],
    finalize_fn: Callable[[pa.Table], pa.Table],
    arrays: str,
    schema: str,
) -> DataFrame:
    """Compare n-grams within and then across chunks, and aggregate the matches per document.

    ``chunk_fn`` takes ascending document IDs and their texts. It returns the chunk's own matches,
    the hashes used to bucket its entries, and those entries. ``bucket_fn`` takes one bucket's
    entries and returns additional matches. All matches are then bucketed by ``doc_ids``, and
    ``finalize_fn`` converts them to rows of ``schema``. ``arrays`` is the DDL for the array columns
    of both entries and matches.
    """
    limit_arrow_batch_size(docs.sparkSession)
    n_buckets = bucket_count(docs.sparkSession, total_text_bytes(docs))
    shuffle_ddl = f"bucket int, is_finding boolean, {arrays}"
    shuffle_schema = arrow_schema(shuffle_ddl)

    def bucketize(columns: Columns, hashes: np.ndarray | None = None) -> pa.RecordBatch:
        order, buckets = assign_buckets(
            mix64(columns["doc_ids"]) if hashes is None else hashes, n_buckets
        )
        rows = nest_by_key(
            "bucket", buckets, **{name: columns[name][order] for name in columns}
        )
        nulls = {
            field.name: pa.nulls(len(rows["bucket"]), field.type)
            for field in shuffle_schema
        }
        is_finding = np.full(len(rows["bucket"]), hashes is None)
        return pa.record_batch(
            nulls | rows | {"is_finding": is_finding}, schema=shuffle_schema
        )

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            for chunk in iter_chunks(batch["text"], TEXT_BYTES_PER_CHUNK):
                doc_ids, texts = batch[chunk].columns
                matches, hashes, entries = chunk_fn(doc_ids.to_numpy(), texts)
                yield from (bucketize(entries, hashes), bucketize(matches))

    def reduce_bucket(table: pa.Table) -> pa.Table:
        release_memory()
        bucket_matches = bucket_fn(table.filter(pc.invert(table["is_finding"])))
        chunk_matches = table.filter(table["is_finding"]).cast(shuffle_schema)
        return pa.Table.from_batches(
            [*chunk_matches.to_batches(), bucketize(bucket_matches)]
        )

    # Sorting also keeps chunk boundaries deterministic across task retries.
    sorted_df = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_text()
    ).sortWithinPartitions("doc_id")
    matches_df = group_by_bucket(
        sorted_df.mapInArrow(map_chunks, shuffle_ddl), n_buckets
    ).applyInArrow(reduce_bucket, shuffle_ddl)
    return group_by_bucket(matches_df, n_buckets).applyInArrow(finalize_fn, schema)
