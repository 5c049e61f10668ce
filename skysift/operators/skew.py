"""Skew handling for joins and groupings in which one key holds a large share of the rows.

Salting and group splitting work alike: the rows of a large group are assigned to salt buckets by
a hash of their id, and the matching rows on the other side are replicated to every bucket.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skysift.operators.execution import (
    broadcast_if_local,
    broadcast_if_small,
    estimated_bytes,
    materialize_summary,
    task_count,
)

# Skip hot key detection for tables small enough for a single task.
MIN_SKEWED_BYTES = 16 << 20
# Salt buckets are hash-partitioned, so each must be smaller than a task's load to balance well.
SALT_BUCKETS_PER_TASK = 4
SAMPLED_ROWS_PER_BUCKET = 100

_LEFT_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    how: str = "inner",
    right_id: str | None = None,
) -> DataFrame:
    """Equi-join on ``key``, salting each hot left key to spread its rows across tasks.

    ``left_id`` identifies the left rows within a key, and ``how`` is an inner or left-sided join.
    With ``right_id``, an inner join also salts the keys that are hot on the right.
    """
    if how not in (("inner",) if right_id else _LEFT_SIDED_JOINS):
        raise ValueError(f"a '{how}' join would repeat the copied rows")
    right_hot_keys = find_hot_keys(right, key) if right_id else None
    salt_cols = []
    if (left_hot_keys := find_hot_keys(left, key)) is not None:
        left, right = salt_keys(left, right, key, left_hot_keys, left_id, "left_salt")
        salt_cols.append("left_salt")
    if right_hot_keys is not None:
        right, left = salt_keys(
            right, left, key, right_hot_keys, right_id, "right_salt"
        )
        salt_cols.append("right_salt")
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a narrow, usually small lookup table: broadcast if small, otherwise salt."""
    lookup_df = materialize_summary(lookup_df)
    if lookup_df.isLocal():
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, row_id, "left")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys too frequent for one task, or None if there are none.

    ``n_shares`` is the number of salt buckets for each key. Frequencies are estimated from a
    sample of the key column, so only that sample is shuffled.
    """
    if estimated_bytes(df) < MIN_SKEWED_BYTES:
        return None
    keys_df = df.select(key).dropna()
    bucket_size = max(
        1.0, keys_df.count() / (SALT_BUCKETS_PER_TASK * task_count(df.sparkSession))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_BUCKET / bucket_size)
    n_buckets = ceil(count("*") / (fraction * bucket_size)).alias("n_shares")
    hot_keys = materialize_summary(
        keys_df.sample(fraction, seed=0)
        .groupBy(key)
        .agg(n_buckets)
        .filter("n_shares > 1")
    )
    return None if hot_keys.isEmpty() else broadcast_if_local(hot_keys)


def salt_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    row_id: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both join sides; it is 0 except for keys from :func:`find_hot_keys`."""
    if hot_keys is None:
        return skewed_df.withColumn(salt_col, lit(0)), other_df.withColumn(
            salt_col, lit(0)
        )
    return _add_salt_column(skewed_df, other_df, hot_keys, [key], row_id, salt_col)


def split_large_groups(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    max_rows: int,
    chunk: str = "chunk",
) -> tuple[DataFrame, DataFrame]:
    """Add a ``chunk`` column to both sides of a cogroup to limit group sizes in ``skewed_df``.

    Groups larger than ``max_rows`` are hashed into chunks of about that size, and the matching
    rows of ``other_df`` are replicated to each chunk.
    """
    chunk_counts_df = skewed_df.groupBy(*keys).agg(
        ceil(count("*") / max_rows).alias("n_shares")
    )
    large_groups_df = broadcast_if_small(chunk_counts_df.filter("n_shares > 1"))
    return _add_salt_column(skewed_df, other_df, large_groups_df, keys, row_id, chunk)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle. Works on streams.

    Streaming ``dropDuplicates`` has no map-side step and sends all copies of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, for compute-heavy work on little data.

    Adaptive query execution would otherwise coalesce the partitions.
    """
    return df.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)


def _add_salt_column(
    skewed_df: DataFrame,
    other_df: DataFrame,
    large_groups_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(large_groups_df, list(keys), "left")
            .withColumn(salt_col, salt)
            .drop("n_shares")
        )

    n_buckets = coalesce("n_shares", lit(1))
    return (
        with_salt(skewed_df, pmod(xxhash64(lit(salt_col), row_id), n_buckets)),
        with_salt(other_df, explode(sequence(lit(0), n_buckets - 1))),
    )
