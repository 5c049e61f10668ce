"""Deduplication, top-k selection and row numbering without shuffling a whole group to one task.

A window over a class, or over the whole table, is sorted in a single task. This module instead
splits the sort order into buckets: rows are numbered within their bucket, and a small table of
bucket sizes provides each bucket's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from skysift.functions.draws import random_key
from skysift.operators.execution import broadcast_if_small, materialize, task_count

BUCKETS_PER_TASK = 4
# Spark's built-in top-k finishes in a single task, so it is only used up to this many rows.
MAX_TOP_K_ROWS = 100_000


def first_per_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order``.

    Partial aggregation reduces duplicates before the shuffle.
    """
    return _pick_per_key(df, key, order, min_by)


def last_per_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order``."""
    return _pick_per_key(df, key, order, max_by)


def _pick_per_key(df: DataFrame, key: str, order: Sequence[str], agg_func) -> DataFrame:
    payload = expr(f"struct({', '.join(name for name in df.columns if name != key)})")
    agg_df = df.groupBy(key).agg(agg_func(payload, struct(*order)).alias("picked"))
    return agg_df.selectExpr(
        *(name if name == key else f"picked.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition first, so only ``k`` rows per group and
    partition are shuffled. This optimisation has a threshold, and a larger ``k`` is rejected.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(threshold_key)):
        raise ValueError(f"{k} rows per group is above {threshold_key}")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_random_position(
    df: DataFrame,
    id_cols: Sequence[str],
    group_cols: Sequence[str],
    seed: int,
    purpose: str,
) -> DataFrame:
    """Add each row's zero-based ``position`` in a random order of its group, and ``group_rows``."""
    sort_key = random_key(seed, purpose, *id_cols)
    bucketed_df = with_random_buckets(df, sort_key)
    return with_position_from_spans(
        bucketed_df,
        bucket_spans(bucketed_df, group_cols),
        [sort_key, *id_cols],
        group_cols,
    )


def with_sorted_position(df: DataFrame, *order: str) -> DataFrame:
    """Add each row's zero-based ``position`` by the ``order`` columns, which form a unique key.

    The buckets are the range partitions of the sort. The sorted data is materialised before
    they are counted, since recomputing it could sample different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "bucket": spark_partition_id(),
                "inside": monotonically_increasing_id() % 2**33,
            }
        )
    )
    offsets_df = bucket_spans(sorted_df, []).select("bucket", "rows_before")
    return sorted_df.join(broadcast_if_small(offsets_df), "bucket").select(
        *df.columns, (col("rows_before") + col("inside")).alias("position")
    )


def first_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, which must be a unique key. Scales to any ``n``."""
    if n < 0:
        raise ValueError(f"a limit cannot be {n}")
    if n <= MAX_TOP_K_ROWS:
        return df.orderBy(*order).limit(n)
    return with_sorted_position(df, *order).filter(col("position") < n).drop("position")


def first_wide_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """Like :func:`first_rows`, for a wide table with no nulls in the ``order`` columns.

    An upper bound is computed from the sort columns alone and pushed down to the scans, so the
    remaining columns of rows beyond it are neither joined nor sorted.
    """
    (upper_bound,) = (
        first_rows(df.select(*order), n, *order).agg(F.max(order[0])).first()
    )
    return first_rows(df.filter(col(order[0]) <= upper_bound), n, *order)


def with_random_buckets(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add an order-preserving ``bucket`` from the leading bits of a uniform 64-bit ``sort_key``."""
    bucket_bits = (BUCKETS_PER_TASK * task_count(df.sparkSession) - 1).bit_length()
    return df.withColumn("bucket", shiftright(sort_key, 64 - bucket_bits))


def bucket_spans(bucketed_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``bucket_rows``, offset ``rows_before`` and ``group_rows`` per group and bucket."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("bucket_rows").over(group_window.orderBy("bucket"))
    return (
        bucketed_df.groupBy(*group_cols, "bucket")
        .agg(count("*").alias("bucket_rows"))
        .withColumns(
            {
                "rows_before": cumulative_count - col("bucket_rows"),
                "group_rows": F.sum("bucket_rows").over(group_window),
            }
        )
    )


def with_position_from_spans(
    df: DataFrame,
    spans_df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of the buckets in ``spans_df``, with their ``position`` within the group."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "bucket").orderBy(*order)
    )
    return (
        df.join(broadcast_if_small(spans_df), [*group_cols, "bucket"])
        .withColumn("position", col("rows_before") + row_number - 1)
        .drop("bucket", "bucket_rows", "rows_before")
    )
