"""Reuse of intermediate results, and the size checks that guard collecting and broadcasting."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skysift.errors import JobError
from skysift.sources.files import create_scratch_folder, short_lived_folder
from skysift.sources.workspace import parquet_options

MAX_BROADCAST_ROWS = 100_000
MAX_SUMMARY_ROWS = 10_000

Store = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def task_count(spark: SparkSession) -> int:
    """Return the post-shuffle task count: the max of shuffle partitions and default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is not a guaranteed bound."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan if it would leave most cores idle. Large scans are unchanged."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if 2 * scan_df.rdd.getNumPartitions() > cores
        else scan_df.repartition(cores, key)
    )


def materialize(table: DataFrame) -> DataFrame:
    """Materialize ``table`` in shared scratch storage, where it survives executor loss."""
    return _write_and_reload(
        table, f"{create_scratch_folder(table.sparkSession)}/table"
    )


def materialize_counted(table: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    table, observation = observe_metrics(table, n_rows=count("*"))
    return materialize(table), observation.get["n_rows"]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Its keyword arguments are passed to the Parquet writer as options.
    """
    table_ids = itertools.count()
    with short_lived_folder(spark) as folder:
        yield lambda table, **options: _write_and_reload(
            table, f"{folder}/{next(table_ids)}", **options
        )


def _write_and_reload(table: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a table to Parquet and read it back.

    Shuffle cleanup is enabled during the write, as the shuffle files are not needed afterwards.
    """
    spark = table.sparkSession
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        table.write.options(**parquet_options(table) | options).parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` until the context exits; lost cache blocks are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def observe_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on ``table`` computes without an extra pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return table.observe(observation, *metric_cols), observation


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that Spark can use without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(
    table: DataFrame, description: str, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small table, such as model state; raise ``JobError`` if it exceeds ``max_rows``."""
    rows = table.take(max_rows + 1)
    if len(rows) > max_rows:
        raise JobError(f"expected at most {max_rows} {description}, found more")
    return rows


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a summary table as plain dictionaries for a report."""
    return [
        row.asDict(recursive=True) for row in collect_bounded(summary_df, "report rows")
    ]


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a narrow summary for reuse: in memory if small, otherwise in scratch storage."""
    rows = summary_df.take(MAX_BROADCAST_ROWS + 1)
    if len(rows) > MAX_BROADCAST_ROWS:
        return materialize(summary_df)
    return create_local_table(summary_df.sparkSession, rows, summary_df.schema)


def broadcast_if_local(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a :func:`materialize_summary` result if it was kept in memory."""
    return broadcast(materialized_df) if materialized_df.isLocal() else materialized_df


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary and add a broadcast hint only if its actual row count is small.

    Larger summaries use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast_if_local(materialize_summary(summary_df))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
