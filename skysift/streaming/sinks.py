"""Helpers for running ``availableNow`` streams, and idempotent micro-batch sinks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from skysift.operators.execution import cached, create_local_table
from skysift.operators.ranking import last_per_key
from skysift.sources.workspace import Workspace

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Process all currently available input, checkpointing progress in the workspace."""
    checkpointed_writer = writer.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in the block, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def write_batch_idempotently(
    workspace: Workspace,
    name: str,
    batch_df: DataFrame,
    batch_id: int,
    append: bool = False,
) -> None:
    """Write a micro-batch's output, unless that batch has already been committed."""
    if not workspace.has(name, batch_id):
        workspace.write(name, batch_df, append=append, batch_id=batch_id)


def merge_counts(
    workspace: Workspace, name: str, counts: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch's counts (the last column) to the stored totals, keyed by the other columns."""
    *keys, count_column = counts.columns
    if workspace.has(name):
        counts = (
            counts.union(workspace.read(name))
            .groupBy(*keys)
            .agg(F.sum(count_column).alias(count_column))
        )
    write_batch_idempotently(workspace, name, counts, batch_id)


def upsert(
    workspace: Workspace,
    name: str,
    batch_df: DataFrame,
    key: str,
    order: str,
    n_buckets: int,
    batch_id: int,
) -> None:
    """Upsert a micro-batch into a table, keeping the row with the highest ``order`` per key."""
    if not workspace.has(name, batch_id):
        with cached(batch_df):
            workspace.merge(
                name,
                batch_df,
                key,
                lambda df: last_per_key(df, key, order),
                n_buckets,
                batch_id,
            )


def read_or_empty(
    workspace: Workspace, name: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no input has arrived yet."""
    return (
        workspace.read(name)
        if workspace.has(name)
        else create_local_table(workspace.spark, [], schema)
    )
