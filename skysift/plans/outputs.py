"""Shared helpers for writing job output tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from skysift.operators.execution import observe_metrics, run_concurrently
from skysift.operators.verification import checksum, verify_stored
from skysift.schemas import LABEL
from skysift.sources.workspace import Workspace

MAX_LOGGED_CLASSES = 100


def write_and_count(workspace: Workspace, tables: Mapping[str, DataFrame]) -> list[int]:
    """Write tables concurrently and return their row counts."""

    def write_table(name: str) -> int:
        df, observation = observe_metrics(tables[name], n_rows=count("*"))
        workspace.write(name, df)
        return observation.get["n_rows"]

    return run_concurrently(
        workspace.spark, *(partial(write_table, name) for name in tables)
    )


def write_summaries(
    workspace: Workspace, tables: Mapping[str, DataFrame], file_format: str = "csv"
) -> None:
    """Write small tables concurrently, each as a single file."""
    writes = (
        partial(workspace.write_summary, *item, file_format) for item in tables.items()
    )
    run_concurrently(workspace.spark, *writes)


def write_and_verify(
    workspace: Workspace, name: str, df: DataFrame, key: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write a table, read it back, and publish it only if it matches the source DataFrame.

    Returns the stored rows and the values of ``metrics``, aggregates observed during the write.
    """
    observed_df, observation = observe_metrics(df, checksum=checksum(df), **metrics)

    def verify(stored: DataFrame) -> None:
        verify_stored(df, stored, key, observation.get["checksum"])

    stored = workspace.write(name, observed_df, verify=verify)
    return stored, {metric: observation.get[metric] for metric in metrics}


def write_class_counts(workspace: Workspace, name: str, labelled: DataFrame) -> dict:
    """Write row counts for all labels and return the most frequent ones for logging."""
    counts = workspace.write(
        name, labelled.groupBy(LABEL).count().toDF(LABEL, "n_rows")
    )
    return dict(counts.orderBy(counts["n_rows"].desc(), LABEL).take(MAX_LOGGED_CLASSES))
