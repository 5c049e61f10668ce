"""Versioned output folder for a job's tables and reports.

Nothing in it is ever overwritten or deleted. Each write goes to a new version folder under the
table's name, and is committed only once its marker file exists::

    processed/labelled/v00001/          full snapshot of the table
    images/raw/v00002-added/            rows appended to the preceding versions
    streams/counts/v00007-batch12/      written by micro-batch 12, which is skipped on replay
    models/fusion/v00003/network/...    one of several tables committed atomically

An interrupted job therefore leaves the last committed version readable, and a rerun cannot corrupt
its input. Concurrent writes to the same table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skysift.errors import JobError, MissingInputError
from skysift.sources import files

log = logging.getLogger(__name__)

MARKER_FILE = "_TABLE.json"
# Use standard quoting and preserve whitespace so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Readers hold a row group's arrays in memory at once, so image tables use small row groups.
IMAGE_WRITE_OPTIONS = {"parquet.block.row.count.limit": "256"}

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)(-added)?(?:-batch(\d+))?")


class _Version(NamedTuple):
    number: int
    added: bool
    batch_id: int | None

    @property
    def folder(self) -> str:
        batch_suffix = "" if self.batch_id is None else f"-batch{self.batch_id}"
        return f"v{self.number:05d}{'-added' if self.added else ''}{batch_suffix}"


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet writer options, limiting row group size for binary or float array columns."""
    has_large_columns = any(
        dtype in ("binary", "array<float>") for _, dtype in df.dtypes
    )
    return IMAGE_WRITE_OPTIONS if has_large_columns else {}


class Workspace:
    """Named tables and reports under ``root``, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else files.create_scratch_folder(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def has(self, name: str, batch_id: int | None = None) -> bool:
        """Return whether the table has a committed version, from ``batch_id`` if one is given."""
        return any(
            batch_id in (None, version.batch_id) for version in self._versions(name)
        )

    def folders(self, name: str) -> list[str]:
        """Return the folders of the table's latest full snapshot and any subsequent appends."""
        versions = self._versions(name)
        snapshot_index = max(
            (i for i, version in enumerate(versions) if not version.added), default=0
        )
        return [
            f"{self.path(name)}/{version.folder}"
            for version in versions[snapshot_index:]
        ]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table as of its latest commit; ``schema`` defaults to the stored schema."""
        folders, metadata = self._current(name)
        if "buckets" in metadata:
            folders = self._bucket_folders(name, metadata["buckets"])
        schema = schema or StructType.fromJson(metadata["schema"])
        return self._load(folders, metadata["format"], schema)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        *,
        append: bool = False,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Write a new snapshot of the table, or append to it, and return the rows as read back.

        ``verify`` is called on the written rows before the commit; if it raises, nothing is committed.
        """
        folder = self._free_folder(name, append, batch_id)
        options = CSV_OPTIONS if file_format == "csv" else parquet_options(df)
        options = {**options, "compression": compression} if compression else options
        df.write.save(
            folder, file_format, partitionBy=list(partition_by) or None, **options
        )
        written_df = self._load([folder], file_format, df.schema)
        if verify:
            verify(written_df)
        self._publish(folder, format=file_format, schema=df.schema.jsonValue())
        return written_df

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        n_buckets: int,
        batch_id: int | None = None,
    ) -> None:
        """Merge updates into a table hash-bucketed by ``key``, rewriting only the affected buckets.

        ``merge_fn`` receives the union of their existing and new rows and returns the rows to write.
        The new marker file maps each bucket to its current version. The first merge fixes the
        number of buckets.
        """
        metadata = self._current(name)[1] if self.has(name) else {}
        n_buckets, bucket_versions = metadata.get("n_buckets", n_buckets), metadata.get(
            "buckets", {}
        )
        if metadata and "buckets" not in metadata:
            updates_df = updates_df.unionByName(self.read(name))
        bucket = pmod(xxhash64(key), lit(n_buckets)).cast("string").alias("bucket")
        affected_buckets = [
            row.bucket for row in updates_df.select(bucket).distinct().collect()
        ]
        existing_folders = self._bucket_folders(
            name,
            {b: bucket_versions[b] for b in affected_buckets if b in bucket_versions},
        )
        merged_df = merge_fn(
            updates_df.union(self._load(existing_folders, "parquet", updates_df.schema))
        )
        folder = self._free_folder(name, False, batch_id)
        bucketed_df = merged_df.select("*", bucket).hint("rebalance", "bucket")
        bucketed_df.write.parquet(folder, partitionBy="bucket")
        bucket_versions |= dict.fromkeys(affected_buckets, folder.rpartition("/")[2])
        schema = merged_df.schema.jsonValue()
        self._publish(
            folder,
            format="parquet",
            schema=schema,
            n_buckets=n_buckets,
            buckets=bucket_versions,
        )

    @contextmanager
    def write_bundle(self, name: str) -> Iterator["Workspace"]:
        """Yield a workspace whose tables are committed atomically if the block exits without error."""
        folder = self._free_folder(name, False, None)
        yield Workspace(self.spark, folder)
        self._publish(folder, format="bundle")

    def bundle(self, name: str) -> "Workspace":
        """Return the latest committed bundle under ``name`` as a workspace."""
        return Workspace(self.spark, self._current(name)[0][-1])

    def write_summary(
        self, name: str, summary: DataFrame, file_format: str = "csv"
    ) -> DataFrame:
        """Write a small table, such as a report or a model's state, as a single file."""
        single_partition_df = (
            summary.coalesce(1) if summary.isLocal() else summary.repartition(1)
        )
        return self.write(name, single_partition_df, file_format)

    def claim(self, **settings) -> None:
        """Record a resumable run's settings; raise :class:`JobError` if they differ on resume."""
        path = self.path("_RUN.json")
        settings_json = json.dumps(settings, sort_keys=True)
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, settings_json)
        elif (existing_json := files.read_text(self.spark, path)) not in (
            settings_json,
            "",
        ):
            raise JobError(
                f"{self.root} holds a run with {existing_json}; use a new output folder"
            )

    def stage(self, name: str, write_fn: Callable[[], object]) -> DataFrame:
        """Read the table ``name``, first calling ``write_fn`` if it has no committed version."""
        if self.has(name):
            log.info("keeping finished stage %s", name)
        else:
            write_fn()
        return self.read(name)

    def report(self, name: str, **metrics) -> None:
        """Log run metrics and save them as a JSON file under ``reports``."""
        metrics_json = json.dumps(metrics, default=str)
        report_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:6]}"
        )
        files.write_text(
            self.spark,
            self.path(f"reports/{name}/{report_id}.json"),
            metrics_json + "\n",
        )
        log.info("%s: %s", name, metrics_json)

    def _current(self, name: str) -> tuple[list[str], dict]:
        if not (folders := self.folders(name)):
            raise MissingInputError(f"no finished table '{name}' under {self.root}")
        return folders, json.loads(
            files.read_text(self.spark, f"{folders[-1]}/{MARKER_FILE}")
        )

    def _publish(self, folder: str, **metadata) -> None:
        files.write_text(self.spark, f"{folder}/{MARKER_FILE}", json.dumps(metadata))
        log.info("wrote %s", folder)

    def _bucket_folders(self, name: str, bucket_versions: dict[str, str]) -> list[str]:
        return [
            f"{self.path(name)}/{version}/bucket={bucket}"
            for bucket, version in bucket_versions.items()
        ]

    def _versions(self, name: str) -> list[_Version]:
        versions = []
        for folder in files.list_folders_containing(
            self.spark, self.path(name), MARKER_FILE
        ):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(folder):
                number, append_suffix, batch_id = match.groups()
                versions.append(
                    _Version(
                        int(number),
                        bool(append_suffix),
                        int(batch_id) if batch_id else None,
                    )
                )
        return sorted(versions, key=lambda version: version.number)

    def _free_folder(self, name: str, append: bool, batch_id: int | None) -> str:
        number = max((version.number for version in self._versions(name)), default=0)
        while True:
            number += 1
            folder = f"{self.path(name)}/{_Version(number, append, batch_id).folder}"
            if not files.exists(self.spark, folder):
                return folder

    def _load(
        self, folders: list[str], file_format: str, schema: StructType
    ) -> DataFrame:
        options = (
            {**CSV_OPTIONS, "enforceSchema": "false"} if file_format == "csv" else {}
        )
        df = self.spark.read.load(folders, file_format, schema, **options)
        return df if df.columns == schema.names else df.select(*schema.names)
