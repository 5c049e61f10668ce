"""Hadoop FileSystem helpers that work on any storage accessible to Spark."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skysift.errors import JobError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """List the names of direct subfolders of ``parent`` that contain a non-empty ``file_name``."""
    escaped_parent = re.sub(r"([\\*?\[\]{}])", r"\\\1", parent)
    fs, pattern = _get_filesystem_and_path(spark, f"{escaped_parent}/*/{file_name}")
    statuses = fs.globStatus(pattern) or []
    return [
        status.getPath().getParent().getName() for status in statuses if status.getLen()
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return _create_temp_folder(spark, ensure_checkpoint_folder(spark))


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    path = create_scratch_folder(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(
            checkpoint_dir or _create_temp_folder(spark, tempfile.gettempdir())
        )
    return checkpoint_dir or sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/skysift-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
