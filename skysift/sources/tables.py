"""Read input tables and conform them to their declared schemas.

A table ``name`` in a data folder is ``name.parquet`` or ``name.csv`` (with a header), each a file
or a folder of files. ``image_files`` and ``vote_lines`` may instead be plain folders of raw files.
A ``skysift_tables.json`` in the data folder can override a table's location, for instance to read
another job's output::

    {"galaxies": "/runs/first/processed/cleaned", "cutouts": "/archive/images.parquet"}
"""

import json

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skysift.errors import JobError, MissingInputError
from skysift.operators.execution import broadcast_if_small, materialize, spread
from skysift.operators.ranking import with_sorted_position
from skysift.schemas import TABLE_SCHEMAS
from skysift.sources import files
from skysift.sources.workspace import CSV_OPTIONS, Workspace

LOCATIONS_FILE = "skysift_tables.json"
# Column aliases accepted in CSV files and workspace tables, mapped to the declared column names.
COLUMN_ALIASES = {
    "photo_objects": {"dec": "decl"},
    "galaxies": {"dec": "decl", "specobjid": "row_no"},
    "catalog_text": {"dec": "decl", "specobjid": "row_no"},
    "vote_catalog": {
        "dec": "decl",
        "vote_objid": "dr7objid",
        "vote_ra": "ra",
        "vote_decl": "decl",
    },
}

_WORKSPACE_FORMAT = "stored"
_STRICT_CSV_OPTIONS = {**CSV_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST"}
_RAW_TABLE_FORMATS = {"image_files": "binaryFile", "vote_lines": "text"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Sort keys that restore the rows of a file scan to the order in which they were written.
_FILE_ORDER_COLUMNS = {
    "file_name": "_metadata.file_path",
    "split_start": "_metadata.file_block_start",
    "line_id": "monotonically_increasing_id()",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``, raising :class:`MissingInputError` if it does not exist."""
    path, file_format = _resolve_table_source(spark, data_dir, name)
    if file_format == "text":
        return read_numbered_lines(spark, path)
    if file_format == "csv":
        return _conform_to_schema(spark.read.csv(path, **_STRICT_CSV_OPTIONS), name)
    if file_format == _WORKSPACE_FORMAT:
        parent, _, stored_name = path.rpartition("/")
        return _conform_to_schema(Workspace(spark, parent).read(stored_name), name)
    return _load(spark.read, path, file_format, TABLE_SCHEMAS[name])


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition across all cores for expensive per-row processing."""
    return spread(read_table(spark, data_dir, name), TABLE_SCHEMAS[name].names[0])


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input table as a stream of the files that arrive in its folder.

    Unlike :func:`read_table`, this requires CSV files to have exactly the declared columns.
    """
    path, file_format = _resolve_table_source(spark, data_dir, name)
    if file_format == _WORKSPACE_FORMAT:
        raise JobError(
            f"'{name}' points at a stored table, but a stream needs a folder of files"
        )
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    # By default Spark ignores files more than a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(reader, path, file_format, TABLE_SCHEMAS[name])


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as ``line_id, file_name, line_no, line_text``, keeping large files split.

    Lines are numbered within each input split, then offset by the line count of the file's
    preceding splits.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = materialize(_with_file_order(text_df))
    split_keys = ["file_name", "split_start"]
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.min("line_id").alias("first_id"), count("*").alias("n_lines"))
        .select(
            *split_keys,
            (running_total - col("n_lines") - col("first_id") + 1).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(split_offsets), split_keys).selectExpr(
        "line_id", "file_name", "int(line_id + shift) AS line_no", "value AS line_text"
    )


def _resolve_table_source(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str]:
    """Return the path and format of an input table."""
    folder = str(data_dir).rstrip("/")
    if path := _read_locations(spark, folder).get(name, "").rstrip("/"):
        candidates = {path: _detect_format(spark, path, name)}
    else:
        candidates = {
            f"{folder}/{name}.parquet": "parquet",
            f"{folder}/{name}.csv": "csv",
        }
        if name in _RAW_TABLE_FORMATS:
            candidates[f"{folder}/{name}"] = _RAW_TABLE_FORMATS[name]
    for path, file_format in candidates.items():
        if files.exists(spark, path):
            return path, file_format
    raise MissingInputError(
        f"input table '{name}' not found; looked for {', '.join(candidates)}"
    )


def _read_locations(spark: SparkSession, folder: str) -> dict[str, str]:
    path = f"{folder}/{LOCATIONS_FILE}"
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError as error:
        raise JobError(f"{path} is not JSON: {error}") from error


def _detect_format(spark: SparkSession, path: str, name: str) -> str:
    parent, _, basename = path.rpartition("/")
    if basename.endswith((".csv", ".parquet")):
        return basename.rpartition(".")[2]
    return (
        _WORKSPACE_FORMAT
        if Workspace(spark, parent).has(basename)
        else _RAW_TABLE_FORMATS.get(name, "parquet")
    )


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    schema: StructType,
) -> DataFrame:
    if file_format == "binaryFile":
        files_df = reader.load(
            path, file_format, _BINARY_FILE_SCHEMA, recursiveFileLookup="true"
        )
        projected_df = files_df.select("path", "modificationTime", "content", "length")
        return projected_df.toDF(*schema.names, "n_bytes")
    return reader.load(
        path,
        file_format,
        schema,
        **(_STRICT_CSV_OPTIONS if file_format == "csv" else {}),
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns, matching names case-insensitively, and drop the rest.

    If ``row_no`` is declared but missing, it is generated in file and line order.
    """
    schema = TABLE_SCHEMAS[name]
    source_columns = {column.lower(): column for column in df.columns}
    for alias, declared_name in COLUMN_ALIASES.get(name, {}).items():
        if alias in source_columns:
            source_columns.setdefault(declared_name, source_columns[alias])
    if missing_columns := [
        column for column in schema.names if column not in {*source_columns, "row_no"}
    ]:
        raise MissingInputError(
            f"input table '{name}' lacks the columns {missing_columns}"
        )
    if "row_no" in schema.names and "row_no" not in source_columns:
        if {"file_name", "line_no"} <= source_columns.keys():
            sort_keys = ["file_name", "line_no"]
        else:
            df, sort_keys = _with_file_order(df), list(_FILE_ORDER_COLUMNS)
        projected_df = df.select(
            *sort_keys, *(source_columns[column] for column in schema.names[1:])
        )
        df = with_sorted_position(projected_df, *sort_keys).withColumn(
            "row_no", col("position") + 1
        )
        source_columns["row_no"] = "row_no"
    return df.select(
        *(col(source_columns[f.name]).cast(f.dataType).alias(f.name) for f in schema)
    )


def _with_file_order(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumns(
        {name: F.expr(expr) for name, expr in _FILE_ORDER_COLUMNS.items()}
    )
