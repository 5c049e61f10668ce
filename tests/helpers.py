"""Helpers for building small test tables and comparing results."""

import io
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skysift.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")


class TableFolder:
    """A directory of Parquet tables populated by a test. Omitted columns are null."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        root.mkdir(exist_ok=True)

    def add(self, name: str, rows: Iterable[Mapping]) -> str:
        """Append rows to a table as a new Parquet file and return the data directory."""
        table_dir = self.root / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
        return self.path

    def copy(self, source_dir: str, *names: str) -> str:
        """Copy the named tables from another data directory."""
        for name in names:
            self.add(name, read_rows(source_dir, name))
        return self.path


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: Iterable[dict] | DataFrame, *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    indexed = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key} repeats"
    return indexed


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, sorting by the non-float scalar columns."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    for a, b in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert _is_close(list(a.values()), list(b.values())), f"{a} != {b}"


def assert_exact_split(rows: Iterable[dict], label_col: str = "morph_class") -> None:
    """Assert a 30% holdout per class, halved into val and test with any extra row in test."""
    counts = Counter((row[label_col], row["split"]) for row in rows)
    for label, n in Counter(label for label, _ in counts.elements()).items():
        n_holdout = (3 * n + 5) // 10
        expected = [
            n - n_holdout,
            n_holdout - math.ceil(n_holdout / 2),
            math.ceil(n_holdout / 2),
        ]
        assert [counts[label, split] for split in ("train", "val", "test")] == expected


def read_latest_report(out_dir: str, name: str) -> dict:
    return json.loads(max(Path(out_dir, "reports", name).glob("*.json")).read_text())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by an action in a local Spark session."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
