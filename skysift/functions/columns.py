"""Helpers for combining columns into an array so the same rule can be applied to each."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def as_array(columns: Iterable[str]) -> Column:
    """Combine named columns or SQL expressions into an array column."""
    return expr(f"array({', '.join(columns)})")


def column_name_at(columns: Iterable[str], index_col: str) -> Column:
    """Map the zero-based :func:`as_array` index in ``index_col`` back to its column name.

    Long-format tables store the index because grouping by integers is faster than by strings.
    """
    return as_array(f"'{name}'" for name in columns)[col(index_col)]
