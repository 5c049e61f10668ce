"""Column expressions for missing-value handling, ratios and percentages.

Spark orders NaN above every number, so a plain ``x >= threshold`` is true for NaN. These helpers
take column names and handle null, NaN and infinite measurements explicitly.
"""

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, try_divide


def _is_finite_sql(name: str) -> str:
    return f"abs(double({name})) < double('inf')"


def all_finite(names: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return expr(f"({' AND '.join(map(_is_finite_sql, names))}) IS TRUE")


def finite_sql(name: str) -> str:
    """Return the SQL expression for :func:`finite_or_null`."""
    return f"if({_is_finite_sql(name)}, double({name}), NULL)"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing non-finite values with null."""
    return expr(finite_sql(name))


def at_least(name: str, threshold: Column | float) -> Column:
    """Evaluate ``name >= threshold``, returning false for NaN."""
    return (col(name) >= threshold) & ~isnan(name)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def over_global_window(agg_expr: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window.

    This moves all rows to a single partition, so reduce the data first.
    """
    return agg_expr.over(Window.partitionBy())


def percent_of_total(count_col: str) -> Column:
    """Return each count in a summary table as a percentage of the column total."""
    return 100.0 * col(count_col) / over_global_window(F.sum(count_col))


def percent_half_even(count: str, total: str, decimals: int) -> Column:
    """Compute ``100 * count / total`` for two count columns with exact half-to-even rounding."""
    scaled = f"(CAST({count} AS DECIMAL(20)) * {10 ** (decimals + 2)})"
    quotient = f"({scaled} DIV {total})"
    twice_rem = f"2 * ({scaled} % {total})"
    round_up = (
        f"{twice_rem} > {total} OR ({twice_rem} = {total} AND {quotient} % 2 = 1)"
    )
    return expr(f"({quotient} + int({round_up})) / {10**decimals}D")
