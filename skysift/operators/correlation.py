"""Pairwise Pearson correlation, using the rows where both columns are finite.

MLlib's correlation matrix does not support pairwise deletion of missing values, and one SQL
aggregate per pair is much slower than array arithmetic. Instead, each task computes partial moments
for every pair, and Spark merges them (Chan, Golub and LeVeque, "Updating formulae and a pairwise
algorithm for computing sample variances", 1979).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skysift.operators.execution import create_local_table

# Count, means, centred sums of products, and min/max of a column pair (x, y).
_MOMENTS = ("n", "mean_x", "mean_y", "sum_xx", "sum_yy", "sum_xy")
_EXTREMES = ("min_x", "max_x", "min_y", "max_y")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each (``feature_a``, ``feature_b``) pair.

    ``feature_b`` precedes ``feature_a`` in ``columns``. The coefficient is null if either column
    is constant over the rows where both are finite.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[:i]]
    pair_window = Window.partitionBy("pair_no")
    offsets = {
        f"offset_{axis}": col(f"mean_{axis}")
        - F.sum(expr(f"n * mean_{axis}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for axis in "xy"
    }
    pair_stats_df = (
        _compute_partial_moments(df, columns, pairs)
        .withColumns(offsets)
        .groupBy("pair_no")
        .agg(
            expr("bigint(sum(n)) AS n_rows"),
            expr("sum(sum_xx + n * offset_x * offset_x) AS sum_xx"),
            expr("sum(sum_yy + n * offset_y * offset_y) AS sum_yy"),
            expr("sum(sum_xy + n * offset_x * offset_y) AS sum_xy"),
            expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS both_vary"),
        )
        .selectExpr("*", "try_divide(sum_xy, sqrt(sum_xx) * sqrt(sum_yy)) AS r")
    )
    pair_names_df = create_local_table(
        df.sparkSession,
        [(pair_no, a, b) for pair_no, (a, b) in enumerate(pairs)],
        "pair_no bigint, feature_a string, feature_b string",
    )
    return pair_names_df.join(pair_stats_df, "pair_no", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(n_rows, 0) AS n_rows",
        "if(both_vary, if(abs(r) > 1, signum(r), r), NULL) AS correlation",
    )


def _compute_partial_moments(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute moments and min/max per partition and ``pair_no``, where both values are finite."""
    stat_names = (*_MOMENTS, *_EXTREMES)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in columns
            }
            is_finite = {name: np.isfinite(values[name]) for name in columns}
            for pair_no, (a, b) in enumerate(pairs):
                both_finite = is_finite[a] & is_finite[b]
                if both_finite.any():
                    moments = _compute_moments(
                        values[a][both_finite], values[b][both_finite]
                    )
                    totals[pair_no] = (
                        _merge_moments(totals[pair_no], moments)
                        if pair_no in totals
                        else moments
                    )
        if totals:
            stat_columns = {
                name: [total[name] for total in totals.values()] for name in stat_names
            }
            yield pa.record_batch({"pair_no": list(totals), **stat_columns})

    schema = ", ".join(["pair_no bigint", *(f"{name} double" for name in stat_names)])
    doubles_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    return doubles_df.mapInArrow(aggregate_partition, schema)


def _compute_moments(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    mean_x, mean_y = x.mean(), y.mean()
    dx, dy = x - mean_x, y - mean_y
    return {
        **dict(
            zip(_MOMENTS, (float(len(x)), mean_x, mean_y, dx @ dx, dy @ dy, dx @ dy))
        ),
        **dict(zip(_EXTREMES, (x.min(), x.max(), y.min(), y.max()))),
    }


def _merge_moments(left: dict[str, float], right: dict[str, float]) -> dict[str, float]:
    """Merge the moments and min/max of two disjoint sets of rows."""
    merged = {"n": left["n"] + right["n"]}
    right_weight = right["n"] / merged["n"]
    delta = {axis: right[f"mean_{axis}"] - left[f"mean_{axis}"] for axis in "xy"}
    for axis in "xy":
        merged[f"mean_{axis}"] = left[f"mean_{axis}"] + right_weight * delta[axis]
        merged[f"min_{axis}"] = min(left[f"min_{axis}"], right[f"min_{axis}"])
        merged[f"max_{axis}"] = max(left[f"max_{axis}"], right[f"max_{axis}"])
    for a, b in ("xx", "yy", "xy"):
        correction = left["n"] * right_weight * delta[a] * delta[b]
        merged[f"sum_{a}{b}"] = left[f"sum_{a}{b}"] + right[f"sum_{a}{b}"] + correction
    return merged
