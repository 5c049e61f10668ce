"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead
builds a log-scale histogram, which needs no known value range, and uses the counts to find the bin
containing each requested rank. Further scans subdivide only those bins until they are small enough
to sort. Each scan keeps about one value in four thousand, so a trillion values take three scans.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from skysift.operators.execution import broadcast_if_local, materialize_summary

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
BINS_PER_OCTAVE = 128
BINS_PER_DIVISION = 4096
MAX_SORTED_VALUES = 1_000_000

# Offset added to log2 so that the result is positive for every double above 0.
_OCTAVE_SHIFT = 1100


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n_values`` and each named quantile of the finite ``value`` column per group.

    The p-quantile is linearly interpolated at zero-based position ``p * (n - 1)``. Groups with a
    null key are excluded.
    """
    positions = {
        name: f"{float(p)!r}D * (n_values - 1)" for name, p in quantiles.items()
    }
    ranks_sql = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    ranked_df = values_at_ranks(
        df, group_cols, expr(f"array_distinct(array({ranks_sql}))")
    )

    def interpolate(name: str, position: str) -> Column:
        lower = f"max(if(rank = floor({position}), value, NULL))"
        upper = f"max(if(rank = ceil({position}), value, NULL))"
        return expr(
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower}) AS {name}"
        )

    return ranked_df.groupBy(*group_cols, "n_values").agg(
        *(interpolate(*item) for item in positions.items())
    )


def values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], ranks: Column
) -> DataFrame:
    """Return each group's ``value`` at every requested zero-based ``rank``.

    ``ranks`` is an array expression that can refer to the group size as ``n_values``.
    """
    log_bin_sql = f"floor((log2(abs(value)) + {_OCTAVE_SHIFT}) * {BINS_PER_OCTAVE})"
    bins = _count_bins(
        df, group_cols, expr(f"if(value = 0, 0, signum(value) * {log_bin_sql})")
    )
    candidates_df = (
        bins.withColumn(
            "n_values", F.sum("n_inside").over(Window.partitionBy(*group_cols))
        )
        .withColumn("rank", explode(ranks))
        .withColumn("rank_inside", col("rank"))
    )
    target = [*group_cols, "n_values", "rank"]
    # Lower and upper bounds on the value at each target rank.
    bounds_df = materialize_summary(_find_bins_for_ranks(candidates_df, target))

    def refine_bounds(bounds_df: DataFrame, bin_no: Column) -> DataFrame:
        joined_df = df.join(broadcast_if_local(bounds_df), list(group_cols))
        in_range_df = joined_df.filter("value BETWEEN low AND high")
        return _find_bins_for_ranks(
            _count_bins(in_range_df, [*target, "rank_inside"], bin_no), target
        )

    equal_width_bin = expr(
        f"floor(try_divide(value - low, high - low) * {BINS_PER_DIVISION})"
    )
    while not bounds_df.filter(
        f"n_inside > {MAX_SORTED_VALUES} AND low < high"
    ).isEmpty():
        bounds_df = materialize_summary(refine_bounds(bounds_df, equal_width_bin))
    # The final pass uses one bin per distinct value.
    return refine_bounds(bounds_df, col("value")).select(
        *target, col("low").alias("value")
    )


def _count_bins(df: DataFrame, group_cols: Sequence[str], bin_no: Column) -> DataFrame:
    """Build a histogram for each group.

    Each bin has bounds ``low`` and ``high``, its count ``n_inside``, and ``n_before``, the total
    count of all lower bins.
    """
    cumulative_count = F.sum("n_inside").over(
        Window.partitionBy(*group_cols).orderBy("low")
    )
    return (
        df.groupBy(*group_cols, bin_no.alias("bin_no"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("n_inside"),
        )
        .withColumn("n_before", cumulative_count - col("n_inside"))
    )


def _find_bins_for_ranks(bins: DataFrame, target: Sequence[str]) -> DataFrame:
    """Return the bin containing each target rank, and the rank's offset within that bin."""
    return (
        bins.withColumn("rank_inside", col("rank_inside") - col("n_before"))
        .filter("rank_inside >= 0 AND rank_inside < n_inside")
        .select(*target, "low", "high", "n_inside", "rank_inside")
    )
