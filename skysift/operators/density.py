"""Aggregations for distribution plots: histograms, 2D density grids and kernel density curves."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from skysift.errors import require_positive
from skysift.functions.numeric import all_finite
from skysift.operators.execution import broadcast_if_small, create_local_table
from skysift.operators.profile import unpivot_finite_values, name_columns

# Values are binned at 1/32 of the bandwidth, which changes a curve by far less than 0.1%.
KERNEL_BINS_PER_BANDWIDTH = 32
# Beyond this many bandwidths the normal density is below 1e-21 of its peak.
KERNEL_CUTOFF = 10


def _value_range(column: str) -> list[Column]:
    """Return min and max aggregates, each padded by 0.5 if they are equal."""
    pad = f"if(min({column}) = max({column}), 0.5D, 0D)"
    return [
        expr(f"min({column}) - {pad} AS {column}_lo"),
        expr(f"max({column}) + {pad} AS {column}_hi"),
    ]


def _bin_index(column: str, bins: str) -> Column:
    """Return the equal-width bin index of a value; the last bin includes the upper bound."""
    fraction = (
        f"coalesce(try_divide({column} - {column}_lo, {column}_hi - {column}_lo), 0.5D)"
    )
    return expr(f"int(least({bins} - 1, floor({fraction} * {bins})))")


def histograms(
    df: DataFrame, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in ``bins[column]`` equal-width bins over the range of each column and group.

    Empty bins are included. Groups with a null key or no finite values are omitted.
    """
    require_positive(bins=min(bins.values()))
    group_cols = [*by, "column_no"]
    values_df = unpivot_finite_values(df, list(bins), by)
    n_bins = lit(list(bins.values()))[col("column_no")]
    ranges_df = (
        values_df.groupBy(*group_cols)
        .agg(*_value_range("value"))
        .dropna(subset=group_cols)
    )
    ranges_df = broadcast_if_small(ranges_df.withColumn("n_bins", n_bins))
    binned_df = values_df.join(ranges_df, group_cols).select(
        *ranges_df.columns,
        _bin_index("value", "n_bins").alias("bin_no"),
        lit(1).alias("n"),
    )
    all_bins_df = ranges_df.selectExpr(
        "*", "explode(sequence(0, n_bins - 1)) AS bin_no", "0 AS n"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(F.sum("n").alias("n_rows"))
        .selectExpr(
            *group_cols,
            "bin_no",
            "value_lo + bin_no * (value_hi - value_lo) / n_bins AS bin_lo",
            "value_lo + (bin_no + 1) * (value_hi - value_lo) / n_bins AS bin_hi",
            "n_rows",
        )
        .transform(name_columns, list(bins), "feature")
    )


def density_grids(
    df: DataFrame, diagrams: Mapping[str, tuple[Column, Column]], by: str, bins: int
) -> DataFrame:
    """Count rows per ``by`` group and non-empty grid cell of each named (x, y) diagram.

    All groups in a diagram share the same axis ranges.
    """
    require_positive(bins=bins)
    point_structs = [
        struct(lit(name).alias("diagram"), x.alias("x"), y.alias("y"))
        for name, (x, y) in diagrams.items()
    ]
    points_df = df.filter(col(by).isNotNull()).select(by, inline(array(*point_structs)))
    points_df = points_df.filter(all_finite(["x", "y"]))
    ranges_df = points_df.groupBy("diagram").agg(*_value_range("x"), *_value_range("y"))
    bin_cols = [_bin_index(axis, str(bins)).alias(f"{axis}_bin") for axis in ("x", "y")]
    return (
        points_df.join(broadcast_if_small(ranges_df), "diagram")
        .groupBy("diagram", by, *bin_cols)
        .agg(count("*").alias("n_rows"))
    )


def quadrant_counts(
    df: DataFrame, conditions: Mapping[str, Column], by: str
) -> DataFrame:
    """Count rows per ``by`` group and outcome of the conditions, with their share of the group."""
    condition_cols = [condition.alias(name) for name, condition in conditions.items()]
    counts_df = df.groupBy(by, *condition_cols).agg(count("*").alias("n_rows")).dropna()
    group_total = F.sum("n_rows").over(Window.partitionBy(by))
    return counts_df.withColumn("class_share", col("n_rows") / group_total)


def density_curve(df: DataFrame, column: str, n_points: int) -> DataFrame:
    """Estimate a column's Gaussian kernel density at evenly spaced points, with Scott's bandwidth.

    Values are first aggregated into narrow bins, and each bin contributes to the points within
    the kernel cutoff. The result is empty if there are fewer than two distinct values.
    """
    if n_points < 2:
        raise ValueError("a curve needs at least two points")
    spark = df.sparkSession
    values_df = unpivot_finite_values(df, [column])
    stat_exprs = ("count(*)", "stddev_samp(value)", "min(value)", "max(value)")
    n, stddev, min_value, max_value = values_df.selectExpr(*stat_exprs).first()
    if min_value == max_value:
        return create_local_table(
            spark, [], f"point_no int, {column} double, density double"
        )
    bandwidth = stddev * n**-0.2
    step = (max_value - min_value) / (n_points - 1)
    offset = col("value") - min_value
    centre = col("centre")
    point = col("point_no")
    first_point = greatest(floor((centre - KERNEL_CUTOFF * bandwidth) / step), lit(0))
    last_point = least(
        ceil((centre + KERNEL_CUTOFF * bandwidth) / step), lit(n_points - 1)
    )
    weight = col("n") * exp(-0.5 * ((point * step - centre) / bandwidth) ** 2)
    weights_df = (
        values_df.groupBy(floor(offset * KERNEL_BINS_PER_BANDWIDTH / bandwidth))
        .agg(avg(offset).alias("centre"), count("*").alias("n"))
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .select("point_no", weight.alias("weight"))
    )
    all_points_df = spark.range(0, n_points, 1, 1).selectExpr(
        "id AS point_no", "0D AS weight"
    )
    return (
        weights_df.unionByName(all_points_df)
        .groupBy("point_no")
        .agg(
            (F.sum("weight") / (n * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
        .select(
            point.cast("int"),
            when(point == n_points - 1, max_value)
            .otherwise(min_value + point * step)
            .alias(column),
            "density",
        )
    )
