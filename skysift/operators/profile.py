"""Column profiling: counts, missing values, moments and quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    percentile_approx,
    posexplode,
    when,
)

from skysift.functions.columns import as_array, column_name_at
from skysift.functions.numeric import (
    all_finite,
    finite_sql,
    percent_half_even,
    percent_of_total,
)
from skysift.operators.execution import (
    broadcast_if_small,
    collect_bounded,
    create_local_table,
)
from skysift.operators.quantiles import QUARTILES, exact_quantiles

WHISKER_IQR_FACTOR = 1.5


def value_shares(df: DataFrame, column: str, count_col: str = "n_rows") -> DataFrame:
    """Count rows per category and add each count's percentage of the total as ``share_pct``."""
    counts_df = df.groupBy(column).agg(count("*").alias(count_col))
    return counts_df.withColumn("share_pct", percent_of_total(count_col))


def value_counts(df: DataFrame, column: str) -> dict:
    """Collect row counts per category, most frequent first, for reports and model state."""
    rows = collect_bounded(df.groupBy(column).count(), f"values of {column}")
    return dict(sorted(map(tuple, rows), key=lambda row: (-row[1], str(row[0]))))


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of ``columns`` into ``id_cols``, ``column_no`` and ``value``."""
    exploded = posexplode(as_array(columns).cast("array<double>")).alias(
        "column_no", "value"
    )
    return df.select(*id_cols, exploded).filter(all_finite(["value"]))


def name_columns(summary: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Replace ``column_no`` with the source column's name, in a column called ``name``.

    Apply this after aggregation, when few rows remain.
    """
    named_df = summary.withColumn("column_no", column_name_at(columns, "column_no"))
    return named_df.withColumnRenamed("column_no", name)


def _summarise(values_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return values_df.groupBy("column_no").agg(
        expr("count(*) AS n_values"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) * int(min(value) < max(value)) AS std_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        *extra_aggs,
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min and max of each column that has finite values."""
    return name_columns(
        _summarise(unpivot_finite_values(df, columns)), columns, "column_name"
    )


def describe(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Compute the count, mean, stddev, min, max and quartiles of each column's finite values.

    Quartiles are exact by default. With a non-zero ``rank_error``, given as a fraction of the
    count, they are approximated with a quantile sketch, which needs only one scan.
    """
    values_df = unpivot_finite_values(df, columns)
    if rank_error:
        approx = percentile_approx(
            "value", list(QUARTILES.values()), int(1 / rank_error) + 1
        )
        stats_df = _summarise(
            values_df, *(approx[i].alias(name) for i, name in enumerate(QUARTILES))
        )
    else:
        quartiles_df = exact_quantiles(values_df, ["column_no"]).drop("n_values")
        stats_df = _summarise(values_df).join(quartiles_df, "column_no")
    columns_df = create_local_table(
        df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return columns_df.join(stats_df, "column_no", "left").selectExpr(
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def missing_flags(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL predicate that is true for null or NaN values."""
    return {
        name: (
            f"isnull(nanvl({name}, NULL))"
            if dtype in ("double", "float")
            else f"isnull({name})"
        )
        for name, dtype in df.dtypes
    }


def overview_aggregate(df: DataFrame) -> Column:
    """Build the :func:`column_overview` rows as one aggregate that can be observed on write."""
    predicates = missing_flags(df)
    return as_array(
        f"struct({i} AS column_no, '{name}' AS column_name, '{dtype}' AS data_type,"
        f" count(*) AS n_rows, count_if({predicates[name]}) AS n_missing)"
        for i, (name, dtype) in enumerate(df.dtypes)
    )


def moments_aggregate(columns: Sequence[str]) -> Column:
    """Build one aggregate of the mean, sample stddev, min and max of finite values per column."""
    return as_array(
        f"struct('{name}' AS column_name, avg({value}) AS mean_value, stddev({value}) AS std_value,"
        f" min({value}) AS min_value, max({value}) AS max_value)"
        for name, value in zip(columns, map(finite_sql, columns))
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's index, name, data type, total row count and missing value count."""
    return df.agg(overview_aggregate(df).alias("columns")).select(inline("columns"))


def missing_values(df: DataFrame) -> DataFrame:
    """List the columns with null or NaN values, with the count and percentage to two decimals."""
    missing_pct = percent_half_even("n_missing", "n_rows", 2).alias("missing_pct")
    return (
        column_overview(df)
        .filter("n_missing > 0")
        .select("column_name", "n_missing", missing_pct)
    )


def box_statistics(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per non-null ``group_col`` and ``feature``."""
    keys = [group_col, "column_no"]
    values_df = unpivot_finite_values(
        df.filter(col(group_col).isNotNull()), columns, [group_col]
    )
    quartiles_df = broadcast_if_small(exact_quantiles(values_df, keys))
    value = col("value")
    iqr_margin = WHISKER_IQR_FACTOR * (col("q75") - col("q25"))
    low_outlier = value < col("q25") - iqr_margin
    high_outlier = value > col("q75") + iqr_margin
    return (
        values_df.join(quartiles_df, keys)
        .groupBy(*quartiles_df.columns)
        .agg(
            least(F.min(when(~low_outlier, value)), "q25").alias("whisker_lo"),
            greatest(F.max(when(~high_outlier, value)), "q75").alias("whisker_hi"),
            count_if(low_outlier | high_outlier).alias("n_outliers"),
        )
        .transform(name_columns, columns, "feature")
    )


def round_columns(df: DataFrame, **decimals: int) -> DataFrame:
    """Round the named columns half to even, matching the printed reports."""
    return df.withColumns(
        {name: bround(name, scale) for name, scale in decimals.items()}
    )
