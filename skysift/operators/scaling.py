"""Feature standardisation using the mean and population standard deviation.

MLlib's scaler divides by the sample standard deviation and zeroes constant features, whereas the
saved networks expect the population standard deviation and a scale of 1 for constant features.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, posexplode, stddev_pop, when

from skysift.errors import ModelError, VerificationError
from skysift.functions.columns import as_array, column_name_at
from skysift.operators.execution import collect_bounded, create_local_table
from skysift.operators.verification import TOLERANCE
from skysift.schemas import FEATURES, TABLE_SCHEMAS


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into one array column."""
    return as_array(features)


def build_scaler_table(
    df: DataFrame, vector: Column | str, features: Sequence[str]
) -> DataFrame:
    """Compute ``feature, feature_no, centre, spread`` for each index of an array column."""
    is_constant = F.min("value") == F.max("value")
    return (
        df.select(posexplode(vector).alias("feature_no", "value"))
        .groupBy("feature_no")
        .agg(
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("centre"),
            when(is_constant, 1.0).otherwise(stddev_pop("value")).alias("spread"),
        )
        .select(column_name_at(features, "feature_no").alias("feature"), "*")
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature means (``centres``) and non-zero scales (``spreads``), in vector order."""

    features: tuple[str, ...]
    centres: tuple[float, ...]
    spreads: tuple[float, ...]

    def __post_init__(self):
        if not all(map(math.isfinite, self.centres + self.spreads)):
            raise ModelError("the scaler holds values that are not finite")

    def __add__(self, other: "Scaler") -> "Scaler":
        """Return a scaler for the concatenation of both feature vectors."""
        return Scaler(
            *(left + right for left, right in zip(astuple(self), astuple(other)))
        )

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit a scaler to zero mean and unit variance; empty input gives the identity scaler."""
        rows = collect_bounded(
            build_scaler_table(df, feature_vector(features), features), "features"
        )
        stats = {row.feature: (row.centre, row.spread) for row in rows}
        return cls(
            tuple(features), *zip(*(stats.get(name, (0.0, 1.0)) for name in features))
        )

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str] | None = FEATURES
    ) -> "Scaler":
        """Load a scaler for ``features``, or for all features if None. A scale of 0 becomes 1."""
        rows = collect_bounded(df, "scaler rows")
        rows = [row for row in rows if features is None or row.feature in features]
        rows.sort(key=lambda row: (row.feature_no, row.feature))
        names = tuple(row.feature for row in rows)
        if missing := [name for name in features or () if name not in names]:
            raise ModelError(f"the scaler lacks the features {missing}")
        return cls(
            names, tuple(r.centre for r in rows), tuple(r.spread or 1.0 for r in rows)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to the table format read by :meth:`from_table`."""
        rows = zip(self.features, range(len(self.features)), self.centres, self.spreads)
        return create_local_table(spark, rows, TABLE_SCHEMAS["saved_scaler"])

    def scaled(self) -> Column:
        """Build the standardised vector from the feature columns."""
        params = zip(self.features, self.centres, self.spreads)
        return as_array(
            f"({name} - {mean!r}D) / {scale!r}D" for name, mean, scale in params
        )

    def restored(self, scaled_col: str) -> Column:
        """Inverse-transform a standardised vector to its original physical units."""
        params = zip(range(len(self.features)), self.centres, self.spreads)
        return as_array(
            f"{scaled_col}[{i}] * {scale!r}D + {mean!r}D" for i, mean, scale in params
        )


def verify_scaling_reversible(
    df: DataFrame, scaler: Scaler, scaled_col: str = "scaled"
) -> None:
    """Raise unless the inverse transform reproduces the feature columns within tolerance."""
    errors_sql = ", ".join(
        f"abs(restored[{i}] - {name}) / greatest(1, abs({name}) * 1e-9)"
        for i, name in enumerate(scaler.features)
    )
    restored_df = df.withColumn("restored", scaler.restored(scaled_col))
    max_error = restored_df.selectExpr(f"max(greatest(0D, {errors_sql}))").first()[0]
    if max_error is not None and not max_error <= TOLERANCE:
        raise VerificationError(f"undoing the scaling misses a feature by {max_error}")


def verify_standardised(
    df: DataFrame, features: Sequence[str], scaled_col: str = "scaled"
) -> None:
    """Raise unless each scaled feature has zero mean and, if not constant, unit variance."""
    for row in collect_bounded(
        build_scaler_table(df, scaled_col, features), "features"
    ):
        if not max(abs(row.centre), abs(row.spread - 1)) <= TOLERANCE:
            raise VerificationError(
                f"scaled {row.feature} has mean {row.centre} and deviation {row.spread}"
            )
