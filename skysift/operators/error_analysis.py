"""Error analysis for misclassified rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from skysift.operators.ranking import first_per_key
from skysift.operators.scaling import Scaler, feature_vector
from skysift.operators.skew import salted_join

# Error types as (true, predicted), most informative first: minority classes predicted as the
# majority class.
ERROR_PRIORITIES = (
    ("Spiral", "Elliptical"),
    ("Irregular", "Elliptical"),
    ("Irregular", "Spiral"),
    ("Spiral", "Irregular"),
    ("Elliptical", "Spiral"),
    ("Elliptical", "Irregular"),
)


def with_first_features(scores_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join each score to its object's first feature row, dropping unmatched scores."""
    return salted_join(
        scores_df, first_per_key(features_df, "objid", "row_no"), "objid", "score_id"
    )


def error_priority(priorities: Sequence[tuple[str, str]] = ERROR_PRIORITIES) -> Column:
    """Return the 1-based position of an error type in ``priorities``; unlisted types rank last."""
    error_types = lit([list(pair) for pair in priorities])
    position = array_position(error_types, F.array("y_true", "y_pred"))
    return when(position > 0, position).otherwise(len(priorities) + 1).cast("int")


def select_priority_examples(
    errors_df: DataFrame,
    n_examples: int,
    order: str = "score_id",
    priorities: Sequence[tuple[str, str]] = ERROR_PRIORITIES,
) -> DataFrame:
    """Return one example for each of the ``n_examples`` highest-priority error types present.

    Each example is the first row of its error type when sorted by ``order``.
    """
    ranked_df = errors_df.withColumn("priority", error_priority(priorities))
    priority_df = ranked_df.filter(col("priority") <= len(priorities))
    return (
        first_per_key(priority_df, "priority", order)
        .orderBy("priority")
        .limit(n_examples)
    )


def rank_features_by_zscore(scaler: Scaler, n_features: int) -> dict[str, Column]:
    """Return name, value and z-score arrays for a row's top features by absolute z-score."""
    values = feature_vector(scaler.features)
    entries = transform(
        arrays_zip(scaler.scaled().alias("z"), values.alias("value")),
        lambda pair, index: struct(
            -F.abs(pair["z"]), index.alias("place"), pair.alias("pair")
        ),
    )
    top = F.slice(sort_array(entries), 1, n_features)
    names = lit(list(scaler.features))
    return {
        "top_features": transform(top["place"], lambda index: names[index]),
        "feature_values": top["pair"]["value"],
        "z_scores": top["pair"]["z"],
    }


def find_outlier_features(df: DataFrame, scaler: Scaler, n_features: int) -> DataFrame:
    """Explode each row into its top ``n_features`` features, ranked by absolute z-score."""
    names = ("feature", "feature_value", "z_score")
    arrays = (
        array.alias(name)
        for name, array in zip(
            names, rank_features_by_zscore(scaler, n_features).values()
        )
    )
    return df.select("*", posexplode(arrays_zip(*arrays))).select(
        *df.drop(*scaler.features).columns,
        (col("pos") + 1).alias("feature_rank"),
        "col.*"
    )
