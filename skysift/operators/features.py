"""Build the 15 tabular features and filter out incomplete rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skysift.functions.numeric import all_finite, finite_sql
from skysift.schemas import (
    COLOURS,
    DERIVED_COLUMNS,
    FEATURES,
    LABEL,
    MAGNITUDES,
    PHOTOMETRY,
    SPECTROSCOPY,
)


def _derive_features(
    catalog_df: DataFrame, operand_sql: Callable[[str], str]
) -> DataFrame:
    """Add the derived features; ``operand_sql`` builds the SQL for each operand but the divisor."""
    colours = [
        f"{operand_sql(blue)} - {operand_sql(red)} AS {name}"
        for name, blue, red in zip(COLOURS, MAGNITUDES, MAGNITUDES[1:])
    ]
    concentration = (
        f"try_divide({operand_sql('petror90_r')}, {finite_sql('petror50_r')})"
    )
    return catalog_df.drop(*DERIVED_COLUMNS).selectExpr(
        "*", *colours, f"{concentration} AS concentration"
    )


def with_derived_features(catalog_df: DataFrame) -> DataFrame:
    """Add the four colour indices and the concentration; null where an operand is invalid."""
    return _derive_features(catalog_df, finite_sql)


def validate_features(features: Sequence[str]) -> None:
    """Raise unless ``features`` are distinct measurement columns; votes would leak the label."""
    allowed = (*PHOTOMETRY, *SPECTROSCOPY, *DERIVED_COLUMNS)
    if not 0 < len(features) == len(set(features) & set(allowed)):
        raise ValueError(
            f"features must be one or more of {list(allowed)}, each named once"
        )


def select_measured_rows(
    catalog_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select ids, features and label for rows whose features are all finite, labelled or not."""
    validate_features(features)
    # Invalid operands propagate to the result and are filtered out below, so need no extra check.
    features_df = _derive_features(catalog_df, lambda name: name).selectExpr(
        "row_no", "objid", *features, LABEL
    )
    return features_df.filter(all_finite(features))


def select_complete_rows(
    catalog_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the rows usable for training: those with finite features and a non-null label."""
    return select_measured_rows(catalog_df, features).filter(col(LABEL).isNotNull())
