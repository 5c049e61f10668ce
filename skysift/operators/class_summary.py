"""Summary statistics for a labelled catalogue: one row per class, plus a grand total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from skysift.functions.numeric import all_finite, finite_or_null, over_global_window
from skysift.operators.execution import create_local_table
from skysift.operators.features import with_derived_features
from skysift.operators.profile import missing_flags
from skysift.operators.quantiles import exact_quantiles
from skysift.schemas import COLOURS, LABEL

TOTAL = "ALL"
SUMMARY_COLOURS = {"mean_g_r": "g_r", "mean_u_g": "u_g", "mean_r_i": "r_i"}


def class_summary(catalog: DataFrame) -> DataFrame:
    """Summarise counts, missing values, redshifts and mean colours per class and for ``ALL``."""
    # Emit each row twice: once for the grand total, and once for its class if it is labelled.
    group_cols = ["is_total", LABEL]
    groups_sql = f"struct(true AS is_total, '{TOTAL}' AS {LABEL}), struct(false AS is_total, {LABEL})"
    n_missing = " + ".join(f"int({flag})" for flag in missing_flags(catalog).values())
    exploded = (
        with_derived_features(catalog)
        .selectExpr(
            f"inline(array({groups_sql}))",
            f"{n_missing} AS n_missing",
            "redshift",
            *COLOURS,
        )
        .dropna(subset=[LABEL])
    )
    n_rows = count("*")
    stats = exploded.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        (100.0 * n_rows / over_global_window(F.max(n_rows))).alias("share_pct"),
        F.sum("n_missing").alias("n_missing_cells"),
        F.min(finite_or_null("redshift")).alias("redshift_min"),
        F.max(finite_or_null("redshift")).alias("redshift_max"),
        avg(finite_or_null("redshift")).alias("redshift_mean"),
        *(
            avg(finite_or_null(colour)).alias(name)
            for name, colour in SUMMARY_COLOURS.items()
        ),
    )
    redshifts = exploded.selectExpr(*group_cols, "redshift AS value").filter(
        all_finite(["value"])
    )
    medians = exact_quantiles(redshifts, group_cols, {"redshift_median": 0.5})

    # Ensure the total row exists even if the catalogue is empty.
    total = create_local_table(
        catalog.sparkSession, [(True, TOTAL)], f"is_total boolean, {LABEL} string"
    )
    leading_cols = stats.drop("is_total", *SUMMARY_COLOURS).columns
    return (
        stats.join(total, group_cols, "full")
        .fillna({"n_rows": 0, "n_missing_cells": 0})
        .join(medians, group_cols, "left")
        .select(*leading_cols, "redshift_median", *SUMMARY_COLOURS)
    )
