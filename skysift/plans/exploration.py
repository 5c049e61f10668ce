"""Jobs that explore the labelled catalogue. Each returns the numbers behind a table or a plot."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skysift.operators import density, profile
from skysift.operators.class_summary import SUMMARY_COLOURS, class_summary
from skysift.operators.correlation import correlations
from skysift.operators.execution import (
    collect_records,
    run_concurrently,
    materialize_summary,
)
from skysift.operators.features import (
    select_complete_rows,
    select_measured_rows,
    with_derived_features,
)
from skysift.operators.ranking import first_wide_rows
from skysift.schemas import COLOURS, DERIVED_COLUMNS, FEATURES, LABEL, MAGNITUDES
from skysift.sources.tables import read_table
from skysift.sources.workspace import Workspace

NON_MEASUREMENT_COLUMNS = ("row_no", "objid", "vote_objid", LABEL)
CORRELATION_COLUMNS = (
    *MAGNITUDES,
    *COLOURS,
    "redshift",
    "veldisp",
    "concentration",
    "fracdev_r",
    "petror50_r",
    "petror90_r",
)
SUMMARY_DECIMALS = {
    "share_pct": 1,
    **dict.fromkeys(SUMMARY_COLOURS, 3),
    **dict.fromkeys(
        ("redshift_min", "redshift_max", "redshift_mean", "redshift_median"), 4
    ),
}


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_features(read_table(spark, data_dir, "galaxies"))


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue's columns with their types, its row count and their missing cells."""
    return profile.column_overview(read_table(spark, data_dir, "galaxies"))


def catalog_head(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Show the first rows of the catalogue in file order."""
    return first_wide_rows(read_table(spark, data_dir, "galaxies"), limit, "row_no")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue rows of each class, with their percentage of all rows."""
    return profile.value_shares(read_table(spark, data_dir, "galaxies"), LABEL).dropna()


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give count, mean, spread, extremes and exact quartiles of every measurement and feature."""
    catalog = _read_catalog(spark, data_dir)
    return profile.describe(catalog, catalog.drop(*NON_MEASUREMENT_COLUMNS).columns)


def null_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the columns and derived features with missing values, and report their total."""
    missing = materialize_summary(
        profile.missing_values(_read_catalog(spark, data_dir))
    )
    total = sum(row["n_missing"] for row in collect_records(missing))
    Workspace(spark, out_dir).report(
        "missing_values", n_missing_cells=total, is_complete=not total
    )
    return missing


def feature_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check mean, spread and range of the unscaled features over the rows that reach training.

    A rounded copy is written as ``reports/feature_stats``.
    """
    rows = select_complete_rows(read_table(spark, data_dir, "galaxies"))
    names = {"column_name": "feature", "n_values": "n_rows"}
    stats = materialize_summary(
        profile.column_moments(rows, FEATURES).withColumnsRenamed(names)
    )
    rounded = profile.round_columns(
        stats, mean_value=4, std_value=4, min_value=3, max_value=3
    )
    Workspace(spark, out_dir).write_summary("reports/feature_stats", rounded)
    return stats


def redshift_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Count the catalogue's redshifts in equal bins."""
    catalog = read_table(spark, data_dir, "galaxies")
    return density.histograms(catalog, {"redshift": bins}).drop("feature")


def class_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    redshift_bins: int = 30,
    colour_bins: int = 20,
) -> DataFrame:
    """Count redshift and the colour indices in equal bins, each class over its own range."""
    bins = {"redshift": redshift_bins, **dict.fromkeys(COLOURS, colour_bins)}
    return density.histograms(_read_catalog(spark, data_dir), bins, [LABEL])


def redshift_density_curve(
    spark: SparkSession, data_dir: str, *, points: int = 200
) -> DataFrame:
    """Estimate the smooth density of redshift over the whole catalogue."""
    return density.density_curve(
        read_table(spark, data_dir, "galaxies"), "redshift", points
    )


def class_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give quartiles, whiskers and outlier counts of colours and concentration for each class."""
    return profile.box_statistics(
        _read_catalog(spark, data_dir), DERIVED_COLUMNS, LABEL
    )


def correlation_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate photometric and spectral quantities, each pair over all rows that have both."""
    return correlations(_read_catalog(spark, data_dir), CORRELATION_COLUMNS)


def correlation_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the model features over the rows that have all of them."""
    return correlations(
        select_measured_rows(read_table(spark, data_dir, "galaxies")), FEATURES
    )


def class_density_grids(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Bin four diagnostic diagrams by class, in place of scatter plots too large to draw."""
    diagrams = {
        "gr_magnitude": (col("g_r"), col("r")),
        "ur_magnitude": (col("u") - col("r"), col("r")),
        "dispersion": (col("redshift"), when(col("veldisp") > 0, col("veldisp"))),
        "concentration": (col("g_r"), col("concentration")),
    }
    return density.density_grids(_read_catalog(spark, data_dir), diagrams, LABEL, bins)


def color_concentration_quadrants(
    spark: SparkSession,
    data_dir: str,
    *,
    colour_cut: float = 0.7,
    concentration_cut: float = 3.0,
) -> DataFrame:
    """Show how well the customary cuts on g - r and concentration separate the classes."""
    tests = {
        "is_red": col("g_r") > colour_cut,
        "is_concentrated": col("concentration") > concentration_cut,
    }
    return density.quadrant_counts(_read_catalog(spark, data_dir), tests, LABEL)


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the whole exploratory analysis and return its closing summary by class.

    Every table is written as CSV under ``reports``; they are computed side by side.
    """
    catalog = read_table(spark, data_dir, "galaxies")
    workspace = Workspace(spark, out_dir)

    def write(job: Callable[..., DataFrame], *arguments: str) -> None:
        workspace.write_summary(
            f"reports/{job.__name__}", job(spark, data_dir, *arguments)
        )

    def report_shape() -> None:
        workspace.report(
            "catalog_shape",
            n_rows=catalog.count(),
            n_columns=len(catalog.columns),
            columns=dict(catalog.dtypes),
            first_rows=collect_records(catalog_head(spark, data_dir)),
        )

    def summarise() -> DataFrame:
        summary = materialize_summary(class_summary(catalog))
        rounded = profile.round_columns(summary, **SUMMARY_DECIMALS)
        workspace.write_summary("reports/class_summary", rounded)
        return summary

    tables = (
        catalog_describe,
        class_distribution,
        redshift_histogram,
        redshift_density_curve,
        class_histograms,
        class_density_grids,
        class_boxplots,
        correlation_pairwise,
    )
    writes = [
        partial(write, null_profile, workspace.root),
        *(partial(write, t) for t in tables),
    ]
    return run_concurrently(spark, summarise, report_shape, *writes)[0]


JOBS = (
    exploration_report,
    catalog_overview,
    catalog_head,
    class_distribution,
    catalog_describe,
    null_profile,
    feature_stats,
    redshift_histogram,
    class_histograms,
    redshift_density_curve,
    class_boxplots,
    correlation_pairwise,
    correlation_listwise,
    class_density_grids,
    color_concentration_quadrants,
)
