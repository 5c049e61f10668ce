"""Jobs that balance the classes of an image training set. Images are stored in packed format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skysift.errors import require_positive
from skysift.functions.draws import DEFAULT_SEED
from skysift.operators.execution import materialize
from skysift.operators.images import standard_image_ids
from skysift.operators.membership import KeyFilter
from skysift.operators.neighbours import DEFAULT_PROBES
from skysift.operators.oversampling import (
    balance_summary,
    minority_pairs,
    minority_sizes,
    synthetic_samples,
)
from skysift.operators.profile import value_counts
from skysift.operators.samples import decompress, image_samples, unpack
from skysift.operators.scaling import Scaler
from skysift.plans.datasets import (
    read_fusion_samples,
    read_image_labels,
    read_image_samples,
)
from skysift.schemas import LABEL
from skysift.session import limit_scan_batch_size
from skysift.sources.tables import read_repartitioned, read_table
from skysift.sources.workspace import Workspace


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of each minority-class image within its class."""
    return minority_pairs(*_read_minority_samples(spark, data_dir))


def minority_neighbours_approx(
    spark: SparkSession, data_dir: str, *, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Find approximate same-class neighbours, searching ``probes`` cells per minority image."""
    require_positive(probes=probes)
    return minority_pairs(*_read_minority_samples(spark, data_dir), probes)


def _read_minority_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return minority-class samples and all class sizes; the majority class is only counted."""
    limit_scan_batch_size(spark)
    cutouts = read_repartitioned(spark, data_dir, "cutouts")
    labels = materialize(
        standard_image_ids(cutouts).join(read_image_labels(spark, data_dir), "objid")
    )
    class_sizes = value_counts(labels, LABEL)
    minority_labels = labels.filter(col(LABEL).isin(list(minority_sizes(class_sizes))))
    candidate_cutouts = KeyFilter(minority_labels.select("objid")).candidates(cutouts)
    return image_samples(candidate_cutouts, minority_labels), class_sizes


def oversample_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    probes: int | None = None,
) -> DataFrame:
    """Oversample minority images by interpolating between neighbours; return the synthetic rows.

    Writes original and synthetic rows to ``sets/balanced_images``. The neighbour search is exact
    unless ``probes`` is given.
    """
    samples = read_image_samples(spark, data_dir, sketched=bool(probes))
    workspace = Workspace(spark, out_dir)
    return _write_balanced_samples(
        workspace, "balanced_images", samples, seed, probes
    ).drop("scaled")


def oversample_fusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    probes: int | None = None,
) -> DataFrame:
    """Balance the fusion dataset by interpolating scaled features and images together.

    Writes original and synthetic rows to ``sets/balanced_fusion`` and returns the synthetic rows.
    """
    scaler = Scaler.from_table(read_table(spark, data_dir, "saved_scaler"))
    samples = read_fusion_samples(spark, data_dir, sketched=bool(probes))
    samples = samples.withColumn("scaled", scaler.scaled())
    return _write_balanced_samples(
        Workspace(spark, out_dir), "balanced_fusion", samples, seed, probes
    )


def _write_balanced_samples(
    workspace: Workspace, name: str, samples: DataFrame, seed: int, probes: int | None
) -> DataFrame:
    class_sizes = value_counts(samples, LABEL)
    synthetic = synthetic_samples(samples, class_sizes, seed, probes)
    originals = decompress(samples.select("objid", LABEL, "scaled", "packed"))
    balanced = originals.unionByName(synthetic, allowMissingColumns=True)
    balanced = balanced.withColumn("weight", lit(1.0))
    written_df = workspace.write(f"sets/{name}", balanced, compression="zstd")
    workspace.report(name, **balance_summary(class_sizes))
    return unpack(
        written_df.filter("synthetic_no IS NOT NULL").select(*synthetic.columns)
    )


JOBS = (
    minority_neighbours,
    minority_neighbours_approx,
    oversample_images,
    oversample_fusion,
)
