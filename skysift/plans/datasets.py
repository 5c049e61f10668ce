"""Jobs that turn the catalogue and its images into model-ready training sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skysift.functions.draws import DEFAULT_SEED
from skysift.operators import scaling, splitting
from skysift.operators.alignment import select_images
from skysift.operators.execution import run_concurrently, materialize_summary, spread
from skysift.operators.features import select_complete_rows
from skysift.operators.images import rgb_composites, standard_image_ids
from skysift.operators.profile import value_counts
from skysift.operators.ranking import first_per_key, last_per_key
from skysift.operators.samples import image_samples, unpack
from skysift.operators.scaling import Scaler, feature_vector
from skysift.operators.splitting import BATCH_SIZE, TRAIN
from skysift.plans.outputs import write_class_counts, write_summaries, write_and_verify
from skysift.schemas import FEATURES, LABEL
from skysift.sources.tables import read_repartitioned, read_table
from skysift.sources.workspace import Workspace

FEATURE_TABLE = "processed/features"
CLASS_ORDER_TABLE = "models/class_order"
SCALER_TABLE = "models/scaler"


def read_complete_rows(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read the catalogue rows that have a label and all features."""
    return select_complete_rows(read_table(spark, data_dir, "galaxies"), features)


def read_image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label of each object's last complete row, used for image-only training."""
    df = read_complete_rows(spark, data_dir).select("objid", "row_no", LABEL)
    return last_per_key(df, "objid", "row_no")


def read_image_samples(
    spark: SparkSession, data_dir: str, sketched: bool = True
) -> DataFrame:
    """Read the labelled standard images as samples."""
    labels = read_image_labels(spark, data_dir)
    return image_samples(
        read_repartitioned(spark, data_dir, "cutouts"), labels, sketched
    )


def read_fusion_samples(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    sketched: bool = True,
) -> DataFrame:
    """Read standard image samples with features and label from each object's first complete row."""
    objects = first_per_key(
        read_complete_rows(spark, data_dir, features), "objid", "row_no"
    )
    return image_samples(
        read_repartitioned(spark, data_dir, "cutouts"), objects, sketched
    )


def write_features(
    workspace: Workspace, catalog: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write the complete rows of ``catalog`` to ``processed/features`` and verify the output."""
    df = select_complete_rows(catalog, features)
    (written_df, metrics), n_read = run_concurrently(
        workspace.spark,
        lambda: write_and_verify(
            workspace, FEATURE_TABLE, df, "row_no", n_kept=count("*")
        ),
        catalog.count,
    )
    workspace.report(
        "features", n_read=n_read, n_dropped=n_read - metrics["n_kept"], **metrics
    )
    return written_df


def feature_store_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Write the unscaled features, labels and IDs of all complete rows, and verify the table."""
    catalog = read_table(spark, data_dir, "galaxies")
    return write_features(Workspace(spark, out_dir), catalog, features)


def label_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode classes as indices and one-hot vectors in name order; saves ``models/class_order``."""
    df = read_complete_rows(spark, data_dir).select("row_no", "objid", LABEL)
    classes = sorted(value_counts(df, LABEL))
    class_order = splitting.build_class_order_table(spark, classes)
    Workspace(spark, out_dir).write_summary(CLASS_ORDER_TABLE, class_order, "parquet")
    indexed_df = df.withColumn("label_index", splitting.label_index(classes))
    return indexed_df.withColumn("one_hot", splitting.one_hot_encode(len(classes)))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the complete rows 70/15/15 within each class; writes ``sets/split`` for later jobs."""
    df = read_complete_rows(spark, data_dir).select("row_no", "objid", LABEL)
    split = splitting.draw_split(df, "row_no", seed)
    return Workspace(spark, out_dir).write("sets/split", split.rows)


def split_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and class distribution, plus balanced class weights for training."""
    return splitting.build_split_plan(read_complete_rows(spark, data_dir))


def scaler_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit feature means and population standard deviations; save and return ``models/scaler``."""
    scaler_df = scaling.build_scaler_table(
        read_complete_rows(spark, data_dir), feature_vector(), FEATURES
    )
    return Workspace(spark, out_dir).write_summary(SCALER_TABLE, scaler_df, "parquet")


def saved_scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the complete rows with the saved scaler and verify that scaling is reversible."""
    scaler = Scaler.from_table(read_table(spark, data_dir, "saved_scaler"))
    df = read_complete_rows(spark, data_dir).withColumn("scaled", scaler.scaled())
    scaling.verify_scaling_reversible(df, scaler)
    return df.drop(*FEATURES)


def scaled_training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build scaled, encoded and weighted tabular splits, fitting the scaler on the training split.

    Writes ``sets/tabular`` partitioned by split, ``models/scaler`` and ``models/class_order``.
    """
    df, counts = splitting.draw_split(
        read_complete_rows(spark, data_dir), "row_no", seed
    )
    scaler = Scaler.fit(splitting.filter_split(df, TRAIN))
    classes = sorted(counts[TRAIN])
    tabular_df = df.select(
        "row_no",
        "objid",
        LABEL,
        splitting.label_index(classes).alias("label_index"),
        "split",
        scaler.scaled().alias("scaled"),
        splitting.sample_weight(splitting.compute_class_weights(counts[TRAIN])).alias(
            "weight"
        ),
    )
    artifacts = {
        SCALER_TABLE: scaler.to_table(spark),
        CLASS_ORDER_TABLE: splitting.build_class_order_table(spark, classes),
    }

    def verify(written_df: DataFrame) -> None:
        scaling.verify_standardised(splitting.filter_split(written_df, TRAIN), FEATURES)

    workspace = Workspace(spark, out_dir)
    written_df = workspace.write(
        "sets/tabular", tabular_df, partition_by=["split"], verify=verify
    )
    write_summaries(workspace, artifacts, "parquet")
    return written_df


def image_label_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label every standard image using its object's last complete row.

    Writes ``images/labels``, writes row counts per label to ``reports/image_classes`` and logs the
    most frequent labels.
    """
    image_ids = standard_image_ids(read_repartitioned(spark, data_dir, "cutouts"))
    workspace = Workspace(spark, out_dir)
    written_df = workspace.write(
        "images/labels", image_ids.join(read_image_labels(spark, data_dir), "objid")
    )
    top_classes = write_class_counts(workspace, "reports/image_classes", written_df)
    workspace.report("image_labels", classes=top_classes)
    return written_df


def fusion_training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Join features to preprocessed images and split by object so both inputs share a split.

    Writes ``sets/fusion`` partitioned by split, with images in packed format.
    """
    samples, counts = splitting.draw_split(
        read_fusion_samples(spark, data_dir), "objid", seed
    )
    features = feature_vector().alias("features")
    fusion_df = samples.select("objid", "row_no", LABEL, "split", features, "packed")
    workspace = Workspace(spark, out_dir)
    written_df = workspace.write("sets/fusion", fusion_df, partition_by=["split"])
    workspace.report("fusion_sets", **counts)
    return unpack(written_df)


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 3,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle the complete rows for each epoch and assign them to batches."""
    df = read_complete_rows(spark, data_dir)
    return splitting.assign_batches(df, "row_no", epochs, batch_size, seed)


def sample_per_class(
    spark: SparkSession, data_dir: str, *, size: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` catalogue rows per class and flag those that have an image."""
    df = read_table(spark, data_dir, "galaxies").select(LABEL, "row_no", "objid")
    sampled_df = materialize_summary(splitting.sample_classes(df, "row_no", size, seed))
    matched_images = select_images(read_table(spark, data_dir, "cutouts"), sampled_df)
    return sampled_df.join(
        matched_images.selectExpr("objid", "true AS found"), "objid", "left"
    ).selectExpr(
        LABEL, "sample_no", "row_no", "objid", "found IS NOT NULL AS has_image"
    )


def class_gallery(
    spark: SparkSession, data_dir: str, *, size: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` standard images per class and return their RGB composites."""
    cutouts = read_table(spark, data_dir, "cutouts")
    labelled_ids = standard_image_ids(spread(cutouts, "objid")).join(
        read_image_labels(spark, data_dir), "objid"
    )
    sampled_df = materialize_summary(
        splitting.sample_classes(labelled_ids, "objid", size, seed)
    )
    gallery = rgb_composites(select_images(cutouts, sampled_df)).join(
        sampled_df, "objid"
    )
    return gallery.select(LABEL, "sample_no", "objid", "rgb")


JOBS = (
    feature_store_build,
    label_encoding,
    stratified_split,
    split_class_weights,
    scaler_fit,
    saved_scaler_apply,
    scaled_training_sets,
    image_label_lookup,
    fusion_training_sets,
    epoch_batches,
    sample_per_class,
    class_gallery,
)
