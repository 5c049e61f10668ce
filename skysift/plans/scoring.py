"""Jobs that classify objects with the saved networks and explain the predictions."""

from pyspark.sql import DataFrame, SparkSession

from skysift.operators import networks
from skysift.operators.alignment import select_images
from skysift.operators.error_analysis import select_priority_examples
from skysift.operators.execution import run_concurrently, materialize_summary, spread
from skysift.operators.features import select_measured_rows
from skysift.operators.images import (
    upsample_heatmaps,
    rgb_composites,
    standard_image_ids,
    filter_standard_shape,
)
from skysift.operators.networks import Network, activation_maps
from skysift.operators.ranking import first_per_key, top_per_group
from skysift.operators.scaling import Scaler
from skysift.schemas import FEATURES, LABEL
from skysift.sources.tables import read_repartitioned, read_table
from skysift.sources.workspace import Workspace


def read_network(spark: SparkSession, data_dir: str, model: str) -> Network:
    """Load a saved network and validate it against its input shapes."""
    return networks.load_network(read_table(spark, data_dir, "net_layers"), model)


def read_model(
    spark: SparkSession, data_dir: str, model: str
) -> tuple[Network, Scaler]:
    """Load a saved network and its feature scaler."""
    return run_concurrently(
        spark,
        lambda: read_network(spark, data_dir, model),
        lambda: Scaler.from_table(read_table(spark, data_dir, "saved_scaler")),
    )


def scale_complete_rows(catalog: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the IDs, label and ``scaled`` features of rows with no missing features."""
    return (
        select_measured_rows(catalog)
        .withColumn("scaled", scaler.scaled())
        .drop(*FEATURES)
    )


def predict_class_scores(
    df: DataFrame, network: Network, objects: DataFrame | None = None
) -> DataFrame:
    """Return each row's IDs, one probability column per class, and ``y_pred``."""
    return networks.expand_probabilities(networks.predict(df, network, objects=objects))


def _read_scaled_objects(
    spark: SparkSession, data_dir: str, scaler: Scaler
) -> DataFrame:
    scaled_rows = scale_complete_rows(read_table(spark, data_dir, "galaxies"), scaler)
    return first_per_key(scaled_rows, "objid", "row_no")


def _read_standard_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_standard_shape(read_repartitioned(spark, data_dir, "cutouts"))


def score_tabular_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "MLP"
) -> DataFrame:
    """Classify every catalogue row that has all features; writes ``scores/tabular``."""
    network, scaler = read_model(spark, data_dir, model)
    scaled_rows = scale_complete_rows(
        read_repartitioned(spark, data_dir, "galaxies"), scaler
    ).drop(LABEL)
    return Workspace(spark, out_dir).write(
        "scores/tabular", predict_class_scores(scaled_rows, network)
    )


def score_image_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "CNN"
) -> DataFrame:
    """Classify every standard-shape image with a convolutional network; writes ``scores/image``."""
    scores = predict_class_scores(
        _read_standard_images(spark, data_dir), read_network(spark, data_dir, model)
    )
    return Workspace(spark, out_dir).write("scores/image", scores)


def score_fusion_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "Hybrid"
) -> DataFrame:
    """Classify every object that has both features and an image; writes ``scores/fusion``."""
    network, scaler = read_model(spark, data_dir, model)
    objects = _read_scaled_objects(spark, data_dir, scaler).select("objid", "scaled")
    scores = predict_class_scores(
        _read_standard_images(spark, data_dir), network, objects
    )
    return Workspace(spark, out_dir).write("scores/fusion", scores)


def class_activation_maps(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "Hybrid",
    target: str | None = None
) -> DataFrame:
    """Compute each object's activation map for its predicted class, or for ``target`` if given."""
    network, scaler = read_model(spark, data_dir, model)
    images = _read_standard_images(spark, data_dir)
    objects = _read_scaled_objects(spark, data_dir, scaler).select("objid", "scaled")
    heatmaps = activation_maps(images, network, objects=objects, target=target)
    return heatmaps.select("objid", "y_pred", "heatmap")


def image_activation_maps(
    spark: SparkSession, data_dir: str, *, model: str = "CNN", target: str | None = None
) -> DataFrame:
    """Compute the image-only network's activation map for every standard-shape image."""
    images = _read_standard_images(spark, data_dir)
    heatmaps = activation_maps(
        images, read_network(spark, data_dir, model), target=target
    )
    return heatmaps.select("objid", "y_pred", "heatmap")


def heatmap_gallery(
    spark: SparkSession, data_dir: str, *, model: str = "Hybrid", size: int = 3
) -> DataFrame:
    """Return colour composites and heatmap overlays for the first ``size`` objects per class."""
    network, scaler = read_model(spark, data_dir, model)
    cutouts = read_table(spark, data_dir, "cutouts")
    labelled = _read_scaled_objects(spark, data_dir, scaler).dropna(subset=[LABEL])
    candidates = standard_image_ids(spread(cutouts, "objid")).join(labelled, "objid")
    examples = top_per_group(candidates, [LABEL], ["row_no"], size, "example_no")
    gallery = _add_visualisations(examples, cutouts, network)
    return gallery.select(LABEL, "example_no", "objid", "y_pred", "rgb", "heatmap")


def error_gallery(
    spark: SparkSession, data_dir: str, *, model: str = "Hybrid", examples: int = 3
) -> DataFrame:
    """Return colour composites and heatmaps for a two-input network's highest-priority errors.

    Every labelled object with an image is classified, and errors on rare classes rank first.
    """
    network, scaler = read_model(spark, data_dir, model)
    objects = _read_scaled_objects(spark, data_dir, scaler).withColumnRenamed(
        LABEL, "y_true"
    )
    scores = networks.predict(
        _read_standard_images(spark, data_dir), network, objects=objects
    )
    top_errors = select_priority_examples(scores, examples, "row_no").select(
        "priority", "objid"
    )
    cutouts = read_table(spark, data_dir, "cutouts")
    gallery = _add_visualisations(objects.join(top_errors, "objid"), cutouts, network)
    return gallery.select("priority", "objid", "y_true", "y_pred", "rgb", "heatmap")


def _add_visualisations(
    examples: DataFrame, cutouts: DataFrame, network: Network
) -> DataFrame:
    """Add the ``rgb`` composite, ``y_pred`` and an image-sized ``heatmap`` to a small sample."""
    examples = materialize_summary(examples)
    example_images = select_images(cutouts, examples)
    heatmaps = upsample_heatmaps(
        activation_maps(
            filter_standard_shape(example_images), network, objects=examples
        )
    )
    return rgb_composites(example_images).join(heatmaps, "objid")


JOBS = (
    score_tabular_saved_model,
    score_image_saved_model,
    score_fusion_saved_model,
    class_activation_maps,
    image_activation_maps,
    heatmap_gallery,
    error_gallery,
)
