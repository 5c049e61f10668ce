"""Jobs that run classifiers and analyse their errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct

from skysift.operators import error_analysis, metrics
from skysift.operators.execution import (
    materialize,
    collect_records,
    run_concurrently,
    materialize_summary,
)
from skysift.operators.images import prepared_composites, filter_standard_shape
from skysift.operators.networks import predict
from skysift.operators.ranking import first_per_key
from skysift.operators.scaling import Scaler
from skysift.operators.splitting import TEST, filter_split
from skysift.operators.training import TrainingOptions
from skysift.plans.datasets import read_complete_rows
from skysift.plans.evaluation import report_errors, store_comparison
from skysift.plans.scoring import read_network
from skysift.plans.training import FUSION, train_fusion_classifier
from skysift.schemas import CLASSES, FEATURES, LABEL
from skysift.sources.tables import read_repartitioned, read_table
from skysift.sources.workspace import Workspace

NETWORKS = ("MLP", "CNN", "Hybrid")


def trained_model_error_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = False,
    examples: int = 3,
    features: int = 8,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train a fusion classifier and annotate test errors with a priority and top z-score features.

    The review reads only the saved model. An existing model in ``out_dir`` is reused unless
    ``retrain`` is set. Writes ``review/test_scores`` in the ``model_scores`` format, and the
    highest-priority errors with their colour composites to ``review/examples``.
    """
    workspace = Workspace(spark, out_dir)
    if retrain or not workspace.has(f"models/{FUSION}"):
        train_fusion_classifier(spark, data_dir, workspace.root, options=options)
    bundle = workspace.bundle(f"models/{FUSION}")
    scores = bundle.read("scores")
    test_rows = bundle.read("test_rows")
    feature_cols = [name for name in FEATURES if name in test_rows.columns]
    scaler = Scaler.from_table(bundle.read("scaler"), feature_cols)
    test_scores = filter_split(scores, TEST).withColumn("model_name", lit(FUSION))
    errors = metrics.filter_misclassified(test_scores).join(
        test_rows.select("objid", *feature_cols), "objid"
    )
    diagnostics = {
        "priority": error_analysis.error_priority(),
        **error_analysis.rank_features_by_zscore(scaler, features),
    }
    errors = errors.withColumns(diagnostics).select(
        "objid", "y_true", "y_pred", *diagnostics
    )
    errors = materialize(errors)

    def write_examples() -> None:
        top_errors = (
            first_per_key(errors, "priority", "objid")
            .orderBy("priority")
            .limit(examples)
        )
        example_images = test_rows.select("objid", "pixels").join(
            broadcast(materialize_summary(top_errors)), "objid"
        )
        workspace.write("review/examples", prepared_composites(example_images))

    run_concurrently(
        spark,
        write_examples,
        lambda: workspace.write(
            "review/test_scores", metrics.as_logged_scores(test_scores, "objid")
        ),
        lambda: report_errors(
            workspace, FUSION, collect_records(metrics.confusion_counts(test_scores))
        ),
    )
    predictions = scores.select("objid", "split", "y_true", "y_pred")
    return predictions.join(errors.select("objid", *diagnostics), "objid", "left")


def saved_networks_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count labelled objects by true class and by the predictions of the three saved networks.

    Writes the scores to ``scores/saved_networks`` in the ``model_scores`` format, and the
    confusion matrices, the comparison table and the best models under ``reports``.
    """
    scaler = Scaler.from_table(read_table(spark, data_dir, "saved_scaler"))
    mlp, cnn, hybrid = (read_network(spark, data_dir, name) for name in NETWORKS)
    rows = first_per_key(read_complete_rows(spark, data_dir), "objid", "row_no")
    cutouts = read_repartitioned(spark, data_dir, "cutouts")
    objects = rows.join(read_table(spark, data_dir, "cutouts"), "objid", "left_semi")
    objects = objects.select(
        "objid", col(LABEL).alias("y_true"), scaler.scaled().alias("scaled")
    )
    objects = materialize(objects)
    images = filter_standard_shape(cutouts)
    network_scores = (
        predict(objects, mlp),
        predict(images, cnn),
        predict(images, hybrid, objects=objects),
    )
    predictions = objects.select("objid", "y_true")
    for name, scored in zip(NETWORKS, network_scores):
        prediction_struct = struct("probs", "y_pred").alias(name)
        predictions = predictions.join(
            scored.select("objid", prediction_struct), "objid"
        )
    predictions = materialize(predictions)

    scores = predictions.unpivot(["objid", "y_true"], None, "model_name", "verdict")
    scores = scores.select("model_name", "objid", "y_true", "verdict.*")
    workspace = Workspace(spark, out_dir)
    run_concurrently(
        spark,
        lambda: workspace.write(
            "scores/saved_networks", metrics.as_logged_scores(scores, "objid")
        ),
        lambda: store_comparison(
            workspace, materialize_summary(metrics.confusion_counts(scores)), CLASSES
        ),
    )
    prediction_cols = [
        expr(f"{name}.y_pred AS {name.lower()}_pred") for name in NETWORKS
    ]
    counts = predictions.groupBy("y_true", *prediction_cols).agg(
        count("*").alias("n_objects")
    )
    class_size = F.sum("n_objects").over(Window.partitionBy("y_true"))
    return counts.withColumn("class_share", col("n_objects") / class_size)


JOBS = (trained_model_error_review, saved_networks_comparison)
