"""Classifier evaluation metrics computed from model scores.

Scores are reduced to confusion counts by one partially aggregated shuffle; every metric after
that works on a few rows per model. Completeness is recall and reliability is precision.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    desc,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    map_from_entries,
    min_by,
    row_number,
    size,
    struct,
    when,
)

from skysift.functions.numeric import all_finite, over_global_window, ratio_or_zero
from skysift.operators.ranking import with_sorted_position
from skysift.schemas import CLASSES, TABLE_SCHEMAS

# Probabilities are clipped this far from 0 and 1, so that every loss is finite.
MIN_PROBABILITY = 1e-7
# Tie-break order for the best model, simplest first.
MODEL_PREFERENCE = ("MLP", "CNN", "Hybrid")

_CLASS_METRICS = ("reliability", "completeness", "f1")


def predicted_class(classes: Sequence[str], probs_col: str = "probs") -> Column:
    """Return the most probable class, choosing the first on ties."""
    position = array_position(probs_col, array_max(probs_col)).cast("int")
    return element_at(lit(list(classes)), position)


def evaluate_scores(
    scores_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Replace ``probs`` with ``y_pred``, ``p_predicted`` and ``p_true``. Supports streaming.

    Rows are dropped unless they have a known ``y_true`` and one finite probability per class.
    """
    is_valid = (
        col("y_true").isin(*classes)
        & (size("probs") == len(classes))
        & all_finite(f"get(probs, {i})" for i in range(len(classes)))
    )
    true_position = array_position(lit(list(classes)), col("y_true")).cast("int")
    prediction_cols = {
        "y_pred": predicted_class(classes),
        "p_predicted": array_max("probs"),
        "p_true": get("probs", true_position - 1),
    }
    return scores_df.filter(is_valid).withColumns(prediction_cols).drop("probs")


def evaluate_unique_scores(
    scores_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Evaluate and deduplicate logged scores.

    Redelivered scores are exact duplicates, so ``distinct`` leaves one row per ``score_id``.
    """
    columns = ("score_id", "model_name", "objid", "y_true", "probs")
    return evaluate_scores(scores_df.select(*columns), classes).distinct()


def as_logged_scores(scores_df: DataFrame, key: str) -> DataFrame:
    """Convert new scores to the ``model_scores`` schema, with ids ordered by model and ``key``."""
    metadata_cols = {"score_id": col("position") + 1, "scored_at": current_timestamp()}
    numbered_df = with_sorted_position(scores_df, "model_name", key).withColumns(
        metadata_cols
    )
    return numbered_df.select(*TABLE_SCHEMAS["model_scores"].names)


def filter_misclassified(df: DataFrame) -> DataFrame:
    """Keep only misclassified predictions or off-diagonal confusion counts."""
    return df.filter("y_true <> y_pred")


def confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Count rows per observed (model, true class, predicted class). Supports streaming."""
    return predictions_df.groupBy("model_name", "y_true", "y_pred").agg(
        count("*").alias("n_rows")
    )


def full_confusion_matrix(
    counts_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Build each model's dense confusion matrix, with the global maximum count as ``scale_max``."""
    entry = struct(struct("y_true", "y_pred"), "n_rows")
    class_names = lit(list(classes))
    per_model_df = counts_df.groupBy("model_name").agg(
        map_from_entries(collect_list(entry)).alias("cells"),
        F.max("n_rows").alias("largest"),
    )
    return (
        per_model_df.withColumn("scale_max", over_global_window(F.max("largest")))
        .withColumn("y_true", explode(class_names))
        .withColumn("y_pred", explode(class_names))
        .selectExpr(
            "model_name",
            "y_true",
            "y_pred",
            "coalesce(cells[struct(y_true, y_pred)], 0) AS n_rows",
            "scale_max",
        )
    )


def class_metrics(counts_df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Compute true/predicted/correct counts, recall, precision and F1 per model and class."""
    return (
        counts_df.withColumn("class_name", explode(lit(list(classes))))
        .groupBy("model_name", "class_name")
        .agg(
            expr("sum(if(y_true = class_name, n_rows, 0)) AS n_true"),
            expr("sum(if(y_pred = class_name, n_rows, 0)) AS n_predicted"),
            expr(
                "sum(if(y_true = class_name AND y_pred = class_name, n_rows, 0)) AS n_correct"
            ),
        )
        .withColumns(
            {
                "completeness": ratio_or_zero("n_correct", "n_true"),
                "reliability": ratio_or_zero("n_correct", "n_predicted"),
                "f1": ratio_or_zero(
                    expr("2 * n_correct"), expr("n_true + n_predicted")
                ),
            }
        )
    )


def _accuracy() -> Column:
    return F.sum("n_correct") / F.sum("n_true")


def _macro_average(measure: str) -> Column:
    """Return the unweighted mean over observed classes. Summing in sorted order keeps ties exact."""
    values = f"array_sort(collect_list(if(n_true + n_predicted > 0, {measure}, NULL)))"
    return expr(
        f"aggregate({values}, 0D, (total, value) -> total + value) / size({values})"
    )


def _weighted_average(measure: str) -> Column:
    return expr(f"sum({measure} * n_true) / sum(n_true)")


def overall_metrics(
    per_class_df: DataFrame, pivot_classes: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 per model.

    Each class in ``pivot_classes`` adds a completeness column and a reliability column.
    """
    class_name = col("class_name")
    per_class_columns = [
        F.max(when(class_name == name, col(measure))).alias(f"{measure}_{name.lower()}")
        for name, measure in product(pivot_classes, ("completeness", "reliability"))
    ]
    return per_class_df.groupBy("model_name").agg(
        _accuracy().alias("accuracy"),
        _macro_average("f1").alias("f1_macro"),
        _weighted_average("f1").alias("f1_weighted"),
        *per_class_columns,
    )


def classification_report(per_class_df: DataFrame) -> DataFrame:
    """Build each model's report: a row per class, plus accuracy and macro and weighted averages."""
    averages = {
        "accuracy": lambda _: _accuracy(),
        "macro avg": _macro_average,
        "weighted avg": _weighted_average,
    }
    class_row = struct(
        col("class_name").alias("row_name"), *_CLASS_METRICS, expr("n_true AS support")
    )
    summary_rows = [
        struct(
            lit(name).alias("row_name"),
            *(average(measure).alias(measure) for measure in _CLASS_METRICS),
            F.sum("n_true").alias("support"),
        )
        for name, average in averages.items()
    ]
    rows = concat(collect_list(class_row), array(*summary_rows)).alias("rows")
    return (
        per_class_df.groupBy("model_name")
        .agg(rows)
        .select("model_name", inline("rows"))
    )


def best_models(
    overall_df: DataFrame, metrics: Sequence[str] = ("accuracy", "f1_macro")
) -> DataFrame:
    """Return the model with the highest value of each metric."""
    preference_rank = array_position(lit(list(MODEL_PREFERENCE)), col("model_name"))
    sort_key = struct(
        -col("metric_value"), preference_rank == 0, preference_rank, "model_name"
    )
    return (
        overall_df.unpivot("model_name", list(metrics), "metric", "metric_value")
        .groupBy("metric")
        .agg(
            min_by("model_name", sort_key).alias("model_name"),
            F.max("metric_value").alias("metric_value"),
        )
    )


def loss_summary(predictions_df: DataFrame) -> DataFrame:
    """Compute mean cross-entropy, accuracy, error count and error percentage per model."""
    clipped = least(greatest("p_true", lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
    return predictions_df.groupBy("model_name").agg(
        count("*").alias("n_rows"),
        avg(-ln(clipped)).alias("loss"),
        expr("count_if(y_true = y_pred) / count(*) AS accuracy"),
        expr("count_if(y_true <> y_pred) AS n_errors"),
        expr("100D * count_if(y_true <> y_pred) / count(*) AS error_pct"),
    )


def rank_error_pairs(counts_df: DataFrame) -> DataFrame:
    """Rank each model's error types by descending count and add their share of its errors."""
    model_window = Window.partitionBy("model_name")
    rank = row_number().over(model_window.orderBy(desc("n_errors"), "y_true", "y_pred"))
    share = col("n_errors") / F.sum("n_errors").over(model_window)
    error_pairs_df = filter_misclassified(counts_df).withColumnRenamed(
        "n_rows", "n_errors"
    )
    return error_pairs_df.withColumns({"error_share": share, "pair_rank": rank})
