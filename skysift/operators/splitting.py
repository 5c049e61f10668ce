"""Label encoding, stratified splits, class weights, epoch batches and per-class sampling."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from skysift.errors import require_positive
from skysift.functions.draws import DEFAULT_SEED, random_key
from skysift.functions.numeric import over_global_window
from skysift.operators.execution import collect_bounded, create_local_table, materialize
from skysift.operators.profile import value_counts
from skysift.operators.ranking import (
    bucket_spans,
    with_random_position,
    with_position_from_spans,
    top_per_group,
    with_random_buckets,
)
from skysift.operators.skew import salted_join
from skysift.schemas import LABEL

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
HELD_OUT_PERCENT = 30
BATCH_SIZE = 32


class SplitResult(NamedTuple):
    """A DataFrame with a ``split`` column, and its row counts per split and class."""

    rows: DataFrame
    counts: dict[str, dict[str, int]]


def build_class_order_table(spark: SparkSession, classes: Sequence[str]) -> DataFrame:
    """Build a table of label indices and class names so the class order can be stored."""
    return create_local_table(
        spark, enumerate(classes), f"label_index int, {LABEL} string"
    )


def read_class_order(df: DataFrame) -> tuple[str, ...]:
    """Return the class names from a class order table, sorted by label index."""
    return tuple(row[LABEL] for row in sorted(collect_bounded(df, "classes")))


def lookup_class_value(values: Mapping[str, float], dtype: str) -> Column:
    """Look up the value for the row's class as SQL type ``dtype``; null if there is none."""
    labels = lit(list(values)).cast("array<string>")
    by_label = map_from_arrays(
        labels, lit(list(values.values())).cast(f"array<{dtype}>")
    )
    return by_label[col(LABEL)]


def label_index(classes: Sequence[str]) -> Column:
    """Return the label's zero-based index in ``classes``, or null for an unknown label."""
    return lookup_class_value({label: i for i, label in enumerate(classes)}, "int")


def decode_label(classes: Sequence[str], index_col: str = "label_index") -> Column:
    """Return the class name for a label index."""
    return get(lit(list(classes)).cast("array<string>"), col(index_col))


def one_hot_encode(n_classes: int, index_col: str = "label_index") -> Column:
    """One-hot encode the label index as an array with one entry per class."""
    indicators = (expr(f"int({index_col} = {i})") for i in range(n_classes))
    return array(*indicators).cast("array<int>")


def compute_split_sizes(
    count_col: str, held_out_percent: int = HELD_OUT_PERCENT
) -> dict[str, Column]:
    """Compute exact split sizes for a class; test gets the extra row of an odd held-out count."""
    n_held_out = f"(({held_out_percent} * {count_col} + 50) DIV 100)"
    sizes = (
        f"{count_col} - {n_held_out}",
        f"{n_held_out} DIV 2",
        f"({n_held_out} + 1) DIV 2",
    )
    return dict(zip(SPLITS, map(expr, sizes)))


def draw_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    held_out_percent: int = HELD_OUT_PERCENT,
) -> SplitResult:
    """Assign labelled rows to random stratified splits of exactly :func:`compute_split_sizes`.

    ``key`` must be a unique bigint. Each class is ordered by the key's hash: test rows first, then
    validation, then training. Only the two boundary hashes per class are looked up, using just the
    keys and labels; the full rows are never shuffled.
    """
    if not 0 <= held_out_percent < 50:
        raise ValueError("most rows must be left for training")
    key_hash = random_key(seed, "split", key)
    hashes_df = with_random_buckets(
        df.select(LABEL, key_hash.alias("draw")), col("draw")
    )
    boundaries = {"first_val": col(TEST), "first_train": col(TEST) + col(VAL)}
    span = col("rows_before"), col("rows_before") + col("bucket_rows") - 1
    boundary_buckets_df = (
        bucket_spans(hashes_df, [LABEL])
        .withColumns(compute_split_sizes("group_rows", held_out_percent))
        .withColumns(boundaries)
        .filter(col("first_val").between(*span) | col("first_train").between(*span))
    )
    ranked_df = with_position_from_spans(
        hashes_df, boundary_buckets_df, ["draw"], [LABEL]
    )
    boundary_rows = collect_bounded(
        ranked_df.filter("position IN (first_val, first_train)"), "class cuts"
    )
    boundary_rows.sort(key=lambda row: row[LABEL])

    def is_before(boundary: str) -> Column:
        thresholds = {
            row[LABEL]: row.draw
            for row in boundary_rows
            if row.position == row[boundary]
        }
        return key_hash < lookup_class_value(thresholds, "bigint")

    split = when(is_before("first_val"), TEST).when(is_before("first_train"), VAL)
    counts = {
        name: {row[LABEL]: row[name] for row in boundary_rows if row[name]}
        for name in SPLITS
    }
    return SplitResult(df.withColumn("split", split.otherwise(TRAIN)), counts)


def extend_training_set(split: SplitResult, df: DataFrame) -> SplitResult:
    """Keep the held-out rows and train on all rows of ``df`` whose object is not held out.

    Classes missing from the original split are excluded, since they could never be evaluated.
    """
    df = df.filter(col(LABEL).isin(list(split.counts[TRAIN])))
    held_out_df = split.rows.filter(col("split") != TRAIN).select(*df.columns, "split")
    train_df = salted_join(
        df, held_out_df.select("objid"), "objid", "row_no", "left_anti"
    )
    extended_df = materialize(
        held_out_df.unionByName(train_df.withColumn("split", lit(TRAIN)))
    )
    train_counts = value_counts(filter_split(extended_df, TRAIN), LABEL)
    return SplitResult(extended_df, split.counts | {TRAIN: train_counts})


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split."""
    return df.filter(col("split") == split)


def compute_class_weights(train_counts: Mapping[str, int]) -> dict[str, float]:
    """Compute balanced class weights, normalised so the sample weights sum to the row count."""
    total = sum(train_counts.values())
    return {label: total / (len(train_counts) * n) for label, n in train_counts.items()}


def sample_weight(weights: Mapping[str, float], split: str = TRAIN) -> Column:
    """Return the class weight for rows in ``split``; 1 for other rows and unweighted classes."""
    return coalesce(
        when(col("split") == split, lookup_class_value(weights, "double")), lit(1.0)
    )


def build_split_plan(
    df: DataFrame, held_out_percent: int = HELD_OUT_PERCENT
) -> DataFrame:
    """Compute split sizes, class distributions and training weights from class counts alone."""
    sizes = compute_split_sizes("count", held_out_percent)
    class_counts_df = df.groupBy(LABEL).count()
    sizes_df = class_counts_df.withColumns(sizes).unpivot(
        LABEL, list(SPLITS), "split", "n_rows"
    )
    split_window = Window.partitionBy("split")
    split_rows = F.sum("n_rows").over(split_window)
    weight = try_divide(split_rows, count("*").over(split_window) * col("n_rows"))
    return sizes_df.select(
        "split",
        LABEL,
        "n_rows",
        split_rows.alias("split_rows"),
        (100.0 * split_rows / over_global_window(F.sum("n_rows"))).alias("split_pct"),
        when(col("split") == TRAIN, weight).alias("class_weight"),
    )


def assign_batches(
    df: DataFrame,
    key: str,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly permute all rows for each ``epoch`` and assign each row a position and batch."""
    require_positive(epochs=epochs, batch_size=batch_size)
    epochs_df = df.select(explode(lit(list(range(1, epochs + 1)))).alias("epoch"), key)
    return with_random_position(
        epochs_df, ["epoch", key], ["epoch"], seed, "epoch"
    ).selectExpr(
        "epoch",
        key,
        "position AS shuffle_no",
        f"position DIV {batch_size} AS batch_no",
        f"greatest(1, group_rows DIV {batch_size}) AS steps_per_epoch",
    )


def sample_classes(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` random rows from each class, numbered by ``sample_no``."""
    labelled_df = df.filter(col(LABEL).isNotNull())
    return top_per_group(
        labelled_df, [LABEL], [random_key(seed, "sample", key)], size, "sample_no"
    )
