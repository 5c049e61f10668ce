from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, desc

from skysift.errors import ModelError, VerificationError
from skysift.operators import scaling, splitting
from skysift.operators.execution import create_local_table
from skysift.plans import datasets
from skysift.plans.shared_sql import COMPLETE_ROWS
from skysift.schemas import FEATURES
from skysift.sources.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_exact_split,
    index_by_key,
    read_latest_report,
    read_rows,
    collect_rows,
    run_sql,
)


def complete(data_dir: str) -> dict:
    return index_by_key(run_sql(data_dir, COMPLETE_ROWS).to_pylist(), "row_no")


def test_stratified_split_is_exact_and_saved(spark, any_dir, out_dir):
    actual = index_by_key(datasets.stratified_split(spark, any_dir, out_dir), "row_no")
    assert actual.keys() == complete(any_dir).keys()
    assert_exact_split(actual.values())
    assert (
        index_by_key(Workspace(spark, out_dir).read("sets/split"), "row_no") == actual
    )


def test_split_is_exact_for_small_classes(spark):
    labels = [f"size {n}" for n in range(1, 40) for _ in range(n)]
    df = create_local_table(
        spark, enumerate(labels), "row_no bigint, morph_class string"
    )
    split = splitting.draw_split(df, "row_no")
    actual = collect_rows(split.rows)
    assert_exact_split(actual)
    for split_name, counts in split.counts.items():
        assert counts == Counter(
            row["morph_class"] for row in actual if row["split"] == split_name
        )


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id row_no", "if(id % 10 = 0, 'b', 'a') morph_class"
    )
    actual = index_by_key(splitting.draw_split(df, "row_no").rows, "row_no")
    repartitioned_df = df.repartition(5).sortWithinPartitions(desc("row_no"))
    assert (
        index_by_key(splitting.draw_split(repartitioned_df, "row_no").rows, "row_no")
        == actual
    )
    assert (
        index_by_key(splitting.draw_split(df, "row_no", seed=1).rows, "row_no")
        != actual
    )
    test_row_nos = [row_no for row_no, row in actual.items() if row["split"] == "test"]
    assert_allclose(np.histogram(test_row_nos, 5)[0], 900, rtol=0.1)


def test_scaler_and_class_weights_are_fitted_on_training_split(spark, any_dir, out_dir):
    rows = complete(any_dir)
    actual = index_by_key(
        datasets.scaled_training_sets(spark, any_dir, out_dir), "row_no"
    )
    assert actual.keys() == rows.keys()
    assert_exact_split(actual.values())
    train_rows = [
        rows[row_no] for row_no, row in actual.items() if row["split"] == "train"
    ]
    class_counts = Counter(row["morph_class"] for row in train_rows)
    matrix = np.array(
        [[row[name] for name in FEATURES] for row in train_rows] or [[0.0]]
    )
    mean = matrix.mean(axis=0)
    std = matrix.std(axis=0)
    for row_no, row in actual.items():
        label = row["morph_class"]
        values = [rows[row_no][name] for name in FEATURES]
        weight = (
            len(train_rows) / (len(class_counts) * class_counts[label])
            if row["split"] == "train"
            else 1
        )
        assert (row["label_index"], row["weight"]) == (
            sorted(class_counts).index(label),
            weight,
        )
        assert_allclose(row["scaled"], (values - mean) / std, atol=1e-9)
    class_order_df = Workspace(spark, out_dir).read(datasets.CLASS_ORDER_TABLE)
    assert splitting.read_class_order(class_order_df) == tuple(sorted(class_counts))


def test_scaler_uses_unit_scale_for_constant_feature(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS flat", "double(id % 2) AS coin"
    )
    scaler = scaling.Scaler.fit(df, ["flat", "coin"])
    assert (scaler.centres[0], scaler.spreads[0]) == (0.1, 1.0)
    assert (scaler.centres[1], scaler.spreads[1]) == pytest.approx((0.5, 0.5))


def test_incorrect_scaling_fails_verification(spark):
    df = spark.range(10).selectExpr("double(id) AS x", "array(double(id)) AS scaled")
    with pytest.raises(VerificationError, match="mean 4.5"):
        scaling.verify_standardised(df, ["x"])
    with pytest.raises(VerificationError, match="undoing"):
        scaling.verify_scaling_reversible(df, scaling.Scaler(("x",), (0.001,), (1.0,)))


def test_rejects_scaler_with_missing_feature(spark, tiny_dir, tables):
    rows = [
        row
        for row in read_rows(tiny_dir, "saved_scaler")
        if row["feature"] != "veldisp"
    ]
    tables.add("saved_scaler", rows)
    with pytest.raises(ModelError, match="veldisp"):
        datasets.saved_scaler_apply(spark, tables.copy(tiny_dir, "galaxies"))


def test_saved_class_order_decodes_labels(spark, dirty_dir, out_dir):
    encoded_df = datasets.label_encoding(spark, dirty_dir, out_dir)
    classes = splitting.read_class_order(
        Workspace(spark, out_dir).read(datasets.CLASS_ORDER_TABLE)
    )
    label_matches = splitting.decode_label(classes).eqNullSafe(col("morph_class"))
    assert encoded_df.filter(~label_matches).isEmpty()


def test_feature_store_reports_dropped_row_count(spark, dirty_dir, out_dir):
    output_count = datasets.feature_store_build(spark, dirty_dir, out_dir).count()
    input_count = len(read_rows(dirty_dir, "galaxies"))
    expected = {
        "n_read": input_count,
        "n_dropped": input_count - output_count,
        "n_kept": output_count,
    }
    assert read_latest_report(out_dir, "features") == expected


def test_fusion_sets_join_first_row_per_object_to_preprocessed_image(spark, any_dir):
    rows = brute_force.get_row_per_object(any_dir)
    images = brute_force.read_preprocessed_images(any_dir)
    actual = index_by_key(datasets.fusion_training_sets(spark, any_dir), "objid")
    assert actual.keys() == rows.keys() & images.keys()
    assert_exact_split(actual.values())
    for objid, row in actual.items():
        assert all(row[name] == rows[objid][name] for name in ("row_no", "morph_class"))
        assert row["features"] == [rows[objid][name] for name in FEATURES]
        assert_allclose(row["pixels"], images[objid].ravel(), atol=1e-6)


def test_epochs_are_shuffled_independently(spark, any_dir):
    row_nos = sorted(complete(any_dir))
    actual = index_by_key(datasets.epoch_batches(spark, any_dir), "epoch", "row_no")
    permutations = [
        [actual[epoch, row_no]["shuffle_no"] for row_no in row_nos]
        for epoch in (1, 2, 3)
    ]
    assert len(actual) == 3 * len(row_nos)
    assert all(
        sorted(permutation) == list(range(len(row_nos))) for permutation in permutations
    )
    for row in actual.values():
        assert row["batch_no"] == row["shuffle_no"] // 32
        assert row["steps_per_epoch"] == len(row_nos) // 32
    if row_nos:
        assert_allclose(np.corrcoef([row_nos, *permutations]), np.eye(4), atol=0.1)


def test_samples_up_to_four_rows_per_class(spark, any_dir):
    rows = index_by_key(read_rows(any_dir, "galaxies"), "row_no")
    cutout_objids = {row["objid"] for row in read_rows(any_dir, "cutouts")}
    class_counts = Counter(
        row["morph_class"] for row in rows.values() if row["morph_class"] is not None
    )
    actual = index_by_key(
        datasets.sample_per_class(spark, any_dir), "morph_class", "sample_no"
    )
    assert set(actual) == {
        (label, i + 1) for label, n in class_counts.items() for i in range(min(4, n))
    }
    for row_no, row in index_by_key(actual.values(), "row_no").items():
        assert all(row[name] == rows[row_no][name] for name in ("objid", "morph_class"))
        assert row["has_image"] == (row["objid"] in cutout_objids)


def test_class_gallery_has_four_objects_per_class(spark, small_dir):
    rows = brute_force.get_row_per_object(small_dir, last=True)
    images = brute_force.read_preprocessed_images(small_dir)
    actual = index_by_key(datasets.class_gallery(spark, small_dir), "objid")
    assert set(Counter(row["morph_class"] for row in actual.values()).values()) == {4}
    for objid, row in actual.items():
        assert row["morph_class"] == rows[objid]["morph_class"]
        assert_allclose(row["rgb"], images[objid][:, :, [1, 0, 2]].ravel(), atol=1e-6)
