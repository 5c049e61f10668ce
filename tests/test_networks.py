import numpy as np
import pytest
from numpy.testing import assert_allclose

from skysift.errors import ModelError
from skysift.operators import networks
from skysift.operators.error_analysis import ERROR_PRIORITIES
from skysift.plans import scoring
from skysift.plans.shared_sql import ROWS_WITH_ALL_FEATURES
from skysift.schemas import CLASSES
from tests import brute_force
from tests.brute_force import SavedModel
from tests.helpers import NAN, index_by_key, read_rows, run_sql

# In the saved models, the last convolution is the tenth layer of the image branch.
UP_TO_LAST_CONV = slice(10)
AFTER_LAST_CONV = slice(10, None)


def assert_scores(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for key, probs in expected.items():
        assert_allclose(
            [actual[key][f"p_{name.lower()}"] for name in CLASSES], probs, atol=1e-12
        )
        assert actual[key]["y_pred"] == CLASSES[probs.argmax()]


def compute_fusion_inputs(
    data_dir: str, model: SavedModel
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the last convolution's feature maps and the tabular branch output for each object."""
    rows = brute_force.get_row_per_object(data_dir, labelled=False)
    return {
        objid: (
            model.branch("image", image, UP_TO_LAST_CONV),
            model.branch("tabular", model.scale(rows[objid])),
        )
        for objid, image in brute_force.read_preprocessed_images(data_dir).items()
        if objid in rows
    }


def apply_fusion_head(
    model: SavedModel, feature_maps: np.ndarray, tabular: np.ndarray
) -> np.ndarray:
    image_embedding = model.branch("image", feature_maps, AFTER_LAST_CONV)
    return model.branch("head", np.concatenate([image_embedding, tabular]))


def finite_difference_heatmap(
    model: SavedModel, feature_maps, tabular, target_class: int
) -> np.ndarray:
    """Compute a Grad-CAM heatmap, weighting each channel by perturbing all its positions at once.

    Differences lose precision for a probability near 1, so the top class's is derived from the other classes.
    """
    epsilon = 1e-6
    channel_diffs = [
        (
            apply_fusion_head(model, feature_maps + delta, tabular)
            - apply_fusion_head(model, feature_maps - delta, tabular)
        )
        for delta in epsilon * np.eye(feature_maps.shape[2])
    ]
    prob_diffs = np.array(channel_diffs)
    top_class = apply_fusion_head(model, feature_maps, tabular).argmax()
    prob_diffs[:, top_class] = -np.delete(prob_diffs, top_class, axis=1).sum(axis=1)
    heatmap = np.maximum(
        feature_maps @ prob_diffs[:, target_class] / (2 * epsilon * 64), 0
    ).ravel()
    return heatmap / (heatmap.max() + 1e-8)


def test_tabular_scores(spark, any_dir):
    model = SavedModel(any_dir, "MLP")
    expected = {
        row["row_no"]: model.branch("head", model.branch("tabular", model.scale(row)))
        for row in run_sql(any_dir, ROWS_WITH_ALL_FEATURES).to_pylist()
    }
    assert_scores(
        index_by_key(scoring.score_tabular_saved_model(spark, any_dir), "row_no"),
        expected,
    )


def test_image_scores(spark, any_dir):
    model = SavedModel(any_dir, "CNN")
    expected = {
        objid: model.branch("head", model.branch("image", image))
        for objid, image in brute_force.read_preprocessed_images(any_dir).items()
    }
    assert_scores(
        index_by_key(scoring.score_image_saved_model(spark, any_dir), "objid"), expected
    )


def test_fusion_scores(spark, any_dir):
    model = SavedModel(any_dir, "Hybrid")
    inputs = compute_fusion_inputs(any_dir, model)
    expected = {
        objid: apply_fusion_head(model, *activations)
        for objid, activations in inputs.items()
    }
    assert_scores(
        index_by_key(scoring.score_fusion_saved_model(spark, any_dir), "objid"),
        expected,
    )


def test_heatmaps_match_finite_differences(spark, any_dir):
    model = SavedModel(any_dir, "Hybrid")
    inputs = compute_fusion_inputs(any_dir, model)
    actual = index_by_key(scoring.class_activation_maps(spark, any_dir), "objid")
    assert actual.keys() == inputs.keys()
    for objid, activations in inputs.items():
        predicted_class = apply_fusion_head(model, *activations).argmax()
        assert actual[objid]["y_pred"] == CLASSES[predicted_class]
        expected = finite_difference_heatmap(model, *activations, predicted_class)
        assert_allclose(actual[objid]["heatmap"], expected, atol=1e-3)


def test_image_only_heatmaps_for_target_class(spark, tiny_dir):
    model = SavedModel(tiny_dir, "CNN")
    actual = index_by_key(
        scoring.image_activation_maps(spark, tiny_dir, target="Spiral"), "objid"
    )
    for objid, image in brute_force.read_preprocessed_images(tiny_dir).items():
        feature_maps = model.branch("image", image, UP_TO_LAST_CONV)
        expected = finite_difference_heatmap(
            model, feature_maps, np.empty(0), CLASSES.index("Spiral")
        )
        assert_allclose(actual[objid]["heatmap"], expected, atol=1e-3)


def test_gallery_pairs_rgb_composites_with_upsampled_heatmaps(spark, small_dir):
    rows = brute_force.get_row_per_object(small_dir, labelled=False)
    images = brute_force.read_preprocessed_images(small_dir)
    heatmaps = index_by_key(scoring.class_activation_maps(spark, small_dir), "objid")
    gallery = index_by_key(
        scoring.heatmap_gallery(spark, small_dir), "morph_class", "example_no"
    )
    assert len(gallery) == 9
    for (label, example_no), row in gallery.items():
        class_members = sorted(
            (rows[o]["row_no"], o) for o in heatmaps if rows[o]["morph_class"] == label
        )
        objid = class_members[example_no - 1][1]
        assert row["objid"] == objid and len(row["heatmap"]) == 64 * 64
        assert_allclose(row["rgb"], images[objid][:, :, [1, 0, 2]].ravel(), atol=1e-6)
        assert np.mean(row["heatmap"]) == pytest.approx(
            np.mean(heatmaps[objid]["heatmap"]), abs=1e-6
        )


def test_error_gallery_shows_first_example_of_top_priority_error_types(spark, any_dir):
    model = SavedModel(any_dir, "Hybrid")
    rows = brute_force.get_row_per_object(any_dir, labelled=False)
    inputs = compute_fusion_inputs(any_dir, model)
    first_errors = {}
    for objid in sorted(inputs, key=lambda objid: rows[objid]["row_no"]):
        label_pair = (
            rows[objid]["morph_class"],
            CLASSES[apply_fusion_head(model, *inputs[objid]).argmax()],
        )
        if label_pair in ERROR_PRIORITIES:
            first_errors.setdefault(
                ERROR_PRIORITIES.index(label_pair) + 1, (objid, *label_pair)
            )
    actual = index_by_key(scoring.error_gallery(spark, any_dir), "priority")
    assert sorted(actual) == sorted(first_errors)[:3]
    for priority, row in actual.items():
        assert (row["objid"], row["y_true"], row["y_pred"]) == first_errors[priority]
        heatmap = finite_difference_heatmap(
            model, *inputs[row["objid"]], CLASSES.index(row["y_pred"])
        )
        assert np.mean(row["heatmap"]) == pytest.approx(heatmap.mean(), abs=1e-3)
        assert len(row["rgb"]) == 3 * len(row["heatmap"]) == 3 * 64 * 64


@pytest.mark.parametrize("name", ["MLP", "CNN", "Hybrid"])
def test_network_round_trips_through_table(spark, tiny_dir, name):
    network = scoring.read_network(spark, tiny_dir, name)
    assert (
        networks.load_network(networks.network_to_table(spark, network, name), name)
        == network
    )


@pytest.mark.parametrize(
    ("branch", "step_no", "change"),
    [
        ("image", 1, {"weights": [0.0]}),
        ("image", 4, {"n_in": 4, "n_out": 32}),
        ("image", 3, None),
        ("tabular", 2, {"layer_kind": "pool"}),
        ("tabular", 4, {"bias": [NAN] * 64}),
        ("head", 3, {"layer_kind": "dense"}),
        ("head", 2, {"branch": "tail"}),
    ],
)
def test_rejects_invalid_layers(spark, tiny_dir, tables, branch, step_no, change):
    layers = index_by_key(
        read_rows(tiny_dir, "net_layers"), "model_name", "branch", "step_no"
    )
    layer = layers.pop(("Hybrid", branch, step_no))
    data_dir = tables.add(
        "net_layers", [*layers.values(), *([layer | change] if change else [])]
    )
    with pytest.raises(ModelError):
        scoring.read_network(spark, data_dir, "Hybrid")


@pytest.mark.parametrize("model", ["CNN", "absent"])
def test_rejects_incompatible_or_missing_model(spark, tiny_dir, model):
    with pytest.raises(ModelError):
        scoring.score_tabular_saved_model(spark, tiny_dir, model=model)
