from collections import Counter

import numpy as np
import pytest
from skysift.plans import review
from skysift.schemas import CLASSES
from skysift.sources.workspace import Workspace
from tests import brute_force
from tests.helpers import index_by_key, read_latest_report


@pytest.mark.parametrize("folder", ["dirty_dir", "empty_dir"])
def test_saved_networks_are_compared_on_same_objects(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    rows = brute_force.get_row_per_object(data_dir)
    mlp, cnn, hybrid = (
        brute_force.SavedModel(data_dir, name) for name in review.NETWORKS
    )
    expected = Counter()
    for objid, image in brute_force.read_preprocessed_images(data_dir).items():
        if row := rows.get(objid):
            inputs = {"image": image, "tabular": mlp.scale(row)}
            predictions = []
            for model, branches in (
                (mlp, ["tabular"]),
                (cnn, ["image"]),
                (hybrid, inputs),
            ):
                branch_outputs = np.concatenate(
                    [model.branch(b, inputs[b]).ravel() for b in branches]
                )
                predictions.append(
                    CLASSES[model.branch("head", branch_outputs).argmax()]
                )
            expected[row["morph_class"], *predictions] += 1
    class_counts = Counter(key[0] for key in expected.elements())
    actual = review.saved_networks_comparison(spark, data_dir, out_dir).collect()
    assert sorted(actual) == sorted(
        (*key, n, n / class_counts[key[0]]) for key, n in expected.items()
    )
    scores = index_by_key(
        Workspace(spark, out_dir).read("scores/saved_networks"), "score_id"
    )
    assert len(scores) == 3 * expected.total()
    assert len(read_latest_report(out_dir, "best_models")["best"]) == (
        2 if expected else 0
    )
