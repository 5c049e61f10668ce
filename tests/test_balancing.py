import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from skysift.operators.execution import create_local_table, materialize
from skysift.plans import balancing
from tests import brute_force
from tests.helpers import index_by_key


class TrainingSet:
    """Reference vectors, labels and exact nearest neighbours for the class balancing jobs."""

    def __init__(self, data_dir: str, with_features: bool):
        rows = brute_force.get_row_per_object(data_dir, last=not with_features)
        scale = (
            brute_force.SavedModel(data_dir, "MLP").scale
            if with_features
            else lambda row: []
        )
        self.vectors = {
            objid: np.concatenate([scale(rows[objid]), image.ravel()])
            for objid, image in brute_force.read_preprocessed_images(data_dir).items()
            if objid in rows
        }
        self.labels = {objid: rows[objid]["morph_class"] for objid in self.vectors}
        self.sizes = Counter(self.labels.values())
        majority_size = max(self.sizes.values(), default=0)
        self.deficits = {
            label: majority_size - n
            for label, n in self.sizes.items()
            if 1 < n < majority_size
        }
        minority_vectors = {
            objid: v
            for objid, v in self.vectors.items()
            if self.labels[objid] in self.deficits
        }
        k = max(1, min(5, min(self.sizes.values(), default=0) - 1))
        self.nearest = brute_force.nearest(minority_vectors, self.labels, k)


def assert_neighbours(actual, expected: dict) -> None:
    actual = index_by_key(actual, "objid", "neighbour_rank")
    assert len(actual) == sum(map(len, expected.values()))
    for objid, neighbours in expected.items():
        for rank, (distance, neighbour_objid) in enumerate(neighbours, 1):
            assert actual[objid, rank]["neighbour_objid"] == neighbour_objid
            assert actual[objid, rank]["distance"] == pytest.approx(
                distance, rel=1e-6, abs=0
            )


def make_samples(spark, vectors: dict, labels: dict):
    rows = [
        (objid, labels[objid], [], v.tobytes(), v[:4].tobytes())
        for objid, v in vectors.items()
    ]
    schema = "objid bigint, morph_class string, scaled array<double>, packed binary, sketch binary"
    return materialize(create_local_table(spark, rows, schema))


@pytest.fixture(scope="module")
def clumps() -> tuple[dict, dict]:
    """Return vectors and labels. Most variance is in the first four dimensions; a third of the vectors are equal."""
    rng = np.random.default_rng(5)
    matrix = (rng.random((900, 16)) * [*[1] * 4, *[0.1] * 12]).astype(np.float32)
    matrix[::3] = matrix[0]
    labels = {
        objid: "pair" if objid < 2 else "ab"[objid % 7 == 0]
        for objid in range(len(matrix))
    }
    return dict(enumerate(matrix)), labels


@pytest.mark.parametrize(
    "job", [balancing.minority_neighbours, balancing.minority_neighbours_approx]
)
def test_minority_neighbours_match_brute_force(spark, any_dir, job):
    assert_neighbours(
        job(spark, any_dir), TrainingSet(any_dir, with_features=False).nearest
    )


def test_balanced_set_stores_compressed_float32_images(spark, small_dir, out_dir):
    balancing.oversample_fusion(spark, small_dir, out_dir)
    files = list(Path(out_dir, "sets/balanced_fusion").rglob("*.parquet"))
    packed_images = [
        image for file in files for image in pq.read_table(file)["packed"].to_pylist()
    ]
    assert set(map(len, packed_images)) == {64 * 64 * 3 * 4}
    assert sum(file.stat().st_size for file in files) < 0.15 * sum(
        map(len, packed_images)
    )
