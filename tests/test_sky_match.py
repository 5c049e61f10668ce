import numpy as np
import pytest

from skysift.functions.sphere import Cone
from skysift.operators.execution import create_local_table
from tests.brute_force import separations_arcsec
from tests.helpers import NAN, index_by_key

ARCSEC = 1 / 3600


def make_catalog(spark, positions, key_column: str):
    rows = [(i, ra, decl) for i, (ra, decl) in enumerate(positions)]
    return create_local_table(
        spark, rows, f"{key_column} bigint, ra double, decl double"
    )


def make_edge_case_positions(seed: int, cluster_sigma_arcsec: float) -> np.ndarray:
    """Generate clusters at the RA wraparound, both poles and RA 180, plus a sparse background."""
    rng = np.random.default_rng(seed)

    def sample_cluster(ra, decl, sigma_arcsec, n):
        return [ra, decl] + rng.normal(size=(n, 2)) * sigma_arcsec * ARCSEC

    def sample_near_pole(sign):
        ra = rng.uniform(0, 360, 100)
        return np.column_stack([ra, sign * (90 - rng.random(100) * 9 * ARCSEC)])

    background = np.column_stack(
        [rng.uniform(0, 180 * seed, 200), rng.uniform(-60, 60, 200)]
    )
    clusters = [
        sample_cluster(0, 5, 8, 150),
        sample_cluster(180.002, 0.002, cluster_sigma_arcsec, 700),
    ]
    positions = np.concatenate(
        [*clusters, sample_near_pole(1), sample_near_pole(-1), background]
    )
    positions[:, 0] %= 360
    return np.concatenate(
        [positions, positions[rng.integers(len(positions), size=100)]]
    )


def assert_nearest(
    actual, objects: np.ndarray, entries: np.ndarray, radius_arcsec: float
) -> None:
    separations = separations_arcsec(*objects.T, *entries.T)
    actual = index_by_key(actual, "objid")
    assert set(actual) == set(np.flatnonzero(separations.min(axis=1) <= radius_arcsec))
    for objid, row in actual.items():
        assert row["entry"]["row_no"] == separations[objid].argmin()
        assert row["sep_arcsec"] == pytest.approx(separations[objid].min(), abs=1e-8)


@pytest.mark.parametrize("circle", [(400, 0, 1), (0, 91, 1), (0, 0, 0), (NAN, 0, 1)])
def test_cone_rejects_invalid_coordinates_or_radius(circle):
    with pytest.raises(ValueError):
        Cone(*circle)
