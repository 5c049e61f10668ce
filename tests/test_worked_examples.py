"""Test jobs and their reports on small synthetic datasets against hand-computed results."""

import pytest

from skysift.plans import (
    datasets,
    exploration,
    ingest,
)
from skysift.schemas import DISK, FEATURES, SMOOTH, SPIRAL
from skysift.sources.workspace import Workspace
from tests.helpers import NAN, TableFolder, index_by_key, read_latest_report

ELLIPTICAL = "Elliptical"
IRREGULAR = "Irregular"
SPIRALS = "Spiral"


def make_galaxy(
    row_no: int, objid: int, label: str | None, g: float, r90: float, redshift
) -> dict:
    defaults = {
        "ra": 1.0,
        "decl": 2.0,
        "u": 20.0,
        "r": 16.0,
        "i": 15.0,
        "z": 13.0,
        "petror50_r": 1.0,
    }
    defaults |= {"veldisp": 100.0, "devab_r": 0.25, "expab_r": 0.25, "fracdev_r": 0.0}
    fields = {
        "row_no": row_no,
        "objid": objid,
        "morph_class": label,
        "g": g,
        "petror90_r": r90,
    }
    return defaults | fields | {"redshift": redshift}


def make_vote(
    row_no: int, objid: int, ra: float, total_votes: int, smooth: float, disk: float
) -> dict:
    vote_fields = {SMOOTH: smooth, DISK: disk, SPIRAL: disk, "total_votes": total_votes}
    return {"row_no": row_no, "dr7objid": objid, "ra": ra, "decl": 0.0, **vote_fields}


def make_score(
    score_id: int, model: str, objid: int, y_true: str, *probs: float
) -> dict:
    return dict(
        score_id=score_id,
        model_name=model,
        objid=objid,
        y_true=y_true,
        probs=list(probs),
    )


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    tables = TableFolder(tmp_path_factory.mktemp("worked"))
    galaxies = [
        make_galaxy(5, 40, ELLIPTICAL, 17.0, 4.0, NAN),
        make_galaxy(1, 10, ELLIPTICAL, 16.5, 2.0, 0.125),
        make_galaxy(2, 20, ELLIPTICAL, 17.0, 3.0, 0.25),
        make_galaxy(3, 10, SPIRALS, 17.5, 4.0, 0.375),
        make_galaxy(4, 30, None, 18.0, 1.0, 0.5),
    ]
    tables.add("galaxies", galaxies)
    valid_cutout = {"objid": 10, "h": 64, "w": 64, "c": 3, "pixels": [1.0, 3.0] * 6144}
    tables.add(
        "cutouts",
        [valid_cutout, {"objid": 20, "pixels": [-2.0, NAN, None]}, {"objid": 99}],
    )

    ra_and_magnitude = {
        1: (180, 17),
        2: (181, 19),
        3: (183, 17),
        4: (184, 17),
        5: (9, 17),
    }
    objects = [
        dict(objid=objid, ra=ra, decl=0.0, r=r, clean=1)
        for objid, (ra, r) in ra_and_magnitude.items()
    ]
    tables.add("photo_objects", objects)
    spectra = [(11, 1, "GALAXY", 0.02), (12, 1, "GALAXY", 0.3), (13, 2, "QSO", 0.25)]
    spectra += [(14, 3, "GALAXY", 0.1)]
    columns = ("specobjid", "bestobjid", "spec_class", "z")
    tables.add("spectra", [dict(zip(columns, row), zwarning=0) for row in spectra])
    votes = [make_vote(1, 1, 180.0, 20, 0.8, 0.1), make_vote(2, 3, 181.0, 50, 0.1, 0.9)]
    tables.add(
        "vote_catalog",
        [*votes, make_vote(3, 3, 184.0, 19, 0.9, 0.9), make_vote(4, 4, 50.0, 9, 0, 0)],
    )

    text_rows = [
        ("17.125", "100", SPIRALS),
        ("17.1", "100", SPIRALS),
        ("16.250", "1500", SPIRALS),
    ]
    text_rows += [("15.500", "150000", None), ("14.750", "1,5", None)]
    columns = ("u", "veldisp", "morph_class")
    tables.add(
        "catalog_text",
        [dict(zip(columns, row), row_no=n) for n, row in enumerate(text_rows, 1)],
    )

    scaler = [
        dict(feature=f, feature_no=n, centre=0.0, spread=1.0)
        for n, f in enumerate(FEATURES)
    ]
    scaler[FEATURES.index("veldisp")] |= {"centre": 160.0, "spread": 2.0}
    tables.add("saved_scaler", scaler)
    scores = [make_score(1, "Hybrid", 20, ELLIPTICAL, 0.1, 0.1, 0.8)] * 2
    scores += [make_score(2, "Hybrid", 10, SPIRALS, 0.4, 0.2, 0.4)]
    scores += [make_score(3, "Hybrid", 40, SPIRALS, 0, 1, 0)]
    scores += [
        make_score(4, "MLP", 10, SPIRALS, 0, 0, 1),
        make_score(5, "MLP", 10, "Ring", 1, 0, 0),
    ]
    return tables.add("model_scores", scores)


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def test_vote_ingest_renames_columns_with_header_map(spark, tables):
    header = ",".join(ingest.VOTE_COLUMNS).replace("decl", "dec")
    numbered_lines = enumerate([header, "7,10.5,-3.25,1,0,0,0,0,0,0,30"], 1)
    line_rows = [
        dict(line_id=n, file_name="a.csv", line_no=n, line_text=text)
        for n, text in numbered_lines
    ]
    assert ingest.vote_file_ingest(spark, tables.add("vote_lines", line_rows)).isEmpty()
    votes_df = ingest.vote_file_ingest(spark, tables.path, header_map=("dec=decl",))
    assert rows(votes_df, "vote_objid", "vote_decl") == [(7, -3.25)]


def test_catalog_profiling(spark, worked, out_dir):
    overview = index_by_key(exploration.catalog_overview(spark, worked), "column_name")
    assert len(overview) == 34 and overview["g"]["n_rows"] == 5
    assert [overview[name]["n_missing"] for name in ("g", "redshift", "zerr")] == [
        0,
        1,
        5,
    ]
    head_df = exploration.catalog_head(spark, worked, limit=2)
    assert rows(head_df, "row_no", "g") == [(1, 16.5), (2, 17)]
    class_distribution = rows(exploration.class_distribution(spark, worked))
    assert class_distribution == [(ELLIPTICAL, 3, 60), (SPIRALS, 1, 20)]

    null_profile = rows(exploration.null_profile(spark, worked, out_dir))
    assert [row for row in null_profile if row[1] < 5] == [
        ("morph_class", 1, 20),
        ("redshift", 1, 20),
    ]
    report = read_latest_report(out_dir, "missing_values")
    assert report == {"n_missing_cells": 17 * 5 + 2, "is_complete": False}

    stats = rows(
        exploration.feature_stats(spark, worked, out_dir).filter(
            "feature IN ('g', 'u')"
        )
    )
    assert stats == [("g", 3, 17, 0.5, 16.5, 17.5), ("u", 3, 20, 0, 20, 20)]


def test_feature_report_rounds_half_to_even(spark, tables, out_dir):
    galaxies = [
        make_galaxy(n, n, SPIRALS, 17.0, 2.0, z) for n, z in enumerate([0.0625, 0.25])
    ]
    exploration.feature_stats(spark, tables.add("galaxies", galaxies), out_dir)
    report_df = (
        Workspace(spark, out_dir)
        .read("reports/feature_stats")
        .filter("feature = 'redshift'")
    )
    assert rows(report_df) == [("redshift", 2, 0.1562, 0.1326, 0.062, 0.25)]


def test_distributions_and_correlations(spark, worked):
    bins_df = exploration.class_histograms(spark, worked, colour_bins=2).filter(
        "feature = 'g_r'"
    )
    assert rows(bins_df, "morph_class", "bin_lo", "bin_hi", "n_rows") == [
        *[(ELLIPTICAL, 0.5, 0.75, 1), (ELLIPTICAL, 0.75, 1, 2)],
        *[(SPIRALS, 1, 1.5, 0), (SPIRALS, 1.5, 2, 1)],
    ]
    grid_df = exploration.class_density_grids(spark, worked, bins=2).filter(
        "diagram = 'concentration'"
    )
    expected_cells = [(ELLIPTICAL, 0, 0, 1), (ELLIPTICAL, 1, 1, 2), (SPIRALS, 1, 1, 1)]
    assert rows(grid_df.drop("diagram")) == expected_cells
    assert rows(exploration.color_concentration_quadrants(spark, worked)) == [
        *[(ELLIPTICAL, False, False, 1, 1 / 3), (ELLIPTICAL, True, False, 1, 1 / 3)],
        *[(ELLIPTICAL, True, True, 1, 1 / 3), (SPIRALS, True, True, 1, 1)],
    ]
    pairs = index_by_key(
        exploration.correlation_listwise(spark, worked), "feature_a", "feature_b"
    )
    g_correlations = [
        pairs[name, "g"]["correlation"] for name in ("redshift", "u_g", "concentration")
    ]
    assert g_correlations == pytest.approx([1, -1, -0.2]) and len(pairs) == 105
    assert (pairs["g", "u"]["n_rows"], pairs["g", "u"]["correlation"]) == (4, None)


def test_training_sets(spark, worked, out_dir):
    assert rows(datasets.image_label_lookup(spark, worked, out_dir)) == [
        (10, 3, SPIRALS)
    ]
    assert read_latest_report(out_dir, "image_labels") == {"classes": {SPIRALS: 1}}
    datasets.fusion_training_sets(spark, worked, out_dir)
    assert read_latest_report(out_dir, "fusion_sets") == {
        "train": {ELLIPTICAL: 1},
        "val": {},
        "test": {},
    }
    assert rows(datasets.split_class_weights(spark, worked).drop("split_pct")) == [
        *[("test", ELLIPTICAL, 1, 1, None), ("test", SPIRALS, 0, 1, None)],
        *[("train", ELLIPTICAL, 1, 2, 1), ("train", SPIRALS, 1, 2, 1)],
        *[("val", ELLIPTICAL, 0, 0, None), ("val", SPIRALS, 0, 0, None)],
    ]
