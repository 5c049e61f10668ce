"""A small synthetic survey for the tests, with an explicit row for each edge case."""

from datetime import datetime, timezone
from pathlib import Path

import numpy as np

from skysift.schemas import FEATURES, PHOTOMETRY, SPECTROSCOPY
from tests.helpers import INF, NAN, TableFolder, to_npy_bytes

N_ROWS = 1500
PIXEL_DEG = 0.396 / 3600
# Classes are assigned by cycling through this pattern in object ID order.
CLASS_PATTERN = (
    "Elliptical",
    "Spiral",
    "Elliptical",
    "Irregular",
    "Elliptical",
    "Spiral",
)


def _make_catalog(rng: np.random.Generator) -> list[dict]:
    def make_row(objid: int, **overrides) -> dict:
        return {
            "objid": objid,
            "ra": 10 + 9 * PIXEL_DEG * objid,
            "decl": 0.0,
            **{name: rng.uniform(1, 20) for name in (*PHOTOMETRY, *SPECTROSCOPY)},
            "morph_class": CLASS_PATTERN[objid % len(CLASS_PATTERN)],
            **overrides,
        }

    rows = [make_row(0, g=NAN, morph_class="Spiral"), make_row(2, morph_class=None)]
    rows += [make_row(objid) for objid in range(N_ROWS)]
    rows += [
        rows[8],
        make_row(4, morph_class="Irregular"),
        make_row(5, petror50_r=0.0, morph_class="Irregular"),
        make_row(7, redshift=None),
        make_row(8, veldisp=INF),
        make_row(N_ROWS, veldisp=0.0, u=-9999.0),
        make_row(N_ROWS + 1, morph_class="Lenticular"),
    ]
    return [{"row_no": 3 * i, **row} for i, row in enumerate(rows)]


def _make_galaxy_image(
    rng: np.random.Generator, h: int = 64, w: int = 64, bands: int = 3
) -> np.ndarray:
    y, x = np.indices((h, w)) - np.reshape([h / 2, w / 2], (2, 1, 1))
    flux = 900 * np.exp(-np.hypot(y / rng.uniform(2, 9), x / rng.uniform(2, 9)))
    return np.round(flux[..., None] + rng.normal(0, 8, (h, w, bands))).astype(
        np.float32
    )


def _make_cutouts(rng: np.random.Generator) -> list[dict]:
    images = {objid: _make_galaxy_image(rng) for objid in (*range(24), -1)}
    images[7] = images[1]
    images[12][..., 0] = 5
    images[13][9, 9, 2] = NAN
    images[14][:20] = 0
    images |= {
        24: _make_galaxy_image(rng, 96, 70),
        25: _make_galaxy_image(rng, 48, 33),
        26: _make_galaxy_image(rng, bands=2),
    }
    rows = {
        objid: {
            "objid": objid,
            **dict(zip("hwc", image.shape)),
            "pixels": image.ravel().tolist(),
        }
        for objid, image in images.items()
    }
    rows[20]["pixels"][100] = None
    rows[22]["pixels"].pop()
    rows[23]["pixels"] = None
    return [*rows.values(), {"objid": 27}]


def _make_frames(rng: np.random.Generator) -> list[dict]:
    """Build the frames of one field covering objects 23 to 37, some of which already have an image."""
    pointing = {
        "crval1": 10 + 270 * PIXEL_DEG,
        "crval2": 0.0,
        "crpix1": 64.3,
        "crpix2": 48.6,
    }
    pointing |= {
        "cd11": -PIXEL_DEG,
        "cd12": 0.0,
        "cd21": 0.0,
        "cd22": PIXEL_DEG,
        "h": 96,
        "w": 128,
    }
    return [
        {
            "frame_id": i,
            "field_id": 1,
            "band": band,
            **pointing,
            "pixels": rng.random(96 * 128),
        }
        for i, band in enumerate("gri")
    ]


def _make_image_files(rng: np.random.Generator) -> list[dict]:
    contents = {
        "a/1.npy": to_npy_bytes(_make_galaxy_image(rng)),
        "a/2.npy": b"",
        "a/notes.txt": b"none",
    }
    modified_at = datetime(2022, 1, 1, tzinfo=timezone.utc)
    return [
        {"file_path": p, "modified_at": modified_at, "file_bytes": b}
        for p, b in contents.items()
    ]


def _make_networks(rng: np.random.Generator) -> list[dict]:
    """Build narrow networks with random weights; unlike trained ones, some have negative scale factors."""
    image_layers = []
    for n_in, n_out in ((3, 4), (4, 4), (4, 5), (5, 6)):
        image_layers += [
            ("conv", n_in, n_out),
            ("norm", n_out, n_out),
            ("pool", n_out, n_out),
        ]
    branches = {
        "image": [*image_layers, ("dense", 96, 8)],
        "tabular": [("dense", 15, 8), ("norm", 8, 8)],
    }
    model_branches = {
        "MLP": ["tabular"],
        "CNN": ["image"],
        "Hybrid": ["image", "tabular"],
    }
    rows = []
    for model, branch_names in model_branches.items():
        head = [("dense", 8 * len(branch_names), 9), ("softmax", 9, 3)]
        for branch in (*branch_names, "head"):
            for step_no, (kind, n_in, n_out) in enumerate(
                branches.get(branch, head), 1
            ):
                fan_in = {"conv": 9 * n_in, "norm": 1, "pool": 0}.get(kind, n_in)
                layer_keys = {
                    "layer_id": len(rows),
                    "model_name": model,
                    "branch": branch,
                }
                layer_spec = {
                    "step_no": step_no,
                    "layer_kind": kind,
                    "n_in": n_in,
                    "n_out": n_out,
                }
                weights = rng.normal(0, max(fan_in, 1) ** -0.5, fan_in * n_out)
                bias = rng.normal(0.1, 0.1, n_out if fan_in else 0)
                rows.append(
                    {**layer_keys, **layer_spec, "weights": weights, "bias": bias}
                )
    return rows


def write_synthetic_tables(target_dir: Path) -> str:
    """Write the input tables for jobs that have no reference SQL, and return their folder."""
    rng = np.random.default_rng(11)
    folder = TableFolder(target_dir)
    catalog = _make_catalog(rng)
    scaler = [
        {
            "feature": name,
            "feature_no": i,
            "centre": 5.0,
            "spread": 0.0 if i == 11 else 4.0 + i,
        }
        for i, name in enumerate(FEATURES)
    ]
    tables = {
        "galaxies": catalog,
        "photo_objects": [
            row | {"objid": row["row_no"], "clean": 1} for row in catalog
        ],
        "cutouts": _make_cutouts(rng),
        "sky_frames": _make_frames(rng),
        "image_files": _make_image_files(rng),
        "saved_scaler": scaler,
        "net_layers": _make_networks(rng),
    }
    for name, rows in tables.items():
        folder.add(name, rows[::-1])
    return folder.path
