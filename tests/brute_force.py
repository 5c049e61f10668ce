"""Brute-force reference implementations of the array operations, one image or row at a time."""

import math

import numpy as np

from skysift.plans.shared_sql import COMPLETE_ROWS, ROWS_WITH_ALL_FEATURES
from skysift.schemas import FEATURES
from tests.helpers import read_rows, run_sql


def read_valid_images(data_dir: str) -> dict[int, np.ndarray]:
    images = {}
    for row in read_rows(data_dir, "cutouts"):
        h = row["h"] or 0
        w = row["w"] or 0
        pixels = row["pixels"] or []
        if row["c"] == 3 and h > 0 and w > 0 and len(pixels) == h * w * 3:
            images[row["objid"]] = np.array(pixels, float).reshape(h, w, 3)
    return images


def read_preprocessed_images(data_dir: str) -> dict[int, np.ndarray]:
    return {
        objid: preprocess(image)
        for objid, image in read_valid_images(data_dir).items()
        if image.shape == (64, 64, 3) and np.isfinite(image).all()
    }


def preprocess(image: np.ndarray, factor: float = 1000) -> np.ndarray:
    result = np.zeros(image.shape)
    for band in range(image.shape[2]):
        values = np.arcsinh(image[:, :, band].astype(float) / factor)
        if np.isfinite(values).all() and np.ptp(values) > 0:
            result[:, :, band] = (values - values.min()) / np.ptp(values)
    return result


def downsample(image: np.ndarray, size: int) -> np.ndarray:
    """Resize by area averaging, splitting each pixel into ``size`` subpixels along each axis."""
    h, w, bands = image.shape
    image = image.repeat(size, axis=0).reshape(size, h, w, bands).mean(axis=1)
    return image.repeat(size, axis=1).reshape(size, size, w, bands).mean(axis=2)


def warp(image: np.ndarray, params: dict) -> np.ndarray:
    result = np.zeros_like(image)
    padded = np.pad(image, ((0, 1), (0, 1), (0, 0)))
    rotation = np.exp(1j * math.radians(params["angle_deg"]))
    for row, column in np.ndindex(64, 64):
        offset = (
            complex((column - 31.5) * params["zoom_x"], (row - 31.5) * params["zoom_y"])
            * rotation
        )
        x, y = offset.real + 31.5, offset.imag + 31.5
        if 0 <= x <= 63 and 0 <= y <= 63:
            patch = padded[int(y) : int(y) + 2, int(x) : int(x) + 2]
            result[row, column] = [1 - y % 1, y % 1] @ ([1 - x % 1, x % 1] @ patch)
    return result[:: -1 if params["flip_y"] else 1, :: -1 if params["flip_x"] else 1]


def separations_arcsec(ra, decl, other_ra, other_decl) -> np.ndarray:
    """Compute pairwise angular separations from the cross and dot products of unit vectors.

    The result has one row per ``(ra, decl)`` position.
    """

    def to_unit_vectors(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
        )

    a = to_unit_vectors(ra, decl)
    b = to_unit_vectors(other_ra, other_decl)
    sine = np.linalg.norm(np.cross(a[:, None], b[None]), axis=2)
    return np.degrees(np.arctan2(sine, a @ b.T)) * 3600


def frame_position(frame: dict, ra: float, decl: float) -> tuple[float, float] | None:
    a, d, d0 = map(math.radians, (ra - frame["crval1"], decl, frame["crval2"]))
    cos_separation = math.sin(d0) * math.sin(d) + math.cos(d0) * math.cos(d) * math.cos(
        a
    )
    cd_matrix = [[frame["cd11"], frame["cd12"]], [frame["cd21"], frame["cd22"]]]
    if not cos_separation > 0 or np.linalg.det(cd_matrix) == 0:
        return None
    xi = math.cos(d) * math.sin(a) / cos_separation
    eta = (
        math.cos(d0) * math.sin(d) - math.sin(d0) * math.cos(d) * math.cos(a)
    ) / cos_separation
    p, q = np.linalg.solve(cd_matrix, np.degrees([xi, eta]))
    return p + frame["crpix1"] - 1, q + frame["crpix2"] - 1


def compute_cutouts(data_dir: str, pad: bool) -> dict[int, tuple[int, np.ndarray]]:
    """Return the field ID and pixels of each catalogue object covered by a field, by exhaustive search."""
    fields = {}
    for frame in sorted(
        read_rows(data_dir, "sky_frames"), key=lambda frame: frame["frame_id"]
    ):
        fields.setdefault(frame["field_id"], {})[frame["band"]] = frame
    rows = sorted(read_rows(data_dir, "galaxies"), key=lambda row: -row["row_no"])
    cutouts = {}
    for objid, row in {row["objid"]: row for row in rows}.items():
        for field_id, field in sorted(fields.items()):
            readers = [_make_window_reader(field.get(band), row, pad) for band in "gri"]
            if all(reader is not None for reader in readers):
                cutouts[objid] = field_id, np.stack(
                    [reader() for reader in readers], axis=-1
                )
                break
    return cutouts


def _make_window_reader(frame: dict | None, row: dict, pad: bool):
    if not frame or len(frame["pixels"] or []) != frame["h"] * frame["w"]:
        return None
    if not (position := frame_position(frame, row["ra"], row["decl"])):
        return None
    (x, y), h, w = position, frame["h"], frame["w"]
    left, top = math.ceil(x - 32), math.ceil(y - 32)
    if (
        pad
        and frame["band"] == "r"
        and not (-0.5 <= x < w - 0.5 and -0.5 <= y < h - 0.5)
    ):
        return None
    if not pad and not (0 <= left <= w - 64 and 0 <= top <= h - 64):
        return None

    def get_pixel(i: int, j: int) -> float:
        return frame["pixels"][i * w + j] if 0 <= i < h and 0 <= j < w else 0.0

    rows = range(top, top + 64)
    columns = range(left, left + 64)
    return lambda: np.array([[get_pixel(i, j) for j in columns] for i in rows], float)


def get_row_per_object(
    data_dir: str, last: bool = False, labelled: bool = True
) -> dict[int, dict]:
    """Return each object's first or last row that has all features."""
    query = COMPLETE_ROWS if labelled else ROWS_WITH_ALL_FEATURES
    rows = run_sql(
        data_dir, f"{query} ORDER BY row_no {'ASC' if last else 'DESC'}"
    ).to_pylist()
    return {row["objid"]: row for row in rows}


class SavedModel:
    """A network from ``net_layers`` and the saved scaler, for inference on one object at a time."""

    def __init__(self, data_dir: str, model_name: str):
        rows = sorted(read_rows(data_dir, "net_layers"), key=lambda row: row["step_no"])
        self.layers = [
            {**row, "weights": np.array(row["weights"]), "bias": np.array(row["bias"])}
            for row in rows
            if row["model_name"] == model_name
        ]
        self.scaler = {
            row["feature"]: row for row in read_rows(data_dir, "saved_scaler")
        }

    def scale(self, row: dict) -> np.ndarray:
        values_with_stats = ((row[name], self.scaler[name]) for name in FEATURES)
        return np.array(
            [
                (x - stats["centre"]) / (stats["spread"] or 1)
                for x, stats in values_with_stats
            ]
        )

    def branch(
        self, name: str, values: np.ndarray, steps: slice = slice(None)
    ) -> np.ndarray:
        for layer in [layer for layer in self.layers if layer["branch"] == name][steps]:
            values = _apply_layer(layer, values)
        return values


def _apply_layer(layer: dict, values: np.ndarray) -> np.ndarray:
    kind = layer["layer_kind"]
    weights = layer["weights"]
    bias = layer["bias"]
    if kind == "norm":
        return values * weights + bias
    if kind == "pool":
        return values.reshape(len(values) // 2, 2, len(values) // 2, 2, -1).max(
            axis=(1, 3)
        )
    if kind == "conv":
        size = len(values)
        kernel = weights.reshape(3, 3, layer["n_in"], layer["n_out"])
        padded = np.pad(values, ((1, 1), (1, 1), (0, 0)))
        products = (
            padded[y : y + size, x : x + size] @ kernel[y, x]
            for y, x in np.ndindex(3, 3)
        )
        return np.maximum(sum(products) + bias, 0)
    logits = values.ravel() @ weights.reshape(layer["n_in"], layer["n_out"]) + bias
    if kind == "dense":
        return np.maximum(logits, 0)
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


def nearest(
    vectors: dict[int, np.ndarray], labels: dict[int, str], k: int
) -> dict[int, list]:
    """Return (distance, id) for each object's ``k`` nearest neighbours with the same label."""
    return {
        objid: sorted(
            (float(np.linalg.norm(vector - vectors[other_id])), other_id)
            for other_id in vectors
            if other_id != objid and labels[other_id] == labels[objid]
        )[:k]
        for objid, vector in vectors.items()
    }
