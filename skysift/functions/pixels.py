"""NumPy operations on image batches shaped (image, row, column, band)."""

import numpy as np

STRETCH_FACTOR = 1000
# Map the r, g and i bands to red, green and blue.
RGB_BANDS = (1, 0, 2)


def to_band_planes(images: np.ndarray) -> np.ndarray:
    """Convert images to float64 with shape (image, band, pixel) for fast per-band operations."""
    by_band = images.reshape(len(images), -1, images.shape[-1]).transpose(0, 2, 1)
    return by_band.astype(np.float64, order="C")


def stretch_and_normalize(
    images: np.ndarray, stretch_factor: float = STRETCH_FACTOR
) -> np.ndarray:
    """Stretch each band by asinh and scale it to [0, 1]; constant or non-finite bands become 0."""
    bands = to_band_planes(images)
    bands[~np.isfinite(bands).all(axis=2)] = 0
    np.arcsinh(bands / stretch_factor, out=bands)
    bands -= bands.min(axis=2, keepdims=True)
    value_range = bands.max(axis=2, keepdims=True)
    bands /= np.where(value_range > 0, value_range, 1)
    return bands.transpose(0, 2, 1).reshape(images.shape)


def _area_weights(source: int, target: int) -> np.ndarray:
    """Return area-overlap weights for resampling one axis from ``source`` to ``target`` pixels."""
    dst_edges = np.arange(target + 1)[:, None] * source
    src_edges = np.arange(source + 1) * target
    overlap = np.minimum(dst_edges[1:], src_edges[1:]) - np.maximum(
        dst_edges[:-1], src_edges[:-1]
    )
    return np.maximum(overlap, 0) / source


def _linear_weights(source: int, target: int) -> np.ndarray:
    """Return linear interpolation weights between pixel centres, clamped at the edges."""
    centres = np.clip((np.arange(target) + 0.5) * source / target - 0.5, 0, source - 1)
    return np.maximum(1 - np.abs(centres[:, None] - np.arange(source)), 0)


def resize(
    images: np.ndarray, height: int, width: int, smooth: bool = False
) -> np.ndarray:
    """Resize by area averaging, which preserves each band's mean, or bilinearly if ``smooth``."""
    if images.shape[1:3] == (height, width):
        return images
    weight_fn = _linear_weights if smooth else _area_weights
    row_weights = weight_fn(images.shape[1], height)
    col_weights = weight_fn(images.shape[2], width)
    by_band = np.ascontiguousarray(images.transpose(0, 3, 1, 2))
    return (row_weights @ by_band @ col_weights.T).transpose(0, 2, 3, 1)


def to_rgb(images: np.ndarray) -> np.ndarray:
    """Convert preprocessed images to RGB composites."""
    return np.clip(images[..., RGB_BANDS], 0, 1)


def polar_grid(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened pixel radii and angles relative to the centre of a square image."""
    y, x = np.indices((size, size)).reshape(2, -1) - (size - 1) / 2
    return np.hypot(x, y), np.arctan2(y, x)


def warp(
    image: np.ndarray,
    angle_deg: float,
    zoom_x: float,
    zoom_y: float,
    flip_x: bool,
    flip_y: bool,
) -> np.ndarray:
    """Zoom, rotate and flip a preprocessed image about its centre (bilinear, zero fill)."""
    pixel_grid = np.indices(image.shape[:2], sparse=True)
    return warp_at(
        image, *pixel_grid, angle_deg, zoom_x, zoom_y, flip_x, flip_y
    ).transpose(1, 2, 0)


def warp_at(
    image: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    angle_deg: float,
    zoom_x: float,
    zoom_y: float,
    flip_x: bool,
    flip_y: bool,
) -> np.ndarray:
    """Evaluate :func:`warp` at the given output pixels, with bands on the first axis."""
    height, width, _ = image.shape
    # Map output pixels to source coordinates. Flipping the output equals negating its offsets.
    dx = (columns - (width - 1) / 2) * (-zoom_x if flip_x else zoom_x)
    dy = (rows - (height - 1) / 2) * (-zoom_y if flip_y else zoom_y)
    cos = np.cos(np.radians(angle_deg))
    sin = np.sin(np.radians(angle_deg))
    x = (cos * dx + (width - 1) / 2) - sin * dy
    y = (sin * dx + (height - 1) / 2) + cos * dy
    in_bounds = (x >= 0) & (x <= width - 1) & (y >= 0) & (y <= height - 1)

    left, top = np.floor(x), np.floor(y)
    frac_x = (x - left).astype(np.float32)
    frac_y = (y - top).astype(np.float32)
    corners = np.add.outer(
        [0, 1, width, width + 1], (top * width + left).astype(np.intp)
    )
    bands = np.ascontiguousarray(image.transpose(2, 0, 1), np.float32).reshape(
        -1, height * width
    )
    values = bands.take(corners, axis=1, mode="clip")
    interp_x = values[:, ::2] * (1 - frac_x) + values[:, 1::2] * frac_x
    return (
        np.minimum(interp_x[:, 0] * (1 - frac_y) + interp_x[:, 1] * frac_y, 1)
        * in_bounds
    )
