"""Per-image transformations on DataFrames of ``objid, h, w, c, pixels``.

Shapes are filtered by Spark; the pixel arithmetic runs vectorised on Arrow batches, because
Spark interprets array lambdas one element at a time. Nothing here shuffles image data.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, transform

from skysift.errors import require_positive
from skysift.functions.arrays import extend_schema, map_batches, to_matrix, unnest
from skysift.functions.draws import DEFAULT_SEED, uniform
from skysift.functions.pixels import (
    STRETCH_FACTOR,
    to_band_planes,
    polar_grid,
    stretch_and_normalize,
    resize,
    to_rgb,
    warp,
    warp_at,
)
from skysift.schemas import IMAGE_BANDS, IMAGE_SHAPE, IMAGE_SIDE

BLOCK_SIDE = 16
RING_WIDTH = 4
# Safe to randomise: a galaxy has no preferred orientation, and its size depends on distance.
AUGMENTATION_PARAMS = ("angle_deg", "zoom_x", "zoom_y", "flip_x", "flip_y")
MAX_ZOOM = 0.2

_R_BAND = IMAGE_BANDS.index("r")


def is_complete_image(min_side: int = 1) -> Column:
    """Check for three bands, sides of at least ``min_side`` and a full pixel array; never null."""
    shape_check = f"c = {len(IMAGE_BANDS)} AND h >= {min_side} AND w >= {min_side}"
    return expr(f"coalesce({shape_check} AND size(pixels) = double(h) * w * c, false)")


def filter_standard_shape(images_df: DataFrame) -> DataFrame:
    """Keep complete images of the standard size and drop their shape columns."""
    is_standard = (
        (col("h") == IMAGE_SIDE) & (col("w") == IMAGE_SIDE) & is_complete_image()
    )
    return images_df.filter(is_standard).drop("h", "w", "c")


def prepare_standard_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows whose pixels are all finite, with their stretched and normalized images.

    Runs on executors and expects standard-shaped images.
    """
    raw = to_matrix(batch["pixels"])
    is_finite = np.isfinite(raw).all(axis=1)
    if is_finite.any():
        rows = batch.drop_columns(["pixels"]).filter(is_finite)
        yield rows, stretch_and_normalize(raw[is_finite].reshape(-1, *IMAGE_SHAPE))


def _iter_image_stacks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and raw pixels of complete images, grouped by image size. Runs on executors."""
    heights = batch["h"].to_numpy()
    widths = batch["w"].to_numpy()
    for h, w in sorted(set(zip(heights, widths))):
        rows = batch.filter((heights == h) & (widths == w))
        yield rows["objid"].to_numpy(), to_matrix(rows["pixels"]).reshape(
            len(rows), h, w, -1
        )


def _filter_complete_images(images_df: DataFrame, min_side: int = 1) -> DataFrame:
    return images_df.filter(is_complete_image(min_side)).select(
        "objid", "h", "w", "pixels"
    )


def prepare_images(
    images_df: DataFrame, side: int = IMAGE_SIDE, stretch_factor: float = STRETCH_FACTOR
) -> DataFrame:
    """Stretch complete images, scale to [0, 1] and downsample to ``side``; drop smaller images."""
    require_positive(side=side, stretch_factor=stretch_factor)

    def process_batch(batch: pa.RecordBatch):
        for objid, raw in _iter_image_stacks(batch):
            resized = resize(stretch_and_normalize(raw, stretch_factor), side, side)
            yield {"objid": objid, "pixels": resized}

    return map_batches(
        _filter_complete_images(images_df, side),
        process_batch,
        "objid bigint, pixels array<float>",
    )


def prepare_standard(images_df: DataFrame, finite_only: bool = True) -> DataFrame:
    """Stretch and normalize standard-shaped images, keeping other columns. Supports streaming.

    An image with a non-finite pixel is dropped if ``finite_only`` is set; otherwise it is kept
    with the affected band zeroed.
    """
    passthrough_cols = images_df.drop("pixels").columns

    def process_batch(batch: pa.RecordBatch):
        if finite_only:
            stacks = prepare_standard_batch(batch)
        else:
            stacks = [
                (
                    batch,
                    stretch_and_normalize(
                        to_matrix(batch["pixels"]).reshape(-1, *IMAGE_SHAPE)
                    ),
                )
            ]
        for rows, normalized in stacks:
            yield {
                **{name: rows[name] for name in passthrough_cols},
                "pixels": normalized,
            }

    return map_batches(
        images_df,
        process_batch,
        extend_schema(images_df, passthrough_cols, "pixels array<float>"),
    )


def standard_image_ids(images_df: DataFrame) -> DataFrame:
    """Return the ``objid`` of every image of the standard size whose pixels are all finite."""
    # Spark sorts NaN last, and array_contains returns null if an array has a null and no match.
    is_finite = (
        "array_max(pixels) < float('inf') AND NOT array_contains(pixels, float('-inf'))"
    )
    return filter_standard_shape(images_df).filter(is_finite).select("objid")


def image_statistics(images_df: DataFrame) -> DataFrame:
    """Compute statistics for every image, including malformed ones.

    Reports completeness, size in bytes, non-finite pixel count, and min/max/mean of finite pixels.
    """
    stat_names = ("n_bytes", "n_bad", "min_value", "max_value", "mean_value")

    def compute_pixel_stats(pixels: pa.ListScalar) -> tuple:
        values = (
            pixels.values.to_numpy(zero_copy_only=False)
            if pixels.is_valid
            else np.empty(0)
        )
        finite = values[np.isfinite(values)].astype(np.float64)
        summary = (
            (finite.min(), finite.max(), finite.mean())
            if len(finite)
            else (None, None, None)
        )
        return 4 * len(values), len(values) - len(finite), *summary

    def process_batch(batch: pa.RecordBatch):
        columns = zip(*map(compute_pixel_stats, batch["pixels"]))
        yield {
            "objid": batch["objid"],
            "is_whole": batch["is_whole"],
            **dict(zip(stat_names, columns)),
        }

    return map_batches(
        images_df.select("objid", is_complete_image().alias("is_whole"), "pixels"),
        process_batch,
        "objid bigint, is_whole boolean, n_bytes bigint, n_bad bigint,"
        " min_value double, max_value double, mean_value double",
    )


def clip_bands(images_df: DataFrame) -> DataFrame:
    """Clip each band of each complete image to its 1st and 99th percentiles.

    Bands with a non-finite pixel are dropped.
    """

    def process_batch(batch: pa.RecordBatch):
        for objid, raw in _iter_image_stacks(batch):
            bands = to_band_planes(raw)
            image_indices, band_indices = np.nonzero(np.isfinite(bands).all(axis=2))
            if len(image_indices):
                values = bands[image_indices, band_indices]
                low, high = np.quantile(np.sort(values, axis=1), [0.01, 0.99], axis=1)
                yield {
                    "objid": objid[image_indices],
                    "band": [IMAGE_BANDS[i] for i in band_indices],
                    "p01": low,
                    "p99": high,
                    "pixels": np.clip(values, low[:, None], high[:, None]),
                }

    schema = "objid bigint, band string, p01 double, p99 double, pixels array<float>"
    return map_batches(_filter_complete_images(images_df), process_batch, schema)


def stretch_sweep(images_df: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Return the normalized r band and its mean for each complete image and stretch factor."""
    require_positive(stretch_factor=min(factors))

    def process_batch(batch: pa.RecordBatch):
        for objid, raw in _iter_image_stacks(batch):
            for factor in factors:
                band = stretch_and_normalize(raw[..., [_R_BAND]], factor).reshape(
                    len(raw), -1
                )
                yield {
                    "objid": objid,
                    "stretch_factor": np.full(len(raw), factor),
                    "mean_value": band.mean(axis=1),
                    "pixels": band,
                }

    schema = "objid bigint, stretch_factor int, mean_value double, pixels array<float>"
    return map_batches(_filter_complete_images(images_df), process_batch, schema)


def rgb_composites(images_df: DataFrame) -> DataFrame:
    """Build an ``rgb`` colour composite for each standard image."""

    def process_batch(batch: pa.RecordBatch):
        for rows, normalized in prepare_standard_batch(batch):
            yield {"objid": rows["objid"], "rgb": to_rgb(normalized)}

    return map_batches(
        filter_standard_shape(images_df),
        process_batch,
        "objid bigint, rgb array<float>",
    )


def prepared_composites(images_df: DataFrame) -> DataFrame:
    """Replace already normalized ``pixels`` with their ``rgb`` colour composite."""
    passthrough_cols = images_df.drop("pixels").columns

    def process_batch(batch: pa.RecordBatch):
        normalized = to_matrix(batch["pixels"]).reshape(-1, *IMAGE_SHAPE)
        yield {
            **{name: batch[name] for name in passthrough_cols},
            "rgb": to_rgb(normalized),
        }

    return map_batches(
        images_df,
        process_batch,
        extend_schema(images_df, passthrough_cols, "rgb array<float>"),
    )


def pooled_features(images_df: DataFrame) -> DataFrame:
    """Compute block statistics and r-band radial profile and asymmetry for each standard image."""
    ring_indices = polar_grid(IMAGE_SIDE)[0] // RING_WIDTH
    ring_masks = ring_indices[:, None] == np.arange(IMAGE_SIDE // 2 // RING_WIDTH)
    grid_side = IMAGE_SIDE // BLOCK_SIDE

    def process_batch(batch: pa.RecordBatch):
        for rows, normalized in prepare_standard_batch(batch):
            tiled = normalized.reshape(
                len(rows), grid_side, BLOCK_SIDE, grid_side, BLOCK_SIDE, -1
            )
            blocks = tiled.transpose(0, 1, 3, 5, 2, 4).reshape(
                len(rows), -1, BLOCK_SIDE**2
            )
            band = normalized[..., _R_BAND].reshape(len(rows), -1)
            flux = band.sum(axis=1)
            yield {
                "objid": rows["objid"],
                "block_mean": blocks.mean(axis=2),
                "block_max": blocks.max(axis=2),
                # Subtract the first pixel so a constant block's standard deviation is exactly 0.
                "block_std": (blocks - blocks[..., :1]).std(axis=2),
                "radial_profile": band @ (ring_masks / ring_masks.sum(axis=0)),
                "asymmetry": np.abs(band - band[:, ::-1]).sum(axis=1)
                / np.where(flux, flux, 1),
            }

    return map_batches(
        filter_standard_shape(images_df),
        process_batch,
        "objid bigint, block_mean array<double>, block_max array<double>,"
        " block_std array<double>, radial_profile array<double>, asymmetry double",
    )


def sample_augmentations(epochs: int, seed: int, *key_cols: str) -> Column:
    """Sample an array per row, with a struct of ``epoch`` and :data:`AUGMENTATION_PARAMS` per epoch."""

    def sample_epoch_params(epoch: Column) -> Column:
        samples = {
            name: uniform(seed, name, epoch, *key_cols) for name in AUGMENTATION_PARAMS
        }
        return struct(
            epoch.alias("epoch"),
            (360 * samples["angle_deg"]).alias("angle_deg"),
            (1 + MAX_ZOOM * (2 * samples["zoom_x"] - 1)).alias("zoom_x"),
            (1 + MAX_ZOOM * (2 * samples["zoom_y"] - 1)).alias("zoom_y"),
            (samples["flip_x"] < 0.5).alias("flip_x"),
            (samples["flip_y"] < 0.5).alias("flip_y"),
        )

    return transform(
        lit(list(range(1, epochs + 1))).cast("array<int>"), sample_epoch_params
    )


def apply_augmentations(
    images: np.ndarray, augmentations: pa.StructArray
) -> np.ndarray:
    """Warp each image using its parameters from :func:`sample_augmentations`. Runs on executors."""
    augmented = np.empty(images.shape, np.float32)
    for i, params in enumerate(augmentations.to_pylist()):
        augmented[i] = warp(
            images[i], **{name: params[name] for name in AUGMENTATION_PARAMS}
        )
    return augmented


def apply_augmentations_at(
    images: np.ndarray, augmentations: pa.StructArray, pixel_indices: np.ndarray
) -> np.ndarray:
    """Like :func:`apply_augmentations`, but evaluated only at the flat ``pixel_indices``.

    The result has shape (image, pixel, band).
    """
    augmented = np.empty((len(images), images.shape[3], len(pixel_indices)), np.float32)
    rows, columns = np.divmod(pixel_indices, float(images.shape[2]))
    for i, params in enumerate(augmentations.to_pylist()):
        augmented[i] = warp_at(
            images[i],
            rows,
            columns,
            **{name: params[name] for name in AUGMENTATION_PARAMS},
        )
    return augmented.transpose(0, 2, 1)


def augment_images(
    images_df: DataFrame, epochs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Normalize standard images and emit a randomly rotated, zoomed and flipped copy per epoch."""
    require_positive(epochs=epochs)

    def process_batch(batch: pa.RecordBatch):
        for rows, normalized in prepare_standard_batch(batch):
            row_indices, augmentations = unnest(rows["draws"])
            yield {
                "objid": rows["objid"].take(row_indices),
                **{
                    name: augmentations.field(name)
                    for name in ("epoch", *AUGMENTATION_PARAMS)
                },
                "pixels": apply_augmentations(normalized[row_indices], augmentations),
            }

    return map_batches(
        filter_standard_shape(images_df).withColumn(
            "draws", sample_augmentations(epochs, seed, "objid")
        ),
        process_batch,
        "objid bigint, epoch int, angle_deg double, zoom_x double, zoom_y double,"
        " flip_x boolean, flip_y boolean, pixels array<float>",
    )


def upsample_heatmaps(heatmaps_df: DataFrame, side: int = IMAGE_SIDE) -> DataFrame:
    """Upsample each square ``heatmap`` to the size of its source image by interpolation."""
    passthrough_cols = heatmaps_df.drop("heatmap").columns

    def process_batch(batch: pa.RecordBatch):
        heatmaps = to_matrix(batch["heatmap"])
        input_side = math.isqrt(heatmaps.shape[1])
        upsampled = resize(
            heatmaps.reshape(-1, input_side, input_side, 1), side, side, smooth=True
        )
        yield {**{name: batch[name] for name in passthrough_cols}, "heatmap": upsampled}

    return map_batches(
        heatmaps_df,
        process_batch,
        extend_schema(heatmaps_df, passthrough_cols, "heatmap array<float>"),
    )
