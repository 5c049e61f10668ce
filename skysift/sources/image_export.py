"""Export images as NPY 1.0 files named ``<objid>.npy``.

Spark has no writer for one file per row, so the executors use Arrow's file systems.
"""

import io
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from skysift.functions.arrays import map_batches
from skysift.operators.images import is_complete_image
from skysift.sources import files

WRITTEN, SKIPPED, BROKEN = OUTCOMES = ("written", "skipped", "broken")


def export_images(images: DataFrame, folder: str, n_subfolders: int = 1) -> DataFrame:
    """Export complete images that have no file yet.

    Returns ``objid, relative_path, outcome`` for every input image. Files are written lazily, when
    the result is evaluated. Writes are atomic, so a task or a run can be retried safely. With
    multiple subfolders, images are sharded by ``objid % n_subfolders``.
    """
    folder_uri = files.qualify_path(images.sparkSession, folder)

    def export_batch(batch: pa.RecordBatch):
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        paths, outcomes = [], []
        for row, pixels in zip(
            batch.drop_columns("pixels").to_pylist(), batch["pixels"]
        ):
            subfolder = f"{row['objid'] % n_subfolders}/" if n_subfolders > 1 else ""
            paths.append(f"{subfolder}{row['objid']}.npy")
            if not row["is_whole"]:
                outcomes.append(BROKEN)
            elif filesystem.get_file_info(f"{root}/{paths[-1]}").is_file:
                outcomes.append(SKIPPED)
            else:
                _write_atomically(
                    filesystem,
                    f"{root}/{paths[-1]}",
                    _encode_npy(pixels.values, row["h"], row["w"]),
                )
                outcomes.append(WRITTEN)
        yield {"objid": batch["objid"], "relative_path": paths, "outcome": outcomes}

    flagged_images = images.select(
        "objid", "h", "w", is_complete_image().alias("is_whole"), "pixels"
    )
    return map_batches(
        flagged_images,
        export_batch,
        "objid bigint, relative_path string, outcome string",
    )


def read_exported(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files listed by :func:`export_images` as ``objid, file_name, file_bytes``."""
    folder_uri = files.qualify_path(manifest.sparkSession, folder)

    def read_batch(batch: pa.RecordBatch):
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        paths = batch["relative_path"].to_pylist()
        contents = []
        for path in paths:
            with filesystem.open_input_stream(f"{root}/{path}") as stream:
                contents.append(stream.read())
        file_names = [path.rpartition("/")[2] for path in paths]
        yield {"objid": batch["objid"], "file_name": file_names, "file_bytes": contents}

    exported_files = manifest.filter(manifest["outcome"] != BROKEN)
    return map_batches(
        exported_files, read_batch, "objid bigint, file_name string, file_bytes binary"
    )


def _encode_npy(pixels: pa.Array, h: int, w: int) -> bytes:
    """Serialize pixels to NPY, using one canonical NaN for nulls and NaNs so equal images give equal bytes."""
    values = pixels.to_numpy(zero_copy_only=False)
    buffer = io.BytesIO()
    np.save(
        buffer,
        np.where(np.isnan(values), np.nan, values).astype("<f4").reshape(h, w, -1),
    )
    return buffer.getvalue()


def _write_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    parent, _, _ = path.rpartition("/")
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
