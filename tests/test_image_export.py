import struct
from pathlib import Path

import pytest

from skysift.plans import ingest
from tests.helpers import INF, NAN, index_by_key, read_latest_report

MAX_BIGINT_ID = 2**63 - 1


@pytest.mark.parametrize(("subfolders", "place"), [(1, ""), (10, "7")])
def test_exports_images_as_npy_and_skips_existing_files(
    spark, tables, tmp_path, subfolders, place
):
    out_dir = str(tmp_path / "with space")
    image = {"h": 1, "w": 2, "c": 3, "pixels": [1.5, None, -NAN, INF, -0.0, 2.0]}
    rows = [
        image | {"objid": MAX_BIGINT_ID},
        image | {"objid": 2, "h": 2},
        {"objid": 3},
    ]
    ingest.image_file_export(
        spark, tables.add("cutouts", rows), out_dir, subfolders=subfolders
    )
    assert read_latest_report(out_dir, "image_export") == {
        "written": 1,
        "skipped": 0,
        "broken": 2,
    }

    tables.add("cutouts", [image | {"objid": 17}])
    actual = ingest.image_file_export(
        spark, tables.path, out_dir, subfolders=subfolders
    )
    assert read_latest_report(out_dir, "image_export") == {
        "written": 1,
        "skipped": 1,
        "broken": 2,
    }
    header = (
        b"{'descr': '<f4', 'fortran_order': False, 'shape': (1, 2, 3), }".ljust(117)
        + b"\n"
    )
    pixel_bytes = struct.pack("<fIIfff", 1.5, 0x7FC00000, 0x7FC00000, INF, -0.0, 2.0)
    expected = {
        f"{objid}.npy": b"\x93NUMPY\1\0\x76\0" + header + pixel_bytes
        for objid in (17, MAX_BIGINT_ID)
    }
    assert {
        name: row["file_bytes"]
        for name, row in index_by_key(actual, "file_name").items()
    } == expected
    exported_files = Path(out_dir, "export/images", place).iterdir()
    assert {file.name: file.read_bytes() for file in exported_files} == expected
