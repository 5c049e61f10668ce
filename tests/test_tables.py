"""Tests for locating input tables and reading those that differ from the declared schema."""

import json

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from skysift.errors import MissingInputError
from skysift.plans import ingest
from skysift.sources.tables import LOCATIONS_FILE, read_table
from tests.helpers import assert_same_table, collect_rows


def write_table_locations(tables, **locations: str) -> str:
    (tables.root / LOCATIONS_FILE).write_text(json.dumps(locations))
    return tables.path


def test_csv_columns_are_resolved_by_name(spark, tiny_dir, tables):
    objects = pq.read_table(f"{tiny_dir}/photo_objects.parquet")
    csv_table = objects.select(objects.column_names[::-1]).append_column(
        "extra", objects["r"]
    )
    csv_table = csv_table.rename_columns({"decl": "dec", "petror50_r": "petroR50_r"})
    pyarrow.csv.write_csv(csv_table, tables.root / "photo_objects.csv")
    assert_same_table(
        read_table(spark, tables.path, "photo_objects").toArrow(), objects
    )


def test_rejects_csv_with_missing_columns(spark, tiny_dir, tables):
    objects = pq.read_table(f"{tiny_dir}/photo_objects.parquet")
    pyarrow.csv.write_csv(objects, tables.root / "galaxies.csv")
    with pytest.raises(MissingInputError, match="lacks the columns.*redshift"):
        read_table(spark, tables.path, "galaxies")


def test_missing_row_numbers_are_assigned_in_file_order(spark, large_dir, tables):
    catalog = pq.read_table(f"{large_dir}/galaxies.parquet").drop_columns("row_no")
    pyarrow.csv.write_csv(catalog, tables.root / "galaxies.csv")
    actual = sorted(
        read_table(spark, tables.path, "galaxies").select("row_no", "objid").collect()
    )
    assert actual == list(enumerate(catalog["objid"].to_pylist(), 1))


def test_ingested_votes_can_be_read_as_vote_catalog(spark, tiny_dir, tables, out_dir):
    ingested_rows = collect_rows(
        ingest.vote_file_ingest(spark, tiny_dir, out_dir).sort("file_name", "line_no")
    )
    votes_df = read_table(
        spark,
        write_table_locations(tables, vote_catalog=f"{out_dir}/raw/votes"),
        "vote_catalog",
    )
    expected = [
        (row_no, row["vote_objid"], row["vote_ra"])
        for row_no, row in enumerate(ingested_rows, 1)
    ]
    assert sorted(votes_df.select("row_no", "dr7objid", "ra").collect()) == expected
