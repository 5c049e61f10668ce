"""Copies of the sample tables with data quality issues injected for the tests."""

import random
from pathlib import Path

from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType, StringType

from skysift.schemas import TABLE_SCHEMAS
from tests.helpers import INF, NAN, TableFolder, read_rows

MODEL_TABLES = ("saved_scaler", "net_layers")
NON_NULL_COLUMNS = {
    "photo_objects": {"objid", "ra", "decl", "clean"},
    "spectra": {"specobjid", "observed_at"},
    "vote_catalog": {"row_no", "dr7objid"},
    "galaxies": {"row_no", "objid", "ra", "decl"},
    "catalog_text": {"row_no"},
    "cutouts": {"objid"},
    "model_scores": {"score_id", "model_name", "objid", "scored_at"},
}
# To simulate skew, a third of each table's rows get the same values in these columns.
HOT_KEY_COLUMNS = {
    "spectra": ["bestobjid"],
    "vote_catalog": ["dr7objid", "ra", "decl"],
    "galaxies": ["objid"],
    "model_scores": ["objid"],
}
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "N/A",
        " nan ",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "1.2.3",
        "١٢",
    ),
    *(
        "+17",
        "17.",
        ".5",
        "1E5",
        "150",
        "150000",
        "1e4",
        "12\n",
        "\t3.5",
        "9223372036854775808",
    ),
)
UNKNOWN_CLASSES = ("spiral", "", "Ring é", "Lenticular")


def _make_dirty_value(rng: random.Random, column: str, data_type: DataType, value):
    if isinstance(data_type, ArrayType) and value:
        i = rng.randrange(len(value))
        return [
            *value[:i],
            *rng.choice([[None], [NAN], [INF], [-INF], []]),
            *value[i + 1 :],
        ]
    if column in ("morph_class", "y_true", "spec_class"):
        return rng.choice([None, *UNKNOWN_CLASSES])
    if isinstance(data_type, StringType):
        return rng.choice([None, *EDGE_CASE_TEXTS])
    if isinstance(data_type, DoubleType):
        return rng.choice([None, NAN, INF, -INF, 0.0, -9999.0])
    return rng.choice([None, 0, -1]) if isinstance(data_type, IntegralType) else None


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Write shuffled, multi-file copies of the tables with dirty values, hot keys and duplicate scores."""
    rng = random.Random(7)
    folder = TableFolder(target_dir)
    for name, schema in TABLE_SCHEMAS.items():
        # Duplicate scores must stay identical, so deduplicate here and add them after corrupting values.
        rows = list(
            {row[schema.names[0]]: row for row in read_rows(source_dir, name)}.values()
        )
        rng.shuffle(rows)
        for row in rows[::3]:
            row.update(
                {column: rows[1][column] for column in HOT_KEY_COLUMNS.get(name, [])}
            )
        protected_columns = NON_NULL_COLUMNS.get(name, schema.names)
        corruptible_fields = [
            field for field in schema if field.name not in protected_columns
        ]
        for row in rng.sample(rows, len(rows) // 4) if corruptible_fields else []:
            field = rng.choice(corruptible_fields)
            row[field.name] = _make_dirty_value(
                rng, field.name, field.dataType, row[field.name]
            )
        if name == "model_scores":
            rows += [rows[2]] * 500 + rows[:100]
        if name == "saved_scaler":
            next(row for row in rows if row["feature"] == "u")["spread"] = 0.0
        for part in range(3):
            folder.add(name, rows[part::3])
    return folder.path


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the saved model tables and write all other tables with no rows."""
    folder = TableFolder(target_dir)
    for name in TABLE_SCHEMAS:
        folder.add(name, read_rows(source_dir, name) if name in MODEL_TABLES else [])
    return folder.path
