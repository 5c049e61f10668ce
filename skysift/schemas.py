"""Column groups and the declared schema of every input table."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MAGNITUDES = ("u", "g", "r", "i", "z")
RADII = ("petrorad_r", "petror50_r", "petror90_r")
AXIS_RATIOS = ("devab_r", "expab_r")
PHOTOMETRY = (
    *MAGNITUDES,
    *RADII,
    *AXIS_RATIOS,
    "lnldev_r",
    "lnlexp_r",
    "lnlstar_r",
    "fracdev_r",
)
SPECTROSCOPY = ("redshift", "zerr", "veldisp", "veldisperr")

# Fraction of volunteers who gave each answer. Column names match the published vote catalogues.
SMOOTH = "t01_smooth_or_features_a01_smooth_fraction"
DISK = "t01_smooth_or_features_a02_features_or_disk_fraction"
ARTIFACT = "t01_smooth_or_features_a03_star_or_artifact_fraction"
BAR = "t03_bar_a06_bar_fraction"
NO_BAR = "t03_bar_a07_no_bar_fraction"
SPIRAL = "t04_spiral_a08_spiral_fraction"
NO_SPIRAL = "t04_spiral_a09_no_spiral_fraction"
VOTE_FRACTIONS = (SMOOTH, DISK, ARTIFACT, BAR, NO_BAR, SPIRAL, NO_SPIRAL)

# The 15 model inputs, in the order that scalers and networks expect.
COLOURS = ("u_g", "g_r", "r_i", "i_z")
DERIVED_COLUMNS = (*COLOURS, "concentration")
FEATURES = (
    *MAGNITUDES,
    *COLOURS,
    "redshift",
    "veldisp",
    "concentration",
    *AXIS_RATIOS,
    "fracdev_r",
)

LABEL = "morph_class"
# The order of the probabilities in logged scores and in the output of saved networks.
CLASSES = ("Elliptical", "Irregular", "Spiral")

# Images are flattened in row-major, channels-last order: (row, column, band).
IMAGE_BANDS = ("g", "r", "i")
IMAGE_SIDE = 64
IMAGE_SHAPE = (IMAGE_SIDE, IMAGE_SIDE, len(IMAGE_BANDS))
PROJECTION = ("crval1", "crval2", "crpix1", "crpix2", "cd11", "cd12", "cd21", "cd22")

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampType()
_FLOATS = ArrayType(FloatType())


def _build_schema(*groups: tuple[Sequence[str], DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for names, dtype in groups for name in names]
    )


EXTRACT_SCHEMA = _build_schema(
    (["specobjid", "objid"], _LONG),
    (["ra", "decl", *PHOTOMETRY, *SPECTROSCOPY], _DOUBLE),
)

GALAXIES_SCHEMA = _build_schema(
    (["row_no", "objid"], _LONG),
    (["ra", "decl", *PHOTOMETRY, *SPECTROSCOPY], _DOUBLE),
    (["vote_objid"], _LONG),
    (["vote_ra", "vote_decl", *VOTE_FRACTIONS], _DOUBLE),
    (["total_votes"], _INT),
    ([LABEL], _TEXT),
)

TABLE_SCHEMAS = {
    "photo_objects": _build_schema(
        (["objid"], _LONG), (["ra", "decl", *PHOTOMETRY], _DOUBLE), (["clean"], _INT)
    ),
    "spectra": _build_schema(
        (["specobjid", "bestobjid"], _LONG),
        (["z", "zerr", "veldisp", "veldisperr"], _DOUBLE),
        (["zwarning"], _INT),
        (["spec_class"], _TEXT),
        (["observed_at"], _TIME),
    ),
    "vote_catalog": _build_schema(
        (["row_no", "dr7objid"], _LONG),
        (["ra", "decl", *VOTE_FRACTIONS], _DOUBLE),
        (["total_votes"], _INT),
    ),
    "vote_lines": _build_schema(
        (["line_id"], _LONG),
        (["file_name"], _TEXT),
        (["line_no"], _INT),
        (["line_text"], _TEXT),
    ),
    "galaxies": GALAXIES_SCHEMA,
    "catalog_text": _build_schema(
        (["row_no"], _LONG), (GALAXIES_SCHEMA.names[1:], _TEXT)
    ),
    "cutouts": _build_schema(
        (["objid"], _LONG), (["h", "w", "c"], _INT), (["pixels"], _FLOATS)
    ),
    "image_files": _build_schema(
        (["file_path"], _TEXT), (["modified_at"], _TIME), (["file_bytes"], BinaryType())
    ),
    "sky_frames": _build_schema(
        (["frame_id", "field_id"], _LONG),
        (["band"], _TEXT),
        (PROJECTION, _DOUBLE),
        (["h", "w"], _INT),
        (["pixels"], _FLOATS),
    ),
    "frame_files": _build_schema(
        (["file_id"], _LONG), (["file_path"], _TEXT), (["file_bytes"], BinaryType())
    ),
    "model_scores": _build_schema(
        (["score_id"], _LONG),
        (["model_name"], _TEXT),
        (["objid"], _LONG),
        (["y_true"], _TEXT),
        (["probs"], ArrayType(_DOUBLE)),
        (["scored_at"], _TIME),
    ),
    "saved_scaler": _build_schema(
        (["feature"], _TEXT), (["feature_no"], _INT), (["centre", "spread"], _DOUBLE)
    ),
    "net_layers": _build_schema(
        (["layer_id"], _LONG),
        (["model_name", "branch"], _TEXT),
        (["step_no"], _INT),
        (["layer_kind"], _TEXT),
        (["n_in", "n_out"], _INT),
        (["weights", "bias"], _FLOATS),
    ),
}
