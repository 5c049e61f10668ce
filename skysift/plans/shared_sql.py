"""DuckDB fragments shared by the ``*_sql`` modules. Each input table is a view of the same name."""

from skysift.schemas import DISK, FEATURES, PHOTOMETRY, SMOOTH, SPIRAL


def valid_positions_sql(table: str) -> str:
    """Build a subquery that selects the rows of ``table`` with valid sky coordinates."""
    return f"(SELECT * FROM {table} WHERE ra BETWEEN 0 AND 360 AND decl BETWEEN -90 AND 90)"


def separation_arcsec_sql(a: str, b: str) -> str:
    """Build SQL for the great-circle distance between two aliased rows, in arcseconds."""
    return f"""3600 * degrees(2 * asin(least(1, sqrt(
        pow(sin(radians({a}.decl - {b}.decl) / 2), 2) + cos(radians({a}.decl))
        * cos(radians({b}.decl)) * pow(sin(radians({a}.ra - {b}.ra) / 2), 2)))))"""


def vote_class_sql(min_fraction: str = "0.8::DOUBLE", min_votes: str = "20") -> str:
    """Build SQL that derives the morphology class from a row's vote fractions."""
    is_smooth, is_disk, is_spiral = (
        f"({name} >= {min_fraction} AND NOT isnan({name}))"
        for name in (SMOOTH, DISK, SPIRAL)
    )
    return f"""CASE
        WHEN total_votes < {min_votes} THEN 'Uncertain'
        WHEN {is_smooth} AND {is_disk} THEN 'Lenticular'
        WHEN {is_smooth} THEN 'Elliptical'
        WHEN {is_disk} AND {is_spiral} THEN 'Spiral'
        WHEN {is_disk} THEN 'Irregular'
        ELSE 'Uncertain' END"""


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_valid = (
        f"regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses a string expression as integer ``sql_type``, or null if invalid."""
    is_valid = f"regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+')"
    return f"CASE WHEN {is_valid} THEN try_cast(trim({expr}, ' ') AS {sql_type}) END"


def filtered_sample_sql(condition: str) -> str:
    """Build SQL joining spectra ``s`` to objects ``p``, with quality cuts and ``condition``."""
    return f"""
    SELECT s.specobjid, p.objid, p.ra, p.decl, {", ".join(f"p.{name}" for name in PHOTOMETRY)},
           s.z AS redshift, s.zerr, s.veldisp, s.veldisperr
    FROM spectra s JOIN photo_objects p ON p.objid = s.bestobjid
    WHERE p.clean = 1 AND s.zwarning = 0 AND s.z BETWEEN 0.02 AND 0.25 AND {condition}
    """


GALAXY_SAMPLE = filtered_sample_sql(
    "p.r BETWEEN 14 AND 17.77 AND s.spec_class = 'GALAXY'"
)

POSITION_MATCHES = f"""
SELECT p.objid, v.row_no AS vote_row_no, v.dr7objid AS vote_objid,
       {separation_arcsec_sql("p", "v")} AS sep_arcsec
FROM {valid_positions_sql("photo_objects")} p
JOIN {valid_positions_sql("vote_catalog")} v ON v.decl BETWEEN p.decl - 0.001 AND p.decl + 0.001
WHERE sep_arcsec <= 1
QUALIFY row_number() OVER (PARTITION BY p.objid ORDER BY sep_arcsec, v.row_no) = 1
"""

DERIVED_ROWS = """
SELECT *,
       CASE WHEN isfinite(u) AND isfinite(g) THEN u - g END AS u_g,
       CASE WHEN isfinite(g) AND isfinite(r) THEN g - r END AS g_r,
       CASE WHEN isfinite(r) AND isfinite(i) THEN r - i END AS r_i,
       CASE WHEN isfinite(i) AND isfinite(z) THEN i - z END AS i_z,
       CASE WHEN isfinite(petror90_r) AND isfinite(petror50_r) AND petror50_r <> 0
            THEN petror90_r / petror50_r END AS concentration
FROM galaxies
"""

ROWS_WITH_ALL_FEATURES = f"""
SELECT row_no, objid, {", ".join(FEATURES)}, morph_class FROM ({DERIVED_ROWS})
WHERE {" AND ".join(f"isfinite({name})" for name in FEATURES)}
"""

COMPLETE_ROWS = (
    f"SELECT * FROM ({ROWS_WITH_ALL_FEATURES}) WHERE morph_class IS NOT NULL"
)

FEATURES_LONG = f"""
SELECT row_no, objid, morph_class, unnest({list(FEATURES)}) AS feature,
       unnest([{", ".join(FEATURES)}]) AS x
FROM ({COMPLETE_ROWS})
"""

SCALED_FEATURES_LONG = f"""
SELECT *, (x - centre) / CASE WHEN spread = 0 THEN 1 ELSE spread END AS z_score
FROM ({FEATURES_LONG}) JOIN saved_scaler USING (feature)
"""
