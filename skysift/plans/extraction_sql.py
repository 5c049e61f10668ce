"""DuckDB reference queries for the extraction jobs."""

from skysift.plans.shared_sql import (
    GALAXY_SAMPLE,
    separation_arcsec_sql,
    valid_positions_sql,
    filtered_sample_sql,
)

SURVEY_EXTRACT = GALAXY_SAMPLE

SURVEY_TOP_N = f"SELECT * FROM ({GALAXY_SAMPLE}) ORDER BY objid, specobjid LIMIT 5000"

CONE_SEARCH = f"""
SELECT c.cone, p.objid, {separation_arcsec_sql("p", "c")} / 60 AS distance_arcmin
FROM {valid_positions_sql("photo_objects")} p
JOIN (VALUES ('equator', 180, 0), ('seam', 0, 0), ('pole', 0, 90)) c(cone, ra, decl)
  ON {separation_arcsec_sql("p", "c")} < 7200
"""

EQUATOR_CONE_EXTRACT = filtered_sample_sql(f"""p.r BETWEEN 14 AND 19.5
    AND p.objid IN (SELECT objid FROM ({CONE_SEARCH}) WHERE cone = 'equator')""")
