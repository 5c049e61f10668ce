"""DuckDB SQL equivalents of the matching and labelling jobs."""

from skysift.plans.shared_sql import (
    GALAXY_SAMPLE,
    POSITION_MATCHES,
    separation_arcsec_sql,
    valid_positions_sql,
    vote_class_sql,
)
from skysift.schemas import VOTE_FRACTIONS

_VOTES = f"{', '.join(VOTE_FRACTIONS)}, total_votes, {vote_class_sql()} AS morph_class"

LABELLED_CATALOG_BUILD = f"""
SELECT e.*, m.vote_objid, v.ra AS vote_ra, v.decl AS vote_decl, {_VOTES}
FROM ({GALAXY_SAMPLE}) e
JOIN ({POSITION_MATCHES}) m ON m.objid = e.objid
JOIN vote_catalog v ON v.row_no = m.vote_row_no
WHERE morph_class <> 'Uncertain'
"""

LABELLED_CATALOG_BY_ID = f"""
SELECT e.*, v.row_no AS vote_row_no, {_VOTES}
FROM ({GALAXY_SAMPLE}) e JOIN vote_catalog v ON v.dr7objid = e.objid
WHERE morph_class <> 'Uncertain'
"""

SKY_CROSS_MATCH = POSITION_MATCHES

SKY_NEAREST_NEIGHBOUR = f"""
SELECT objid, best.row_no AS vote_row_no, best.sep AS sep_arcsec, best.sep <= 1 AS is_match
FROM (
    SELECT p.objid, (
        SELECT min({{'sep': {separation_arcsec_sql("p", "v")}, 'row_no': v.row_no}})
        FROM {valid_positions_sql("vote_catalog")} v
    ) AS best
    FROM {valid_positions_sql("photo_objects")} p
)
WHERE best IS NOT NULL
"""

MATCH_METHOD_AGREEMENT = f"""
SELECT CASE WHEN m.vote_objid = p.objid THEN 'same'
            WHEN m.objid IS NOT NULL AND v.dr7objid IS NOT NULL THEN 'different'
            WHEN m.objid IS NOT NULL THEN 'position_only'
            WHEN v.dr7objid IS NOT NULL THEN 'id_only'
            ELSE 'neither' END AS outcome,
       count(*) AS n_objects,
       100 * count(*) / (SELECT count(*) FROM photo_objects) AS share_pct
FROM photo_objects p
LEFT JOIN ({POSITION_MATCHES}) m ON m.objid = p.objid
LEFT JOIN (SELECT DISTINCT dr7objid FROM vote_catalog) v ON v.dr7objid = p.objid
GROUP BY outcome
"""

VOTE_CLASS_LABELS = f"""
SELECT row_no, dr7objid AS vote_objid, {vote_class_sql()} AS morph_class FROM vote_catalog
"""

LABEL_THRESHOLD_SWEEP = f"""
SELECT min_percent, min_votes, {vote_class_sql("min_percent / 100", "min_votes")} AS morph_class,
       count(*) AS n_rows
FROM (
    SELECT *, unnest([10, 20, 40]) AS min_votes
    FROM (SELECT *, unnest([60, 70, 80, 90]) AS min_percent FROM vote_catalog)
)
GROUP BY ALL
"""
