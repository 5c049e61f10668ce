"""DuckDB SQL equivalent of the staged pipeline from raw tables to features."""

from skysift.plans.labelling_sql import LABELLED_CATALOG_BUILD
from skysift.plans.shared_sql import COMPLETE_ROWS

SURVEY_TO_FEATURES_RUN = f"""
WITH galaxies AS (SELECT specobjid AS row_no, * FROM ({LABELLED_CATALOG_BUILD}))
SELECT morph_class, count(*) AS n_rows, count(DISTINCT objid) AS n_objects,
       100 * count(*) / (SELECT count(*) FROM galaxies) AS share_pct,
       count(*) FILTER (row_no IN (SELECT row_no FROM ({COMPLETE_ROWS}))) AS n_complete
FROM galaxies
GROUP BY morph_class
"""
