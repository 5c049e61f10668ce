"""DuckDB reference queries for the final results of the streaming count aggregations."""

from skysift.plans.evaluation_sql import CONFUSION_COUNTS
from skysift.plans.shared_sql import GALAXY_SAMPLE, POSITION_MATCHES, vote_class_sql

STREAM_SPECTRA_LABELLING = f"""
SELECT if(v.row_no IS NULL, 'Unmatched', {vote_class_sql()}) AS morph_class, count(*) AS n_spectra
FROM ({GALAXY_SAMPLE}) e
LEFT JOIN ({POSITION_MATCHES}) m ON m.objid = e.objid
LEFT JOIN vote_catalog v ON v.row_no = m.vote_row_no
GROUP BY morph_class
"""

STREAM_CONFUSION_COUNTS = CONFUSION_COUNTS
