"""DuckDB reference queries for the training-set jobs."""

from skysift.plans.imaging_sql import IMAGE_STATS
from skysift.plans.shared_sql import COMPLETE_ROWS, FEATURES_LONG, SCALED_FEATURES_LONG
from skysift.schemas import FEATURES

FEATURE_STORE_BUILD = COMPLETE_ROWS

LABEL_ENCODING = f"""
SELECT *, [(k = label_index)::INT FOR k IN range(1 + max(label_index) OVER ())] AS one_hot
FROM (
    SELECT row_no, objid, morph_class,
           (dense_rank() OVER (ORDER BY morph_class) - 1)::INT AS label_index
    FROM ({COMPLETE_ROWS})
)
"""

SPLIT_CLASS_WEIGHTS = f"""
WITH classes AS (
    SELECT morph_class, count(*) AS n, (3 * n + 5) // 10 AS held, ceil(held / 2)::BIGINT AS tested
    FROM ({COMPLETE_ROWS})
    GROUP BY morph_class
), parts AS (
    SELECT unnest(['train', 'val', 'test']) AS split, morph_class,
           unnest([n - held, held - tested, tested]) AS n_rows
    FROM classes
)
SELECT *, (sum(n_rows) OVER (PARTITION BY split))::BIGINT AS split_rows,
       100 * split_rows / sum(n_rows) OVER () AS split_pct,
       CASE WHEN split = 'train' THEN split_rows / (n_rows * (SELECT count(*) FROM classes)) END
           AS class_weight
FROM parts
"""

SCALER_FIT = f"""
SELECT feature, list_position({list(FEATURES)}, feature) - 1 AS feature_no, avg(x) AS centre,
       if(min(x) = max(x), 1, stddev_pop(x)) AS spread
FROM ({FEATURES_LONG})
GROUP BY feature
"""

SAVED_SCALER_APPLY = f"""
SELECT row_no, objid, morph_class, list(z_score ORDER BY feature_no) AS scaled
FROM ({SCALED_FEATURES_LONG})
GROUP BY ALL
"""

IMAGE_LABEL_LOOKUP = f"""
SELECT objid, max(row_no) AS row_no, arg_max(morph_class, row_no) AS morph_class
FROM ({COMPLETE_ROWS}) JOIN cutouts USING (objid) JOIN ({IMAGE_STATS}) USING (objid)
WHERE is_whole AND h = 64 AND w = 64 AND n_bad = 0
GROUP BY objid
"""
