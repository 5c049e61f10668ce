"""DuckDB reference queries for the image inventory jobs."""

PENDING_IMAGES = """
SELECT objid, row_no, ra, decl, row_number() OVER (ORDER BY row_no) AS queue_no
FROM (SELECT * FROM galaxies QUALIFY row_number() OVER (PARTITION BY objid ORDER BY row_no) = 1)
ANTI JOIN cutouts USING (objid)
"""

IMAGE_COVERAGE = """
SELECT count(*) AS n_rows, count(c.objid) AS n_with_image, n_rows - n_with_image AS n_missing,
       100 * n_with_image / nullif(n_rows, 0) AS coverage_pct,
       coalesce((list(g.objid ORDER BY row_no) FILTER (c.objid IS NULL))[1:5], []) AS first_missing,
       (SELECT count(*) FROM cutouts) AS n_images,
       (SELECT count(*) FROM cutouts ANTI JOIN galaxies USING (objid)) AS n_unlisted
FROM galaxies g LEFT JOIN cutouts c ON c.objid = g.objid
"""

IMAGE_STATS = """
SELECT objid,
       coalesce(c = 3 AND h > 0 AND w > 0 AND len(pixels) = h::HUGEINT * w * c, false) AS is_whole,
       coalesce(4 * len(pixels), 0) AS n_bytes, coalesce(len(pixels) - len(good), 0) AS n_bad,
       list_min(good) AS min_value, list_max(good) AS max_value, list_avg(good) AS mean_value
FROM (SELECT *, [x::DOUBLE FOR x IN pixels IF isfinite(x)] AS good FROM cutouts)
"""
