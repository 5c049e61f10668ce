"""DuckDB reference queries for the exploration jobs."""

from collections.abc import Sequence

from skysift.plans.exploration import CORRELATION_COLUMNS, NON_MEASUREMENT_COLUMNS
from skysift.plans.shared_sql import DERIVED_ROWS, FEATURES_LONG, ROWS_WITH_ALL_FEATURES
from skysift.schemas import COLOURS, DERIVED_COLUMNS, FEATURES, GALAXIES_SCHEMA


def _unpivot_sql(columns: Sequence[str], source_sql: str = DERIVED_ROWS) -> str:
    """Build SQL that unpivots ``columns`` to long format, with ``x`` null for non-finite values."""
    values = ", ".join(
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)" for name in columns
    )
    return f"""
    SELECT row_no, morph_class, unnest({list(columns)}) AS feature, unnest([{values}]) AS x
    FROM ({source_sql})
    """


def _is_missing_sql(name: str) -> str:
    return (
        f"({name} IS NULL)"
        if name == "morph_class"
        else f"coalesce(isnan({name}), true)"
    )


def _range_sql(column: str) -> str:
    pad = f"if(min({column}) = max({column}), 0.5, 0)"
    return f"min({column}) - {pad} AS {column}_lo, max({column}) + {pad} AS {column}_hi"


def _bin_index_sql(column: str, bins: str) -> str:
    fraction = f"({column} - {column}_lo) / ({column}_hi - {column}_lo)"
    return f"least({bins} - 1, floor({fraction} * {bins}))::INT"


def _histogram_sql(source_sql: str) -> str:
    return f"""
    WITH cells AS (SELECT * FROM ({source_sql}) WHERE x IS NOT NULL AND morph_class IS NOT NULL),
    ranges AS (SELECT morph_class, feature, bins, {_range_sql("x")} FROM cells GROUP BY ALL),
    counts AS (
        SELECT morph_class, feature, {_bin_index_sql("x", "bins")} AS bin_no, count(*) AS n
        FROM cells JOIN ranges USING (morph_class, feature, bins)
        GROUP BY ALL
    )
    SELECT morph_class, feature, bin_no, x_lo + bin_no * (x_hi - x_lo) / bins AS bin_lo,
           x_lo + (bin_no + 1) * (x_hi - x_lo) / bins AS bin_hi, coalesce(n, 0) AS n_rows
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges)
    LEFT JOIN counts USING (morph_class, feature, bin_no)
    """


def _correlation_sql(columns: Sequence[str], source_sql: str) -> str:
    pairs = ", ".join(
        f"('{a}', '{b}')" for i, a in enumerate(columns) for b in columns[:i]
    )
    return f"""
    WITH cells AS (SELECT * FROM ({_unpivot_sql(columns, source_sql)}) WHERE x IS NOT NULL)
    SELECT feature_a, feature_b, count(x) AS n_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (VALUES {pairs}) pairs(feature_a, feature_b)
    LEFT JOIN (
        SELECT a.feature AS feature_a, b.feature AS feature_b, a.x, b.x AS y
        FROM cells a JOIN cells b USING (row_no)
    ) USING (feature_a, feature_b)
    GROUP BY ALL
    """


CATALOG_OVERVIEW = " UNION ALL ".join(
    f"""SELECT {i} AS column_no, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               count(*) FILTER ({_is_missing_sql(field.name)}) AS n_missing
        FROM galaxies""" for i, field in enumerate(GALAXIES_SCHEMA)
)

CATALOG_HEAD = "SELECT * FROM galaxies ORDER BY row_no LIMIT 5"

CLASS_DISTRIBUTION = """
SELECT morph_class, count(*) AS n_rows,
       100 * count(*) / (SELECT count(*) FROM galaxies) AS share_pct
FROM galaxies
WHERE morph_class IS NOT NULL
GROUP BY morph_class
"""

_MEASUREMENT_COLUMNS = [
    name
    for name in (*GALAXIES_SCHEMA.names, *DERIVED_COLUMNS)
    if name not in NON_MEASUREMENT_COLUMNS
]

CATALOG_DESCRIBE = f"""
SELECT feature AS column_name, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT unnest({_MEASUREMENT_COLUMNS}) AS feature) LEFT JOIN ({_unpivot_sql(_MEASUREMENT_COLUMNS)}) USING (feature)
GROUP BY feature
"""

_COLUMNS = [*GALAXIES_SCHEMA.names, *DERIVED_COLUMNS]

NULL_PROFILE = f"""
SELECT column_name, count(*) FILTER (is_missing) AS n_missing,
       round_even(10000 * n_missing / count(*), 0) / 100 AS missing_pct
FROM (
    SELECT unnest({_COLUMNS}) AS column_name,
           unnest([{", ".join(map(_is_missing_sql, _COLUMNS))}]) AS is_missing
    FROM ({DERIVED_ROWS})
)
GROUP BY column_name
HAVING n_missing > 0
"""

FEATURE_STATS = f"""
SELECT feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM ({FEATURES_LONG})
GROUP BY feature
"""

_REDSHIFTS = f"SELECT 'all' AS morph_class, feature, x, 50 AS bins FROM ({_unpivot_sql(['redshift'])})"

REDSHIFT_HISTOGRAM = (
    f"SELECT bin_no, bin_lo, bin_hi, n_rows FROM ({_histogram_sql(_REDSHIFTS)})"
)

CLASS_HISTOGRAMS = _histogram_sql(
    f"SELECT *, if(feature = 'redshift', 30, 20) AS bins FROM ({_unpivot_sql(['redshift', *COLOURS])})"
)

CLASS_BOXPLOTS = f"""
WITH cells AS (SELECT * FROM ({_unpivot_sql(DERIVED_COLUMNS)}) WHERE x IS NOT NULL),
boxes AS (
    SELECT morph_class, feature, count(*) AS n_values, quantile_cont(x, 0.25) AS q25,
           quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           q25 - 1.5 * (q75 - q25) AS fence_lo, q75 + 1.5 * (q75 - q25) AS fence_hi
    FROM cells
    GROUP BY morph_class, feature
)
SELECT morph_class, feature, n_values, q25, q50, q75,
       least(q25, min(x) FILTER (x >= fence_lo)) AS whisker_lo,
       greatest(q75, max(x) FILTER (x <= fence_hi)) AS whisker_hi,
       count(*) FILTER (x NOT BETWEEN fence_lo AND fence_hi) AS n_outliers
FROM cells JOIN boxes USING (morph_class, feature)
GROUP BY morph_class, feature, n_values, q25, q50, q75
"""

CORRELATION_PAIRWISE = _correlation_sql(CORRELATION_COLUMNS, DERIVED_ROWS)

CORRELATION_LISTWISE = _correlation_sql(FEATURES, ROWS_WITH_ALL_FEATURES)

CLASS_DENSITY_GRIDS = f"""
WITH labelled AS (SELECT * FROM ({DERIVED_ROWS}) WHERE morph_class IS NOT NULL),
points AS (
    SELECT * FROM (
        SELECT 'gr_magnitude' AS diagram, morph_class, g - r AS x, r AS y FROM labelled
        UNION ALL SELECT 'ur_magnitude', morph_class, u - r, r FROM labelled
        UNION ALL SELECT 'dispersion', morph_class, redshift, veldisp FROM labelled
                  WHERE veldisp > 0
        UNION ALL SELECT 'concentration', morph_class, g - r, concentration FROM labelled
    )
    WHERE isfinite(x) AND isfinite(y)
)
SELECT diagram, morph_class, {_bin_index_sql("x", "50")} AS x_bin, {_bin_index_sql("y", "50")} AS y_bin,
       count(*) AS n_rows
FROM points
JOIN (SELECT diagram, {_range_sql("x")}, {_range_sql("y")} FROM points GROUP BY diagram) USING (diagram)
GROUP BY ALL
"""

COLOR_CONCENTRATION_QUADRANTS = f"""
SELECT morph_class, g_r > 0.7::DOUBLE AS is_red, concentration > 3 AS is_concentrated,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY morph_class) AS class_share
FROM ({DERIVED_ROWS})
WHERE morph_class IS NOT NULL AND g_r IS NOT NULL AND concentration IS NOT NULL
GROUP BY morph_class, is_red, is_concentrated
"""

EXPLORATION_REPORT = f"""
SELECT if(grouping(morph_class) = 1, 'ALL', morph_class) AS morph_class, count(*) AS n_rows,
       100 * count(*) / nullif((SELECT count(*) FROM galaxies), 0) AS share_pct,
       coalesce(sum(n_missing), 0)::BIGINT AS n_missing_cells,
       min(x) AS redshift_min, max(x) AS redshift_max, avg(x) AS redshift_mean,
       median(x) AS redshift_median,
       avg(g_r) AS mean_g_r, avg(u_g) AS mean_u_g, avg(r_i) AS mean_r_i
FROM (
    SELECT *, if(isfinite(redshift), redshift, NULL) AS x,
           {" + ".join(f"{_is_missing_sql(name)}::INT" for name in GALAXIES_SCHEMA.names)} AS n_missing
    FROM ({DERIVED_ROWS})
) rows
GROUP BY ROLLUP (morph_class)
HAVING grouping(rows.morph_class) = 1 OR rows.morph_class IS NOT NULL
"""
