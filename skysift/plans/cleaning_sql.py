"""DuckDB reference queries for the cleaning jobs."""

from collections.abc import Iterable

from skysift.operators.cleaning import PLAUSIBLE_RANGES, PRECISION_COLUMNS
from skysift.plans.shared_sql import parse_decimal_sql
from skysift.schemas import AXIS_RATIOS, MAGNITUDES, RADII, SPECTROSCOPY


def _unpivot_sql(columns: Iterable[str]) -> str:
    return f"""
    SELECT row_no, unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]) AS cell
    FROM catalog_text
    """


_RANGES = ", ".join(
    f"('{name}', {low}::DOUBLE, {high}::DOUBLE)"
    for name, (low, high) in PLAUSIBLE_RANGES.items()
)

DECIMAL_REPAIR = f"""
WITH parsed AS (
    SELECT *, {parse_decimal_sql("cell")} AS old_value
    FROM ({_unpivot_sql(PLAUSIBLE_RANGES)})
    JOIN (VALUES {_RANGES}) ranges(column_name, low, high) USING (column_name)
), first_pass AS (
    SELECT *, old_value = floor(old_value) AND old_value > high
              AND old_value / 1000 BETWEEN low AND high AS numeric_pass,
           if(numeric_pass, old_value / 1000, old_value) AS halfway
    FROM parsed
), second_pass AS (
    SELECT *, cell NOT LIKE '%.%' AND halfway / 1000 BETWEEN low AND high AS text_pass
    FROM first_pass
)
SELECT row_no, column_name, old_value, if(text_pass, halfway / 1000, halfway) AS new_value,
       numeric_pass, text_pass
FROM second_pass
WHERE numeric_pass OR text_pass
"""

_DECIMAL_PLACES = f"""
SELECT row_no, column_name,
       coalesce(length(split_part(split_part(lower(trim(cell, ' ')), 'e', 1), '.', 2)), 0)::INT
           AS decimals
FROM ({_unpivot_sql(PRECISION_COLUMNS)})
"""

DECIMAL_PRECISION_PROFILE = f"""
SELECT column_name, modal_decimals, n_modal, min_decimals,
       count(*) FILTER (decimals < min_decimals) AS n_below
FROM ({_DECIMAL_PLACES})
JOIN (
    SELECT column_name, decimals AS modal_decimals, count(*) AS n_modal,
           CASE WHEN decimals >= 3 THEN greatest(2, decimals - 2) END AS min_decimals
    FROM ({_DECIMAL_PLACES})
    GROUP BY column_name, decimals
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(row_no)) = 1
) USING (column_name)
GROUP BY ALL
"""

_VALIDATED_ROWS = f"""
SELECT *, {parse_decimal_sql("veldisp")} AS speed,
       CASE WHEN row_no IN (
                SELECT row_no
                FROM ({_DECIMAL_PLACES}) JOIN ({DECIMAL_PRECISION_PROFILE}) USING (column_name)
                WHERE decimals < min_decimals
            ) THEN 'low_precision'
            WHEN speed < 1000 THEN 'kept'
            WHEN speed BETWEEN 10000 AND 600000
                 AND (speed = floor(speed) OR veldisp NOT LIKE '%.%') THEN 'kept'
            ELSE 'bad_veldisp' END AS verdict
FROM catalog_text
"""

CLEANING_LOSSES = f"""
SELECT coalesce(morph_class, 'Unlabelled') AS morph_class, count(*) AS n_rows,
       count(*) FILTER (verdict = 'low_precision') AS n_low_precision,
       count(*) FILTER (verdict = 'bad_veldisp') AS n_bad_veldisp,
       count(*) FILTER (verdict = 'kept') AS n_kept
FROM ({_VALIDATED_ROWS})
GROUP BY 1
"""

_REPAIRED_COLUMNS = ", ".join(
    f"coalesce(repairs['{name}'], {parse_decimal_sql(f't.{name}')}) AS {name}"
    for name in (*MAGNITUDES, *RADII, *AXIS_RATIOS, *SPECTROSCOPY)
)

CATALOG_CLEAN = f"""
SELECT row_no, {_REPAIRED_COLUMNS}, morph_class
FROM ({_VALIDATED_ROWS}) t
LEFT JOIN (
    SELECT row_no, map_from_entries(list((column_name, new_value))) AS repairs
    FROM ({DECIMAL_REPAIR})
    GROUP BY row_no
) USING (row_no)
WHERE verdict = 'kept'
"""
