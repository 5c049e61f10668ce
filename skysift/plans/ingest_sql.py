"""DuckDB SQL equivalents of the ingest jobs."""

from skysift.plans.shared_sql import parse_decimal_sql, parse_integer_sql
from skysift.schemas import GALAXIES_SCHEMA
from skysift.sources.vote_files import VOTE_COLUMNS


def _cast_column_sql(name: str, expr: str) -> str:
    sql_type = GALAXIES_SCHEMA[name].dataType.simpleString()
    return (
        parse_decimal_sql(expr)
        if sql_type == "double"
        else parse_integer_sql(expr, sql_type)
    )


_NUMERIC_COLUMNS = GALAXIES_SCHEMA.names[1:-1]
_PARSE_ERROR_COUNT = " + ".join(
    f"""({_cast_column_sql(name, f"t.{name}")} IS NULL
        AND lower(trim(coalesce(t.{name}, ''), ' ')) NOT IN ('', 'nan', 'n/a'))::INT"""
    for name in _NUMERIC_COLUMNS
)

CATALOG_TEXT_INGEST = f"""
SELECT row_no, {", ".join(f"{_cast_column_sql(name, f't.{name}')} AS {name}" for name in _NUMERIC_COLUMNS)},
       morph_class, {_PARSE_ERROR_COUNT} AS n_unreadable
FROM catalog_text t
"""

_RAW_VOTE_FIELDS = ", ".join(
    f"trim(line.fields[list_position(header.fields, '{source}')], ' ') AS {name}"
    for source, name in VOTE_COLUMNS.items()
)
_VOTE_VALUES = {
    name: _cast_column_sql(name, f"t.{name}") for name in VOTE_COLUMNS.values()
}
_VOTES_PARSEABLE = " AND ".join(
    f"({value} IS NOT NULL OR t.{name} IN ('', 'NaN'))"
    for name, value in _VOTE_VALUES.items()
)
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'

VOTE_FILE_INGEST = f"""
WITH lines AS (
    SELECT file_name, line_no, ',' || regexp_replace(line_text, '\\r$', '') AS content
    FROM vote_lines
), split AS (
    SELECT file_name, line_no,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(content, ',({_CSV_FIELD_PATTERN})', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(content, '(,({_CSV_FIELD_PATTERN}))+')
), texts AS (
    SELECT file_name, line.line_no, {_RAW_VOTE_FIELDS}
    FROM split line JOIN split header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no <> 1 AND len(line.fields) = len(header.fields)
      AND list_has_all(header.fields, {list(VOTE_COLUMNS)})
)
SELECT file_name, line_no, {", ".join(f"{sql} AS {name}" for name, sql in _VOTE_VALUES.items())}
FROM texts t
WHERE {_VOTE_VALUES["vote_objid"]} IS NOT NULL AND {_VOTES_PARSEABLE}
"""

IMAGE_FILE_INVENTORY = r"""
SELECT try_cast(regexp_extract(file_path, '(^|/)([0-9]+)\.npy$', 2) AS BIGINT) AS objid,
       count(*) AS n_files, sum(octet_length(file_bytes))::BIGINT AS total_bytes,
       first(file_path ORDER BY modified_at, file_path) AS first_path
FROM image_files
WHERE objid IS NOT NULL
GROUP BY objid
"""
