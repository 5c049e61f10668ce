"""Parse vote lists from raw CSV lines, where every file has its own column order.

Spark's CSV reader applies one column order to all files and cannot report why a line failed, so
each line is joined to its file's header layout and parsed by position.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    get,
    lit,
    size,
    transform,
    trim,
    when,
)

from skysift.functions.text import csv_fields, has_open_quote, unquote
from skysift.operators.ranking import first_per_key
from skysift.operators.skew import lookup_join
from skysift.schemas import GALAXIES_SCHEMA, VOTE_FRACTIONS
from skysift.sources.catalog_text import with_types

# Maps each required CSV header name to its output column name.
VOTE_COLUMNS = {
    "dr7objid": "vote_objid",
    "ra": "vote_ra",
    "decl": "vote_decl",
    **{name: name for name in (*VOTE_FRACTIONS, "total_votes")},
}
# Matches missing values: an empty string or NaN.
MISSING_PATTERN = "(?:|NaN)"


def _strip_carriage_return() -> Column:
    """Return ``line_text`` without a trailing carriage return."""
    column = "line_text"
    return expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def parse_file_headers(lines: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Parse each file's header into ``n_fields``, ``places`` (column indices) and any ``file_problem``."""
    headers = first_per_key(lines.filter("line_no = 1"), "file_name", "line_id")
    required_columns = lit(list(VOTE_COLUMNS))
    alias_map = create_map(*(lit(name) for pair in aliases.items() for name in pair))
    alias_map = alias_map.cast("map<string,string>")
    missing_columns = array_except(required_columns, "names")
    header_error = when(has_open_quote(col("fields")), "open quote in header").when(
        size(missing_columns) > 0,
        concat(lit("header lacks "), array_join(missing_columns, ", ")),
    )
    return (
        headers.withColumn("fields", csv_fields(_strip_carriage_return()))
        .withColumn("names", transform("fields", unquote))
        .withColumn(
            "names", transform("names", lambda name: coalesce(alias_map[name], name))
        )
        .select(
            "file_name",
            size("names").alias("n_fields"),
            transform(required_columns, lambda name: array_position("names", name) - 1)
            .cast("array<int>")
            .alias("places"),
            header_error.alias("file_problem"),
        )
    )


def parse_vote_lines(
    lines: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each data line into typed columns, with any rejection reason in ``problem``.

    Blank lines and valid headers are dropped. All lines of a rejected file, including its header,
    also carry the reason in ``file_problem``. ``aliases`` maps alternative header names to those in
    :data:`VOTE_COLUMNS`.
    """
    aliases = aliases or {}
    if unknown_columns := sorted(set(aliases.values()) - set(VOTE_COLUMNS)):
        raise ValueError(
            f"{unknown_columns} are not among the vote columns {list(VOTE_COLUMNS)}"
        )
    columns = list(VOTE_COLUMNS.values())
    raw_values = transform("places", lambda index: unquote(get("fields", index)))
    file_error = when(col("n_fields").isNull(), "no header").otherwise(
        col("file_problem")
    )
    tokenized_df = (
        lookup_join(lines, parse_file_headers(lines, aliases), "file_name", "line_id")
        .filter(
            (trim(_strip_carriage_return()) != "")
            & ((col("line_no") != 1) | file_error.isNotNull())
        )
        .withColumn("fields", csv_fields(_strip_carriage_return()))
        .withColumn("texts", raw_values)
        .selectExpr("*", *(f"texts[{i}] AS {name}" for i, name in enumerate(columns)))
    )
    line_error = (
        when(has_open_quote(col("fields")), "open quote")
        .when(size("fields") != col("n_fields"), "wrong number of fields")
        .when(size("unreadable") > 0, concat(lit("unreadable "), col("unreadable")[0]))
        .when(col("vote_objid").isNull(), "no id")
    )
    return with_types(
        tokenized_df, [GALAXIES_SCHEMA[name] for name in columns], MISSING_PATTERN
    ).select(
        "file_name",
        "line_no",
        *columns,
        file_error.alias("file_problem"),
        coalesce(file_error, line_error).alias("problem"),
        "line_text",
    )
