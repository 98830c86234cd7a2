"""DuckDB SQL reference queries for the jobs in `ingest`."""

from proportia.plans.common_sql import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
    finite_or_null,
)
from proportia.plans.people_sql import answers

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _split_fields_sql(source: str, num_fields: int) -> str:
    """Build a subquery that splits data lines into list `f`; `is_whole` flags well-formed lines."""
    return rf"""(
    SELECT line_id, regexp_replace(line_text, '\r$', '') AS line,
        [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)] AS unquoted,
        [if(x IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'null', 'NULL'), NULL, x)
            FOR x IN unquoted] AS f,
        regexp_full_match(',' || line, '(,{_CSV_FIELD_PATTERN})+') AND len(f) = {num_fields} AS is_whole
    FROM {source} WHERE line_no <> 1 AND line <> '')"""


LOADED_SURVEY_LINES = f"""
SELECT line_id, is_valid, f[1]::BIGINT AS response_id, f[4] AS email, f[5] AS name, f[7] AS race,
    f[8] AS gender
FROM (
    SELECT line_id,
        is_whole AND regexp_full_match(coalesce(l.f[1], ''), '[0-9]{{1,18}}') AS is_valid,
        if(is_valid, l.f, NULL) AS f
    FROM {_split_fields_sql("survey_lines", 8)} AS l)"""

LOADED_MEASUREMENT_LINES = f"""
SELECT line_id, is_valid,
    {", ".join(f"f[{index}] AS {name}" for index, name in enumerate(TEXT_COLUMNS, start=1))},
    {", ".join(f"f[{index}]::DOUBLE AS {name}" for index, name in enumerate(NUMERIC_COLUMNS, start=7))}
FROM (
    SELECT line_id, is_whole AND 0 = len([x FOR x IN l.f[7:] IF NOT (
            regexp_full_match(x, '{_DECIMAL_PATTERN}') AND isfinite(coalesce(try_cast(x AS DOUBLE), 'inf'))
        ) AND x IS NOT NULL]) AS is_valid,
        if(is_valid, l.f, NULL) AS f
    FROM {_split_fields_sql("measurement_lines", 14)} AS l)"""

MERGED_PEOPLE = f"""
SELECT name, {expand_template("arg_max(#, (delivered, position)) AS #", ("email", "race", "gender"))},
    CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated'
        ELSE 'kept' END AS origin
FROM (
    SELECT *, false AS delivered, response_id AS position FROM {answers("survey_responses")}
    UNION ALL BY NAME
    SELECT *, true AS delivered, line_id AS position FROM {answers(f"({LOADED_SURVEY_LINES})")})
GROUP BY name"""

MERGED_MEASUREMENTS = f"""
WITH delivered AS (
    SELECT * FROM ({LOADED_MEASUREMENT_LINES}) WHERE filename IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY filename))
SELECT 'kept' AS origin, row_id AS source_id, {expand_template("#", TEXT_COLUMNS)},
    {expand_template(finite_or_null("#") + " AS #", NUMERIC_COLUMNS)}
FROM measurements ANTI JOIN delivered USING (filename)
UNION ALL
SELECT if(filename IN (SELECT filename FROM measurements), 'updated', 'inserted'),
    * EXCLUDE (is_valid)
FROM delivered"""

EXPORTED_DATASET = f"""
SELECT row_id, {expand_template("nullif(#, '') AS #", TEXT_COLUMNS)}, {expand_template(finite_or_null("#") + " AS #", NUMERIC_COLUMNS)}
FROM measurements"""
