"""DuckDB reference SQL for the jobs in `quality`."""

from proportia.plans.common_sql import (
    NUMERIC_COLUMNS,
    SIZE_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
    finite_or_null,
    label,
    trim,
)

_CLEANED_MEASUREMENTS = f"(SELECT * REPLACE ({expand_template(finite_or_null('#') + ' AS #', NUMERIC_COLUMNS)}) FROM measurements)"

MEASUREMENT_VIOLATIONS = f"""
WITH formulas AS (
    SELECT *, face_height / nullif(face_width, 0) AS right_face_ratio,
        mouth_width / nullif(nose_width, 0) AS right_mouth_nose_ratio,
        100 - 50 * (abs(face_ratio - 1.618) + abs(mouth_nose_ratio - 1.618)) / 1.618
            AS right_golden_score
    FROM {_CLEANED_MEASUREMENTS}),
verdicts AS (
    SELECT row_id,
        status = 'Success' AND ({expand_template("# IS NULL", NUMERIC_COLUMNS, " OR ")}) AS missing_number,
        status <> 'Success' AND coalesce({expand_template("#", NUMERIC_COLUMNS)}) IS NOT NULL AS unexpected_number,
        {expand_template("# <= 0", SIZE_COLUMNS, " OR ")} AS size_not_positive,
        {expand_template("abs(# - right_#) > 1e-6 * abs(right_#) AS #", NUMERIC_COLUMNS[:3])}
    FROM formulas)
SELECT row_id, violation
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE row_id) INTO NAME violation VALUE broken)
WHERE broken"""

_MISSING_COUNTS_TEMPLATE = """
SELECT '#' AS column_name, '{kind}' AS kind, count(*) - count(#) AS null_count,
    count(*) FILTER (NOT ({usable})) AS unusable_count, count(*) FILTER ({usable}) AS usable_count
FROM measurements"""

MISSING_VALUE_COUNTS = f"""
{expand_template(_MISSING_COUNTS_TEMPLATE.format(kind="text", usable=trim("#") + " <> ''"), TEXT_COLUMNS, " UNION ALL ")}
UNION ALL
{expand_template(_MISSING_COUNTS_TEMPLATE.format(kind="number", usable="isfinite(#)"), NUMERIC_COLUMNS, " UNION ALL ")}"""

DUPLICATE_NAMES = """
SELECT name, count(*) AS row_count, count(DISTINCT filename) AS filenames,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM measurements WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1"""

FIRST_ROW_PER_NAME = f"""
SELECT * FROM {_CLEANED_MEASUREMENTS} QUALIFY row_id = min(row_id) OVER (PARTITION BY name)"""

STATUS_SHARE_BY_RACE = f"""
WITH used AS (
    SELECT * FROM (SELECT {label("race")} AS race, status FROM measurements) WHERE race NOTNULL)
SELECT race, status, row_count, whole / 100 AS share, whole::BIGINT || '%' AS share_label
FROM (
    SELECT race, s.status, count(*) FILTER (used.status = s.status) AS row_count,
        round_even(row_count / count(*) * 100, 0) AS whole
    FROM used, (SELECT DISTINCT status FROM used) AS s GROUP BY race, s.status)"""
