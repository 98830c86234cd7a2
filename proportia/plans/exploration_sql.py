"""DuckDB SQL reference queries for the jobs in `exploration`."""

from proportia.plans.common_sql import (
    FINITE_VALUES,
    NUMERIC_COLUMNS,
    SCORED_ROWS,
    box_stats_sql,
    expand_template,
    finite_or_null,
    interpolate,
    label,
)

_NORMALIZED_GROUPS = f"""(
    SELECT golden_score, {label("race")} AS race, lower({label("gender")}) AS gender
    FROM measurements)"""

COHORT_SUMMARY = f"""
SELECT attribute, group_value, count(*) AS row_count, count(score) AS scored_rows,
    avg(score) AS mean_score, stddev_samp(score) / sqrt(count(score)) AS std_error
FROM (SELECT {finite_or_null("golden_score")} AS score, 'all' AS "all", race, gender FROM {_NORMALIZED_GROUPS})
    UNPIVOT (group_value FOR attribute IN ("all", race, gender))
GROUP BY attribute, group_value"""

RACE_GENDER_COUNTS = f"""
WITH used AS (SELECT * FROM {_NORMALIZED_GROUPS} WHERE race IS NOT NULL AND gender IS NOT NULL)
SELECT race, g.gender, count(*) FILTER (used.gender = g.gender) AS row_count
FROM used, (SELECT DISTINCT gender FROM used) AS g GROUP BY race, g.gender"""

SCORE_HISTOGRAM = f"""
WITH spanned AS (
    SELECT golden_score AS x, if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS margin,
        min(x) OVER () - margin AS lo, max(x) OVER () + margin AS hi
    FROM {SCORED_ROWS})
SELECT step::INTEGER AS bin_no, lo + step * (hi - lo) / 12 AS lower_edge,
    lo + (step + 1) * (hi - lo) / 12 AS upper_edge,
    count(*) FILTER (least(floor(12 * (x - lo) / (hi - lo)), 11) = step) AS row_count
FROM spanned, range(12) AS steps(step) GROUP BY step, lo, hi"""

SCORE_DENSITY = f"""
WITH shape AS (
    SELECT min(golden_score) AS lo, max(golden_score) AS hi,
        stddev_samp(golden_score) * pow(count(*), -0.2) AS h
    FROM {SCORED_ROWS} HAVING lo < hi),
grid AS (
    SELECT step::INTEGER AS point_no, if(step = 199, hi, lo + step * (hi - lo) / 199) AS score, h,
        hi - lo AS width
    FROM shape, range(200) AS steps(step))
SELECT point_no, score,
    avg(exp(-pow((score - golden_score) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
    density * count(*) * width / 12 AS scaled_density
FROM grid, {SCORED_ROWS} GROUP BY point_no, score, width"""

SCORE_BOX_BY_GENDER = box_stats_sql(_NORMALIZED_GROUPS, "gender", "((n - 1) * #)")

MEASUREMENT_SUMMARY = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN {FINITE_VALUES} USING (column_name)
GROUP BY column_name"""

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY category) AS place
FROM measurements UNPIVOT (category FOR column_name IN (name, race, gender, status))
GROUP BY column_name, category"""

EXACT_PERCENTILES = f"""
SELECT column_name, pct::INTEGER AS pct,
    {interpolate("xs", "((len(xs) - 1) * pct / 100)")} AS quantile_value
FROM (SELECT column_name, list(x ORDER BY x) AS xs FROM {FINITE_VALUES} GROUP BY column_name),
    range(101) AS percents(pct)"""

RANKED_PAGES = f"""
SELECT *, row_number() OVER (ORDER BY golden_score DESC NULLS LAST, row_id) AS place,
    (place - 1) // 10 AS page_no
FROM (SELECT row_id, {finite_or_null("golden_score")} AS golden_score FROM measurements)"""

FIRST_PAGE = f"""
SELECT * FROM (SELECT * REPLACE ({expand_template(finite_or_null("#") + " AS #", NUMERIC_COLUMNS)}) FROM measurements)
ORDER BY golden_score DESC NULLS LAST, row_id LIMIT 10"""

_MELT_TEMPLATE = f"""
SELECT row_id, '#' AS feature, race, gender, {finite_or_null("#")} AS feature_value FROM measurements"""

MELTED_MEASUREMENTS = expand_template(_MELT_TEMPLATE, NUMERIC_COLUMNS, " UNION ALL ")
