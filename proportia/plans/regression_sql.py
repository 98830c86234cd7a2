"""DuckDB reference SQL for the single-feature linear fits in `regression`."""

from proportia.plans.common_sql import SIZE_COLUMNS, expand_template
from proportia.plans.features_sql import REGRESSION_ROWS

_HOLDOUT_FIT_CTES = f"""
WITH pairs AS MATERIALIZED (
    SELECT row_id, data_split, golden_score AS y, feature, x
    FROM {REGRESSION_ROWS} UNPIVOT (x FOR feature IN ({expand_template("#", SIZE_COLUMNS)}))),
lines AS (
    SELECT feature, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM pairs WHERE data_split = 'train' GROUP BY feature)
SELECT * FROM pairs JOIN lines USING (feature) WHERE data_split = 'test'"""

LINE_RESIDUALS = f"""
SELECT row_id, feature, x AS feature_value, intercept + slope * x AS predicted,
    y - predicted AS residual
FROM ({_HOLDOUT_FIT_CTES})"""

LINE_GRID_POINTS = f"""
SELECT feature, step::INTEGER AS point_no, lo + step * (hi - lo) / 99 AS feature_value,
    intercept + slope * feature_value AS predicted
FROM (SELECT feature, slope, intercept, min(x) AS lo, max(x) AS hi FROM ({_HOLDOUT_FIT_CTES}) GROUP BY ALL),
    range(100) AS steps(step)"""
