"""DuckDB reference SQL for the jobs in `scoring`."""

from proportia.plans.common_sql import (
    NUMERIC_COLUMNS,
    expand_template,
    finite_or_null,
    label,
)

_MARGINS = f"""(
    SELECT row_id, model_name, model_kind, outcome,
        if(count(term) = count(*), sum(coefficient * term), NULL) AS margin
    FROM (
        SELECT *, CASE feature {expand_template("WHEN '#' THEN #", NUMERIC_COLUMNS, " ")} END AS x,
            if(feature = 'intercept', 1,
                ({finite_or_null("x")} - feature_mean) / if(feature_scale = 0, 1, feature_scale)) AS term
        FROM measurements, model_weights)
    GROUP BY ALL)"""

LINEAR_SCORES = f"""
SELECT row_id, model_name, margin AS predicted, {finite_or_null("golden_score")} - margin AS residual
FROM {_MARGINS} JOIN measurements USING (row_id)
WHERE model_kind = 'linear' AND outcome = 'golden_score'"""

ERROR_BY_GROUP = f"""
SELECT model_name, attribute, group_value, count(*) AS row_count, avg(residual) AS mean_residual,
    sqrt(avg(residual * residual)) AS rmse,
    if(min(y) < max(y), 1 - avg(residual * residual) / var_pop(y), NULL) AS r2
FROM (
    SELECT model_name, residual, golden_score AS y, lower({label("race")}) AS race,
        lower({label("gender")}) AS gender
    FROM ({LINEAR_SCORES}) JOIN measurements USING (row_id) WHERE residual NOTNULL
) UNPIVOT (group_value FOR attribute IN (race, gender))
GROUP BY ALL"""

LOGISTIC_SCORES = f"""
SELECT row_id, model_name, outcome,
    odds / sum(odds) OVER (PARTITION BY row_id, model_name) AS probability, is_predicted
FROM (
    SELECT *, exp(margin - max(margin) OVER own) AS odds,
        row_number() OVER (own ORDER BY margin DESC, outcome) = 1 AS is_predicted
    FROM {_MARGINS} WHERE model_kind = 'logistic'
    WINDOW own AS (PARTITION BY row_id, model_name)
    QUALIFY count(margin) OVER own = count(*) OVER own)"""
