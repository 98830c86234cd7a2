"""DuckDB SQL reference queries for the jobs in `features`."""

from proportia.plans.categories_sql import SIZE_FREE_RATIOS
from proportia.plans.common_sql import (
    RATIO_COLUMNS,
    SIZE_COLUMNS,
    STRATIFIED_ROWS,
    USABLE_ROWS,
    select_complete_rows,
    expand_template,
    finite_or_null,
    holdout_split_sql,
    label,
    scale,
)

_GROUP_COLUMNS = ("race", "gender")

REGRESSION_ROWS = holdout_split_sql(
    select_complete_rows("golden_score", *SIZE_COLUMNS), 4
)


def _impute_groups_sql(source: str) -> str:
    values_by_frequency = (
        f"SELECT # FROM {source} WHERE # NOTNULL GROUP BY # ORDER BY count(*) DESC, #"
    )
    return expand_template(
        f"coalesce(#, ({values_by_frequency} LIMIT 1)) AS #", _GROUP_COLUMNS
    )


def _impute_sql(strategy: str) -> str:
    fill_query = f"SELECT {strategy}(#) FROM measurements WHERE isfinite(#)"
    imputed_ratios = expand_template(
        f"coalesce({finite_or_null('#')}, ({fill_query})) AS #", RATIO_COLUMNS
    )
    return f"""
    SELECT row_id, '{strategy}' AS strategy, {imputed_ratios}, {_impute_groups_sql("measurements")}
    FROM measurements"""


IMPUTED_MEASUREMENTS = f"{_impute_sql('mean')} UNION ALL {_impute_sql('median')}"

STANDARDIZED_SIZES = f"""
WITH split AS MATERIALIZED {REGRESSION_ROWS}
SELECT row_id, data_split, {expand_template("(# - mean_#) / scale_# AS #_z", SIZE_COLUMNS)}
FROM split, (
    SELECT {expand_template(f"avg(#) AS mean_#, {scale('#')} AS scale_#", SIZE_COLUMNS)}
    FROM split WHERE data_split = 'train')"""

LOGISTIC_FEATURES = f"""
WITH split AS MATERIALIZED (
    SELECT row_id, data_split, {label("gender")} AS gender, mouth_nose_ratio, eye_ratio,
        {SIZE_FREE_RATIOS}
    FROM {holdout_split_sql(USABLE_ROWS, 5)}),
inputs AS (
    SELECT row_id, data_split, feature,
        coalesce({finite_or_null("x")}, median({finite_or_null("x")}) OVER (PARTITION BY feature)) AS x
    FROM split UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('_ratio$')))
    UNION ALL
    SELECT row_id, data_split, 'gender_' || known, (gender IS NOT DISTINCT FROM known)::DOUBLE
    FROM split, (SELECT DISTINCT gender AS known FROM split WHERE gender NOTNULL))
SELECT row_id, feature, data_split, (x - middle) / spread AS scaled_value
FROM inputs LEFT JOIN (
    SELECT feature, avg(x) AS middle, {scale("x")} AS spread
    FROM inputs WHERE data_split = 'train' GROUP BY feature) USING (feature)"""


def _standardize_sql(column: str) -> str:
    mean = f"(SELECT avg({column}) FROM train)"
    imputed_train = f"(SELECT coalesce({column}, {mean}) AS x FROM train)"
    return f"(coalesce({column}, {mean}) - {mean}) / (SELECT {scale('x')} FROM {imputed_train})"


_ONE_HOT_TEMPLATE = """list_transform(
    (SELECT list(DISTINCT # ORDER BY #) FROM train WHERE # NOTNULL), lambda v: (v = #)::INTEGER)"""

NEIGHBOUR_FEATURES = f"""
WITH split AS MATERIALIZED (
    SELECT row_id, tertile, data_split, {expand_template(finite_or_null("#") + " AS #", RATIO_COLUMNS)},
        {expand_template(label("#") + " AS #", _GROUP_COLUMNS)}
    FROM {STRATIFIED_ROWS}),
train AS MATERIALIZED (SELECT * FROM split WHERE data_split = 'train')
SELECT row_id, tertile, data_split, {_standardize_sql("face_ratio")} AS face_z,
    {_standardize_sql("mouth_nose_ratio")} AS mouth_nose_z, {_standardize_sql("eye_ratio")} AS eye_z,
    list_concat({expand_template(_ONE_HOT_TEMPLATE, _GROUP_COLUMNS)}) AS indicators
FROM (SELECT * REPLACE ({_impute_groups_sql("train")}) FROM split)"""
