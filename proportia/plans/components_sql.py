"""DuckDB reference query for the covariance job in `components`."""

from proportia.plans.common_sql import (
    RATIO_COLUMNS,
    SIZE_COLUMNS,
    select_complete_rows,
    expand_template,
)


def _covariance_sql(feature_set: str, features: tuple[str, ...]) -> str:
    unpivot_clause = f"UNPIVOT (x FOR feature IN ({expand_template('#', features)}))"
    unpivoted = f"(SELECT * FROM {select_complete_rows(*features)} {unpivot_clause})"
    return f"""
    SELECT '{feature_set}' AS feature_set, a.feature AS feature_a, b.feature AS feature_b,
        count(*) AS row_count,
        if(min(a.x) = max(a.x) OR min(b.x) = max(b.x), 0, corr(a.x, b.x))
            * count(*) / (count(*) - 1) AS covariance
    FROM {unpivoted} AS a JOIN {unpivoted} AS b USING (row_id)
    GROUP BY a.feature, b.feature HAVING count(*) > 1"""


COVARIANCE_MATRIX = f"""
{_covariance_sql("Size", SIZE_COLUMNS)} UNION ALL {_covariance_sql("Ratios", (*RATIO_COLUMNS, "golden_score"))}"""
