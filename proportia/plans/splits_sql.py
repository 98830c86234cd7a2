"""DuckDB reference SQL for the jobs in `splits`."""

from proportia.plans.common_sql import (
    SPLIT_HASH,
    STRATIFIED_ROWS,
    TERTILE_ROWS,
    holdout_split_sql,
)

HOLDOUT_SPLIT = f"""
SELECT row_id, 25 AS test_pct, data_split FROM {holdout_split_sql("measurements", 4)}
UNION ALL
SELECT row_id, 20, data_split FROM {holdout_split_sql("measurements", 5)}"""

STRATIFIED_SPLIT = f"SELECT row_id, tertile, data_split FROM {STRATIFIED_ROWS}"

FOLDS = f"""
SELECT row_id, tertile, (ntile(5) OVER (ORDER BY {SPLIT_HASH}) - 1)::INTEGER AS plain_fold,
    (ntile(4) OVER (PARTITION BY tertile ORDER BY {SPLIT_HASH}) - 1)::INTEGER AS stratified_fold
FROM {TERTILE_ROWS}"""

STABLE_SPLIT = f"SELECT row_id, if({SPLIT_HASH} < '4', 'test', 'train') AS data_split FROM measurements"
