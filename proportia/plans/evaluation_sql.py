"""DuckDB SQL reference queries for the jobs in `evaluation`."""

_NON_NULL_PREDICTIONS = (
    "(SELECT * FROM class_predictions WHERE actual NOTNULL AND predicted NOTNULL)"
)

_ONE_VS_REST_CASES = """(
    SELECT run_name, data_split, class_label, probability, class_label = actual AS is_positive
    FROM (SELECT *, unnest(probabilities, recursive := true) FROM class_predictions)
    WHERE actual NOTNULL AND class_label NOTNULL AND isfinite(probability))"""

REGRESSION_METRICS = """
SELECT run_name, fold, data_split, count(*) AS row_count,
    sqrt(avg(pow(actual - predicted, 2))) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(actual) = max(actual) THEN (rmse = 0)::DOUBLE
        ELSE 1 - avg(pow(actual - predicted, 2)) / var_pop(actual) END AS r2,
    min(least(actual, predicted)) AS low_value, max(greatest(actual, predicted)) AS high_value
FROM score_predictions WHERE isfinite(actual) AND isfinite(predicted)
GROUP BY run_name, fold, data_split"""

ACCURACY_BY_RUN = f"""
SELECT run_name, data_split, sum(n)::BIGINT AS row_count, count(*) AS class_count,
    sum(hits) / sum(n) AS accuracy, avg(hits / n) AS balanced_accuracy
FROM (
    SELECT run_name, data_split, count(*) AS n, count(*) FILTER (actual = predicted) AS hits
    FROM {_NON_NULL_PREDICTIONS} GROUP BY run_name, data_split, actual)
GROUP BY run_name, data_split"""

CONFUSION_COUNTS = """
WITH classes AS (
    SELECT DISTINCT * FROM (
        SELECT run_name,
            unnest(list_concat([actual, predicted], [p.class_label FOR p IN probabilities])) AS name
        FROM class_predictions)
    WHERE name NOTNULL)
SELECT run_name, data_split, a.name AS actual, p.name AS predicted,
    count(*) FILTER (log.actual = a.name AND log.predicted = p.name) AS row_count
FROM class_predictions AS log JOIN classes AS a USING (run_name) JOIN classes AS p USING (run_name)
GROUP BY run_name, data_split, a.name, p.name"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT run_name, data_split, class_label, count(*) FILTER (actual = class_label) AS support,
        count(*) FILTER (actual = class_label AND predicted = class_label) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = class_label), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class_label FROM {_NON_NULL_PREDICTIONS})
    GROUP BY run_name, data_split, class_label)
SELECT run_name, data_split, 'class' AS row_kind, class_label, p AS class_precision,
    r AS class_recall, f AS f1, support
FROM classes
UNION ALL
SELECT run_name, data_split, 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_name, data_split
UNION ALL
SELECT run_name, data_split, 'weighted', '', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY run_name, data_split
UNION ALL
SELECT run_name, data_split, 'accuracy', '', avg((actual = predicted)::DOUBLE) AS a, a, a, count(*)
FROM {_NON_NULL_PREDICTIONS} GROUP BY run_name, data_split"""


def _roc_curve_sql(keys: str) -> str:
    return f"""
    WITH steps AS (
        SELECT {keys}, probability AS threshold, count(*) FILTER (is_positive) AS p,
            count(*) FILTER (NOT is_positive) AS n
        FROM {_ONE_VS_REST_CASES} GROUP BY ALL),
    kept AS (
        SELECT {keys}, threshold, sum(n) OVER down AS fp, sum(p) OVER down AS tp
        FROM steps WINDOW down AS (PARTITION BY {keys} ORDER BY threshold DESC)
        QUALIFY row_number() OVER down = 1 OR [p, n] IS DISTINCT FROM lead([p, n]) OVER down
        UNION ALL
        SELECT DISTINCT {keys}, NULL, 0, 0 FROM steps)
    SELECT {keys}, row_number() OVER (curve ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
        threshold, fp::BIGINT AS false_positives, tp::BIGINT AS true_positives,
        fp / nullif(max(fp) OVER curve, 0) AS fpr, tp / nullif(max(tp) OVER curve, 0) AS tpr
    FROM kept WINDOW curve AS (PARTITION BY {keys})"""


CLASS_ROC_CURVES = _roc_curve_sql("run_name, data_split, class_label")
POOLED_ROC_CURVES = _roc_curve_sql("run_name, data_split")


def _roc_auc_sql(keys: str) -> str:
    """Build a subquery that computes ROC AUC from the positives' mid-rank sum (Mann-Whitney U)."""
    return f"""(
    SELECT {keys}, count(*) FILTER (is_positive) AS positives, count(*) - positives AS negatives,
        (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
        FROM {_ONE_VS_REST_CASES} WINDOW up AS (PARTITION BY {keys} ORDER BY probability))
    GROUP BY {keys})"""


CLASS_ROC_AREAS = f"SELECT * FROM {_roc_auc_sql('run_name, data_split, class_label')}"

ROC_AREAS = f"""
WITH classes AS ({CLASS_ROC_AREAS})
SELECT run_name, data_split, 'class' AS row_kind, class_label, auc FROM classes
UNION ALL
SELECT run_name, data_split, 'macro', '', if(count(auc) = count(*), avg(auc), NULL)
FROM classes GROUP BY run_name, data_split
UNION ALL
SELECT run_name, data_split, 'micro', '', auc FROM {_roc_auc_sql("run_name, data_split")}"""

RUNS_RANKED_BY_FOLDS = f"""
WITH recalls AS (
    SELECT run_name, fold, avg((actual = predicted)::DOUBLE) AS recall, min(prediction_id) AS id
    FROM {_NON_NULL_PREDICTIONS} WHERE data_split = 'test' GROUP BY run_name, fold, actual),
folds AS (SELECT run_name, avg(recall) AS score, min(id) AS id FROM recalls GROUP BY run_name, fold)
SELECT run_name, split_part(run_name, '_', 1) AS model_family, count(*) AS fold_count,
    avg(score) AS mean_score,
    row_number() OVER (
        PARTITION BY model_family ORDER BY round(avg(score), 9) DESC, min(id))::INTEGER AS place
FROM folds GROUP BY run_name"""
