"""DuckDB reference SQL for the jobs in `neighbours`, using brute-force pairwise distances."""

from proportia.plans.common_sql import (
    RATIO_COLUMNS,
    select_complete_rows,
    expand_template,
    holdout_split_sql,
    scale,
)
from proportia.plans.features_sql import NEIGHBOUR_FEATURES


def knn_sql(points_sql: str, key: str, k: int) -> str:
    """Build a query for the k nearest training rows of each test row.

    `points_sql` must return the `key`, `data_split` and `point` columns.
    """
    return f"""
    WITH points AS MATERIALIZED ({points_sql})
    SELECT {key}, place::INTEGER AS place, found.id AS neighbour_id, found.distance
    FROM (
        SELECT {key}, unnest(best) AS found, generate_subscripts(best, 1) AS place
        FROM (
            SELECT q.{key},
                min({{'distance': list_distance(q.point, t.point), 'id': t.{key}}}, {k}) AS best
            FROM points AS q, points AS t
            WHERE q.data_split = 'test' AND t.data_split = 'train' GROUP BY q.{key}))"""


NEAREST_NEIGHBOURS = knn_sql(
    f"""
    WITH split AS MATERIALIZED {holdout_split_sql(select_complete_rows(*RATIO_COLUMNS), 4)}
    SELECT row_id, data_split, [{expand_template("(# - mean_#) / scale_#", RATIO_COLUMNS)}] AS point
    FROM split, (
        SELECT {expand_template(f"avg(#) AS mean_#, {scale('#')} AS scale_#", RATIO_COLUMNS)}
        FROM split WHERE data_split = 'train')""",
    "row_id",
    5,
)

_FEATURE_VECTORS = """
    SELECT row_id, data_split,
        [coalesce(z, 0) FOR z IN [face_z, mouth_nose_z, eye_z]] || indicators::DOUBLE[] AS point
    FROM features"""

_VOTES = f"""
WITH features AS MATERIALIZED ({NEIGHBOUR_FEATURES}),
voters AS (
    SELECT found.row_id, place, tertile AS vote,
        if(min(distance) OVER (PARTITION BY found.row_id) = 0, (distance = 0)::DOUBLE, 1 / distance)
            AS weight
    FROM ({knn_sql(_FEATURE_VECTORS, "row_id", 10)}) AS found
    JOIN features ON features.row_id = neighbour_id)
SELECT row_id, k::INTEGER AS k, tertile AS actual, vote AS predicted
FROM voters JOIN range(2, 11) AS counts(k) ON place <= k JOIN features USING (row_id)
GROUP BY row_id, k, tertile, vote
QUALIFY row_number() OVER (PARTITION BY row_id, k ORDER BY sum(weight) DESC, vote) = 1"""

NEIGHBOUR_PREDICTIONS = f"SELECT row_id, actual, predicted FROM ({_VOTES}) WHERE k = 5"

ACCURACY_BY_NEIGHBOUR_COUNT = f"""
SELECT k, sum(n)::BIGINT AS test_rows, sum(hits) / sum(n) AS accuracy,
    avg(hits / n) AS balanced_accuracy
FROM (
    SELECT k, count(*) AS n, count(*) FILTER (actual = predicted) AS hits
    FROM ({_VOTES}) GROUP BY k, actual)
GROUP BY k"""
