"""DuckDB reference queries for the jobs in `clusters` that use stored centroids."""

from proportia.plans.common_sql import (
    RATIO_COLUMNS,
    box_stats_sql,
    select_complete_rows,
    expand_template,
    label,
    scale,
)

_SCALING_STATS = expand_template(
    f"avg(#) AS mean_#, {scale('#')} AS scale_#", RATIO_COLUMNS
)

_NEAREST_CENTROIDS = f"""(
    SELECT row_id, k, cluster_no, sqrt(
        pow((face_ratio - mean_face_ratio) / scale_face_ratio - face_z, 2)
        + pow((eye_ratio - mean_eye_ratio) / scale_eye_ratio - eye_z, 2)
        + pow((mouth_nose_ratio - mean_mouth_nose_ratio) / scale_mouth_nose_ratio - mouth_nose_z, 2)
    ) AS distance
    FROM {select_complete_rows(*RATIO_COLUMNS)}, cluster_centres, (SELECT {_SCALING_STATS} FROM {select_complete_rows(*RATIO_COLUMNS)})
    QUALIFY row_number() OVER (PARTITION BY row_id, k ORDER BY distance, cluster_no) = 1)"""

STORED_CLUSTER_ASSIGNMENTS = f"""
SELECT row_id, k, cluster_no, distance
FROM (SELECT DISTINCT row_id, k FROM measurements, cluster_centres)
LEFT JOIN {_NEAREST_CENTROIDS} USING (row_id, k)"""

SCORE_BOX_BY_CLUSTER = box_stats_sql(
    f"""(
    SELECT cluster_no, golden_score, unnest(['', lower({label("gender")})]) AS gender
    FROM measurements JOIN {_NEAREST_CENTROIDS} USING (row_id) WHERE k = 2)""",
    "cluster_no, gender",
    "least(greatest(n * # - 0.5, 0), n - 1)",
)

SILHOUETTE_BY_ROW = f"""
WITH members AS MATERIALIZED (
    SELECT row_id, cluster_no, {expand_template("#", RATIO_COLUMNS)}
    FROM measurements JOIN {_NEAREST_CENTROIDS} USING (row_id) WHERE k = 3),
means AS (
    SELECT one.row_id, one.cluster_no, one.cluster_no = other.cluster_no AS is_own,
        avg(sqrt({expand_template("pow(one.# - other.#, 2)", RATIO_COLUMNS, " + ")}))
            FILTER (one.row_id <> other.row_id) AS mean
    FROM members AS one, members AS other GROUP BY one.row_id, one.cluster_no, other.cluster_no)
SELECT row_id, cluster_no,
    if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM (
    SELECT row_id, cluster_no, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
    FROM means GROUP BY ALL)"""
