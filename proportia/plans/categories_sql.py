"""DuckDB reference queries for the jobs in `categories`."""

from proportia.plans.common_sql import (
    CATEGORIES,
    TERTILE_ROWS,
    USABLE_ROWS,
    edges,
    finite_or_null,
    score_bin,
)

_BINNED_ROWS = (
    f"(SELECT *, {score_bin(USABLE_ROWS, 5, '<=')} AS bin_no FROM {USABLE_ROWS})"
)

SIZE_FREE_RATIOS = f"""
    {finite_or_null("face_height")} / nullif(face_width, 0) AS face_ratio,
    {finite_or_null("nose_width")} / nullif(face_width, 0) AS nose_to_face_ratio,
    {finite_or_null("mouth_width")} / nullif(face_width, 0) AS mouth_to_face_ratio"""

SCORE_DISTRIBUTION = f"""
SELECT bin_no, {CATEGORIES}[bin_no + 1] AS category, cuts[bin_no] AS lower_edge,
    cuts[bin_no + 1] AS upper_edge, count(row_id) AS row_count, count(row_id) / n AS share,
    min(golden_score) AS min_score, avg(golden_score) AS mean_score, max(golden_score) AS max_score
FROM (
    SELECT unnest([0, 1, 2, 3, 4]) AS bin_no, {edges(USABLE_ROWS, 5)} AS cuts,
        (SELECT count(*) FROM {USABLE_ROWS}) AS n)
LEFT JOIN {_BINNED_ROWS} USING (bin_no)
WHERE n > 0 GROUP BY bin_no, cuts, n"""

CATEGORIZED_SCORES = f"""
SELECT row_id, {SIZE_FREE_RATIOS}, {CATEGORIES}[bin_no + 1] AS category FROM {_BINNED_ROWS}"""

SCORE_TERTILES = (
    f"SELECT row_id, tertile FROM measurements LEFT JOIN {TERTILE_ROWS} USING (row_id)"
)

PERSON_SCORE_BINS = f"""
SELECT name, row_id,
    ['Close', 'Moderate', 'Far'][{score_bin(USABLE_ROWS, 3)} + 1] AS label_3,
    ['Very Close', 'Close', 'Moderate', 'Far'][{score_bin(USABLE_ROWS, 4)} + 1] AS label_4,
    ['Very Close', 'Close', 'Moderate', 'Far', 'Very Far'][{score_bin(USABLE_ROWS, 5)} + 1] AS label_5
FROM {USABLE_ROWS} WHERE name IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY name)"""

PERSON_CHOICES = (
    f"SELECT DISTINCT name FROM {USABLE_ROWS} WHERE name IS NOT NULL ORDER BY name"
)
