"""DuckDB reference SQL for the jobs in `photos`."""

from proportia.plans.common_sql import (
    NUMERIC_COLUMNS,
    expand_template,
    finite_or_null,
    stem,
)
from proportia.plans.people_sql import SURVEY_PEOPLE
from proportia.study import LANDMARK_PAIRS


def _distance_sql(start: int, end: int) -> str:
    dx_squared, dy_squared = (
        f"pow(landmarks[{start + 1}].{axis} * {dimension} - landmarks[{end + 1}].{axis} * {dimension}, 2)"
        for axis, dimension in (("x", "width"), ("y", "height"))
    )
    return finite_or_null(f"sqrt({dx_squared} + {dy_squared})")


_DISTANCES = f"""(
    SELECT DISTINCT scan_id, file_path, decoded,
        {", ".join(f"{_distance_sql(*pair)} AS {name}" for name, pair in LANDMARK_PAIRS.items())}
    FROM face_meshes)"""

MEASURED_SCANS = f"""(
    SELECT scan_id, file_path, status, {expand_template("if(status = 'Success', #, NULL) AS #", NUMERIC_COLUMNS)}
    FROM (
        SELECT *, face_height / nullif(face_width, 0) AS face_ratio,
            mouth_width / nullif(nose_width, 0) AS mouth_nose_ratio,
            pupils / nullif((first_eye + second_eye) / 2, 0) AS eye_ratio,
            100 - 50 * (abs(face_ratio - 1.618) + abs(mouth_nose_ratio - 1.618)) / 1.618
                AS golden_score,
            CASE WHEN NOT decoded THEN 'Corrupt File'
                WHEN golden_score + eye_ratio IS NULL THEN 'No Face Detected'
                ELSE 'Success' END AS status
        FROM {_DISTANCES}))"""

IMAGE_FILES = f"""
SELECT file_path, string_split(file_path, '/')[-1] AS filename, {stem("filename")} AS stem,
    string_split(filename, '.')[-1] AS extension, file_size
FROM (SELECT file_path, file_size FROM photo_files)
WHERE filename LIKE '%.%' AND filename NOT LIKE '.%'
    AND lower(extension) IN ('jpg', 'jpeg', 'png', 'bmp', 'tiff', 'webp')
    AND extension IN (lower(extension), upper(extension))"""

BUILT_MEASUREMENTS = f"""
SELECT file_path, filename, coalesce(name, 'Unknown') AS name,
    {expand_template("coalesce(#, '') AS #", ("email", "race", "gender"))},
    coalesce(status, 'No Face Detected') AS status, {expand_template("#", NUMERIC_COLUMNS)}
FROM ({IMAGE_FILES})
LEFT JOIN ({SURVEY_PEOPLE}) ON contains(lower(stem), lower(name))
LEFT JOIN {MEASURED_SCANS} USING (file_path)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY first_response_id, scan_id DESC) = 1"""

LANDMARK_DISTANCES = f"""
SELECT scan_id, measure_name, pixels
FROM {_DISTANCES} UNPIVOT INCLUDE NULLS (pixels FOR measure_name IN ({", ".join(LANDMARK_PAIRS)}))
WHERE decoded"""

PENDING_PHOTOS = f"""
SELECT file_path, if(count(scan_id) = 0, 'new', 'changed') AS reason, max(scan_id) AS last_scan_id
FROM photo_files SEMI JOIN ({IMAGE_FILES}) USING (file_path) LEFT JOIN face_meshes USING (file_path)
GROUP BY file_path HAVING count(*) FILTER (scanned_at >= modified_at) = 0"""
