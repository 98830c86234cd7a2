"""DuckDB reference queries for the streaming jobs' expected output once all rows have arrived."""

from proportia.plans.common_sql import SCORED_ROWS, trim
from proportia.plans.people_sql import SURVEY_PEOPLE
from proportia.plans.photos_sql import MEASURED_SCANS
from proportia.plans.scoring_sql import LOGISTIC_SCORES

CURRENT_PEOPLE = f"SELECT * EXCLUDE (responses) FROM ({SURVEY_PEOPLE})"

FACE_SCORES = f"""
SELECT scan_id, file_path, status, face_ratio, mouth_nose_ratio, eye_ratio, golden_score
FROM {MEASURED_SCANS}"""

DAILY_SCANS = """
SELECT scanned_at::DATE AS scan_day, count(DISTINCT scan_id) AS scans,
    count(DISTINCT scan_id) FILTER (NOT decoded) AS undecoded,
    count(DISTINCT scan_id) FILTER (decoded AND coalesce(len(landmarks), 0) = 0) AS without_face,
    count(DISTINCT scan_id) FILTER (decoded AND len(landmarks) > 0) AS with_face
FROM face_meshes GROUP BY scan_day"""

SCORE_BY_GROUP = f"""
SELECT coalesce({trim("race")}, '') AS race, coalesce(lower({trim("gender")}), '') AS gender,
    count(*) AS row_count, avg(golden_score) AS mean_score,
    stddev_samp(golden_score) / sqrt(count(*)) AS std_error, min(golden_score) AS min_score,
    max(golden_score) AS max_score
FROM {SCORED_ROWS} GROUP BY 1, 2"""

CLASSIFIED_PHOTOS = f"""
SELECT row_id, model_name, outcome AS predicted, probability
FROM (
    SELECT DISTINCT row_id, model_name FROM measurements, model_weights
    WHERE model_kind = 'logistic')
LEFT JOIN (SELECT * FROM ({LOGISTIC_SCORES}) WHERE is_predicted) USING (row_id, model_name)"""

CLASS_RECALL = """
SELECT run_name, data_split, actual, count(predicted) AS answered,
    count(*) - answered AS unanswered, count(*) FILTER (predicted = actual) AS correct,
    correct / nullif(answered, 0) AS class_recall
FROM class_predictions WHERE actual NOTNULL GROUP BY run_name, data_split, actual"""
