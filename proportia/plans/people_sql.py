"""DuckDB reference SQL for the jobs in `people`."""

from proportia.plans.common_sql import finite_or_null, stem, trim


def answers(responses: str) -> str:
    """Build a subquery of responses with a valid name, trimming values and filling defaults."""
    return f"""(
    SELECT * REPLACE (
        {trim("name")} AS name,
        coalesce({trim("email")}, '') AS email,
        coalesce({trim("race")}, 'Unknown') AS race,
        coalesce({trim("gender")}, 'Unknown') AS gender)
    FROM {responses} AS given WHERE lower({trim("given.name")}) NOT IN ('', 'nan'))"""


SURVEY_PEOPLE = f"""
SELECT name, arg_max(email, response_id) AS email, arg_max(race, response_id) AS race,
    arg_max(gender, response_id) AS gender, min(response_id) AS first_response_id,
    max(response_id) AS last_response_id, count(DISTINCT response_id) AS responses
FROM {answers("survey_responses")} GROUP BY name"""

SURVEY_COVERAGE = f"""
SELECT p.name, count(row_id) AS photos, count(*) FILTER (status = 'Success') AS successes,
    avg({finite_or_null("golden_score")}) AS mean_score
FROM ({SURVEY_PEOPLE}) AS p LEFT JOIN measurements AS m ON {trim("m.name")} = p.name
GROUP BY p.name"""

PHOTO_NAME_MATCHES = f"""
SELECT file_path, name, first_response_id,
    first_response_id = min(first_response_id) OVER (PARTITION BY file_path) AS is_credited
FROM (
    SELECT file_path, lower({stem("string_split(file_path, '/')[-1]")}) AS stem FROM photo_files)
JOIN (SELECT *, lower(name) AS needle FROM ({SURVEY_PEOPLE})) ON contains(stem, needle)"""

STORED_NAME_AUDIT = f"""
SELECT row_id, stored_name,
    coalesce(arg_min(name, first_response_id), 'Unknown') AS matched_name, count(name) AS candidates
FROM (
    SELECT row_id, {trim("name")} AS stored_name, lower({stem("filename")}) AS stem
    FROM measurements)
LEFT JOIN (SELECT *, lower(name) AS needle FROM ({SURVEY_PEOPLE})) ON contains(stem, needle)
GROUP BY row_id, stored_name HAVING stored_name IS DISTINCT FROM matched_name"""
