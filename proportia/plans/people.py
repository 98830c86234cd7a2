"""Jobs that deduplicate survey responses and match respondent names to photo file names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from proportia import study
from proportia.functions.numeric import finite_or_null
from proportia.functions.text import file_name, file_stem, normalize_text
from proportia.operators.cleaning import fill_defaults, filter_valid_keys
from proportia.operators.matching import find_substring_matches
from proportia.operators.reshaping import latest_per_key
from proportia.runtime import ensure_min_partitions
from proportia.sources.tables import read_measurements, read_table

# Default values for missing survey answers.
ANSWER_DEFAULTS = {"email": "", "race": study.UNKNOWN, "gender": study.UNKNOWN}


def get_latest_responses(
    responses: DataFrame, order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest response for each trimmed name, as determined by `order_by`."""
    answer_cols = [normalize_text(name).alias(name) for name in ANSWER_DEFAULTS]
    valid_df = filter_valid_keys(responses, "name").select(
        order_by, "name", *answer_cols
    )
    return latest_per_key(
        fill_defaults(valid_df, ANSWER_DEFAULTS), "name", order_by, *extra_aggs
    )


def _read_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed name with its `first_response_id`, used as the name match priority."""
    valid_df = filter_valid_keys(
        read_table(spark, data_dir, "survey_responses"), "name"
    )
    return valid_df.groupBy("name").agg(F.min("response_id").alias("first_response_id"))


def survey_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's latest answers, first and last response IDs, and response count."""
    responses = read_table(spark, data_dir, "survey_responses")
    return get_latest_responses(
        responses, "response_id", count_distinct("response_id").alias("responses")
    )


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return photo counts and mean score per respondent, to identify who still needs a photo."""
    photo_stats = (
        read_measurements(spark, data_dir)
        .groupBy(normalize_text("name").alias("name"))
        .agg(
            count("*").alias("photos"),
            count_if(col("status") == study.STATUS_SUCCESS).alias("successes"),
            avg(finite_or_null(study.SCORE_COLUMN)).alias("mean_score"),
        )
    )
    respondents = _read_respondents(spark, data_dir).select("name")
    return respondents.join(photo_stats, "name", "left").fillna(
        0, ["photos", "successes"]
    )


def match_photo_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all respondents matching each file name, flagging the earliest as `is_credited`."""
    files = ensure_min_partitions(
        read_table(spark, data_dir, "photo_files").select("file_path")
    )
    stems = files.withColumn("stem", file_stem(file_name("file_path")))
    matches = find_substring_matches(
        stems, _read_respondents(spark, data_dir), "file_path", "stem", "name"
    )
    sorted_candidates = sort_array(collect_set(struct("first_response_id", "name")))
    return (
        matches.groupBy("file_path")
        .agg(sorted_candidates.alias("people"))
        .select("file_path", posexplode("people"))
        .selectExpr(
            "file_path", "col.name", "col.first_response_id", "pos = 0 AS is_credited"
        )
    )


def audit_stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements whose stored name differs from the current match on their file name."""
    measurements = ensure_min_partitions(
        read_measurements(spark, data_dir).select(study.KEY_COLUMN, "filename", "name")
    )
    stems = measurements.withColumn("stem", file_stem("filename"))
    matches = find_substring_matches(
        stems, _read_respondents(spark, data_dir), study.KEY_COLUMN, "stem", "name"
    )
    # Each row has few matches, so shuffling raw matches moves less data than partial aggregates.
    grouped_matches = matches.repartition(study.KEY_COLUMN).groupBy(study.KEY_COLUMN)
    best_matches = grouped_matches.agg(
        min_by("name", "first_response_id").alias("matched_name"),
        size(collect_set("name")).cast("long").alias("candidates"),
    )
    return (
        measurements.select(
            study.KEY_COLUMN, normalize_text("name").alias("stored_name")
        )
        .join(best_matches, study.KEY_COLUMN, "left")
        .fillna({"matched_name": study.UNKNOWN, "candidates": 0})
        .filter("stored_name IS DISTINCT FROM matched_name")
    )
