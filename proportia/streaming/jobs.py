"""Incrementally update the people, measurement and monitoring tables as input files arrive.

Each job processes all available data, stops and returns its output table, stored as Parquet in
`<output_dir>/rows`. Rerun it with the same `output_dir` to process newly arrived files. No job uses
a watermark, because late data must always be included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, expr, isnotnull, try_divide

from proportia import study
from proportia.operators.cleaning import drop_missing
from proportia.operators.counting import grouped_counts
from proportia.operators.distributions import standard_error
from proportia.plans.exploration import normalize_groups
from proportia.plans.people import get_latest_responses
from proportia.plans.photos import measure_faces, compute_scan_distances
from proportia.plans.scoring import classify, read_classifiers
from proportia.sources.store import Outputs
from proportia.sources.tables import stream_table
from proportia.streaming.deduplication import deduplicate_by_key
from proportia.streaming.sinks import append_rows, upsert_rows


def stream_survey_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each person's response with the highest `response_id`, regardless of arrival order."""
    people_df = get_latest_responses(
        stream_table(spark, data_dir, "survey_responses"), "response_id"
    )
    return upsert_rows(
        people_df, ["name"], Outputs(spark, output_dir, "stream_survey_people")
    )


def stream_face_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the status, ratios and score of each landmark scan, deduplicated by `scan_id`."""
    scans_df = compute_scan_distances(stream_table(spark, data_dir, "face_meshes"))
    scores_df = measure_faces(deduplicate_by_key(scans_df, "scan_id")).select(
        "scan_id", "file_path", "status", *study.RATIO_COLUMNS, study.SCORE_COLUMN
    )
    return append_rows(scores_df, Outputs(spark, output_dir, "stream_face_scores"))


def stream_daily_scans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of detector scans and failures, including late-arriving scans."""
    scans_df = stream_table(spark, data_dir, "face_meshes").selectExpr(
        "scan_id",
        "date(scanned_at) AS scan_day",
        "decoded",
        "coalesce(array_size(landmarks), 0) > 0 AS has_face",
    )
    daily_counts_df = (
        deduplicate_by_key(scans_df, "scan_id")
        .groupBy("scan_day")
        .agg(
            expr("count(*) AS scans"),
            expr("count_if(NOT decoded) AS undecoded"),
            expr("count_if(decoded AND NOT has_face) AS without_face"),
            expr("count_if(decoded AND has_face) AS with_face"),
        )
    )
    return upsert_rows(
        daily_counts_df, ["scan_day"], Outputs(spark, output_dir, "stream_daily_scans")
    )


def stream_score_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running score statistics by race and gender."""
    scored_df = drop_missing(
        stream_table(spark, data_dir, "measurements"), [study.SCORE_COLUMN]
    )
    score = col(study.SCORE_COLUMN)
    group_stats_df = grouped_counts(
        normalize_groups(scored_df).fillna("", study.GROUP_COLUMNS),
        study.GROUP_COLUMNS,
        avg(score).alias("mean_score"),
        standard_error(score).alias("std_error"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
    return upsert_rows(
        group_stats_df,
        study.GROUP_COLUMNS,
        Outputs(spark, output_dir, "stream_score_by_group"),
    )


def stream_classify_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Predict the most probable class of each new measurement with every stored logistic model."""
    models = read_classifiers(spark, models_dir or data_dir)
    predictions_df = classify(
        stream_table(spark, data_dir, "measurements"), *models
    ).select(
        study.KEY_COLUMN,
        "model_name",
        "predicted",
        array_max("probabilities.probability").alias("probability"),
    )
    return append_rows(
        predictions_df, Outputs(spark, output_dir, "stream_classify_photos")
    )


def stream_class_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-class prediction counts and recall for each classifier run and data split."""
    keys = ["run_name", "data_split", "actual"]
    recall_df = (
        stream_table(spark, data_dir, "class_predictions")
        .filter(isnotnull("actual"))
        .groupBy(*keys)
        .agg(
            expr("count(predicted) AS answered"),
            expr("count_if(predicted IS NULL) AS unanswered"),
            expr("count_if(predicted = actual) AS correct"),
        )
        .withColumn("class_recall", try_divide("correct", "answered"))
    )
    return upsert_rows(
        recall_df, keys, Outputs(spark, output_dir, "stream_class_recall")
    )
