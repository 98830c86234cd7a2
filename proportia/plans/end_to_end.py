"""End-to-end jobs that write a measurements table from raw inputs and then analyse it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by, struct

from proportia import study
from proportia.operators.binning import bin_code, bin_label, quantile_edges
from proportia.plans.categories import build_distribution_table, filter_usable_rows
from proportia.plans.exploration import cohort_summary
from proportia.plans.ingest import upsert_measurements
from proportia.plans.photos import PHOTO_INPUT_TABLES, build_measurements_from
from proportia.plans.regression import regression_tables, ridge_tables
from proportia.runtime import run_concurrently
from proportia.sources.store import Outputs
from proportia.sources.tables import locate_table, read_measurements

_NUM_BINS = 5


def run_study(
    spark: SparkSession,
    photos_path: str,
    scans_path: str,
    survey_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run `study_from_photos` with a separate path for each input."""
    outputs = Outputs(spark, output_dir, "study_from_photos")
    measurements_with_paths = build_measurements_from(
        spark, photos_path, scans_path, survey_path, outputs.folder
    )
    measurements = read_measurements(spark, outputs.folder)
    distribution, regression, edges = run_concurrently(
        spark,
        lambda: build_distribution_table(measurements),
        lambda: regression_tables(measurements)["report"],
        lambda: quantile_edges(
            filter_usable_rows(measurements), study.SCORE_COLUMN, [_NUM_BINS]
        )[_NUM_BINS],
    )
    first_photo = min_by(
        struct(study.KEY_COLUMN, "file_path", study.SCORE_COLUMN), study.KEY_COLUMN
    ).alias("first")
    category = bin_label(
        bin_code(study.SCORE_COLUMN, edges), study.DASHBOARD_LABELS[_NUM_BINS]
    )
    person_bins = (
        filter_usable_rows(measurements_with_paths)
        .groupBy("name")
        .agg(first_photo, count("*").alias("photos"))
        .select(
            "name",
            f"first.{study.KEY_COLUMN}",
            "first.file_path",
            "photos",
            f"first.{study.SCORE_COLUMN}",
        )
        .withColumn("category", category)
    )
    tables = {
        "cohort_profile": cohort_summary(measurements),
        "score_distribution": distribution,
        "regression_report": regression,
        "person_bins": person_bins,
    }
    return outputs.write_all(tables)["person_bins"]


def study_from_photos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure all photos, analyse the stored measurements, and return each person's score bin.

    Each person is represented by their first usable photo. Writes the `build_measurements` outputs,
    plus `cohort_profile`, `score_distribution`, `regression_report` and `person_bins`.
    """
    input_paths = [locate_table(spark, data_dir, table) for table in PHOTO_INPUT_TABLES]
    return run_study(spark, *input_paths, output_dir)


def refit_after_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered measurement files, then tune, fit and evaluate the ridge model.

    Writes the `upsert_measurements` outputs, new `model_weights` and the returned `ridge_report`.
    """
    outputs = Outputs(spark, output_dir, "refit_after_delivery")
    upsert_measurements(spark, data_dir, outputs.folder)
    return outputs.write_all(ridge_tables(read_measurements(spark, outputs.folder)))[
        "ridge_report"
    ]
