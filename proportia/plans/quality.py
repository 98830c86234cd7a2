"""Data quality checks for missing values, duplicates, failed detections and manual edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    isnotnull,
    least,
    size,
    when,
)

from proportia import study
from proportia.functions.geometry import proximity_score, ratio_features
from proportia.functions.numeric import finite_or_null
from proportia.functions.text import normalize_group_label
from proportia.operators.cleaning import nullify_non_finite
from proportia.operators.counting import crosstab_share, duplicate_keys, null_counts
from proportia.operators.reshaping import dedup_first
from proportia.sources.store import Outputs
from proportia.sources.tables import read_measurements

_FORMULA_TOLERANCE = 1e-6


def violations() -> Column:
    """Return an array of the names of the rules a measurement violates, empty if it is valid."""
    finite_count = size(
        array_compact(array(*map(finite_or_null, study.NUMERIC_COLUMNS)))
    )
    is_success = col("status") == study.STATUS_SUCCESS
    violation_conditions = {
        "missing_number": is_success & (finite_count < len(study.NUMERIC_COLUMNS)),
        "unexpected_number": ~is_success & (finite_count > 0),
        "size_not_positive": least(*map(finite_or_null, study.SIZE_COLUMNS)) <= 0,
    }
    expected_values = ratio_features(study.SCORED_RATIOS)
    expected_values[study.SCORE_COLUMN] = proximity_score(
        [finite_or_null(name) for name in study.SCORED_RATIOS]
    )
    for name, expected in expected_values.items():
        violation_conditions[name] = F.abs(
            finite_or_null(name) - expected
        ) > _FORMULA_TOLERANCE * F.abs(expected)
    return array_compact(
        array(
            *[when(condition, name) for name, condition in violation_conditions.items()]
        )
    )


def validate_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate measurements against their status and formulas, returning one row per violation.

    Publishes valid rows to `sound_rows` and invalid rows, with their violations, to `quarantine`.
    """
    validated_df = read_measurements(spark, data_dir).withColumn(
        "violations", violations()
    )
    is_valid = size("violations") == 0
    tables = {
        "sound_rows": validated_df.filter(is_valid).drop("violations"),
        "quarantine": validated_df.filter(~is_valid),
    }
    written_tables = Outputs(spark, output_dir, "validate_measurements").write_all(
        tables
    )
    return written_tables["quarantine"].select(
        study.KEY_COLUMN, explode("violations").alias("violation")
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unusable and usable values per column, to identify what needs imputation."""
    return null_counts(
        read_measurements(spark, data_dir),
        [*study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS],
    )


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that appear in more than one measurement, compared without normalisation."""
    return duplicate_keys(
        read_measurements(spark, data_dir).filter(isnotnull("name")),
        ["name"],
        count_distinct("filename").alias("filenames"),
        F.min(study.KEY_COLUMN).alias("first_row_id"),
        F.max(study.KEY_COLUMN).alias("last_row_id"),
    )


def first_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate measurements by name, keeping the first so frequent uploaders count once."""
    deduplicated_df = dedup_first(
        read_measurements(spark, data_dir), ["name"], study.KEY_COLUMN
    )
    return nullify_non_finite(deduplicated_df, study.NUMERIC_COLUMNS)


def status_share_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each detection status by race, to compare failure rates."""
    measurements = read_measurements(spark, data_dir).withColumn(
        "race", normalize_group_label("race")
    )
    return crosstab_share(measurements, "race", "status")
