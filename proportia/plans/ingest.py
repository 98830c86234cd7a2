"""Jobs that load CSV deliveries, upsert them into the stored tables, and export CSV."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, zeroifnull

from proportia import study
from proportia.operators.cleaning import nullify_non_finite
from proportia.operators.joins import Lookup
from proportia.operators.ordering import with_row_numbers
from proportia.operators.reshaping import latest_per_key, union_rows
from proportia.plans.people import ANSWER_DEFAULTS, get_latest_responses
from proportia.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    ensure_min_partitions,
)
from proportia.sources import deliveries
from proportia.sources.csv_files import read_written_csv, write_csv
from proportia.sources.deliveries import MEASUREMENT_LAYOUT, SURVEY_LAYOUT, Layout
from proportia.sources.store import Outputs
from proportia.sources.tables import read_measurements, read_table

log = logging.getLogger(__name__)

_MEASUREMENT_COLUMNS = (*study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS)

# `filename` is the merge key, so a line without one cannot be merged.
_MERGEABLE_LAYOUT = tuple(
    replace(field, required=field.name == "filename") for field in MEASUREMENT_LAYOUT
)


def _parse_delivery(
    lines: DataFrame, layout: Layout
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Parse a delivery once and return the parsed lines and the data quality tables."""
    invalid_header_count = count_if(~col("is_expected"))
    parsed, (header_checks, header_metrics) = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            deliveries.parse_lines(ensure_min_partitions(lines), layout)
        ),
        lambda: materialize_with_metrics(
            deliveries.check_headers(lines, layout), wrong=invalid_header_count
        ),
    )
    if header_metrics["wrong"]:
        log.warning(
            "%d files lack the expected header and are read by position",
            header_metrics["wrong"],
        )
    return parsed, {
        "quarantine": deliveries.select_quarantined_lines(parsed),
        "header_checks": header_checks,
    }


def _flag_valid_lines(parsed: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    is_valid = isnull("problem")
    values = [when(is_valid, col(name)).alias(name) for name in fields]
    return parsed.select("line_id", is_valid.alias("is_valid"), *values)


def load_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered survey files with standard column names and flag each line's validity.

    Writes valid lines to `responses` and invalid lines to `quarantine`, plus `header_checks`. All
    three tables are empty if no files were delivered.
    """
    lines = read_table(spark, data_dir, "survey_lines", missing_ok=True)
    parsed, quality_tables = _parse_delivery(lines, SURVEY_LAYOUT)
    tables = {"responses": deliveries.select_valid_records(parsed), **quality_tables}
    Outputs(spark, output_dir, "load_survey_csv").write_all(tables)
    return _flag_valid_lines(parsed, ("response_id", "email", "name", "race", "gender"))


def load_measurements_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered measurement files into typed rows and flag each line's validity.

    Writes valid lines to `measurements` for downstream analysis, with `line_id` renamed to
    `row_id`, and invalid lines to `quarantine`, plus `header_checks`.
    """
    parsed, quality_tables = _parse_delivery(
        read_table(spark, data_dir, "measurement_lines"), MEASUREMENT_LAYOUT
    )
    valid_df = deliveries.select_valid_records(parsed).withColumnRenamed(
        "line_id", study.KEY_COLUMN
    )
    tables = {"measurements": valid_df, **quality_tables}
    Outputs(spark, output_dir, "load_measurements_csv").write_all(tables)
    return _flag_valid_lines(parsed, _MEASUREMENT_COLUMNS)


def merge_people(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `existing`, each unique by name; `origin` records the merge action."""
    person_columns = ["name", *ANSWER_DEFAULTS]
    combined = union_rows(
        df.select(*person_columns, lit(is_delivered).alias("is_delivered"))
        for df, is_delivered in ((existing, False), (incoming, True))
    )
    origin = (
        when(col("first_is_delivered"), "inserted")
        .when(col("last_is_delivered"), "updated")
        .otherwise("kept")
    )
    return latest_per_key(combined, "name", "is_delivered").select(
        *person_columns, origin.alias("origin")
    )


def upsert_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered survey files into the people table, keeping each person's latest response.

    Writes `stored_people`, `quarantine` and `header_checks`, then the merged `people` table.
    """
    outputs = Outputs(spark, output_dir, "upsert_people")
    lines = read_table(spark, data_dir, "survey_lines", missing_ok=True)
    parsed, quality_tables = _parse_delivery(lines, SURVEY_LAYOUT)
    existing = get_latest_responses(
        read_table(spark, data_dir, "survey_responses"), "response_id"
    )
    existing = outputs.write_all({"stored_people": existing, **quality_tables})[
        "stored_people"
    ]
    incoming = get_latest_responses(deliveries.select_valid_records(parsed), "line_id")
    return outputs.write("people", merge_people(existing, incoming))


def merge_measurements(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest incoming row per `filename`, replacing all existing rows with that key.

    Both tables have a `source_id` column, which orders the incoming rows. The existing rows are
    not shuffled unless the incoming file names are too large to broadcast.
    """
    latest = latest_per_key(
        incoming.select("source_id", *_MEASUREMENT_COLUMNS), "filename", "source_id"
    )
    filename_lookup = Lookup(incoming.select("filename").distinct())
    unchanged = filename_lookup.join(existing, ["filename"], "left_anti").withColumn(
        "origin", lit("kept")
    )
    matched = filename_lookup.join(
        existing.select("filename", "source_id"), ["filename"], "left_semi"
    )
    updated_keys = matched.select("filename", lit("updated").alias("origin")).distinct()
    upserts = (
        latest.withColumnRenamed("last_source_id", "source_id")
        .join(updated_keys, "filename", "left")
        .fillna({"origin": "inserted"})
    )
    merged = union_rows([nullify_non_finite(unchanged, study.NUMERIC_COLUMNS), upserts])
    return merged.select("origin", "source_id", *_MEASUREMENT_COLUMNS)


def _assign_row_ids(merged: DataFrame, max_row_id: int) -> DataFrame:
    """Preserve the IDs of unchanged rows and number upserted rows in order after `max_row_id`."""
    is_unchanged = col("origin") == "kept"
    unchanged = merged.filter(is_unchanged).withColumn(
        study.KEY_COLUMN, col("source_id")
    )
    upserts = with_row_numbers(
        merged.filter(~is_unchanged), ["source_id"], study.KEY_COLUMN
    )
    combined = union_rows(
        [
            unchanged,
            upserts.withColumn(study.KEY_COLUMN, col(study.KEY_COLUMN) + max_row_id),
        ]
    )
    return combined.select(
        study.KEY_COLUMN, *_MEASUREMENT_COLUMNS, "origin", "source_id"
    )


def upsert_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered measurement files into the stored measurements, keyed on `filename`.

    Writes the merged `measurements` for downstream analysis, plus `quarantine` and `header_checks`.
    """
    parsed, quality_tables = _parse_delivery(
        read_table(spark, data_dir, "measurement_lines"), _MERGEABLE_LAYOUT
    )
    existing = read_measurements(spark, data_dir)
    merged = merge_measurements(
        existing.withColumnRenamed(study.KEY_COLUMN, "source_id"),
        deliveries.select_valid_records(parsed).withColumnRenamed(
            "line_id", "source_id"
        ),
    )
    merged = _assign_row_ids(
        merged, existing.agg(zeroifnull(F.max(study.KEY_COLUMN))).first()[0]
    )
    outputs = Outputs(spark, output_dir, "upsert_measurements")
    written = outputs.write_all({"measurements": merged, **quality_tables})[
        "measurements"
    ]
    return written.select("origin", "source_id", *_MEASUREMENT_COLUMNS)


def export_model_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw measurements to `model_dataset` as CSV, and read the files back."""
    measurements = read_measurements(spark, data_dir)
    path = Outputs(spark, output_dir, "export_model_dataset").path("model_dataset")
    write_csv(measurements, path)
    return read_written_csv(spark, path, measurements.schema)
