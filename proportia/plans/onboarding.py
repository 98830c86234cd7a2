"""Jobs that bootstrap a data directory from raw photos or a CSV of existing measurements.

Both jobs create the `measurements` table used by the analyses, with `row_id` starting at 1, and
fail if the table already exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from proportia import study
from proportia.operators.cleaning import cast_columns, rename_columns
from proportia.plans.people import ANSWER_DEFAULTS
from proportia.plans.photos import assemble_measurements
from proportia.runtime import create_small_df
from proportia.sources import images
from proportia.sources.csv_files import scan_csv
from proportia.sources.deliveries import SURVEY_LAYOUT
from proportia.sources.filesystem import exists
from proportia.sources.folders import scan_image_folder, with_content
from proportia.sources.schemas import TABLE_SCHEMAS
from proportia.sources.store import publish
from proportia.sources.tables import read_measurements, table_path

_RESPONSE_COLUMN_TYPES = {"response_id": "bigint"} | dict.fromkeys(
    ("name", *ANSWER_DEFAULTS), "string"
)


def _create_measurements_table(
    spark: SparkSession, data_dir: str, measurements: DataFrame
) -> DataFrame:
    output_df = measurements.select(
        study.KEY_COLUMN, *study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS
    )
    output_df.write.parquet(table_path(data_dir, "measurements"), mode="errorifexists")
    return read_measurements(spark, data_dir)


def _read_survey_export(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a survey CSV export, allowing extra columns. Return an empty DataFrame if absent."""
    if path is None or not exists(spark, path):
        return create_small_df(spark, [], TABLE_SCHEMAS["survey_responses"])
    column_mapping = {
        field.header: field.name
        for field in SURVEY_LAYOUT
        if field.name in _RESPONSE_COLUMN_TYPES
    }
    return cast_columns(
        rename_columns(scan_csv(spark, path), column_mapping), _RESPONSE_COLUMN_TYPES
    )


def measure_folder(
    spark: SparkSession,
    data_dir: str,
    photos: str,
    survey_csv: str | None = None,
    reader_factory: images.ReaderFactory = images.face_mesh_reader,
) -> DataFrame:
    """Detect and measure the face in every photo under `photos`, assigning IDs in path order."""
    files = scan_image_folder(spark, photos).select("file_path")
    scans = images.decode_images(with_content(files, photos), reader_factory)
    responses = _read_survey_export(spark, survey_csv)
    measurements = assemble_measurements(
        files, scans.withColumn("scan_id", lit(1)), responses
    )
    return _create_measurements_table(
        spark,
        data_dir,
        measurements.withColumn(study.KEY_COLUMN, col(study.KEY_COLUMN) + 1),
    )


def import_measurements(spark: SparkSession, data_dir: str, csv: str) -> DataFrame:
    """Import measurements from CSV files with the standard 14 columns, preserving row order.

    Rows with malformed numeric values are written as strings to the `import_quarantine` table in
    the data directory, with the reason in the `problem` column.
    """
    string_schema = ", ".join(
        f"{name} string" for name in (*study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS)
    )
    parse_errors = [
        when(
            isnotnull(name) & col(name).try_cast("double").isNull(), f"malformed {name}"
        )
        for name in study.NUMERIC_COLUMNS
    ]
    raw_df = scan_csv(spark, csv, string_schema, row_number=study.KEY_COLUMN)
    raw_df = raw_df.withColumn("problem", coalesce(*parse_errors))
    valid_df = cast_columns(
        raw_df.filter("problem IS NULL"), dict.fromkeys(study.NUMERIC_COLUMNS, "double")
    )
    measurements = _create_measurements_table(spark, data_dir, valid_df)
    publish(raw_df.filter("problem IS NOT NULL"), f"{data_dir}/import_quarantine")
    return measurements
