"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from proportia import study

_LINE_FIELDS = "line_id bigint, source_file string, line_no int, line_text string"
_PREDICTION_LOG_FIELDS = (
    "prediction_id bigint, run_name string, fold int, data_split string"
)

# Fields of a photo measurement record, in CSV column order.
MEASUREMENT_FIELDS = ", ".join(
    [f"{name} string" for name in study.TEXT_COLUMNS]
    + [f"{name} double" for name in study.NUMERIC_COLUMNS]
)

LANDMARKS_TYPE = "array<struct<x: double, y: double>>"

TABLE_SCHEMAS = {
    "measurements": f"row_id bigint, {MEASUREMENT_FIELDS}",
    "survey_responses": (
        "response_id bigint, start_time string, completion_time string, email string,"
        " name string, photo_url string, race string, gender string"
    ),
    "photo_files": "file_path string, modified_at timestamp_ntz, file_size bigint, content binary",
    "face_meshes": (
        "scan_id bigint, file_path string, scanned_at timestamp_ntz, decoded boolean,"
        f" width int, height int, landmarks {LANDMARKS_TYPE}"
    ),
    "survey_lines": _LINE_FIELDS,
    "measurement_lines": _LINE_FIELDS,
    "class_predictions": (
        f"{_PREDICTION_LOG_FIELDS}, actual string, predicted string,"
        " probabilities array<struct<class_label: string, probability: double>>"
    ),
    "score_predictions": f"{_PREDICTION_LOG_FIELDS}, actual double, predicted double",
    "model_weights": (
        "model_name string, model_kind string, outcome string, feature string,"
        " feature_mean double, feature_scale double, coefficient double"
    ),
    "cluster_centres": "k int, cluster_no int, face_z double, eye_z double, mouth_nose_z double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required_ddl: str) -> None:
    """Raise `SchemaMismatchError` listing every required column that is missing or mistyped."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(required_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
