"""Jobs that build the measurements table from uploaded photos and face detector scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, split, when

from proportia import study
from proportia.functions import geometry
from proportia.functions.columns import all_of
from proportia.functions.numeric import safe_divide
from proportia.operators.counting import grouped_counts
from proportia.operators.matching import substring_join
from proportia.operators.ordering import with_row_numbers
from proportia.operators.reshaping import latest_per_key, melt
from proportia.plans.people import get_latest_responses
from proportia.runtime import run_concurrently
from proportia.sources import images
from proportia.sources.csv_files import write_csv
from proportia.sources.store import Outputs
from proportia.sources.tables import locate_table, read_with_table_schema, read_table

PHOTO_INPUT_TABLES = ("photo_files", "face_meshes", "survey_responses")

# Default values for photos whose file name matches no respondent.
UNMATCHED_PERSON_DEFAULTS = {
    "name": study.UNKNOWN,
    "email": "",
    "race": "",
    "gender": "",
}


def compute_scan_distances(scans: DataFrame) -> DataFrame:
    """Reduce each scan's 478 landmarks to seven distances so the landmarks are never shuffled."""
    distances = scans.withColumns(geometry.landmark_distances())
    return distances.select("scan_id", "file_path", "decoded", *study.LANDMARK_PAIRS)


def measure_faces(distances: DataFrame) -> DataFrame:
    """Add `status` and the eight numeric columns, which are null unless extraction succeeded."""
    eye_ratio = safe_divide("pupils", (col("first_eye") + col("second_eye")) / 2)
    has_all_ratios = all_of(isnotnull(name) for name in study.RATIO_COLUMNS)
    is_success = col("status") == study.STATUS_SUCCESS
    return (
        distances.withColumns(geometry.ratio_features(study.SCORED_RATIOS))
        .withColumn("eye_ratio", eye_ratio)
        .withColumn(
            study.SCORE_COLUMN, geometry.proximity_score(list(study.SCORED_RATIOS))
        )
        .withColumn(
            "status", geometry.extraction_status(col("decoded"), has_all_ratios)
        )
        .withColumns(
            {name: when(is_success, col(name)) for name in study.NUMERIC_COLUMNS}
        )
    )


def assemble_measurements(
    files: DataFrame, scans: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each photo to the respondent matching its file name and its latest scan's measurements.

    `row_id` starts at 0 and follows path order, comparing paths segment by segment.
    """
    photos = images.select_images(files.select("file_path"))
    photos = with_row_numbers(photos, [split("file_path", "/")], study.KEY_COLUMN)
    respondents = get_latest_responses(responses, "response_id")
    photos_with_respondents = substring_join(
        photos,
        respondents,
        study.KEY_COLUMN,
        "stem",
        "name",
        "first_response_id",
        UNMATCHED_PERSON_DEFAULTS,
    )
    latest_scans = latest_per_key(compute_scan_distances(scans), "file_path", "scan_id")
    measurements = measure_faces(
        photos_with_respondents.join(latest_scans, "file_path", "left")
    )
    row_id = (col(study.KEY_COLUMN) - 1).alias(study.KEY_COLUMN)
    return measurements.select(
        row_id, *study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS, "file_path"
    )


def build_measurements_from(
    spark: SparkSession,
    photos_path: str,
    scans_path: str,
    survey_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run `build_measurements` on explicit input paths and return the written table.

    If the survey is missing, all photos are left unmatched.
    """
    outputs = Outputs(spark, output_dir, "build_measurements")
    measurements = assemble_measurements(
        read_with_table_schema(spark, photos_path, "photo_files"),
        read_with_table_schema(spark, scans_path, "face_meshes"),
        read_with_table_schema(spark, survey_path, "survey_responses", missing_ok=True),
    )
    written_df = outputs.write("measurements", measurements)
    run_concurrently(
        spark,
        lambda: write_csv(
            written_df.drop(study.KEY_COLUMN, "file_path"),
            outputs.path("measurements_csv"),
        ),
        lambda: outputs.write("status_counts", grouped_counts(written_df, ["status"])),
    )
    return written_df


def build_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one measurement per photo from uploads, landmark scans and survey responses.

    Photos that cannot be measured are kept with a failure status. Publishes `measurements`
    (readable by every analysis), `measurements_csv` and `status_counts`.
    """
    input_paths = [locate_table(spark, data_dir, table) for table in PHOTO_INPUT_TABLES]
    measurements = build_measurements_from(spark, *input_paths, output_dir)
    return measurements.select("file_path", *study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS)


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploaded image files, with each file name split into stem and extension.

    Use `proportia.sources.folders.scan_image_folder` for the same listing of a directory tree.
    """
    photos = images.select_images(read_table(spark, data_dir, "photo_files"))
    return photos.select("file_path", "filename", "stem", "extension", "file_size")


def read_image_sizes(
    spark: SparkSession,
    data_dir: str,
    reader_factory: images.ReaderFactory = images.header_reader,
) -> DataFrame:
    """Return each uploaded file's detected format and dimensions, flagging unreadable files."""
    decoded_df = images.decode_images(
        read_table(spark, data_dir, "photo_files"), reader_factory
    )
    return decoded_df.select(
        "file_path",
        col("decoded").alias("is_readable"),
        "image_format",
        "width",
        "height",
    )


def extract_landmarks(
    spark: SparkSession,
    data_dir: str,
    reader_factory: images.ReaderFactory = images.face_mesh_reader,
) -> DataFrame:
    """Run a face detector on every photo, returning an error row for each unreadable file.

    The default detector is the pretrained face mesh model; the job fails if it is not installed.
    An empty `landmarks` array means that no face was detected.
    """
    photos = images.select_images(read_table(spark, data_dir, "photo_files"))
    return images.decode_images(photos, reader_factory)


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pixel distance between each named landmark pair for every decoded scan."""
    scans = read_table(spark, data_dir, "face_meshes").filter("decoded")
    deduplicated_df = (
        compute_scan_distances(scans)
        .drop("file_path", "decoded")
        .dropDuplicates(["scan_id"])
    )
    return melt(
        deduplicated_df,
        ["scan_id"],
        list(study.LANDMARK_PAIRS),
        "measure_name",
        "pixels",
    )


def pending_photos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return photos that are new or were modified after their last scan. Publishes `work_list`."""
    photos = images.select_images(read_table(spark, data_dir, "photo_files"))
    latest_scans = (
        read_table(spark, data_dir, "face_meshes")
        .groupBy("file_path")
        .agg(
            F.max("scan_id").alias("last_scan_id"),
            F.max("scanned_at").alias("last_scanned_at"),
        )
    )
    pending_df = (
        photos.join(latest_scans, "file_path", "left")
        .filter("last_scan_id IS NULL OR modified_at > last_scanned_at")
        .selectExpr(
            "file_path",
            "if(last_scan_id IS NULL, 'new', 'changed') AS reason",
            "last_scan_id",
        )
    )
    return Outputs(spark, output_dir, "pending_photos").write("work_list", pending_df)
