"""Tests for table publishing, CSV I/O, batch ingestion and image sources."""

import csv
import math
import random
from importlib.util import find_spec
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from proportia import runtime, study
from proportia.plans import categories, ingest, onboarding, photos, quality
from proportia.sources import deliveries, images
from proportia.sources.csv_files import read_written_csv, scan_csv, write_csv
from proportia.sources.folders import scan_image_folder
from proportia.sources.image_headers import read_header
from proportia.sources.schemas import SchemaMismatchError
from proportia.sources.store import get_current_version_path, publish, read_published
from tests import awkward, pictures
from tests.helpers import (
    add_rows,
    assert_rows,
    to_indexed_pandas,
    settings,
    read_table_records,
)


def read_csv_rows(directory: str) -> list[dict]:
    lines_per_file = [
        file.read_text().splitlines(keepends=True)
        for file in Path(directory).glob("*.csv")
    ]
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def test_failed_publish_keeps_previous_version_and_rerun_replaces_it(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    with pytest.raises(PySparkException, match="stopped"):
        publish(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('stopped')) AS id"),
            path,
        )
    assert_rows(read_published(spark, path), [(0,), (1,), (2,)])
    publish(spark.range(7, 8), path)
    assert_rows(read_published(spark, path), [(7,)])


def test_native_csv_reader_sees_no_duplicates_after_rerun(spark, small_data, tmp_path):
    for _ in range(2):
        exported_count = ingest.export_model_dataset(
            spark, small_data, tmp_path
        ).count()
    for directory in (tmp_path, tmp_path / "model_dataset"):
        reader = spark.read.options(
            header=True, recursiveFileLookup=directory == tmp_path
        )
        assert (
            reader.csv(str(directory), multiLine=True, escape='"').count()
            == exported_count
            == 450
        )


def test_crash_between_renames_loses_no_data(spark, tmp_path):
    path = f"{tmp_path}/table"
    publish(spark.range(1), path)
    (tmp_path / "table").rename(tmp_path / "_history/table/v000001")
    assert_rows(read_published(spark, path), [(0,)])
    publish(read_published(spark, path).selectExpr("id + 1 AS id"), path)
    assert_rows(spark.read.parquet(path), [(1,)])


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        publish(spark.range(1), f"{tmp_path}/theirs")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_defaults_to_temp_checkpoint_dir():
    configured_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = runtime.get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert configured_dirs == [checkpoint_dir] and Path(checkpoint_dir).is_dir()


def test_collect_small_raises_instead_of_truncating(spark):
    with settings(spark, {"spark.proportia.collectRows": 5}):
        assert len(runtime.collect_small(spark.range(5), "things")) == 5
        with pytest.raises(runtime.RowLimitExceededError, match="more than 5 things"):
            runtime.collect_small(spark.range(6), "things")


def test_default_job_reports_every_schema_mismatch(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("'70' AS golden_score", "1D AS face_width")
    invalid_df.write.parquet(f"{tmp_path}/measurements.parquet")
    with pytest.raises(
        SchemaMismatchError, match="face_height .* absent; golden_score .* is string"
    ):
        categories.score_distribution(spark, tmp_path)


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    # Generate random strings from characters that CSV writers and readers treat specially.
    rng = random.Random(0)
    tokens = [*' \t,"\\\n\r#\0é', "\r\n", '""', "NA", "null", "\N{BYTE ORDER MARK}"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)]
    numbers = [rng.gauss(0, 1) * 10.0 ** rng.randint(-320, 300) for _ in texts]
    rows = list(zip(range(len(texts)), texts, numbers, reversed(texts), strict=True))
    null_like_rows = [(-1, "", math.nan, None), (-2, None, -math.inf, "")]
    df = spark.createDataFrame(
        rows + null_like_rows, "id long, first string, number double, last string"
    )
    write_csv(df, f"{tmp_path}/out")
    actual = read_written_csv(spark, f"{tmp_path}/out", df.schema).collect()
    assert sorted(actual) == [(-2, None, None, None), (-1, None, None, None), *rows]


def test_scan_csv_infers_schema_and_parses_null_markers(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'Id,a.b?,size\r\n1,"x, ""y""",2\r\nNA,None,1e3\r\n3, ,'
    )
    path = f"{tmp_path}/in.csv"
    inferred_df = scan_csv(spark, path)
    assert inferred_df.dtypes == [
        ("Id", "bigint"),
        ("a.b?", "string"),
        ("size", "double"),
    ]
    assert inferred_df.collect() == [
        (1, 'x, "y"', 2.0),
        (None, None, 1000.0),
        (3, " ", None),
    ]
    assert scan_csv(spark, f"{path}.absent", "n int", missing_ok=True).dtypes == [
        ("n", "int")
    ]
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, path, "Id int, other string, size double").collect()


def test_survey_load_validates_every_line_and_header(spark, tmp_path):
    add_rows(tmp_path, "survey_lines", awkward.tables()["survey_lines"])
    swapped_header = awkward.SURVEY_HEADER.replace("Email,Name", "Name,Email")
    add_rows(
        tmp_path,
        "survey_lines",
        awkward.make_lines("swapped.csv", [swapped_header], first_id=500),
    )
    add_rows(
        tmp_path,
        "survey_lines",
        awkward.make_lines("headless.csv", ["", ""], first_id=600)[1:],
    )
    line_checks = to_indexed_pandas(
        ingest.load_survey_csv(spark, tmp_path, tmp_path / "out"), "line_id"
    )

    valid = to_indexed_pandas(
        read_published(spark, f"{tmp_path}/out/responses"), "line_id"
    )
    invalid = to_indexed_pandas(
        read_published(spark, f"{tmp_path}/out/quarantine"), "line_id"
    )
    assert list(valid.index) == list(line_checks.index[line_checks.is_valid])
    assert list(invalid.index) == list(line_checks.index[~line_checks.is_valid])
    assert list(valid.columns) == [field.name for field in deliveries.SURVEY_LAYOUT]
    raw_line = '901,a,b,x,"Unclosed,url,north,man\r'
    assert list(invalid.loc[5]) == ["one.csv", 5, raw_line, "unclosed quote"]
    header_checks = to_indexed_pandas(
        read_published(spark, f"{tmp_path}/out/header_checks"), "source_file"
    )
    assert list(header_checks.index[~header_checks.is_expected]) == [
        "headless.csv",
        "swapped.csv",
    ]


def test_missing_input_publishes_empty_table_with_schema(spark, tmp_path):
    assert ingest.load_survey_csv(spark, tmp_path, tmp_path).count() == 0
    assert ("response_id", "bigint") in read_published(
        spark, f"{tmp_path}/responses"
    ).dtypes


def test_measurements_upsert_is_idempotent(spark, small_data, tmp_path):
    merged_df = ingest.upsert_measurements(spark, small_data, tmp_path)
    updates_df = merged_df.where("origin <> 'kept'").drop("origin")
    remerged_df = ingest.merge_measurements(merged_df.drop("origin"), updates_df)
    assert_rows(remerged_df.drop("origin"), merged_df.drop("origin").collect())


def test_upsert_quarantines_malformed_lines_and_missing_filenames(
    spark, awkward_data, tmp_path
):
    ingest.upsert_measurements(spark, awkward_data, tmp_path)
    errors = to_indexed_pandas(
        read_published(spark, f"{tmp_path}/quarantine"), "line_no"
    ).problem
    assert list(errors[:3]) == [
        "missing filename",
        "unclosed quote",
        "wrong number of fields",
    ]
    assert set(errors[3:]) == {"malformed golden_score"}


def test_people_upsert_is_idempotent(spark, awkward_data, tmp_path):
    merged_df = ingest.upsert_people(spark, awkward_data, tmp_path)
    remerged_df = ingest.merge_people(merged_df, merged_df.where("origin <> 'kept'"))
    assert_rows(remerged_df.drop("origin"), merged_df.drop("origin").collect())
    latest_record = ("Bo", "later@mail.example", "south", "Unknown", "updated")
    assert_rows(
        read_published(spark, f"{tmp_path}/people").where("name = 'Bo'"),
        [latest_record],
    )


def test_validation_splits_rows_into_valid_and_quarantined(
    spark, awkward_data, tmp_path
):
    invalid_ids = set(
        to_indexed_pandas(
            quality.validate_measurements(spark, awkward_data, tmp_path)
        ).row_id
    )
    all_ids = {row["row_id"] for row in awkward.measurements()}
    assert (
        set(to_indexed_pandas(read_published(spark, f"{tmp_path}/sound_rows")).row_id)
        == all_ids - invalid_ids
    )


def test_measurements_build_without_survey_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    add_rows(
        tmp_path, "photo_files", map(awkward.photo, ["a/Bo.jpg", "bad.png", "new.bmp"])
    )
    add_rows(tmp_path, "face_meshes", [awkward.scan(1, "a/Bo.jpg")])
    photos.build_measurements(spark, tmp_path, tmp_path / "out")
    add_rows(tmp_path, "face_meshes", [awkward.scan(2, "bad.png", decoded=False)])
    measurements_df = photos.build_measurements(spark, tmp_path, tmp_path / "out")

    success_row = measurements_df.where("status = 'Success'").first()
    assert success_row[:6] == ("a/Bo.jpg", "Bo.jpg", "Unknown", "", "", "")
    assert success_row[7:] == pytest.approx(
        (84.981459, 1.5, 1.25, 2.0, 384, 256, 80, 100)
    )
    csv_rows = read_csv_rows(
        get_current_version_path(spark, f"{tmp_path}/out/measurements_csv")
    )
    rows_by_filename = {row["filename"]: row for row in csv_rows}
    assert len(csv_rows) == 3 and list(csv_rows[0]) == [
        *study.TEXT_COLUMNS,
        *study.NUMERIC_COLUMNS,
    ]
    assert rows_by_filename["bad.png"]["golden_score"] == ""
    expected_counts = [
        (study.STATUS_SUCCESS, 1),
        (study.STATUS_CORRUPT, 1),
        (study.STATUS_NO_FACE, 1),
    ]
    assert_rows(read_published(spark, f"{tmp_path}/out/status_counts"), expected_counts)


@pytest.mark.parametrize("sample", pictures.SAMPLE_IMAGES)
def test_read_header_returns_format_and_dimensions(sample):
    expected = (sample.split()[0], pictures.WIDTH, pictures.HEIGHT)
    assert read_header(pictures.SAMPLE_IMAGES[sample]) == expected
    assert (
        read_header(pictures.SAMPLE_IMAGES[sample] + b"\xff damage after the size")
        == expected
    )


def test_image_is_readable_only_with_complete_valid_dimensions(spark, tmp_path):
    contents = {
        f"{name} {length}": content[:length]
        for name, content in pictures.SAMPLE_IMAGES.items()
        for length in range(len(content) + 1)
    }
    contents["no height"] = pictures.SAMPLE_IMAGES["png"][:-4] + bytes(4)
    contents["too high"] = pictures.SAMPLE_IMAGES["png"][:-4] + b"\xff" * 4
    add_rows(
        tmp_path, "photo_files", [awkward.photo(*file) for file in contents.items()]
    )
    expected = [
        (
            (path, True, path.split()[0], pictures.WIDTH, pictures.HEIGHT)
            if content in pictures.SAMPLE_IMAGES.values()
            else (path, False, None, None, None)
        )
        for path, content in contents.items()
    ]
    assert_rows(photos.read_image_sizes(spark, tmp_path), expected)


def fake_detector():
    """Return a stub detector factory that finds the template face in PNGs and raises on BMPs."""
    landmarks = [(point["x"], point["y"]) for point in awkward.scan(0, "")["landmarks"]]

    def create_detector():
        def detect(content):
            image_format = read_header(content)[0]
            if image_format == "bmp":
                raise RuntimeError("the network crashed")
            return images.DecodedImage(
                image_format, 1024, 512, landmarks if image_format == "png" else []
            )

        return detect

    return create_detector


def test_detector_failures_are_recorded_as_error_rows(spark, awkward_data):
    actual = to_indexed_pandas(
        photos.extract_landmarks(spark, awkward_data, fake_detector()), "file_path"
    )
    assert list(actual.index) == sorted(
        to_indexed_pandas(photos.scan_images(spark, awkward_data)).file_path
    )
    assert set(actual.landmarks[actual.decoded].map(len)) == {0, 478}
    assert "RuntimeError: the network crashed" in set(actual.error[~actual.decoded])


@pytest.mark.skipif(bool(find_spec("mediapipe")), reason="a detector is installed")
def test_landmark_extraction_fails_without_detector(spark, awkward_data):
    with pytest.raises(PySparkException, match="ModuleNotFoundError"):
        photos.extract_landmarks(spark, awkward_data).collect()


def test_image_folder_scan_matches_table_scan(spark, awkward_data, tmp_path):
    for record in read_table_records(awkward_data, "photo_files"):
        path = tmp_path / "up loads 100%" / record["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(record["content"])
    table_df = photos.scan_images(spark, awkward_data)
    folder_df = scan_image_folder(spark, f"{tmp_path}/up loads 100%/")
    assert_rows(folder_df.select(table_df.columns), table_df.collect())


def test_builds_measurements_from_image_folder_and_survey_export(spark, tmp_path):
    (tmp_path / "faces/more").mkdir(parents=True)
    (tmp_path / "faces/more/1_ABC.png").write_bytes(pictures.SAMPLE_IMAGES["png"])
    (tmp_path / "faces/2_q.jpg").write_bytes(b"")
    # Synthetic responses: `ab` responds first and last, so it takes precedence over the longer `abc`.
    survey_lines = [
        "Id,Email,Name,Upload a photo,race?,gender?",
        "1,,ab,,x,",
        "2,,abc,,y,",
        "3,,ab,,z,",
    ]
    (tmp_path / "form.csv").write_text("\n".join(survey_lines))
    inputs = f"{tmp_path}/faces", f"{tmp_path}/form.csv", fake_detector()
    measurements_df = onboarding.measure_folder(spark, f"{tmp_path}/data", *inputs)
    expected = [
        (1, "Unknown", "", "", study.STATUS_CORRUPT, None),
        (2, "ab", "z", "Unknown", study.STATUS_SUCCESS, 1.5),
    ]
    assert_rows(
        measurements_df.select(
            "row_id", "name", *study.GROUP_COLUMNS, "status", "face_ratio"
        ),
        expected,
    )


def test_import_preserves_row_order_and_does_not_overwrite(spark, tmp_path):
    lines = [f"{i}.jpg,,,,,Success,{i},NA,,,,,," for i in range(1, 501)]
    (tmp_path / "old.csv").write_text("\r\n".join([awkward.MEASUREMENT_HEADER, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        imported_df = onboarding.import_measurements(
            spark, tmp_path, f"{tmp_path}/old.csv"
        )
    assert (
        imported_df.where("row_id = golden_score AND face_ratio IS NULL").count() == 500
    )
    with pytest.raises(AnalysisException, match="already exists"):
        onboarding.import_measurements(spark, tmp_path, f"{tmp_path}/old.csv")


def test_import_quarantines_rows_with_malformed_numbers(spark, tmp_path):
    lines = ["a.jpg,,,,,Success,80,,,,,,,", "b.jpg,,,,,Success,80,tall,,,,,,"]
    (tmp_path / "old.csv").write_text("\n".join([awkward.MEASUREMENT_HEADER, *lines]))
    imported_df = onboarding.import_measurements(spark, tmp_path, f"{tmp_path}/old.csv")
    assert_rows(imported_df.select("row_id", "filename"), [(1, "a.jpg")])
    quarantine_df = read_published(spark, f"{tmp_path}/import_quarantine")
    assert_rows(
        quarantine_df.select("face_ratio", "problem"),
        [("tall", "malformed face_ratio")],
    )
