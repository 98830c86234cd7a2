"""End-to-end tests from ingestion to analysis, plus small cases with hand-computed results.

All people, addresses and files in these tests are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, concat, explode

from proportia import study
from proportia.operators.preparation import Preparation
from proportia.plans import (
    end_to_end,
    evaluation,
    features,
    ingest,
    photos,
    quality,
)
from proportia.plans.ingest_sql import MERGED_MEASUREMENTS
from proportia.plans.photos_sql import BUILT_MEASUREMENTS
from proportia.sources.store import read_published
from proportia.sources.tables import read_measurements
from tests import awkward, brute_force
from tests.helpers import add_rows, assert_rows, to_indexed_pandas, run_sql


def test_study_uses_first_valid_photo_per_person(spark, any_data, tmp_path):
    measurements = run_sql(any_data, BUILT_MEASUREMENTS).to_pandas()
    measurements = measurements.sort_values(
        "file_path", key=lambda path: path.str.split("/"), ignore_index=True
    )
    valid_rows = measurements[measurements.status == study.STATUS_SUCCESS]
    bins = brute_force.assign_score_bins(valid_rows.golden_score, 5)
    counts = valid_rows.name.value_counts()
    bin_labels = study.DASHBOARD_LABELS[5]
    expected = [
        (
            row["name"],
            row_id,
            row.file_path,
            counts[row["name"]],
            row.golden_score,
            bin_labels[bins[row_id]],
        )
        for row_id, row in valid_rows.drop_duplicates("name").iterrows()
    ]
    assert_rows(end_to_end.study_from_photos(spark, any_data, tmp_path), expected)
    assert spark.read.parquet(f"{tmp_path}/measurements").count() == len(measurements)
    distribution = to_indexed_pandas(
        read_published(spark, f"{tmp_path}/score_distribution")
    )
    assert distribution.row_count.sum() == len(valid_rows)
    overall_profile_df = read_published(spark, f"{tmp_path}/cohort_profile").where(
        "attribute = 'all'"
    )
    assert overall_profile_df.first().scored_rows == len(valid_rows)
    assert read_published(spark, f"{tmp_path}/regression_report").count() == 8


def test_build_measurements_returns_expected_rows(spark, tmp_path):
    paths = ["x/ANN LEE.jpg", "x/bo.PNG", "guest.bmp", ".ann.jpg", "ann.Jpg"]
    add_rows(tmp_path, "photo_files", map(awkward.photo, paths))
    scans = [awkward.scan(1, paths[0], decoded=False), awkward.scan(2, paths[0])]
    add_rows(
        tmp_path, "face_meshes", [*scans, awkward.scan(3, paths[1], decoded=False)]
    )
    responses = [
        (" Ann ", "old"),
        ("Ann Lee", None),
        ("Bo", None),
        ("Ann", "a@example.org"),
    ]
    add_rows(
        tmp_path,
        "survey_responses",
        [
            {"response_id": n, "name": name, "email": email}
            for n, (name, email) in enumerate(responses)
        ],
    )
    score = 100 * (1 - (0.118 + 0.368) / 2 / 1.618)
    metrics = (score, 1.5, 1.25, 2.0, 384.0, 256.0, 80.0, 100.0)
    null_metrics = (None,) * 8
    unknown = "Unknown", "Unknown"
    assert_rows(
        photos.build_measurements(spark, tmp_path),
        [
            (
                paths[0],
                "ANN LEE.jpg",
                "Ann",
                "a@example.org",
                *unknown,
                "Success",
                *metrics,
            ),
            (paths[1], "bo.PNG", "Bo", "", *unknown, "Corrupt File", *null_metrics),
            (
                paths[2],
                "guest.bmp",
                "Unknown",
                "",
                "",
                "",
                "No Face Detected",
                *null_metrics,
            ),
        ],
    )


def test_pending_photos_returns_new_and_changed_files(spark, tmp_path):
    day_offsets = {
        "new.jpg": 0,
        "changed.jpg": 1,
        "same instant.jpg": 0,
        "notes.txt": 9,
    }
    add_rows(
        tmp_path,
        "photo_files",
        [awkward.photo(path, days=day) for path, day in day_offsets.items()],
    )
    scanned_paths = ["same instant.jpg", "changed.jpg", "changed.jpg", "vanished.jpg"]
    add_rows(
        tmp_path,
        "face_meshes",
        [awkward.scan(n, path) for n, path in enumerate(scanned_paths)],
    )
    expected = [("new.jpg", "new", None), ("changed.jpg", "changed", 2)]
    assert_rows(photos.pending_photos(spark, tmp_path), expected)


def test_validate_measurements_reports_expected_violations(spark, tmp_path):
    overrides = [
        {},
        {"eye_ratio": None},
        {"status": study.STATUS_CORRUPT},
        {"nose_width": 0.0},
    ]
    overrides += [{"face_height": 1.0}, {"mouth_nose_ratio": 9.0}]
    rows = [
        awkward.make_measurement(n, random.Random(n), **override)
        for n, override in enumerate(overrides)
    ]
    add_rows(tmp_path, "measurements", rows)
    expected = [
        (1, "missing_number"),
        (2, "unexpected_number"),
        (3, "size_not_positive"),
    ]
    expected += [(4, "face_ratio"), (5, "mouth_nose_ratio"), (5, "golden_score")]
    assert_rows(quality.validate_measurements(spark, tmp_path), expected)


def test_best_run_by_folds_returns_expected_ranking(spark, tmp_path):
    label_pairs = {
        ("knn_3", 0): ["aa", "aa", "aa", "ba"],
        ("knn_3", 1): ["aa"],
        ("knn_5", 0): ["aa", "ab", "bb"],
        ("knn_7", 2): ["aa", "bb"],
        ("tree", 0): ["ab"],
    }
    predictions = [
        (*run_fold, "test", *pair)
        for run_fold, pairs in label_pairs.items()
        for pair in pairs
    ]
    predictions.append(("tree", 0, "train", "a", "a"))
    columns = "prediction_id", "run_name", "fold", "data_split", "actual", "predicted"
    rows = [
        dict(zip(columns, (n, *row), strict=True)) for n, row in enumerate(predictions)
    ]
    add_rows(tmp_path, "class_predictions", rows)
    expected = [("knn_7", "knn", 1, 1.0, 1), ("knn_3", "knn", 2, 0.75, 2)]
    expected += [("knn_5", "knn", 1, 0.75, 3), ("tree", "tree", 1, 0.0, 1)]
    assert_rows(evaluation.best_run_by_folds(spark, tmp_path), expected)


def test_unexpected_csv_header_logs_warning(spark, tmp_path, caplog):
    add_rows(
        tmp_path, "measurement_lines", awkward.make_lines("new.csv", ["name,filename"])
    )
    ingest.load_measurements_csv(spark, tmp_path)
    assert "1 files lack the expected header" in caplog.text


def test_published_preprocessors_reproduce_features(spark, small_data, tmp_path):
    measurements_df = read_measurements(spark, small_data)
    features_df = features.knn_features(spark, small_data, tmp_path)
    preprocessor = Preparation.from_table(
        read_published(spark, f"{tmp_path}/preparation")
    )
    vector_col = concat(array("face_z", "mouth_nose_z", "eye_z"), "indicators")
    recomputed_df = features.build_neighbour_rows(measurements_df).select(
        study.KEY_COLUMN, preprocessor.vector()
    )
    assert_rows(
        recomputed_df, features_df.select(study.KEY_COLUMN, vector_col).collect()
    )

    features_df = features.logistic_features(spark, small_data, tmp_path)
    preprocessor = Preparation.from_table(
        read_published(spark, f"{tmp_path}/preparation")
    )
    recomputed_df = features.build_logistic_rows(measurements_df).select(
        study.KEY_COLUMN, explode(preprocessor.vector())
    )
    assert_rows(
        recomputed_df, features_df.select(study.KEY_COLUMN, "scaled_value").collect()
    )
