"""Tests for the stored-name audit. All people and file names are synthetic."""

import random

import pytest

from proportia.plans.people import audit_stored_names
from tests.helpers import add_rows, assert_rows, measured_work, settings


def write_input_tables(data_dir, responses, photos) -> str:
    add_rows(
        data_dir,
        "survey_responses",
        [{"response_id": n, "name": name} for n, name in responses],
    )
    rows = [
        {"row_id": n, "filename": filename, "name": name}
        for n, filename, name in photos
    ]
    add_rows(data_dir, "measurements", rows)
    return str(data_dir)


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_bytes"), [(1 << 25, 110), (200_000, 200)]
)
def test_shuffle_bytes_per_photo_are_bounded(
    spark, tmp_path, broadcast_bytes, most_bytes
):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aeiouklmnrst", k=rng.randint(6, 9))) for _ in range(100)
    ]
    names = list(
        enumerate(f"{first} {last}".title() for first in words for last in words)
    )
    data_dir = write_input_tables(
        tmp_path, names, [(n, f"IMG_{n}_{name}.jpg", name) for n, name in names]
    )
    conf = {
        "spark.proportia.broadcastBytes": broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.files.maxPartitionBytes": 4096,
    }
    with settings(spark, conf), measured_work(spark) as metrics:
        assert not audit_stored_names(spark, data_dir).collect()
    assert metrics.shuffled_bytes / len(names) < most_bytes


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 300, 1])
def test_null_empty_and_duplicate_rows(spark, tmp_path, broadcast_bytes):
    responses = [
        (1, " Ann Lee "),
        (1, " Ann Lee "),
        (2, "Ann"),
        (3, "ANN LEE"),
        (4, None),
        (5, ""),
    ]
    responses += [(6, "Bartholomew Ng"), (6, "Al")]
    photos = [
        (1, "ann lee, ann lee.jpg", "Ann Lee"),
        (2, "ann lee, ann lee.jpg", "Ann"),
        (3, None, "Ann"),
        (4, "", None),
        (5, "nobody.jpg", "Unknown"),
        (6, "bartholomew ng.jpg", "Bartholomew Ng"),
        (6, "ann.jpg", "Ann"),
        (7, "al.jpg", None),
        (7, "al.jpg", None),
        (8, "bartxxxxxew ng.jpg", "Bartholomew Ng"),
        (None, "ann.jpg", "Ann"),
    ]
    expected = [
        (2, "Ann", "Ann Lee", 3),
        (3, "Ann", "Unknown", 0),
        (4, None, "Unknown", 0),
        (6, "Bartholomew Ng", "Ann", 2),
        (7, None, "Al", 1),
        (7, None, "Al", 1),
        (8, "Bartholomew Ng", "Unknown", 0),
        (None, "Ann", "Unknown", 0),
    ]
    with settings(spark, {"spark.proportia.broadcastBytes": broadcast_bytes}):
        assert_rows(
            audit_stored_names(spark, write_input_tables(tmp_path, responses, photos)),
            expected,
        )
