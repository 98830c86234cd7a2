"""Tests that streaming jobs produce the same final table regardless of arrival order or restarts."""

import random

import pytest
from pyspark.sql.types import StructType

from proportia.sources.store import read_published
from proportia.streaming import jobs, sinks
from tests.helpers import assert_rows

SOURCE_TABLE_BY_JOB = {
    jobs.stream_survey_people: "survey_responses",
    jobs.stream_face_scores: "face_meshes",
    jobs.stream_daily_scans: "face_meshes",
    jobs.stream_score_by_group: "measurements",
    jobs.stream_classify_photos: "measurements",
    jobs.stream_class_recall: "class_predictions",
}


def test_keyed_table_merges_snapshot_with_later_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    schema = StructType.fromDDL("key string, value int")
    table = sinks.KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.current().isEmpty()
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("b", 3), ("c", 3)]]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(spark.createDataFrame(batches[batch_id], schema), batch_id)
    assert_rows(
        read_published(spark, f"{tmp_path}/rows"), [("a", 2), ("b", 1), (None, 1)]
    )
    assert_rows(table.current(), [("a", 2), ("b", 3), ("c", 3), (None, 1)])
