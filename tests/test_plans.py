"""Tests that physical plans scale to large inputs and that auxiliary output tables are correct."""

import re

import pytest

from proportia import study
from proportia.operators.preparation import Preparation
from proportia.plans import (
    categories,
    features,
    people,
    quality,
    scoring,
)
from proportia.sources.store import read_published
from proportia.sources.tables import read_measurements
from tests.helpers import assert_rows, to_indexed_pandas, physical_plan


def get_job_name(job):
    return job.__name__


def test_dedup_by_name_uses_partial_aggregation_before_shuffle(spark, small_data):
    assert "partial_min_by" in physical_plan(
        quality.first_row_per_name(spark, small_data)
    )


def test_published_edges_separate_tertiles(spark, small_data, tmp_path):
    tertiles_df = categories.score_tertiles(spark, small_data, tmp_path)
    scores = to_indexed_pandas(
        tertiles_df.join(read_measurements(spark, small_data), "row_id")
    )
    by_tertile = scores.groupby("tertile")[study.SCORE_COLUMN]
    for edge_no, edge in to_indexed_pandas(
        read_published(spark, f"{tmp_path}/edges"), "edge_no"
    ).edge.items():
        assert by_tertile.max()[edge_no - 1] <= edge < by_tertile.min()[edge_no]


def test_published_fill_values_match_imputed_values(spark, awkward_data, tmp_path):
    imputed_df = features.impute_measurements(spark, awkward_data, tmp_path)
    null_ids_df = (
        read_measurements(spark, awkward_data)
        .where("eye_ratio IS NULL")
        .select("row_id")
    )
    imputed_values_df = (
        imputed_df.join(null_ids_df, "row_id")
        .select("strategy", "eye_ratio")
        .distinct()
    )
    fill_values_df = read_published(spark, f"{tmp_path}/fill_values").where(
        "column_name = 'eye_ratio'"
    )
    assert_rows(
        fill_values_df.select("strategy", "number_fill"), imputed_values_df.collect()
    )


def test_published_preprocessor_reproduces_standardized_sizes(
    spark, small_data, tmp_path
):
    scaled_df = features.standardize_sizes(spark, small_data, tmp_path).drop(
        "data_split"
    )
    restored = Preparation.from_table(read_published(spark, f"{tmp_path}/preparation"))
    unscaled_df = read_measurements(spark, small_data).join(
        scaled_df, "row_id", "left_semi"
    )
    assert_rows(
        unscaled_df.withColumns(restored.scaled()).select(
            "row_id", *study.SIZE_COLUMNS
        ),
        scaled_df.collect(),
    )


def test_stored_model_with_unknown_feature_is_logged(spark, awkward_data, caplog):
    scoring.score_logistic_models(spark, awkward_data)
    assert "model blind cannot score any row without Face_Ratio" in caplog.text
