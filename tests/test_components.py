"""Tests that PCA computed from moments matches a direct decomposition of the data matrix."""

import random

import numpy as np

from proportia import study
from proportia.plans import embeddings
from proportia.plans.categories_sql import SCORE_TERTILES
from tests import brute_force
from tests.helpers import assert_rows, read_table_records


def iter_reference_pca_results(data_dir):
    for name, features in study.FEATURE_SETS.items():
        rows = brute_force.read_complete_rows(data_dir, features)
        yield name, rows.index, *brute_force.principal_components(rows[list(features)])


def test_high_dimensional_pca_scores_match_reference(spark, any_data):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], dtype=float)
        for row in read_table_records(any_data, "embeddings")
    }
    valid_vectors = {
        vec_id: v
        for vec_id, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all()
    }
    *_, scores = brute_force.principal_components(list(valid_vectors.values()))
    assert_rows(
        embeddings.wide_pca_scores(spark, any_data),
        zip(valid_vectors, *scores.T[:2], strict=True),
    )
