"""Tests that approximate jobs stay within their stated error bounds."""

import numpy as np
from numpy.testing import assert_allclose

from proportia import study
from proportia.plans import categories, evaluation, exploration
from proportia.plans.evaluation_sql import CLASS_ROC_AREAS
from tests import brute_force
from tests.helpers import to_indexed_pandas, run_sql


def test_approx_percentiles_are_within_rank_error_bound(spark, any_data):
    actual = to_indexed_pandas(
        exploration.approx_percentiles(spark, any_data), "column_name", "pct"
    )
    probabilities = np.arange(1, 100) / 100
    for column in study.NUMERIC_COLUMNS:
        values = np.sort(brute_force.read_complete_rows(any_data, [column])[column])
        estimates = actual.estimate[column]
        n = len(values)
        assert (
            set(actual.value_count[column]) == {n} and estimates.is_monotonic_increasing
        )
        assert (
            np.searchsorted(values, estimates, "left")
            <= (probabilities + 0.001) * n + 1
        ).all()
        assert (
            np.searchsorted(values, estimates, "right")
            >= (probabilities - 0.001) * n - 1
        ).all()


def test_approx_score_bins_are_ordered_with_edges_near_quintiles(spark, any_data):
    actual = to_indexed_pandas(categories.approx_score_bins(spark, any_data), "row_id")
    scores = brute_force.read_complete_rows(any_data, study.REQUIRED_COLUMNS)[
        study.SCORE_COLUMN
    ]
    assert actual.golden_score.equals(scores)
    assert list(actual.category) == [
        study.CATEGORIES[bin_no] for bin_no in actual.bin_no
    ]
    for bin_no in range(1, 5):
        edge = scores[actual.bin_no >= bin_no].min()
        assert ((scores >= edge) == (actual.bin_no >= bin_no)).all()
        assert (scores < edge).sum() <= (bin_no / 5 + 0.001) * len(scores) + 1
        assert (scores <= edge).sum() >= (bin_no / 5 - 0.001) * len(scores) - 1


def test_approx_distinct_people_is_within_five_percent(spark, any_data):
    rows = brute_force.read_complete_rows(any_data, [])
    names = brute_force.labels(rows.name)
    by_race = names.where(names != study.UNKNOWN).groupby(brute_force.labels(rows.race))
    actual = to_indexed_pandas(
        exploration.approx_distinct_people(spark, any_data), "race"
    )
    assert actual.row_count.to_dict() == by_race.size().to_dict()
    assert_allclose(actual.people, by_race.nunique(), rtol=0.05)


def test_approx_roc_auc_is_within_tolerance(spark, any_data):
    key_columns = ["run_name", "data_split", "class_label"]
    expected = (
        run_sql(any_data, CLASS_ROC_AREAS)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    actual = to_indexed_pandas(
        evaluation.approx_roc_areas(spark, any_data), *key_columns
    )
    assert actual.index.equals(expected.index)
    assert_allclose(actual, expected, atol=0.005)
