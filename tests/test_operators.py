"""Tests for the generic operators, covering hand-computed cases and large-input code paths."""

import math
import random
from collections import Counter
from fractions import Fraction
from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, spark_partition_id

from proportia import study
from proportia.operators import (
    binning,
    cleaning,
    fitting,
    metrics,
    quantiles,
    splitting,
)
from proportia.operators.counting import crosstab
from proportia.operators.joins import Lookup, inner_join_result, left_join_result
from proportia.operators.matching import find_substring_matches
from proportia.operators.ordering import SLICE_COLUMN, SlicedWindow, get_page, sort_rows
from proportia.operators.preparation import Preparation
from proportia.operators.reshaping import dedup_first, union_rows
from proportia.plans import categories, exploration, features
from tests import brute_force
from tests.helpers import assert_rows, to_indexed_pandas, physical_plan, settings


@pytest.fixture
def numbers(spark):
    def make_df(*values):
        rows = [(i, None if x is None else float(x)) for i, x in enumerate(values)]
        return spark.createDataFrame(rows, "id long, x double")

    return make_df


def column(df, name) -> list:
    return [row[name] for row in df.orderBy("id").collect()]


def test_select_cast_and_rename_columns(spark):
    df = spark.createDataFrame(
        [(1, "2.5", None), (2, "x", 0.5)], "id int, `a.b` string, c double"
    )
    assert cleaning.select_by_type(df, "number").columns == ["id", "c"]
    assert cleaning.select_by_type(df, "text").columns == ["a.b"]
    selected_df = cleaning.select_columns(
        df, ["c", "id", "z"], ["id"], ignore_missing=True
    )
    assert selected_df.columns == ["c"]
    cast_df = cleaning.cast_columns(df, {"a.b": "double", "c": "string"})
    assert cast_df.collect() == [(1, 2.5, None), (2, None, "0.5")]
    assert cleaning.drop_missing(df).collect() == [(2, "x", 0.5)]
    with pytest.raises(KeyError, match="z"):
        cleaning.select_columns(df, drop=["z"])
    with pytest.raises(KeyError, match="race"):
        cleaning.rename_columns(df, {"race?": "race"})


def test_union_sort_and_deduplicate_rows(numbers):
    df = numbers(2, None, 2, 3)
    union_df = union_rows([df, df, df.where("id = 1").select("id")], distinct=True)
    sorted_df = sort_rows(union_df, ["x", "id"], [False, True])
    assert sorted_df.collect() == [(3, 3), (0, 2), (2, 2), (1, None)]
    deduped_df = dedup_first(df, ["x"], "id")
    assert (
        column(deduped_df, "id")
        == column(dedup_first(deduped_df, ["x"], "id"), "id")
        == [0, 1, 3]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_salts_hot_key(spark, as_if_large, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "nullif(if(id % 3 = 0, 4, id % 400), 5) AS key"
    )
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "id * 10 AS value")
    lookup = Lookup(lookup_df)
    joined_df = lookup.join(skewed_df, ["key"], how)
    assert not lookup.is_small and "SortMergeJoin" in physical_plan(joined_df)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    assert max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 250


def test_small_result_is_joined_without_shuffle(numbers):
    df = numbers(5, 6)
    result_df = df.where("id = 1").selectExpr("id", "'b' AS cluster")
    assert_rows(inner_join_result(df, result_df, ["id"]), [(1, 6.0, "b")])
    joined_df = left_join_result(df, result_df, ["id"])
    assert "hashpartitioning" not in physical_plan(joined_df)
    assert column(joined_df, "cluster") == [None, "b"]


def test_crosstab_fills_zero_counts_without_collecting(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", None)], "r string, c int"
    )
    with settings(spark, {"spark.proportia.collectRows": 1}):
        assert_rows(
            crosstab(df, "r", "c"), [("a", 1, 2), ("a", 2, 0), ("b", 1, 0), ("b", 2, 1)]
        )


@pytest.mark.parametrize("limits", [{}, {"spark.proportia.broadcastBytes": 1}])
@pytest.mark.parametrize("shortest", [1, 3, 9])
def test_substring_matching_finds_every_occurrence(
    spark, as_if_large, shortest, limits
):
    rng = random.Random(shortest)

    def random_string(min_length, max_length):
        return "".join(
            rng.choices("aAé\N{GRINNING FACE}", k=rng.randint(min_length, max_length))
        )

    texts = [random_string(0, 30) for _ in range(60)] + [random_string(700, 700)]
    patterns = {random_string(shortest, 12) for _ in range(600)} | {
        texts[-1][200:600],
        "",
    }
    with settings(spark, limits):
        matches_df = find_substring_matches(
            spark.createDataFrame(
                [*enumerate(texts), (-1, None)], "id long, text string"
            ),
            spark.createDataFrame(
                [(pattern,) for pattern in (*patterns, None)], "needle string"
            ),
            "id",
            "text",
            "needle",
        )
    expected = [
        (text_id, pattern)
        for text_id, text in enumerate(map(str.lower, texts))
        for pattern in patterns - {""}
        for start in range(len(text))
        if text.startswith(pattern.lower(), start)
    ]
    assert_rows(matches_df, expected)


def test_sliced_window_matches_native_window(spark, as_if_large):
    skewed_group_expr = "nullif(if(id < 400, 3, id % 7), 0) AS g"
    df = spark.range(600).selectExpr("id", skewed_group_expr, "id % 11 AS n")
    window = SlicedWindow(["g"], "id")
    sliced_df = window.slice(df)
    assert sliced_df.where("g = 3").select(SLICE_COLUMN).distinct().count() > 3
    actual_df = window.running_totals(window.adjacent(sliced_df, ["n"]), ["n"]).drop(
        SLICE_COLUMN
    )
    native_window = Window.partitionBy("g")
    window_exprs = [
        func("n").over(native_window.orderBy("id")) for func in (lag, lead, F.sum)
    ]
    assert_rows(
        actual_df,
        df.select("*", *window_exprs, F.sum("n").over(native_window)).collect(),
    )


def test_shallow_and_deep_pagination_match_full_ranking(
    spark, as_if_large, awkward_data
):
    ranking = to_indexed_pandas(exploration.ranked_pages(spark, awkward_data), "place")
    with settings(spark, {"spark.proportia.collectRows": 50}):
        for page_no in (1, 23, 99):
            page = to_indexed_pandas(
                exploration.ranked_page(spark, awkward_data, page_no)
            )
            assert list(page.row_id) == list(ranking.row_id[ranking.page_no == page_no])
    assert get_page(spark.range(5), [desc("id")], 2, 2).collect() == [(0,)]


@pytest.mark.parametrize("method", ["linear", "hazen"])
@pytest.mark.parametrize("collect_limit", [200_000, 10], ids=["narrowing", "sorting"])
def test_quantiles_match_numpy(spark, as_if_large, monkeypatch, method, collect_limit):
    monkeypatch.setattr(quantiles, "_SPANS_PER_SCAN", 1)
    rng = np.random.default_rng(0)
    groups = {
        "normal": rng.normal(size=2001),
        "narrow": 70 + rng.random(3000) * 1e-9,
        "all magnitudes": rng.choice([-1, 1], 900)
        * 10.0 ** rng.uniform(-300, 300, 900),
        "tied": rng.choice([-0.0, 0.0, 1.0, 1.0, 2.5], 1000),
        None: np.array([7.0]),
    }
    rows = [(name, x) for name, values in groups.items() for x in values.tolist()]
    rows += [("tied", None), ("tied", math.inf), ("nothing", math.nan)]
    probabilities = [0, 0.001, Fraction(1, 3), 0.5, 0.75, 1]
    with settings(spark, {"spark.proportia.collectRows": collect_limit}):
        df = spark.createDataFrame(rows, "name string, x double")
        actual = quantiles.grouped_quantiles(
            df, ["name"], "x", probabilities, method
        ).collect()
    assert {row.name: row.value_count for row in actual} == {
        n: len(v) for n, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(
            groups[row.name], list(map(float, probabilities)), method=method
        )
        assert_allclose(
            row.quantiles, expected, rtol=1e-15 if row.name == "narrow" else 1e-10
        )


def test_value_on_bin_edge_falls_on_closed_side(numbers):
    df = numbers(1, 2, 3, 4, 5, 6, None)
    assert column(binning.with_quantile_codes(df, "x", 3, "bin"), "bin") == [
        0,
        0,
        1,
        1,
        2,
        2,
        None,
    ]
    assert column(binning.with_quantile_labels(df, "x", "abcde", "bin"), "bin") == [
        *"aabcde",
        None,
    ]
    assert column(
        binning.with_left_closed_quantile_labels(df, "x", "abcde", "bin"), "bin"
    ) == [*"abcdee", None]


def test_duplicate_bin_edges_are_flagged(spark, numbers):
    edges = binning.quantile_edges(numbers(1, 1, 1, 1, 2), "x", [2, 3])
    expected = [(2, 1, 1.0, False), (3, 1, 1.0, True), (3, 2, 1.0, True)]
    assert_rows(binning.edge_table(spark, edges), expected)


def test_person_bin_uses_full_cohort_edges(spark, awkward_data):
    bins_by_name = to_indexed_pandas(
        categories.person_score_bins(spark, awkward_data), "name"
    )
    actual = categories.person_bin(spark, awkward_data, "Ann Lee", bins=4).first()
    assert [actual.row_id, actual.label] == list(
        bins_by_name.loc["Ann Lee", ["row_id", "label_4"]]
    )
    assert categories.person_bin(spark, awkward_data, "ANN LEE").isEmpty()


@pytest.mark.parametrize(("share", "test_rows"), [(0.25, 13), (0.2, 11)])
def test_split_sizes_round_up(spark, share, test_rows):
    split_df = splitting.train_test_split(spark.range(52), "id", share, seed=1)
    assert split_df.where("data_split = 'test'").count() == test_rows


def test_split_boundaries_are_exact_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_PREFIXES_PER_SCAN", 4)
    df = spark.range(20_001).selectExpr("id", "if(id = 5, NULL, 'most') AS class")
    split_df = splitting.stratified_split(df, "id", "class", 0.1, seed=7, folds=3)
    hash_order = sorted(
        set(range(20_001)) - {5}, key=lambda key: md5(b"7:%d" % key).hexdigest()
    )
    folds = to_indexed_pandas(split_df, "id").fold.fillna(-1)
    assert list(folds[hash_order]) == [-1] * 2001 + [0] * 6000 + [1] * 6000 + [2] * 5999
    assert folds[5] == 0


def test_leftover_rows_are_allocated_by_largest_remainder():
    assert splitting.allocate_by_largest_remainder({2: 5, 1: 5, 0: 4}, 0.25) == {
        0: 1,
        1: 2,
        2: 1,
    }


def test_stable_split_approximates_fraction_and_is_independent_of_other_rows(spark):
    small_df, large_df = (
        splitting.stable_split(spark.range(n), "id", 0.25, 42) for n in (100, 10_000)
    )
    assert column(small_df, "data_split") == column(large_df, "data_split")[:100]
    assert abs(column(large_df, "data_split").count("test") - 2500) < 200


def test_imputation_scaling_and_encoding_fit_on_given_rows(spark, numbers):
    df = numbers(1, 2, 3, 10, math.nan)
    train_df = df.where("id < 3")
    assert column(fitting.impute_numeric(df, ["x"], "mean"), "x")[-1] == 4
    assert column(fitting.impute_numeric(df, ["x"], "median"), "x")[-1] == 2.5
    scaled = column(fitting.standardize(df, ["x"], fit_on=train_df), "x")
    assert scaled == pytest.approx([-1.224745, 0, 1.224745, 9.797959, None])
    assert column(fitting.standardize(numbers(*[0.1] * 30), ["x"]), "x") == [0] * 30

    categorical_df = spark.createDataFrame(
        list(enumerate([*"bbaa", None, "c"])), "id long, g string"
    )
    assert column(fitting.impute_mode(categorical_df, ["g"]), "g") == [*"bbaaac"]
    encoded_df = fitting.one_hot_encode(
        categorical_df, ["g"], fit_on=categorical_df.where("id < 5")
    ).where("id > 2")
    assert encoded_df.columns == ["id", "g", "g_a", "g_b"]
    assert_rows(encoded_df, [(3, "a", 1, 0), (4, None, 0, 0), (5, "c", 0, 0)])


def test_restored_preprocessor_transforms_new_rows(spark):
    schema = "x double, g string"
    train_df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (9.0, "b"), (None, None)], schema
    )
    fitted = fitting.fit_preprocessor(train_df, ["g", "x"], "median")
    restored = Preparation.from_table(fitted.to_table(spark))
    assert restored == fitted and restored.feature_names == ["x", "g_a", "g_b"]
    transformed_df = spark.createDataFrame([(None, None), (3.5, "new")], schema).select(
        restored.vector()
    )
    expected = [[-1.5 / np.std([1, 2, 9, 2]), 0, 1], [0, 0, 0]]
    assert_allclose([row[0] for row in transformed_df.collect()], expected)


def test_model_matrix_is_imputed_scaled_and_encoded(spark, awkward_data):
    actual = to_indexed_pandas(features.model_matrix(spark, awkward_data), "row_id")
    complete_rows = brute_force.read_complete_rows(awkward_data, study.REQUIRED_COLUMNS)
    categorized = to_indexed_pandas(
        categories.categorize_scores(spark, awkward_data), "row_id"
    )
    ratios = categorized.drop(columns="category").join(
        complete_rows[["mouth_nose_ratio", "eye_ratio"]]
    )
    gender_dummies = pd.get_dummies(
        brute_force.labels(complete_rows.gender).str.lower(), prefix="gender"
    )
    assert set(actual.columns) == {"category", *ratios.columns, *gender_dummies.columns}
    assert actual.category.equals(categorized.category)
    assert_allclose(
        actual[ratios.columns], brute_force.standardise(ratios.fillna(ratios.median()))
    )
    assert_allclose(actual[gender_dummies.columns], gender_dummies)


def test_classification_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        list(zip("aaab", "aabb", strict=True)), ["actual", "predicted"]
    )
    assert_rows(metrics.accuracy(df), [(4, 2, 0.75, 5 / 6)])
    expected_cells = [("a", "a", 2), ("a", "b", 1), ("b", "a", 0), ("b", "b", 1)]
    assert_rows(metrics.confusion_matrix(df), expected_cells)
    per_class_df = (
        metrics.classification_report(df).where("row_kind = 'class'").drop("row_kind")
    )
    assert_rows(per_class_df, [("a", 1.0, 2 / 3, 0.8, 3), ("b", 0.5, 1.0, 2 / 3, 1)])


def test_best_candidate_index_returns_first_within_tolerance():
    assert (
        metrics.best_candidate_index([None, 0.5, 0.7, 0.7 + 1e-13], tolerance=1e-12)
        == 2
    )
    assert metrics.best_candidate_index([None], tolerance=0) is None
