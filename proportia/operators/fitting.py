"""Fit imputation values, scaling parameters and vocabularies on a DataFrame.

The MLlib equivalents give different results: its scaler uses the sample standard deviation, its
median is approximate, its imputer rejects string columns and its encoder drops a category.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, concat, expr, lit, var_pop

from proportia.functions.columns import quote_identifier
from proportia.functions.numeric import finite_or_null
from proportia.operators.cleaning import columns_of_type, fill_defaults
from proportia.operators.counting import value_counts
from proportia.operators.joins import left_join_result
from proportia.operators.preparation import (
    CategoricalTransform,
    NumericTransform,
    Preparation,
)
from proportia.operators.quantiles import grouped_quantiles
from proportia.operators.reshaping import melt
from proportia.runtime import collect_small, run_concurrently

ImputeStrategy = Literal["mean", "median"]
IMPUTE_STRATEGIES: tuple[ImputeStrategy, ...] = ("mean", "median")

_DEFAULT_GROUP = 0


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics for a column with `count` finite values out of `rows` total rows."""

    rows: int = 0
    count: int = 0
    average: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def mean(self) -> float | None:
        """The mean, free of rounding error if the values are all equal."""
        return self.low if self.low == self.high else self.average

    def rule(self, column: str, fill_value: float | None = None) -> NumericTransform:
        """Derive the column's scaling after imputing `fill_value`, without another scan."""
        if not self.count:
            can_impute = fill_value is not None and self.rows > 0
            return (
                NumericTransform(column, fill_value, 1.0, fill_value)
                if can_impute
                else NumericTransform(column, None, None)
            )
        mean = self.mean
        variance = 0.0 if self.low == self.high else self.variance
        if fill_value is not None:
            missing_rate = 1 - self.count / self.rows
            variance = (1 - missing_rate) * (
                variance + missing_rate * (fill_value - mean) ** 2
            )
            mean += missing_rate * (fill_value - mean)
        return NumericTransform(column, mean, math.sqrt(variance) or 1.0, fill_value)


def _to_long_format(df: DataFrame, columns: Sequence[str], by: str | None) -> DataFrame:
    return melt(
        df.withColumn("part", col(by) if by else lit(_DEFAULT_GROUP)), ["part"], columns
    )


def _compute_summaries(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> dict[tuple[Hashable, str], NumericSummary]:
    if not columns:
        return {}
    long_df = _to_long_format(df, columns, by).withColumn(
        "value", finite_or_null("value").cast("double")
    )
    aggregates = [f("value") for f in (F.count, avg, var_pop, F.min, F.max)]
    stats_df = long_df.groupBy("part", "column_name").agg(F.count("*"), *aggregates)
    rows = collect_small(stats_df, "column summaries", len(columns))
    summaries = {row[:2]: NumericSummary(*row[2:]) for row in rows}
    return defaultdict(NumericSummary, summaries)


def _compute_medians(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> dict[tuple[Hashable, str], float]:
    if not columns:
        return {}
    medians_df = grouped_quantiles(
        _to_long_format(df, columns, by), ["part", "column_name"], "value", [0.5]
    )
    return {
        row[:2]: row.quantiles[0]
        for row in collect_small(medians_df, "medians", len(columns))
    }


def _count_categories(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> dict[tuple[Hashable, str], dict[str | None, int]]:
    counts = defaultdict(dict)
    if columns:
        counts_df = (
            _to_long_format(df, columns, by)
            .groupBy("part", "column_name", "value")
            .count()
        )
        for group, column, value, count in collect_small(
            counts_df, "categories to encode"
        ):
            counts[group, column][value] = count
    return counts


def _build_vocabulary(counts: dict[str | None, int]) -> list[str]:
    return sorted(value for value in counts if value is not None)


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: ImputeStrategy
) -> dict[str, float | None]:
    """Return the mean or exact median of each column's finite values."""
    if strategy == "median":
        medians = _compute_medians(df, columns)
        return {name: medians.get((_DEFAULT_GROUP, name)) for name in columns}
    summaries = _compute_summaries(df, columns)
    return {name: summaries[_DEFAULT_GROUP, name].mean for name in columns}


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's mode, at any cardinality. Ties go to the smallest value."""
    counts_df = melt(df, [], columns).dropna().groupBy("column_name", "value").count()
    modes_df = counts_df.groupBy("column_name").agg(
        expr("min(struct(-count, value)).value")
    )
    return dict.fromkeys(columns) | dict(modes_df.collect())


def impute_numeric(
    df: DataFrame,
    columns: Sequence[str],
    strategy: ImputeStrategy,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Impute missing numeric values with the mean or median of `fit_on` (default: `df`)."""
    return fill_defaults(
        df, compute_fill_values(df if fit_on is None else fit_on, columns, strategy)
    )


def impute_mode(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute null strings with the mode of `fit_on` (default: `df`)."""
    return fill_defaults(df, compute_modes(df if fit_on is None else fit_on, columns))


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Preparation:
    """Fit each column's mean and population standard deviation; constant columns get scale 1."""
    summaries = _compute_summaries(df, columns)
    transforms = tuple(summaries[_DEFAULT_GROUP, name].rule(name) for name in columns)
    return Preparation(summaries[_DEFAULT_GROUP, columns[0]].rows, transforms)


def standardize(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Replace columns with their z-scores, using the statistics of `fit_on` (default: `df`)."""
    return df.withColumns(
        fit_scaler(df if fit_on is None else fit_on, columns).scaled()
    )


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Append a 0/1 column `<column>_<value>` for every category in `fit_on` (default: `df`).

    No category is dropped. Null and unseen values are encoded as all zeros.
    """
    counts = _count_categories(df if fit_on is None else fit_on, columns)
    indicators = [
        col(quote_identifier(name))
        .eqNullSafe(value)
        .cast("int")
        .alias(f"{name}_{value}")
        for name in columns
        for value in _build_vocabulary(counts[_DEFAULT_GROUP, name])
    ]
    return df.select("*", *indicators)


def vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `category`, `row_count` and `place` per string column value, at any cardinality."""
    return value_counts(df, columns).drop("share")


def with_indicators(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the same one-hot `indicators` as `fit_preprocessor` by joining a `vocabulary_table`."""
    mode_expr = expr("min(struct(-row_count, category)).category")
    summaries = (
        vocabulary_df.groupBy("column_name").agg(F.count("*"), mode_expr).collect()
    )
    vectors = dict.fromkeys(columns, array().cast("array<int>"))
    for i, (name, size, mode) in enumerate(summaries):
        position_col = f"_place_{i}"
        lookup_df = vocabulary_df.filter(col("column_name") == name)
        lookup_df = lookup_df.selectExpr(
            "category AS _value", f"int(place) AS {position_col}"
        )
        df = left_join_result(
            df.withColumn("_value", coalesce(name, lit(mode))), lookup_df, ["_value"]
        )
        one_hot_sql = f"array_insert(array_repeat(0, {size - 1}), {position_col}, 1)"
        vectors[name] = expr(f"coalesce({one_hot_sql}, array_repeat(0, {size}))")
    temp_cols = ["_value", *(f"_place_{i}" for i in range(len(summaries)))]
    return df.withColumn("indicators", concat(*vectors.values())).drop(*temp_cols)


def fit_preprocessors(
    df: DataFrame,
    columns: Sequence[str],
    strategies: Sequence[ImputeStrategy],
    by: str | None = None,
) -> dict[tuple[Hashable, ImputeStrategy], Preparation]:
    """Fit a preprocessor per `by` group and strategy using shared scans; see `fit_preprocessor`."""
    numeric_cols = columns_of_type(df, "number", columns)
    string_cols = columns_of_type(df, "text", columns)
    summaries, medians, counts = run_concurrently(
        df.sparkSession,
        lambda: _compute_summaries(df, numeric_cols, by),
        lambda: _compute_medians(
            df, numeric_cols if "median" in strategies else [], by
        ),
        lambda: _count_categories(df, string_cols, by),
    )
    row_counts = {} if by else {_DEFAULT_GROUP: 0}
    row_counts |= {group: summary.rows for (group, _), summary in summaries.items()}
    row_counts |= {
        group: sum(frequencies.values()) for (group, _), frequencies in counts.items()
    }

    def build_numeric_transform(
        group: Hashable, name: str, strategy: ImputeStrategy
    ) -> NumericTransform:
        summary = summaries[group, name]
        fill_values = {"mean": summary.mean, "median": medians.get((group, name))}
        return summary.rule(name, fill_values[strategy])

    def build_categorical_transform(group: Hashable, name: str) -> CategoricalTransform:
        vocabulary = _build_vocabulary(counts[group, name])
        mode = max(vocabulary, key=counts[group, name].get, default=None)
        return CategoricalTransform(name, vocabulary, mode)

    return {
        (group, strategy): Preparation(
            row_count,
            tuple(
                build_numeric_transform(group, name, strategy) for name in numeric_cols
            ),
            tuple(build_categorical_transform(group, name) for name in string_cols),
        )
        for group, row_count in row_counts.items()
        for strategy in strategies
    }


def fit_preprocessor(
    df: DataFrame, columns: Sequence[str], strategy: ImputeStrategy = "mean"
) -> Preparation:
    """Fit a preprocessor that transforms each column according to its type.

    Numeric columns are imputed using `strategy` and standardized. String columns are imputed with
    their mode and one-hot encoded without scaling, with categories in code point order.
    """
    return fit_preprocessors(df, columns, [strategy])[_DEFAULT_GROUP, strategy]


def fit_scaled_preprocessor(
    df: DataFrame, columns: Sequence[str], scale_on: Column
) -> Preparation:
    """Fit a preprocessor for regularized models that also standardizes the one-hot indicators.

    Medians and vocabularies are fitted on all rows, and scaling on the rows matching `scale_on`.
    Null strings are not imputed and set no indicator.
    """
    numeric_cols = columns_of_type(df, "number", columns)
    string_cols = columns_of_type(df, "text", columns)
    summaries, medians, counts = run_concurrently(
        df.sparkSession,
        lambda: _compute_summaries(df.filter(scale_on), numeric_cols),
        lambda: _compute_medians(df, numeric_cols),
        lambda: _count_categories(
            df.withColumn("_scaled_on", scale_on), string_cols, "_scaled_on"
        ),
    )
    row_count = summaries[_DEFAULT_GROUP, numeric_cols[0]].rows

    def build_categorical_transform(name: str) -> CategoricalTransform:
        vocabulary = _build_vocabulary(counts[True, name] | counts[False, name])
        shares = [
            counts[True, name].get(value, 0) / max(row_count, 1) for value in vocabulary
        ]
        return CategoricalTransform(name, vocabulary, shares=shares)

    numeric_transforms = (
        summaries[_DEFAULT_GROUP, n].rule(n, medians.get((_DEFAULT_GROUP, n)))
        for n in numeric_cols
    )
    return Preparation(
        row_count,
        tuple(numeric_transforms),
        tuple(map(build_categorical_transform, string_cols)),
    )
