"""Fitted preprocessing: impute, scale and encode columns, and serialise the fitted parameters.

See `proportia.operators.fitting` for fitting a `Preparation` to a DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    lit,
    when,
    zeroifnull,
)

from proportia.functions.columns import (
    bucket_index,
    nested_literal,
    let,
    quote_identifier,
)
from proportia.functions.numeric import (
    fill_non_finite_sql,
    finite_or_null,
    sql_double,
    weighted_sum,
)
from proportia.runtime import collect_small, create_small_df

_STORAGE_SCHEMA = (
    "position int, fitted_rows bigint,"
    " number struct<column: string, mean: double, scale: double, fill: double>,"
    " category struct<column: string, vocabulary: array<string>, fill: string,"
    " shares: array<double>>"
)

# Up to this vocabulary size, a linear scan in generated code is faster than a binary search.
_MAX_LINEAR_SCAN_VOCABULARY = 32


@dataclass(frozen=True)
class NumericTransform:
    """Impute missing values with `fill`, if set, then standardise with `mean` and `scale`."""

    column: str
    mean: float | None
    scale: float | None
    fill: float | None = None

    @property
    def sql(self) -> str:
        """The SQL expression for the imputed and standardised value."""
        imputed = fill_non_finite_sql(self.column, self.fill)
        return f"(({imputed} - {sql_double(self.mean)}) / {sql_double(self.scale)})"


@dataclass(frozen=True)
class CategoricalTransform:
    """Impute nulls with `fill`, if set, then one-hot encode the column.

    `vocabulary` is sorted in ascending order. If `shares`, the relative frequencies of its
    values, is set, the one-hot features are also standardised.
    """

    column: str
    vocabulary: Sequence[str]
    fill: str | None = None
    shares: Sequence[float] | None = None

    def code(self) -> Column:
        """Return the value's zero-based index in the vocabulary, or -1 if it is unknown."""
        vocabulary = nested_literal(self.vocabulary, "array<string>")
        return _category_index(
            self.column, vocabulary, len(self.vocabulary), lit(self.fill)
        )

    def indicators(self) -> Column:
        """Return the one-hot array for the row's value; all zeros for an unknown value."""
        return self._one_set([(0, 1)] * len(self.vocabulary), "int")

    def features(self) -> Column:
        """Return the one-hot features as doubles, standardised if `shares` is set."""
        return self._one_set(self.levels(), "double")

    def dot(self, code: Column, weights: Sequence[float]) -> Column:
        """Look up the dot product of `features` and `weights` by `code`, without encoding it."""
        weighted = [
            (w * off, w * on)
            for w, (off, on) in zip(weights, self.levels(), strict=True)
        ]
        baseline = math.fsum(off for off, _ in weighted)
        dot_products = [baseline, *(baseline - off + on for off, on in weighted)]
        return get(nested_literal(dot_products, "array<double>"), code.cast("int") + 1)

    def expand(self, codes: np.ndarray) -> np.ndarray:
        """Expand category codes into a matrix of `features`, with one column per input row."""
        off, on = np.reshape(self.levels(), (-1, 2, 1)).swapaxes(0, 1)
        return np.where(codes == np.arange(len(self.vocabulary))[:, None], on, off)

    def levels(self) -> list[tuple[float, float]]:
        """Return the (off, on) values of each one-hot feature."""
        if self.shares is None:
            return [(0.0, 1.0)] * len(self.vocabulary)
        scaling_stats = [
            (share, math.sqrt(share * (1 - share)) or 1.0) for share in self.shares
        ]
        return [
            ((0 - share) / scale, (1 - share) / scale) for share, scale in scaling_stats
        ]

    def _one_set(self, levels: list[tuple], element_type: str) -> Column:
        off, on = (
            nested_literal([pair[i] for pair in levels], f"array<{element_type}>")
            for i in (0, 1)
        )
        code = self.code()
        return concat(
            F.slice(off, 1, greatest(code, lit(0))),
            F.slice(on, greatest(code, lit(0)) + 1, (code >= 0).cast("int")),
            F.slice(off, code + 2, len(levels)),
        )


@dataclass(frozen=True)
class Preparation:
    """Column transforms, fitted on `fitted_rows` rows, that produce a model's features."""

    fitted_rows: int
    numbers: Sequence[NumericTransform]
    categories: Sequence[CategoricalTransform] = ()

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in `vector` order."""
        one_hot_names = [
            f"{t.column}_{value}" for t in self.categories for value in t.vocabulary
        ]
        return [transform.column for transform in self.numbers] + one_hot_names

    @property
    def unlearnt_features(self) -> list[str]:
        """The names of the features that had no values to fit on."""
        if not self.fitted_rows:
            return self.feature_names
        return [
            transform.column for transform in self.numbers if transform.mean is None
        ]

    def scaled(self, names: Sequence[str] | None = None) -> dict[str, Column]:
        """Return the scaled numeric columns for `withColumns`, keyed by `names` or input name."""
        names = names or [transform.column for transform in self.numbers]
        return {
            name: expr(transform.sql)
            for name, transform in zip(names, self.numbers, strict=True)
        }

    def indicators(self) -> Column:
        """Concatenate the 0/1 one-hot arrays of all categorical columns."""
        return concat(*[transform.indicators() for transform in self.categories])

    def vector(self) -> Column:
        """Return the full feature vector: numeric features followed by one-hot features."""
        return concat(
            self._numbers(), *[transform.features() for transform in self.categories]
        )

    def point(self) -> Column:
        """Return a compact `vector`, with categorical columns index-encoded instead of one-hot."""
        codes = [
            array(transform.code().cast("double")) for transform in self.categories
        ]
        return concat(self._numbers(), *codes)

    def expand(self, points: np.ndarray) -> np.ndarray:
        """Expand each matrix column from a `point` to a `vector`, for use inside a Spark task."""
        numeric_features, codes = np.split(points, [len(self.numbers)])
        return np.vstack(
            [
                numeric_features,
                *map(CategoricalTransform.expand, self.categories, codes),
            ]
        )

    def dot(
        self, point_column: str, weights: Sequence[float], offset: float = 0.0
    ) -> Column:
        """Return `offset` plus the dot product of `vector` and `weights`, from a `point` column."""
        weight_iter = iter(weights)
        num_numeric = len(self.numbers)
        numeric_exprs = [f"get({point_column}, {i})" for i in range(num_numeric)]
        total = weighted_sum(numeric_exprs, islice(weight_iter, num_numeric), offset)
        for i, transform in enumerate(self.categories, start=num_numeric):
            total += transform.dot(
                get(point_column, i),
                list(islice(weight_iter, len(transform.vocabulary))),
            )
        return total

    def _numbers(self) -> Column:
        # A column with no fitted statistics carries no information, so treat it as a constant.
        exprs = ", ".join(
            "0D" if transform.mean is None else transform.sql
            for transform in self.numbers
        )
        return expr(f"CAST(array({exprs}) AS array<double>)")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the transforms to a DataFrame with one row per input column."""
        transforms = [(astuple(transform), None) for transform in self.numbers]
        transforms += [(None, astuple(transform)) for transform in self.categories]
        rows = [
            (position, self.fitted_rows, *transform)
            for position, transform in enumerate(transforms)
        ]
        return create_small_df(spark, rows, _STORAGE_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Preparation":
        """Deserialise a `Preparation` from the output of `to_table`."""
        rows = sorted(
            collect_small(df, "prepared columns"), key=lambda row: row.position
        )
        return cls(
            rows[0].fitted_rows,
            tuple(NumericTransform(*row.number) for row in rows if row.number),
            tuple(CategoricalTransform(*row.category) for row in rows if row.category),
        )


def _category_index(
    column: str, vocabulary: Column, max_size: int, fill: Column
) -> Column:
    """Return a value's index in a sorted vocabulary of at most `max_size` entries, or -1."""
    value = coalesce(col(quote_identifier(column)), fill)
    if max_size <= _MAX_LINEAR_SCAN_VOCABULARY:
        return (zeroifnull(array_position(vocabulary, value)) - 1).cast("int")
    return let(
        bucket_index(value, vocabulary, max_size) - 1,
        lambda index: when(get(vocabulary, index) == value, index).otherwise(-1),
    )


def select_feature_vector(
    preparations: Sequence[Preparation], preparation_index: Column
) -> Column:
    """Build each row's `point` using the preparation at `preparation_index`.

    All preparations must be fitted on the same columns.
    """

    def select_param(values: list, data_type: str) -> Column:
        return get(nested_literal(values, f"array<{data_type}>"), preparation_index)

    features = []
    for transforms in zip(*(prep.numbers for prep in preparations), strict=True):
        fill, mean, scale = (
            select_param(
                [getattr(transform, param) for transform in transforms], "double"
            )
            for param in ("fill", "mean", "scale")
        )
        scaled = (coalesce(finite_or_null(transforms[0].column), fill) - mean) / scale
        features.append(coalesce(scaled, lit(0.0)))
    for transforms in zip(*(prep.categories for prep in preparations), strict=True):
        vocabulary = select_param(
            [transform.vocabulary for transform in transforms], "array<string>"
        )
        fill = select_param([transform.fill for transform in transforms], "string")
        max_size = max(len(transform.vocabulary) for transform in transforms)
        features.append(
            _category_index(transforms[0].column, vocabulary, max_size, fill)
        )
    return array(*features).cast("array<double>")
