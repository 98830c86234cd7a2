"""Numeric expressions that treat null, NaN and infinity as missing values."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    lit,
    rint,
    try_divide,
    when,
    zip_with,
)

from proportia.functions.columns import (
    ColumnOrName,
    as_column,
    nested_literal,
    quote_identifier,
)


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null.

    Written as a range predicate so it can be pushed down to skip Parquet row groups.
    """
    if isinstance(column, str):
        return expr(_is_finite_sql(column))
    return (column > -math.inf) & (column < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), as_column(column))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null if either operand is missing or the denominator is zero."""
    return try_divide(finite_or_null(numerator), finite_or_null(denominator))


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total`, or 0 if `total` is zero or either operand is null."""
    return coalesce(try_divide(part, total), lit(0.0))


def round_half_even(column: ColumnOrName, decimals: int) -> Column:
    """Round the scaled double as NumPy does: 0.575 gives 0.57, whereas `bround` gives 0.58."""
    factor = 10.0**decimals
    return rint(as_column(column) * factor) / factor


def percent_label(column: ColumnOrName) -> Column:
    """Format a fraction as an integer percentage, e.g. `37%`."""
    return concat(rint(as_column(column) * 100).cast("long").cast("string"), lit("%"))


def linspace_value(low: Column, high: Column, index: Column, num_points: int) -> Column:
    """Return element `index` of `linspace(low, high, num_points)`, with exact endpoints."""
    last_index = num_points - 1
    return when(index == last_index, high).otherwise(
        low + index * ((high - low) / last_index)
    )


def sql_double(value: float | None) -> str:
    """Format `value` as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def _is_finite_sql(name: str) -> str:
    return f"{quote_identifier(name)} > double('-inf') AND {quote_identifier(name)} < double('inf')"


def fill_non_finite_sql(name: str, fill_value: float | None) -> str:
    """Build SQL that replaces a column's null and non-finite values with `fill_value`."""
    return f"if({_is_finite_sql(name)}, {quote_identifier(name)}, {sql_double(fill_value)})"


def weighted_sum(
    terms: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return `offset` plus the weighted sum of the SQL expressions in `terms`.

    Models have dozens of terms, and parsing one SQL string is far cheaper than making Column API
    calls for each term.
    """
    products = [
        f"{term} * {sql_double(w)}" for term, w in zip(terms, weights, strict=True)
    ]
    return expr(" + ".join([sql_double(offset), *products]))


def linear_form(
    columns: Sequence[str],
    means: Iterable[float],
    weights: Iterable[float],
    offset: float = 0.0,
) -> Column:
    """Return `offset` plus the weighted sum of the mean-centred columns.

    The result is non-finite if any column is missing. Propagating NaN instead of null avoids a
    null check per term, which keeps the generated code small enough for the JVM to compile.
    """
    deviations = [
        f"(coalesce({quote_identifier(name)}, double('nan')) - {sql_double(mean)})"
        for name, mean in zip(columns, means, strict=True)
    ]
    return weighted_sum(deviations, weights, offset)


def array_sum(array: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return aggregate(array, lit(0.0), lambda acc, value: acc + value)


def dot(array: ColumnOrName, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and constant weights."""
    weights_array = nested_literal(
        [float(weight) for weight in weights], "array<double>"
    )
    return array_sum(
        zip_with(array, weights_array, lambda value, weight: value * weight)
    )
