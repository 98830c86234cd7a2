"""Small helpers for building column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return get(transform(array(value), body), 0)


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def bucket_index(value: Column, boundaries: Column, max_boundaries: int) -> Column:
    """Count the boundaries <= `value` by binary search.

    `boundaries` must be sorted ascending and have at most `max_boundaries` elements.
    """
    strides = nested_literal(
        [2**power for power in reversed(range(max_boundaries.bit_length()))],
        "array<int>",
    )

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(get(boundaries, candidate - 1) <= value, candidate).otherwise(index)

    return aggregate(strides, lit(0), advance)
