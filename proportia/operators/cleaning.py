"""Column selection and missing-value handling. None of these operators trigger a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.types import NumericType, StringType

from proportia.functions.columns import all_of, quote_identifier
from proportia.functions.numeric import finite_or_null, is_finite
from proportia.functions.text import normalize_text

ColumnKind = Literal["number", "text"]

_TYPES_BY_KIND = {"number": NumericType, "text": StringType}


def columns_of_type(
    df: DataFrame, kind: ColumnKind, subset: Iterable[str] | None = None
) -> list[str]:
    """Return the names of the numeric or string columns, optionally restricted to `subset`."""
    schema = df.schema
    names = schema.names if subset is None else subset
    return [
        name
        for name in names
        if isinstance(schema[name].dataType, _TYPES_BY_KIND[kind])
    ]


def select_by_type(df: DataFrame, kind: ColumnKind) -> DataFrame:
    """Select only the numeric or only the string columns."""
    return df.select([quote_identifier(name) for name in columns_of_type(df, kind)])


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    ignore_missing: bool = False,
) -> DataFrame:
    """Select the `keep` columns (all if None) except `drop`. Unknown names raise by default."""
    available = df.columns
    keep = available if keep is None else keep
    if not ignore_missing:
        _require_columns(available, [*keep, *drop])
    return df.select(
        [
            quote_identifier(name)
            for name in keep
            if name in available and name not in drop
        ]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename raw columns to standard names. Unlike Spark's rename, this raises if one is missing."""
    _require_columns(df.columns, mapping)
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns. Values that cannot be cast become null, and nulls never become strings."""
    return df.withColumns(
        {
            name: col(quote_identifier(name)).try_cast(dtype)
            for name, dtype in types.items()
        }
    )


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or a non-finite number in any `subset` column (all by default)."""
    subset = df.columns if subset is None else subset
    numeric_columns = columns_of_type(df, "number", subset)
    return df.filter(
        all_of(
            (
                is_finite(name)
                if name in numeric_columns
                else isnotnull(quote_identifier(name))
            )
            for name in subset
        )
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinity with null, so that a null check finds every missing number."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill each column's missing values with a constant. A default of None leaves them null."""
    cleaned_df = nullify_non_finite(df, columns_of_type(df, "number", defaults))
    return cleaned_df.withColumns(
        {name: coalesce(name, lit(v)) for name, v in defaults.items()}
    )


def filter_valid_keys(df: DataFrame, column: str) -> DataFrame:
    """Trim a string key and drop rows where it is null, empty or `nan` (case-insensitive)."""
    trimmed_df = df.withColumn(column, normalize_text(column))
    return trimmed_df.filter(~col(column).rlike(r"(?i)\A(?:nan)?\z"))


def _require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise KeyError(f"no such columns: {', '.join(missing)}")
