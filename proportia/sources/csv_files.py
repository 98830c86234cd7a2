"""Read and write CSV files with a header row and standard quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from proportia.functions.columns import quote_identifier
from proportia.functions.csv_text import null_if_missing
from proportia.functions.numeric import finite_or_null
from proportia.operators.cleaning import cast_columns
from proportia.operators.ordering import with_row_numbers
from proportia.runtime import create_small_df
from proportia.sources.filesystem import exists
from proportia.sources.store import get_current_version_path, publish

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("bigint", "double")


def write_csv(df: DataFrame, path: str) -> str:
    """Publish `df` as CSV, replacing any previous export, and return the output directory.

    Nulls, empty strings, NaN and infinity are all written as empty fields.
    """
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    cleaned_df = df.withColumns({name: finite_or_null(name) for name in float_columns})
    return publish(cleaned_df, path, "csv", emptyValue="", **_CSV_OPTIONS)


def read_written_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the CSV that `write_csv` published at `path`. Only empty fields are parsed as null."""
    version_dir = get_current_version_path(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"no CSV has been published at {path}")
    reader = spark.read.options(
        multiLine=True, lineSep="\n", mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(version_dir)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    missing_ok: bool = False,
    multiline: bool = False,
    row_number: str | None = None,
) -> DataFrame:
    """Read external CSV files, parsing missing-value markers such as `NA` as null.

    With a DDL `schema`, each file's header must match it, and values that fail to cast become
    null. Without one, an extra pass infers the narrowest type that fits each column.
    With `missing_ok`, a missing path returns an empty DataFrame with the given schema.
    `multiline` allows line breaks in quoted fields, but makes the files non-splittable.
    `row_number` names a leading column of 1-based row numbers, ordered by file path and line.
    """
    declared_fields = StructType.fromDDL(schema) if schema else []
    column_types = {
        field.name: field.dataType.simpleString() for field in declared_fields
    }
    string_schema = ", ".join(
        f"{quote_identifier(name)} string" for name in column_types
    )
    if missing_ok and not exists(spark, path):
        if schema is None:
            raise ValueError("an absent file can only be read with a declared schema")
        return create_small_df(
            spark, [], f"{row_number} bigint, {schema}" if row_number else schema
        )
    reader = spark.read.options(
        multiLine=multiline, enforceSchema=False, **_CSV_OPTIONS
    )
    raw_df = reader.csv(path, schema=string_schema or None)
    cleaned_cols = [
        null_if_missing(F.col(quote_identifier(name))).alias(name)
        for name in raw_df.columns
    ]
    column_types = column_types or _infer_types(raw_df.select(cleaned_cols))
    if row_number is None:
        return cast_columns(raw_df.select(cleaned_cols), column_types)
    sort_keys = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    numbered_df = with_row_numbers(
        raw_df.withColumn("_origin", struct(*sort_keys)), ["_origin"], row_number
    )
    return cast_columns(numbered_df.select(row_number, *cleaned_cols), column_types)


def _infer_types(df: DataFrame) -> dict[str, str]:
    def infer_column_type(name: str) -> Column:
        col = F.col(quote_identifier(name))
        candidate_types = [
            when(count(col.try_cast(t)) == count(col), t) for t in _INFERRED_TYPES
        ]
        return coalesce(*candidate_types, lit("string"))

    return dict(
        zip(
            df.columns, df.agg(*map(infer_column_type, df.columns)).first(), strict=True
        )
    )
