"""Parse delivered CSV files, stored as a table of text lines, into typed records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    size,
    transform,
    when,
)

from proportia import study
from proportia.functions import csv_text

LINE_COLUMNS = ("line_id", "source_file", "line_no", "line_text")

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Field:
    """A CSV column definition: source header, canonical name and a parser for non-string types."""

    header: str
    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False


Layout = tuple[Field, ...]

# Headers of the survey form export, in file order, mapped to their canonical column names.
SURVEY_LAYOUT: Layout = (
    Field("Id", "response_id", csv_text.parse_identifier, required=True),
    Field("Start time", "start_time"),
    Field("Completion time", "completion_time"),
    Field("Email", "email"),
    Field("Name", "name"),
    Field("Photo", "photo_url"),
    Field("race?", "race"),
    Field("gender?", "gender"),
)

MEASUREMENT_LAYOUT: Layout = (
    *[Field(name, name) for name in study.TEXT_COLUMNS],
    *[Field(name, name, csv_text.parse_decimal) for name in study.NUMERIC_COLUMNS],
)


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each data line into a row with `LINE_COLUMNS`, `problem` and the typed fields.

    Valid lines have null `problem` and `line_text`. For invalid lines, `problem` describes the
    error and the field values are unreliable. Headers and empty lines are skipped.
    """
    text = csv_text.strip_carriage_return(col("line_text"))
    values = transform(
        csv_text.split_raw_fields(text),
        lambda field: csv_text.null_if_missing(csv_text.unquote(field)),
    )
    cells = col("cells")
    raw_cols = {field: get(cells, position) for position, field in enumerate(layout)}
    typed_cols = {
        field.name: field.parse(cell) if field.parse else cell
        for field, cell in raw_cols.items()
    }

    problem = when(cells.isNull(), "unclosed quote")
    problem = problem.when(size(cells) != len(layout), "wrong number of fields")
    for field, cell in raw_cols.items():
        if field.required:
            problem = problem.when(cell.isNull(), f"missing {field.name}")
        if field.parse:
            is_malformed = cell.isNotNull() & isnull(field.name)
            problem = problem.when(is_malformed, f"malformed {field.name}")

    return (
        lines_df.filter((col("line_no") != 1) & ~col("line_text").isin("", "\r"))
        .withColumn("cells", values)
        .withColumns(typed_cols)
        .select(*LINE_COLUMNS, problem.alias("problem"), *typed_cols)
        .withColumn("line_text", when(isnotnull("problem"), col("line_text")))
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the `line_id` and typed fields of the lines that parsed successfully."""
    return parsed_df.filter(isnull("problem")).drop(
        "source_file", "line_no", "line_text", "problem"
    )


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, line number, raw text and error."""
    return parsed_df.filter(isnotnull("problem")).select(*LINE_COLUMNS, "problem")


def check_headers(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file with its `header` line, if any, and whether it matches `layout`."""
    header_lines_df = lines_df.select(
        "source_file", when(col("line_no") == 1, col("line_text")).alias("header")
    )
    headers_df = (
        header_lines_df.distinct()
        .groupBy("source_file")
        .agg(F.max("header").alias("header"))
    )
    text = csv_text.strip_carriage_return(ltrim("header", lit(_BYTE_ORDER_MARK)))
    actual_names = transform(csv_text.split_raw_fields(text), csv_text.unquote)
    expected_names = lit([field.header for field in layout])
    return headers_df.withColumn("is_expected", actual_names.eqNullSafe(expected_names))
