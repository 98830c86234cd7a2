"""Column expressions for parsing and validating CSV lines.

`from_csv` silently repairs an unclosed quote, and a cast accepts `1d` or `Infinity` as a number.
A loader that quarantines malformed lines needs to detect both cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from proportia.functions.numeric import is_finite

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "null", "NULL")

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
_QUOTED_FIELD_PATTERN = r'\A"([^"]*+(?:""[^"]*+)*+)"'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed."""
    prefixed = concat(lit(","), line)
    return when(~line.contains('"'), split(line, ",")).when(
        prefixed.rlike(rf"\A(?:,{_FIELD_PATTERN})++\z"),
        regexp_extract_all(prefixed, lit(f",({_FIELD_PATTERN})")),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, _QUOTED_FIELD_PATTERN, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace exact matches of `NULL_TOKENS` with null, leaving other text unchanged."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII number with optional sign, point and exponent; null if invalid."""
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(_DECIMAL_PATTERN), number)


def parse_identifier(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long; null if invalid."""
    return when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("long"))
