"""Column expressions for normalizing free text and parsing file paths."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from proportia.functions.columns import ColumnOrName

# Characters with the Unicode White_Space property. Spark's default `trim` only strips spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches the last dot and everything after it, unless that dot starts or ends the name.
_EXTENSION_PATTERN = r"(?s)(?<=.)\.([^.]+)\z"


def normalize_text(column: ColumnOrName, lower: bool = False) -> Column:
    """Trim Unicode whitespace from both ends and optionally lowercase. Nulls are preserved."""
    trimmed = btrim(column, lit(WHITESPACE))
    return F.lower(trimmed) if lower else trimmed


def normalize_group_label(column: ColumnOrName, lower: bool = False) -> Column:
    """Normalize a free-text response into a group label, mapping blank strings to null."""
    return nullif(normalize_text(column, lower), lit(""))


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(name: ColumnOrName) -> Column:
    """Strip the last extension: `a.b.jpg` becomes `a.b`, while `.jpg` and `a.` are unchanged."""
    return regexp_replace(name, _EXTENSION_PATTERN, "")


def path_parts(path: ColumnOrName) -> dict[str, Column]:
    """Split a path into `filename`, `stem` and `extension` columns, for `withColumns`."""
    name = file_name(path)
    return {
        "filename": name,
        "stem": file_stem(name),
        "extension": regexp_extract(name, _EXTENSION_PATTERN, 1),
    }


def is_visible_file(path: ColumnOrName, extensions: Iterable[str]) -> Column:
    """Match non-hidden files with one of `extensions`, in all lowercase or all uppercase."""
    ext_patterns = [
        re.escape(variant)
        for ext in extensions
        for variant in (ext.lower(), ext.upper())
    ]
    return file_name(path).rlike(rf"(?s)\A[^.].*\.(?:{'|'.join(ext_patterns)})\z")
