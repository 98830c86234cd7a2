"""Tests for column expressions against hand-computed results."""

import csv
import io
import math
import random
import sys

import pytest
from pyspark.sql.functions import array, col, lit, transform

from proportia.functions import csv_text, geometry, numeric, text


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_whitespace_constant_matches_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    assert list(text.WHITESPACE) == [
        space for space in spaces if space not in separators
    ]


def test_normalization_trims_only_leading_and_trailing_whitespace(apply):
    padded = f"{text.WHITESPACE}Á  b{text.WHITESPACE}"
    assert apply(text.normalize_text, [padded, " ", None]) == ["Á  b", "", None]
    assert apply(
        lambda value: text.normalize_group_label(value, lower=True), [padded, " "]
    ) == ["á  b", None]


def test_path_parts(apply):
    paths = ["a.b/c.d.JPG", "a/.hidden", "dot.", "..x", "a.b/plain"]
    assert apply(lambda path: array(*text.path_parts(path).values()), paths) == [
        ["c.d.JPG", "c.d", "JPG"],
        [".hidden", ".hidden", ""],
        ["dot.", "dot.", ""],
        ["..x", ".", "x"],
        ["plain", "plain", ""],
    ]


def test_half_even_rounding_applies_to_scaled_double(apply):
    fractions = [0.125, 0.575, 0.545]
    assert apply(lambda x: numeric.round_half_even(x, 2), fractions, "double") == [
        0.12,
        0.57,
        0.55,
    ]
    assert apply(numeric.percent_label, [0.125, 0.375, 0.0], "double") == [
        "12%",
        "38%",
        "0%",
    ]


def test_safe_divide_returns_null_unless_denominator_is_finite_and_nonzero(apply):
    divisors = [4.0, 0.0, math.inf, math.nan, None]
    assert (
        apply(lambda x: numeric.safe_divide(lit(1.0), x), divisors, "double")
        == [0.25] + [None] * 4
    )


def test_score_is_100_at_the_golden_ratio_and_is_not_clamped(apply):
    scores = apply(lambda x: geometry.proximity_score([x, x]), [1.618, 4.854], "double")
    assert scores == pytest.approx([100, -100])


def test_field_splitting_matches_csv_module(apply):
    # Fuzz with random strings rich in CSV special characters; most are intentionally malformed.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('a é\\,,"""', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines.append('"' + 'x""' * 50_000 + '",' + "y," * 5000)

    def parse_with_csv_module(line):
        records = list(csv.reader(io.StringIO(f"{line}\nend")))
        return records[0] if len(records) == 2 else None

    actual = apply(
        lambda line: transform(csv_text.split_raw_fields(line), csv_text.unquote), lines
    )
    assert actual == [parse_with_csv_module(line) for line in lines]
