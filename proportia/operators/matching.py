"""Multi-pattern substring matching using equi-joins.

A `contains` join compares every text with every search pattern (needle). Instead, this module
indexes needles by a short byte n-gram, the anchor, and stores only the offsets and lengths of the
needles around each anchor. Each text probes the index at some of its positions, extracts one
candidate substring per (offset, length) entry and joins the candidates to the needles. The cost per
text therefore depends on its length rather than on the number of needles.

The anchor is a needle's first four bytes. The alphabet bounds the number of distinct anchors
regardless of the needle count, so the index is broadcast and probed at every byte without a
shuffle. Candidates that must be shuffled for the final join are first prefiltered by suffix.

If the index still turns out too large to broadcast, the probes are shuffled, so their number must
be kept low. Each needle is then indexed under a longer anchor at each of its first few offsets, so
a text only needs to probe every few bytes. Longer needles allow longer strides, up to six bytes.
"""

from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    inline,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from proportia.operators.joins import Lookup
from proportia.operators.reshaping import union_rows
from proportia.runtime import run_concurrently, materialize

# Needles are indexed in three length classes, each a half-open [low, high) range in bytes.
_LENGTH_CLASSES = list(pairwise((1, 6, 12, 2**31 - 1)))
_MAX_STRIDE = 6
_SUFFIX_BYTES = 4


def _folded(column: str) -> Column:
    """Convert to lowercase UTF-8 bytes, which match like text but can be sliced at any offset."""
    return lower(column).cast("binary")


def find_substring_matches(
    texts_df: DataFrame, needles: DataFrame, key: str, text_col: str, needle_col: str
) -> DataFrame:
    """Return `key` and the needle's columns for each case-insensitive occurrence in a text.

    Needles are matched literally, and an empty needle matches nothing.
    """
    length, length_metrics = F.length("_needle"), {}
    for low, high in _LENGTH_CLASSES:
        length_in_class = when((length >= low) & (length < high), length)
        length_metrics |= {
            f"shortest_{low}": F.min(length_in_class),
            f"longest_{low}": F.max(length_in_class),
        }
    normalized_df = needles.withColumn("_needle", _folded(needle_col))
    needle_lookup = Lookup(normalized_df.filter(length > 0), **length_metrics)
    length_ranges = [
        (
            needle_lookup.metrics[f"shortest_{low}"],
            needle_lookup.metrics[f"longest_{low}"],
        )
        for low, _ in _LENGTH_CLASSES
        if needle_lookup.metrics[f"shortest_{low}"]
    ]
    haystacks = texts_df.select(key, _folded(text_col).alias("_text"))
    jobs = [
        partial(_generate_candidates, haystacks, needle_lookup.table, key, *bounds)
        for bounds in length_ranges or [(1, 1)]
    ]
    candidates_df = union_rows(run_concurrently(texts_df.sparkSession, *jobs))
    if not needle_lookup.is_small:
        # Materialize because the salted join reads its input twice, first to detect hot keys.
        candidates_df = materialize(
            _prefilter_by_suffix(candidates_df, needle_lookup.table)
        )
    return needle_lookup.join(candidates_df, ["_needle"]).drop("_needle")


def _prefilter_by_suffix(candidates_df: DataFrame, needles: DataFrame) -> DataFrame:
    """Drop candidates whose suffix and length match no needle, unless that requires a shuffle."""
    suffix_hash = xxhash64(
        substring("_needle", -_SUFFIX_BYTES, _SUFFIX_BYTES), F.length("_needle")
    )
    suffix_lookup = Lookup(needles.select(suffix_hash.alias("_ending")).distinct())
    if not suffix_lookup.is_small:
        return candidates_df
    hashed_df = candidates_df.withColumn("_ending", suffix_hash)
    return suffix_lookup.join(hashed_df, ["_ending"], "left_semi").drop("_ending")


def _build_anchor_index(needles: DataFrame, stride: int, width: int) -> Lookup:
    """Index (offset, needle length) by the `width`-byte anchors at the first `stride` offsets."""
    return Lookup(
        needles.withColumn("_lead", explode(sequence(lit(0), lit(stride - 1))))
        .groupBy(expr(f"xxhash64(substring(_needle, _lead + 1, {width})) AS _anchor"))
        .agg(expr("collect_set(struct(_lead, length(_needle) AS _length)) AS _extents"))
    )


def _generate_candidates(
    haystacks: DataFrame, needles: DataFrame, key: str, shortest: int, longest: int
) -> DataFrame:
    """Extract candidate substrings of `shortest` to `longest` bytes around each anchor match."""
    needles = needles.filter(F.length("_needle").between(shortest, longest))
    stride, width = 1, min(shortest, _SUFFIX_BYTES)
    index = _build_anchor_index(needles, stride, width)
    if not index.is_small and shortest // 2 > stride:
        stride = min(_MAX_STRIDE, shortest // 2)
        width = shortest - stride + 1
        index = _build_anchor_index(needles, stride, width)
    positions_sql = f"sequence(1, length(_text) - {shortest - stride}, {stride})"
    probes_df = (
        haystacks.filter(F.length("_text") >= shortest)
        .selectExpr("*", f"explode({positions_sql}) AS _at")
        .selectExpr("*", f"least(_at, {stride}) - 1 AS _before")
        .selectExpr(
            key,
            f"xxhash64(substring(_text, _at, {width})) AS _anchor",
            "_before",
            f"substring(_text, _at - _before, _before + {longest}) AS _near",
        )
    )
    return (
        index.join(probes_df, ["_anchor"])
        .select("*", inline("_extents"))
        .filter("_lead <= _before AND _before - _lead + _length <= length(_near)")
        .selectExpr(key, "substring(_near, _before - _lead + 1, _length) AS _needle")
    )


def substring_join(
    texts_df: DataFrame,
    needles: DataFrame,
    key: str,
    text_col: str,
    needle_col: str,
    priority_col: str,
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Add the columns in `defaults` from each text's matching needle with lowest `priority_col`.

    Unmatched texts get the default values. `key` must be unique in `texts_df`.
    """
    matches_df = find_substring_matches(texts_df, needles, key, text_col, needle_col)
    best_matches_df = matches_df.groupBy(key).agg(
        min_by(struct(*defaults), priority_col).alias("_winner")
    )
    outputs = {
        name: coalesce(f"_winner.{name}", lit(value))
        for name, value in defaults.items()
    }
    return (
        texts_df.join(best_matches_df, key, "left").withColumns(outputs).drop("_winner")
    )
