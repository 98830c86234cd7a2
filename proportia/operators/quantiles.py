"""Exact distributed quantiles that never hold a whole group in memory.

Spark's `percentile` keeps every distinct value of a group in one buffer. This module instead builds
a histogram of narrow bands to locate each target rank, then subdivides only those bands until the
rank is resolved. Each scan narrows the search by a factor of up to 10,000 and shuffles only
aggregates. If there are too many groups to track on the driver, it falls back to sorting.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    least,
    percentile_approx,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from proportia.functions.columns import nested_literal
from proportia.functions.numeric import is_finite, sql_double
from proportia.operators.ordering import SlicedWindow
from proportia.operators.reshaping import melt
from proportia.runtime import RowLimitExceededError, collect_small, create_small_df

QuantileMethod = Literal["linear", "hazen"]
Probability = Fraction | float

# Monotonically non-decreasing, needs no data statistics, and yields about 27,000 bands in total.
_BAND_SQL = """
    CASE WHEN value = 0 THEN 0 ELSE bigint(signum(value)) * floor(
        1024 * (8 + signum(abs(value) - 1) * log1p(abs(ln(abs(value)))))
    ) END
"""

_SPANS_PER_SCAN = 32_768
_MIN_SPLITS = 16
_MAX_RANGE_CHECKS = 32


class _ValueRange(NamedTuple):
    """A group's values from `low` to `high` inclusive, all within a single band."""

    low: float
    high: float
    size: int
    band: int


class _RankSearch(NamedTuple):
    """A group's unresolved ranks, each mapped to its offset within `span`."""

    group: Hashable
    span: _ValueRange
    offsets: dict[int, int]


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Probability]
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, omitting columns that have none."""
    quantiles_df = grouped_quantiles(
        melt(df, [], columns), ["column_name"], "value", probabilities
    )
    return {row.column_name: row.quantiles for row in quantiles_df.collect()}


def grouped_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    probabilities: Sequence[Probability],
    method: QuantileMethod = "linear",
) -> DataFrame:
    """Return the `group_by` columns, `value_count` and `quantiles` per group with finite values.

    Quantile p of n values is interpolated at the zero-based sorted position `(n-1)p` for `linear`
    and `np - 1/2` for `hazen`. Positions use exact arithmetic, so pass a probability such as 1/3
    as a `Fraction`.
    """
    positions = [_Position.of(p, method) for p in probabilities]
    values_df = df.filter(is_finite(column)).select(
        struct(*group_by).alias("group"), col(column).cast("double").alias("value")
    )
    try:
        quantiles_df = _quantiles_by_narrowing(values_df, positions)
    except RowLimitExceededError:
        quantiles_df = _quantiles_by_sorting(values_df, positions)
    return quantiles_df.select("group.*", "value_count", "quantiles")


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Probability],
    rank_error: float,
) -> DataFrame:
    """Approximate `grouped_quantiles` by `column_name` in one scan, to within `rank_error`."""
    percentages = nested_literal([float(p) for p in probabilities], "array<double>")
    # Reserve half of the error budget for merging many partial sketches.
    sketch = percentile_approx("value", percentages, round(2 / rank_error))
    values_df = melt(df, [], columns).filter(is_finite("value"))
    return values_df.groupBy("column_name").agg(
        F.count("*").alias("value_count"), sketch.alias("quantiles")
    )


class _Position(NamedTuple):
    """The sorted position `(slope * n + shift) / divisor` of a quantile among n values."""

    slope: int
    shift: int
    divisor: int

    @classmethod
    def of(cls, probability: Probability, method: QuantileMethod) -> "_Position":
        if not 0 <= probability <= 1:
            raise ValueError(f"{probability} is not a probability")
        numerator, denominator = Fraction(str(probability)).as_integer_ratio()
        shift = {"linear": -2 * numerator, "hazen": -denominator}[method]
        return cls(2 * numerator, shift, 2 * denominator)

    def among(self, count: int) -> tuple[int, int, float]:
        """Return the lower rank, the upper rank and the upper rank's interpolation weight."""
        scaled = min(
            max(self.slope * count + self.shift, 0), (count - 1) * self.divisor
        )
        lower, remainder = divmod(scaled, self.divisor)
        return lower, lower + (remainder > 0), remainder / self.divisor


def _quantiles_by_narrowing(
    values_df: DataFrame, positions: list[_Position]
) -> DataFrame:
    counts, order_stats = _order_statistics(
        values_df,
        lambda count: {rank for p in positions for rank in p.among(count)[:2]},
    )

    def interpolate(group: Hashable, position: _Position) -> float:
        lower, upper, weight = position.among(counts[group])
        low = order_stats[group, lower]
        high = order_stats[group, upper]
        return min(low + (high - low) * weight, high)

    rows = [
        (group, n, [interpolate(group, p) for p in positions])
        for group, n in counts.items()
    ]
    schema = _schema_with_group(
        values_df, "value_count bigint, quantiles array<double>"
    )
    return create_small_df(values_df.sparkSession, rows, schema)


def _order_statistics(
    values_df: DataFrame, get_ranks: Callable[[int], Iterable[int]]
) -> tuple[dict[Hashable, int], dict[tuple[Hashable, int], float]]:
    """Return each group's size and its values at the zero-based ranks from `get_ranks(size)`."""
    order_stats = {}

    def resolve_ranks(
        group: Hashable, spans: list[_ValueRange], offsets: dict[int, int]
    ) -> list[_RankSearch]:
        cumulative_counts = list(accumulate(span.size for span in spans))
        unresolved = defaultdict(dict)
        for rank, offset in offsets.items():
            index = bisect_right(cumulative_counts, offset)
            span = spans[index]
            span_offset = offset - (cumulative_counts[index] - span.size)
            if span_offset == 0 or span.low == span.high:
                order_stats[group, rank] = span.low
            elif span_offset == span.size - 1:
                order_stats[group, rank] = span.high
            else:
                unresolved[span][rank] = span_offset
        return [
            _RankSearch(group, span, span_offsets)
            for span, span_offsets in unresolved.items()
        ]

    banded_df = values_df.withColumn("band", expr(_BAND_SQL))
    counts, searches = {}, []
    for group, spans in _compute_histograms(banded_df, "group", "band").items():
        counts[group] = sum(span.size for span in spans)
        searches += resolve_ranks(
            group, spans, {rank: rank for rank in get_ranks(counts[group])}
        )
    while searches:
        subranges = _split_ranges(banded_df, searches)
        searches = [
            refined_search
            for search_id, search in enumerate(searches)
            for refined_search in resolve_ranks(
                search.group, subranges[search_id], search.offsets
            )
        ]
    return counts, order_stats


def _split_ranges(
    banded_df: DataFrame, searches: list[_RankSearch]
) -> dict[int, list[_ValueRange]]:
    """Split each search range into equal-width bins, or distinct values if it is small enough."""
    num_splits = max(_MIN_SPLITS, _SPANS_PER_SCAN // len(searches))
    spans_df = create_small_df(
        banded_df.sparkSession,
        [
            (search.group, search_id, *search.span)
            for search_id, search in enumerate(searches)
        ],
        _schema_with_group(
            banded_df, "number int, low double, high double, size bigint, band bigint"
        ),
    )
    if len(searches) <= _MAX_RANGE_CHECKS:
        # Pre-filter with cheap range checks so that most rows skip the logarithms in `_BAND_SQL`.
        bounds = [map(sql_double, search.span[:2]) for search in searches]
        predicates = [f"value BETWEEN {low} AND {high}" for low, high in bounds]
        banded_df = banded_df.filter(" OR ".join(predicates))
    bin_sql = f"if(size <= {num_splits}, value, floor((value - low) / (high - low) * {num_splits}))"
    in_range_df = banded_df.join(broadcast(spans_df), ["group", "band"]).filter(
        "value BETWEEN low AND high"
    )
    return _compute_histograms(
        in_range_df.withColumn("part", expr(bin_sql)), "number", "band", "part"
    )


def _compute_histograms(
    values_df: DataFrame, key_column: str, *cell: str
) -> dict[Hashable, list[_ValueRange]]:
    histogram_df = values_df.groupBy(key_column, *cell).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for key, band, *_, low, high, size in collect_small(
        histogram_df, "ranges of values"
    ):
        histograms[key].append(_ValueRange(low, high, size, band))
    return {key: sorted(spans) for key, spans in histograms.items()}


def _schema_with_group(values_df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(
        [values_df.schema["group"], *StructType.fromDDL(extra_fields_ddl)]
    )


def _quantiles_by_sorting(
    values_df: DataFrame, positions: list[_Position]
) -> DataFrame:
    window = SlicedWindow(["group"], "value")
    value_counts_df = values_df.groupBy("group", "value").agg(F.count("*").alias("n"))
    target_positions = nested_literal(
        [{"number": i, **p._asdict()} for i, p in enumerate(positions)],
        "array<struct<number: int, slope: decimal(20), shift: decimal(20), divisor: decimal(20)>>",
    )
    scaled_position = (
        "least(greatest(slope * n_total + shift, 0), (n_total - 1) * divisor)"
    )
    is_adjacent_rank = (
        "scaled > (n_so_far - n - 1) * divisor AND scaled < n_so_far * divisor"
    )
    weight = expr("double(scaled % divisor) / double(divisor)")
    low, high = F.min("value"), F.max("value")
    return (
        window.running_totals(window.slice(value_counts_df), ["n"])
        .select("*", inline(target_positions))
        .withColumn("scaled", expr(scaled_position))
        .filter(is_adjacent_rank)
        .groupBy("group", col("n_total").alias("value_count"), "number")
        .agg(least(low + (high - low) * F.max(weight), high).alias("value"))
        .groupBy("group", "value_count")
        .agg(
            sort_array(collect_list(struct("number", "value")))["value"].alias(
                "quantiles"
            )
        )
    )
