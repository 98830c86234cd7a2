"""Sorting, pagination, and window functions over groups too large for one task.

Spark processes each window partition in a single task. This module instead range-partitions rows
into slices of similar size, regardless of group skew. Window functions run within each slice, and
results that cross slice boundaries are corrected using a table with at most two rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from proportia.functions.columns import ColumnOrName
from proportia.operators.joins import inner_join_result
from proportia.runtime import materialize, get_partition_count, get_size_limit

SLICE_COLUMN = "_slice"

# `monotonically_increasing_id` puts the row number in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def sort_order(
    by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> list[Column]:
    """Build sort expressions that put nulls last in either direction."""
    directions = [ascending] * len(by) if isinstance(ascending, bool) else ascending
    return [
        asc_nulls_last(name) if is_ascending else desc_nulls_last(name)
        for name, is_ascending in zip(by, directions, strict=True)
    ]


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort by one or more columns, nulls last."""
    return df.orderBy(*sort_order(by, ascending))


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers in the given order, using a single distributed sort."""
    # Range boundaries are sampled, so materialize the sort before deriving anything from it.
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(SLICE_COLUMN, shiftright(output_col, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy(SLICE_COLUMN)) - col("count")
    offsets_df = (
        sorted_df.groupBy(SLICE_COLUMN)
        .count()
        .select(SLICE_COLUMN, offset.alias("_earlier"))
    )
    row_number = col("_earlier") + col(output_col).bitwiseAND(2**_ROW_BITS - 1) + 1
    joined_df = inner_join_result(sorted_df, offsets_df, [SLICE_COLUMN])
    return joined_df.withColumn(output_col, row_number).drop(SLICE_COLUMN, "_earlier")


def get_page(
    df: DataFrame, order: Sequence[ColumnOrName], page_size: int, page_index: int = 0
) -> DataFrame:
    """Return the page at zero-based `page_index`, with rows in the given order.

    Early pages use a top-k scan. For deep pages that would send all preceding rows through a single
    task, so they are selected by row number instead.
    """
    offset = page_size * page_index
    if offset + page_size <= get_size_limit(df.sparkSession, "collectRows"):
        return df.orderBy(*order).offset(offset).limit(page_size)
    is_on_page = col("_place").between(offset + 1, offset + page_size)
    return (
        with_row_numbers(df, order, "_place")
        .filter(is_on_page)
        .orderBy("_place")
        .drop("_place")
    )


class SlicedWindow:
    """A window partitioned by `by` and sorted ascending by `order`, which must have no ties.

    Call `slice` on a DataFrame once, then pass the result to `running_totals` or `adjacent`.
    """

    def __init__(self, by: Sequence[str], order: ColumnOrName):
        self.by = list(by)
        self.order = order
        self.inside = Window.partitionBy(SLICE_COLUMN, *by).orderBy(order)
        self.across = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
        self._has_borders = False

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` into slices. Boundaries are sampled, so read the result only once."""
        partitioned_df = df.repartitionByRange(*self.by, self.order)
        return partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())

    def slice(self, df: DataFrame) -> DataFrame:
        """Apply `cut` and materialize the result so that it can be read repeatedly."""
        sliced_df = materialize(self.cut(df))
        self._has_borders |= get_partition_count(sliced_df) > 1
        return sliced_df

    def running_totals(self, sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the inclusive running sum `<column>_so_far` and the group sum `<column>_total`."""
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        preceding_window = self.across.rowsBetween(start, -1)
        following_window = self.across.rowsBetween(1, end)
        running_window = self.inside.rowsBetween(start, 0)
        full_window = self.inside.rowsBetween(start, end)
        local_exprs, boundary_exprs, totals = {}, {}, {}
        for name in columns:
            running_col = f"{name}_so_far"
            total_col = f"{name}_total"
            sum_expr = F.sum(name)
            before_col = f"_{name}_before"
            after_col = f"_{name}_after"
            local_exprs |= {
                running_col: sum_expr.over(running_window),
                total_col: sum_expr.over(full_window),
            }
            boundary_exprs |= {
                before_col: F.sum(sum_expr).over(preceding_window),
                after_col: F.sum(sum_expr).over(following_window),
            }
            totals[running_col] = zeroifnull(before_col) + col(running_col)
            totals[total_col] = (
                zeroifnull(before_col) + col(total_col) + zeroifnull(after_col)
            )
        return (
            self._patched(sliced_df, local_exprs, boundary_exprs)
            .withColumns(totals)
            .drop(*boundary_exprs)
        )

    def adjacent(self, sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `<column>_previous` and `<column>_next` per group. Columns must not contain nulls."""
        local_exprs, boundary_exprs = {}, {}
        for name in columns:
            for suffix, shift_fn, boundary_fn in (
                ("previous", lag, max_by),
                ("next", lead, min_by),
            ):
                local_exprs[f"{name}_{suffix}"] = shift_fn(name).over(self.inside)
                boundary_exprs[f"_{name}_{suffix}"] = shift_fn(
                    boundary_fn(name, self.order)
                ).over(self.across)
        coalesced_exprs = {name: coalesce(name, f"_{name}") for name in local_exprs}
        return (
            self._patched(sliced_df, local_exprs, boundary_exprs)
            .withColumns(coalesced_exprs)
            .drop(*boundary_exprs)
        )

    def _patched(
        self,
        sliced_df: DataFrame,
        local_exprs: dict[str, Column],
        boundary_exprs: dict[str, Column],
    ) -> DataFrame:
        """Add slice-local window columns and boundary values from the group's other slices."""
        local_df = sliced_df.withColumns(local_exprs)
        if not self._has_borders:
            return local_df.withColumns(dict.fromkeys(boundary_exprs, lit(None)))
        join_key = struct(SLICE_COLUMN, *self.by).alias("_part")
        aggregates = [column.alias(name) for name, column in boundary_exprs.items()]
        slice_stats_df = sliced_df.groupBy(SLICE_COLUMN, *self.by).agg(*aggregates)
        # Only a slice's first and last groups can span other slices, which bounds the broadcast.
        boundaries_df = broadcast(
            slice_stats_df.filter(coalesce(*boundary_exprs).isNotNull()).select(
                join_key, *boundary_exprs
            )
        )
        return (
            local_df.select("*", join_key)
            .join(boundaries_df, "_part", "left")
            .drop("_part")
        )
