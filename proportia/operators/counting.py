"""Frequency counts and shares of categorical values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnotnull, lit

from proportia.functions.columns import make_struct
from proportia.functions.numeric import is_finite, percent_label, round_half_even, share
from proportia.functions.text import normalize_text
from proportia.operators.cleaning import columns_of_type
from proportia.operators.joins import complete_grid
from proportia.operators.ordering import SlicedWindow
from proportia.operators.reshaping import melt


def grouped_counts(df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return the `row_count` of each group, along with any `extra_aggs`."""
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *extra_aggs)


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return `grouped_counts` for the keys that occur more than once."""
    return grouped_counts(df, keys, *extra_aggs).filter("row_count > 1")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct non-null values in ascending order."""
    return df.select(column).dropna().distinct().orderBy(column)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values as `category`, with `row_count`, `share` and `place`.

    `place` is the value's rank in sort order. Ranking is distributed across tasks, so a column may
    have as many distinct values as there are rows.
    """
    values = melt(df, [], columns, value_column="category").filter(
        isnotnull("category")
    )
    window = SlicedWindow(["column_name"], "category")
    counts = grouped_counts(values, ["column_name", "category"]).withColumn(
        "entries", lit(1)
    )
    return window.running_totals(
        window.slice(counts), ["row_count", "entries"]
    ).selectExpr(
        "column_name",
        "category",
        "row_count",
        "row_count / row_count_total AS share",
        "entries_so_far AS place",
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, unusable and usable values of each numeric or string column in one scan.

    NaN, infinity and blank strings count as unusable.
    """
    numeric_columns = columns_of_type(df, "number", columns)

    def build_counts(name: str) -> Column:
        is_usable = (
            is_finite(name) if name in numeric_columns else normalize_text(name) != ""
        )
        return make_struct(
            column_name=lit(name),
            kind=lit("number" if name in numeric_columns else "text"),
            present=F.count(name),
            usable_count=count_if(is_usable),
        )

    totals = df.agg(
        F.count("*").alias("total"), array(*map(build_counts, columns)).alias("counts")
    )
    return totals.select("total", inline("counts")).selectExpr(
        "column_name",
        "kind",
        "total - present AS null_count",
        "present - usable_count AS unusable_count",
        "usable_count",
    )


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return the `row_count` of every combination of the two columns' values, including zeros."""
    counts = grouped_counts(df.dropna(subset=[row, column]), [row, column])
    return complete_grid(counts, [row], column, {"row_count": 0})


def labelled_share(count: Column, total: Column) -> dict[str, Column]:
    """Return `share`, rounded to a whole percent, and its `share_label`, for `withColumns`."""
    exact_share = share(count, total)
    return {
        "share": round_half_even(exact_share, 2),
        "share_label": percent_label(exact_share),
    }


def crosstab_share(df: DataFrame, group_column: str, column: str) -> DataFrame:
    """Return `crosstab` with each cell's labelled share of its `group_column` total."""
    total = F.sum("row_count").over(Window.partitionBy(group_column))
    return crosstab(df, group_column, column).withColumns(
        labelled_share(col("row_count"), total)
    )
