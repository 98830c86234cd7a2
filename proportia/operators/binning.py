"""Equal-frequency binning. Edges are computed first, so that assigning bins is a projection."""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from proportia.functions.numeric import is_finite
from proportia.operators.quantiles import quantiles
from proportia.runtime import create_small_df

Closed = Literal["left", "right"]


def inner_quantile_probabilities(num_bins: int) -> list[Fraction]:
    """Return the quantile probabilities that separate `num_bins` equal-frequency bins."""
    return [Fraction(i, num_bins) for i in range(1, num_bins)]


def quantile_edges(
    df: DataFrame, column: str, bin_counts: Iterable[int]
) -> dict[int, list[float]]:
    """Compute exact inner edges for each bin count in shared scans; empty if there are no values."""
    probs_by_count = {
        num_bins: inner_quantile_probabilities(num_bins) for num_bins in bin_counts
    }
    all_probs = sorted({p for probs in probs_by_count.values() for p in probs})
    edge_by_prob = dict(
        zip(all_probs, quantiles(df, [column], all_probs).get(column, []))
    )
    return {
        num_bins: [edge_by_prob[p] for p in probs if p in edge_by_prob]
        for num_bins, probs in probs_by_count.items()
    }


def edge_table(
    spark: SparkSession, edges_by_count: dict[int, list[float]]
) -> DataFrame:
    """Return the edges as a DataFrame, flagging duplicate edges, which leave a bin empty."""
    rows = [
        (num_bins, edge_no, edge, edges.count(edge) > 1)
        for num_bins, edges in edges_by_count.items()
        for edge_no, edge in enumerate(edges, start=1)
    ]
    return create_small_df(
        spark, rows, "bins int, edge_no int, edge double, coincides boolean"
    )


def bin_code(column: str, edges: Sequence[float], closed: Closed = "right") -> Column:
    """Return the zero-based bin index of a finite value, or null otherwise.

    A value on an edge falls in the lower bin if bins are right-closed, otherwise in the upper bin.
    """
    value = col(column)
    above_edge_flags = [
        (value > edge if closed == "right" else value >= edge).cast("int")
        for edge in edges
    ]
    return when(is_finite(column), sum(above_edge_flags, lit(0)))


def bin_label(code: Column, labels: Sequence[str]) -> Column:
    """Return the label for a bin index, given `labels` ordered from lowest to highest bin."""
    return get(lit(list(labels)), code)


def with_quantile_codes(
    df: DataFrame,
    column: str,
    num_bins: int,
    output_column: str,
    closed: Closed = "right",
) -> DataFrame:
    """Add each row's bin index among `num_bins` equal-frequency bins. Equal values share a bin."""
    return df.withColumn(
        output_column,
        bin_code(column, quantile_edges(df, column, [num_bins])[num_bins], closed),
    )


def with_quantile_labels(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    output_column: str,
    closed: Closed = "right",
) -> DataFrame:
    """Add each row's bin label, using one equal-frequency bin per label from lowest to highest."""
    binned_df = with_quantile_codes(df, column, len(labels), output_column, closed)
    return binned_df.withColumn(output_column, bin_label(col(output_column), labels))


def with_left_closed_quantile_labels(
    df: DataFrame, column: str, labels: Sequence[str], output_column: str
) -> DataFrame:
    """Like `with_quantile_labels`, but a value on an edge gets the label of the upper bin."""
    return with_quantile_labels(df, column, labels, output_column, closed="left")


def lookup_bin(
    df: DataFrame,
    key_column: str,
    key: str,
    column: str,
    labels: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Return the first row matching `key` exactly, if any, with a `label` from full-table edges."""
    labelled_df = with_quantile_labels(df, column, labels, "label")
    return labelled_df.filter(col(key_column) == key).orderBy(order_by).limit(1)
