"""Compute a row's Hilbert curve index over multiple columns in Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, get, getbit, lit, sequence

from proportia.functions.columns import bucket_index, nested_literal, make_struct
from proportia.operators.counting import grouped_counts
from proportia.operators.ordering import SlicedWindow

MAX_DIMENSIONS = 6
MAX_BITS = 10


def rank_cell(df: DataFrame, value: Column, bits: int) -> Column:
    """Quantise `value` into 2**bits ascending cells with roughly equal row counts in `df`.

    Ranking works for both strings and numbers and is robust to outliers. Ties get the cell of their
    midrank, and nulls sort first. Only each cell's minimum value is collected to the driver.
    """
    window = SlicedWindow([], "value")
    counts = grouped_counts(
        df.select(value.alias("value")).filter("value IS NOT NULL"), ["value"]
    )
    ranked = window.running_totals(window.slice(counts), ["row_count"])
    cell = expr(
        f"int((row_count_so_far - row_count / 2) / row_count_total * {2**bits})"
    )
    cell_minimums = sorted(ranked.groupBy(cell).agg(F.min("value")).collect())
    boundaries = array([lit(boundary) for _, boundary in cell_minimums])
    boundaries = boundaries.cast(
        f"array<{counts.schema['value'].dataType.simpleString()}>"
    )
    cell_ids = nested_literal(
        [0, *(cell_id for cell_id, _ in cell_minimums)], "array<int>"
    )
    return get(cell_ids, bucket_index(value, boundaries, len(cell_minimums)))


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point with coordinates in 0 .. 2**bits - 1.

    At each level, starting from the most significant bit, the coordinate bits select an orthant.
    The current orientation determines that orthant's index digit and the next orientation.
    """
    ndim = len(cells)
    if not (1 <= ndim <= MAX_DIMENSIONS and 1 <= bits <= MAX_BITS):
        raise ValueError(
            f"take 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits"
        )
    digits, transitions = (
        nested_literal(table, "array<int>") for table in _build_transition_tables(ndim)
    )

    def advance_state(state: Column, level: Column) -> Column:
        orthant = sum(
            getbit(state.point[axis], level) * 2**axis for axis in range(ndim)
        )
        table_idx = state.orientation * 2**ndim + orthant
        index = state["index"] * 2**ndim + digits[table_idx]
        return make_struct(
            point=state.point, orientation=transitions[table_idx], index=index
        )

    initial = make_struct(
        point=array(*cells), orientation=lit(0), index=lit(0).cast("bigint")
    )
    levels = sequence(lit(bits - 1), lit(0))
    return aggregate(levels, initial, advance_state, lambda state: state["index"])


def _build_transition_tables(ndim: int) -> tuple[list[int], list[int]]:
    """Tabulate the index digit and next orientation by orientation and orthant (Hamilton, 2006).

    An orientation encodes the corner where the curve enters a hypercube and its exit axis.
    """
    size = 2**ndim
    gray_codes = [digit ^ digit >> 1 for digit in range(size)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= ndim
        return (corner << shift | corner >> ndim - shift) % size

    digits = [0] * (size * ndim * size)
    transitions = [0] * (size * ndim * size)
    for orientation in range(size * ndim):
        entry, axis = divmod(orientation, ndim)
        for digit in range(size):
            inner_entry = gray_codes[(digit - 1) // 2 * 2] if digit else 0
            odd_digit = (digit - 1) | 1 if digit else 0
            trailing_ones = (odd_digit ^ odd_digit + 1).bit_length() - 1
            table_idx = orientation * size + (
                rotate_left(gray_codes[digit], axis + 1) ^ entry
            )
            digits[table_idx] = digit
            next_entry = entry ^ rotate_left(inner_entry, axis + 1)
            transitions[table_idx] = (
                next_entry * ndim + (axis + trailing_ones + 1) % ndim
            )
    return digits, transitions
