"""Derive distances, ratios, scores and extraction status from face-mesh landmarks."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, hypot, when

from proportia import study
from proportia.functions.columns import ColumnOrName, as_column
from proportia.functions.numeric import finite_or_null, safe_divide


def landmark_point(
    landmarks: Column, index: int, width: Column, height: Column
) -> tuple[Column, Column]:
    """Return the pixel coordinates of the landmark at zero-based `index`; null if out of range."""
    point = get(landmarks, index)
    return point["x"] * width, point["y"] * height


def landmark_distances(
    pairs: Mapping[str, tuple[int, int]] = study.LANDMARK_PAIRS,
) -> dict[str, Column]:
    """Compute each named pair's pixel distance from the `landmarks`, `width` and `height` columns.

    A distance is null if a required landmark, coordinate or image dimension is missing.
    """
    landmarks = col("landmarks")
    width = col("width")
    height = col("height")

    def distance(start: int, end: int) -> Column:
        x1, y1 = landmark_point(landmarks, start, width, height)
        x2, y2 = landmark_point(landmarks, end, width, height)
        return finite_or_null(hypot(x1 - x2, y1 - y2))

    return {name: distance(*pair) for name, pair in pairs.items()}


def ratio_features(ratios: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Build a ratio column for each named (numerator, denominator) pair, for `withColumns`."""
    return {name: safe_divide(*operands) for name, operands in ratios.items()}


def proximity_score(
    ratios: Sequence[ColumnOrName], target: float = study.GOLDEN_RATIO
) -> Column:
    """Return 100 minus the mean absolute percentage error from `target`. May be negative."""
    relative_errors = [F.abs(as_column(column) - target) / target for column in ratios]
    return 100 * (1 - reduce(operator.add, relative_errors) / len(relative_errors))


def extraction_status(decoded: Column, measured: Column) -> Column:
    """Return a photo's extraction status. Unscanned photos (null `decoded`) count as no face."""
    return (
        when(~decoded, study.STATUS_CORRUPT)
        .when(measured, study.STATUS_SUCCESS)
        .otherwise(study.STATUS_NO_FACE)
    )
