"""Evaluation metrics computed from `actual` and `predicted` columns.

Each metric takes grouping columns `by` that identify a run, fold or split, so a single job
evaluates all groups. Rows missing either value are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from proportia.functions.columns import ColumnOrName, make_struct
from proportia.functions.numeric import share
from proportia.operators.cleaning import drop_missing
from proportia.operators.counting import grouped_counts
from proportia.operators.distributions import joint_extremes

_ACTUAL_PREDICTED_COLUMNS = ("actual", "predicted")
_CLASS_METRICS = ("class_precision", "class_recall", "f1")


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count`, `mean_residual`, `rmse`, `r2` and both columns' joint range per group.

    `r2` is `1 - SSE/SST` about the group's own mean. It can be negative, and it is null if all the
    actual values are equal.
    """
    residual = col("actual") - col("predicted")
    mse = avg(residual * residual)
    has_variance = F.min("actual") < F.max("actual")
    return grouped_counts(
        drop_missing(df, _ACTUAL_PREDICTED_COLUMNS),
        by,
        avg(residual).alias("mean_residual"),
        sqrt(mse).alias("rmse"),
        when(has_variance, 1 - try_divide(mse, var_pop("actual"))).alias("r2"),
        *joint_extremes(_ACTUAL_PREDICTED_COLUMNS),
    )


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count`, `class_count`, `accuracy` and `balanced_accuracy` per group.

    Balanced accuracy is the unweighted mean recall over the `class_count` classes in `actual`.
    """
    correct_count = count_if(col("actual") == col("predicted")).alias("correct")
    per_class_df = grouped_counts(
        drop_missing(df, _ACTUAL_PREDICTED_COLUMNS), [*by, "actual"], correct_count
    )
    return per_class_df.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("class_count"),
        (F.sum("correct") / F.sum("row_count")).alias("accuracy"),
        avg(col("correct") / col("row_count")).alias("balanced_accuracy"),
    )


def confusion_matrix(
    df: DataFrame, by: Sequence[str] = (), classes: DataFrame | None = None
) -> DataFrame:
    """Compute the `row_count` of every (actual, predicted) class pair per group, including zeros.

    `classes` lists the labels in `class_label`, along with any `by` columns they depend on. It
    defaults to the labels that appear in the group's `actual` or `predicted` column.
    """
    counts_df = grouped_counts(df, [*by, *_ACTUAL_PREDICTED_COLUMNS])
    if classes is None:
        classes = counts_df.select(
            *by, explode(array(*_ACTUAL_PREDICTED_COLUMNS)).alias("class_label")
        )
    join_keys = [name for name in classes.columns if name != "class_label"]
    # The matrix has one row per pair of classes, so an array of the classes is small by comparison.
    labels_df = classes.groupBy(*join_keys).agg(
        collect_set("class_label").alias("classes")
    )
    groups_df = counts_df.select(*by).distinct()
    groups_df = (
        groups_df.join(labels_df, join_keys)
        if join_keys
        else groups_df.withColumn("classes", labels_df.scalar())
    )
    zeros_df = groups_df.withColumn("actual", explode("classes")).select(
        *by, "actual", explode("classes").alias("predicted"), lit(0).alias("row_count")
    )
    combined_df = drop_missing(counts_df, _ACTUAL_PREDICTED_COLUMNS).unionByName(
        zeros_df
    )
    return combined_df.groupBy(*by, *_ACTUAL_PREDICTED_COLUMNS).agg(
        F.sum("row_count").alias("row_count")
    )


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report from one row per prediction; see `report_from_counts`."""
    return report_from_counts(
        grouped_counts(
            drop_missing(df, _ACTUAL_PREDICTED_COLUMNS),
            [*by, *_ACTUAL_PREDICTED_COLUMNS],
        ),
        by,
    )


def report_from_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per group and class from a confusion matrix.

    In addition to the rows whose `row_kind` is `class`, each group has a `macro`, a `weighted` and
    an `accuracy` row with an empty `class_label`. 0/0 is treated as 0.
    """
    unpivot_sql = """stack(2,
        string(actual), row_count, 0L, if(actual = predicted, row_count, 0L),
        string(predicted), 0L, row_count, 0L
    ) AS (class_label, support, called, correct)"""
    support = F.sum("support")
    predicted_count = F.sum("called")
    correct_count = F.sum("correct")
    per_class_df = (
        counts_df.selectExpr(*by, unpivot_sql)
        .groupBy(*by, "class_label")
        .agg(
            share(correct_count, predicted_count).alias("class_precision"),
            share(correct_count, support).alias("class_recall"),
            share(2 * correct_count, predicted_count + support).alias("f1"),
            support.alias("support"),
            correct_count.alias("correct"),
        )
    )
    averages = {
        "macro": {name: avg(name) for name in _CLASS_METRICS},
        "weighted": {
            name: share(expr(f"sum({name} * support)"), support)
            for name in _CLASS_METRICS
        },
        "accuracy": dict.fromkeys(_CLASS_METRICS, share(correct_count, support)),
    }
    summaries = [
        make_struct(row_kind=lit(kind), class_label=lit(""), **metrics, support=support)
        for kind, metrics in averages.items()
    ]
    summary_df = per_class_df.groupBy(*by).agg(array(*summaries).alias("summaries"))
    class_rows_df = per_class_df.withColumn("row_kind", lit("class")).drop("correct")
    return summary_df.select(*by, inline("summaries")).unionByName(class_rows_df)


def rank_candidates(
    candidates_df: DataFrame,
    by: Sequence[str],
    score: Column,
    tiebreakers: Sequence[ColumnOrName],
) -> DataFrame:
    """Add each candidate's rank in its group as `place`, by descending score then `tiebreakers`."""
    window = Window.partitionBy(*by).orderBy(score.desc(), *tiebreakers)
    return candidates_df.withColumn("place", row_number().over(window))


def best_candidate_index(
    scores: Sequence[float | None], tolerance: float
) -> int | None:
    """Return the index of the first score within `tolerance` of the max; None if all are None."""
    valid_scores = {
        index: score for index, score in enumerate(scores) if score is not None
    }
    max_score = max(valid_scores.values(), default=None)
    return next(
        (
            index
            for index, score in valid_scores.items()
            if max_score - score <= tolerance
        ),
        None,
    )
