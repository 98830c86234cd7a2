"""Evaluation metrics for the logged predictions of classification and regression runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    substring_index,
    when,
)

from proportia.operators import metrics, roc
from proportia.operators.cleaning import drop_missing
from proportia.operators.splitting import TEST
from proportia.sources.tables import read_table

_RUN_KEYS = ("run_name", "data_split")
_CURVE_KEYS = (*_RUN_KEYS, "class_label")

_AUC_TOLERANCE = 0.005


def _read_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def _read_one_vs_rest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.one_vs_rest(_read_class_predictions(spark, data_dir), _RUN_KEYS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, R2 and the value range for each regression run, fold and split.

    When the actual values are constant, R2 is 1 for perfect predictions and 0 otherwise.
    """
    predictions = read_table(spark, data_dir, "score_predictions")
    run_metrics = metrics.regression_metrics(
        predictions, ["run_name", "fold", "data_split"]
    )
    r2 = when(col("row_count") > 1, coalesce("r2", (col("rmse") == 0).cast("double")))
    return run_metrics.withColumn("r2", r2).drop("mean_residual")


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and balanced accuracy for each classifier run's train and test splits."""
    return metrics.accuracy(_read_class_predictions(spark, data_dir), _RUN_KEYS)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and split, covering all of the run's classes."""
    predictions = _read_class_predictions(spark, data_dir)
    probability_labels = coalesce("probabilities.class_label", array())
    class_label = explode(
        concat(array("actual", "predicted"), probability_labels)
    ).alias("class_label")
    return metrics.confusion_matrix(
        predictions, _RUN_KEYS, classes=predictions.select("run_name", class_label)
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall, F1 and support for each run and split."""
    return metrics.classification_report(
        _read_class_predictions(spark, data_dir), _RUN_KEYS
    )


def class_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC curve for each run and class, dropping redundant points."""
    return roc.roc_curve(_read_one_vs_rest_cases(spark, data_dir), _CURVE_KEYS)


def pooled_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's micro-averaged ROC curve by pooling all of its classes."""
    return roc.roc_curve(_read_one_vs_rest_cases(spark, data_dir), _RUN_KEYS)


def roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact per-class, micro-averaged and macro-averaged ROC AUC for each run."""
    return roc.roc_areas(_read_one_vs_rest_cases(spark, data_dir), _RUN_KEYS)


def approx_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and class to within 0.005, in a single scan and without sorting."""
    return roc.approximate_roc_auc(
        _read_one_vs_rest_cases(spark, data_dir), _CURVE_KEYS, _AUC_TOLERANCE
    )


def best_run_by_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs in each model family by mean balanced accuracy across validation folds.

    Scores are rounded to nine decimal places for ranking; ties go to the run logged first.
    """
    test_predictions = _read_class_predictions(spark, data_dir).filter(
        col("data_split") == TEST
    )
    valid_predictions = drop_missing(test_predictions, ["actual", "predicted"])
    first_prediction_ids = valid_predictions.groupBy("run_name").agg(
        F.min("prediction_id").alias("first_id")
    )
    run_scores = (
        metrics.accuracy(valid_predictions, ["run_name", "fold"])
        .groupBy("run_name", substring_index("run_name", "_", 1).alias("model_family"))
        .agg(
            count("*").alias("fold_count"), avg("balanced_accuracy").alias("mean_score")
        )
        .join(first_prediction_ids, "run_name")
    )
    ranked = metrics.rank_candidates(
        run_scores, ["model_family"], F.round("mean_score", 9), ["first_id"]
    )
    return ranked.drop("first_id")
