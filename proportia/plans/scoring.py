"""Batch scoring of measurements with the models stored in `model_weights`.

Models are loaded from the data directory, or from `models_dir`, a training job's output directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull

from proportia import study
from proportia.functions.text import normalize_group_label
from proportia.operators import linear_models
from proportia.operators.logistic import LogisticModel
from proportia.operators.metrics import regression_metrics
from proportia.operators.reshaping import melt
from proportia.plans import bin_models
from proportia.sources.store import Outputs
from proportia.sources.tables import (
    locate_table,
    read_with_table_schema,
    read_measurements,
    read_table,
)


def predict_scores(measurements: DataFrame, weights: DataFrame) -> DataFrame:
    """Apply every stored linear model of the score to each row, adding `predicted` and `residual`."""
    stored_models = linear_models.load_models(
        weights.filter(col("outcome") == study.SCORE_COLUMN), "linear"
    )
    linear_models.find_missing_features(measurements, stored_models)
    score_models = {
        name: outcomes[study.SCORE_COLUMN] for name, outcomes in stored_models.items()
    }
    return linear_models.predict_linear(measurements, score_models, study.SCORE_COLUMN)


def classify(
    measurements: DataFrame,
    raw_feature_models: linear_models.StoredModels,
    pipeline_models: Mapping[str, LogisticModel],
) -> DataFrame:
    """Return `probabilities` and the `predicted` class for each input row and `model_name`.

    Requires no shuffle, so it also works on streaming DataFrames.
    """
    linear_models.find_missing_features(measurements, raw_feature_models)
    candidates_df = measurements.withColumn(
        "_each", linear_models.class_candidates(measurements, raw_feature_models)
    )
    candidates_df = bin_models.with_candidates(candidates_df, "_each", pipeline_models)
    return linear_models.with_class_probabilities(candidates_df, col("_each")).drop(
        "_each"
    )


def read_classifiers(
    spark: SparkSession, models_dir: str
) -> tuple[linear_models.StoredModels, dict[str, LogisticModel]]:
    """Load logistic models as a pair: those using raw columns and those with preprocessing."""
    path = locate_table(spark, models_dir, "model_weights")
    read_with_table_schema(spark, path, "model_weights")
    weights = spark.read.schema(bin_models.STORED_MODELS).parquet(path)
    raw_feature_models = linear_models.load_models(
        weights.filter("bin_edges IS NULL"), "logistic"
    )
    return raw_feature_models, bin_models.from_table(weights)


def _read_scoring_inputs(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    weights = read_table(spark, models_dir or data_dir, "model_weights")
    return read_measurements(spark, data_dir), weights


def score_linear_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute the prediction and residual per photo and stored linear model. Publishes `scores`."""
    scores = predict_scores(*_read_scoring_inputs(spark, data_dir, models_dir))
    scores = scores.select(study.KEY_COLUMN, "model_name", "predicted", "residual")
    return Outputs(spark, output_dir, "score_linear_models").write("scores", scores)


def score_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored linear model's error metrics by race and by gender, to check for bias."""
    measurements, weights = _read_scoring_inputs(spark, data_dir)
    group_labels = {
        name: normalize_group_label(name, lower=True) for name in study.GROUP_COLUMNS
    }
    scores = predict_scores(measurements.withColumns(group_labels), weights)
    unpivoted_df = melt(
        scores.withColumnRenamed(study.SCORE_COLUMN, "actual"),
        ["model_name", "actual", "predicted"],
        study.GROUP_COLUMNS,
        "attribute",
        "group_value",
    ).filter(isnotnull("group_value"))
    metrics_df = regression_metrics(
        unpivoted_df, ["model_name", "attribute", "group_value"]
    )
    return metrics_df.drop("low_value", "high_value")


def score_logistic_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute class probabilities per stored logistic model for photos with the required features.

    Publishes `scores`.
    """
    models = read_classifiers(spark, models_dir or data_dir)
    scores = (
        classify(read_measurements(spark, data_dir), *models)
        .select(
            study.KEY_COLUMN, "model_name", "predicted", inline_outer("probabilities")
        )
        .filter(isnotnull("predicted"))
        .withColumn("is_predicted", col("class_label") == col("predicted"))
        .withColumnRenamed("class_label", "outcome")
        .drop("predicted")
    )
    return Outputs(spark, output_dir, "score_logistic_models").write("scores", scores)
