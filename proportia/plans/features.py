"""Dataset construction and feature preprocessing for each model, and jobs that expose them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode, when

from proportia import study
from proportia.functions.columns import nested_literal
from proportia.functions.geometry import ratio_features
from proportia.functions.text import normalize_group_label
from proportia.operators import fitting
from proportia.operators.binning import with_left_closed_quantile_labels
from proportia.operators.cleaning import (
    columns_of_type,
    drop_missing,
    fill_defaults,
    select_columns,
)
from proportia.operators.preparation import Preparation
from proportia.operators.reshaping import union_rows
from proportia.operators.splitting import is_train, stratified_split, train_test_split
from proportia.plans.categories import filter_usable_rows
from proportia.plans.splits import with_tertiles
from proportia.runtime import RowLimitExceededError, run_concurrently, create_small_df
from proportia.sources.store import Outputs
from proportia.sources.tables import read_measurements

LOGISTIC_INPUTS = (
    *study.RATIO_COLUMNS,
    "nose_to_face_ratio",
    "mouth_to_face_ratio",
    "gender",
)
NEIGHBOUR_INPUTS = (*study.RATIO_COLUMNS, *study.GROUP_COLUMNS)


def build_regression_rows(
    measurements: DataFrame, folds: int | None = None
) -> DataFrame:
    """Split rows with a score and all four sizes into 25% test and 75% train, in `folds` if set."""
    columns = [*study.SIZE_COLUMNS, study.SCORE_COLUMN]
    df = drop_missing(measurements, columns).select(study.KEY_COLUMN, *columns)
    return train_test_split(
        df, study.KEY_COLUMN, study.TEST_SHARE, study.SPLIT_SEED, folds=folds
    )


def with_logistic_inputs(measurements: DataFrame) -> DataFrame:
    """Add the scale-invariant ratio features and trim gender."""
    derived_columns = ratio_features(study.SIZE_FREE_RATIOS) | {
        "gender": normalize_group_label("gender")
    }
    return measurements.withColumns(derived_columns)


def build_logistic_rows(measurements: DataFrame) -> DataFrame:
    """Select the features and score of the usable rows, holding out 20% as the test set."""
    df = with_logistic_inputs(filter_usable_rows(measurements))
    df = df.select(study.KEY_COLUMN, study.SCORE_COLUMN, *LOGISTIC_INPUTS)
    return train_test_split(
        df, study.KEY_COLUMN, study.LOGISTIC_TEST_SHARE, study.SPLIT_SEED
    )


def fit_logistic_preprocessing(df: DataFrame) -> Preparation:
    """Fit medians and genders on all of `build_logistic_rows`, and scaling on its train split."""
    return fitting.fit_scaled_preprocessor(df, LOGISTIC_INPUTS, scale_on=is_train())


def build_neighbour_rows(
    measurements: DataFrame, folds: int | None = None
) -> DataFrame:
    """Trim group labels and split scored rows, stratified by tertile: 25% test, rest in folds."""
    normalized = measurements.withColumns(
        {name: normalize_group_label(name) for name in study.GROUP_COLUMNS}
    )
    df = with_tertiles(normalized).select(
        study.KEY_COLUMN, "tertile", *NEIGHBOUR_INPUTS
    )
    return stratified_split(
        df, study.KEY_COLUMN, "tertile", study.TEST_SHARE, study.SPLIT_SEED, folds
    )


def impute_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each row twice, with missing ratios imputed by the mean and by the median.

    Missing group labels are imputed by the mode. Writes the `fill_values` table.
    """
    df = read_measurements(spark, data_dir)
    means, medians, modes = run_concurrently(
        spark,
        lambda: fitting.compute_fill_values(df, study.RATIO_COLUMNS, "mean"),
        lambda: fitting.compute_fill_values(df, study.RATIO_COLUMNS, "median"),
        lambda: fitting.compute_modes(df, study.GROUP_COLUMNS),
    )
    numeric_fills = {"mean": means, "median": medians}
    fill_rows = [
        (strategy, name, fill, None)
        for strategy in numeric_fills
        for name, fill in numeric_fills[strategy].items()
    ]
    fill_rows += [("mode", name, None, fill) for name, fill in modes.items()]
    schema = "strategy string, column_name string, number_fill double, text_fill string"
    outputs = Outputs(spark, output_dir, "impute_measurements")
    outputs.write("fill_values", create_small_df(spark, fill_rows, schema))
    return union_rows(
        fill_defaults(df, fills | modes).select(
            study.KEY_COLUMN, lit(strategy).alias("strategy"), *NEIGHBOUR_INPUTS
        )
        for strategy, fills in numeric_fills.items()
    )


def standardize_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the four raw sizes using training statistics only. Writes `preparation`."""
    df = build_regression_rows(read_measurements(spark, data_dir))
    scaler = fitting.fit_scaler(df.filter(is_train()), study.SIZE_COLUMNS)
    Outputs(spark, output_dir, "standardize_sizes").write(
        "preparation", scaler.to_table(spark)
    )
    scaled_columns = scaler.scaled([f"{name}_z" for name in study.SIZE_COLUMNS])
    return df.withColumns(scaled_columns).select(
        study.KEY_COLUMN, "data_split", *scaled_columns
    )


def logistic_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the logistic model's scaled features, one row per photo and feature.

    Writes the `preparation` table: medians, gender vocabulary and scaling parameters.
    """
    df = build_logistic_rows(read_measurements(spark, data_dir))
    preprocessor = fit_logistic_preprocessing(df)
    Outputs(spark, output_dir, "logistic_features").write(
        "preparation", preprocessor.to_table(spark)
    )
    feature = get(
        nested_literal(preprocessor.feature_names, "array<string>"), col("pos")
    )
    value = when(~feature.isin(preprocessor.unlearnt_features), col("col"))
    return df.select("*", posexplode(preprocessor.vector())).select(
        study.KEY_COLUMN,
        feature.alias("feature"),
        "data_split",
        value.alias("scaled_value"),
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide feature table of the usable photos for modelling with other tools.

    Contains each photo's score category, its five ratios (median-imputed and standardised over
    all rows), and its lowercased gender, one-hot encoded.
    """
    derived_columns = ratio_features(study.SIZE_FREE_RATIOS) | {
        "gender": normalize_group_label("gender", lower=True)
    }
    df = filter_usable_rows(read_measurements(spark, data_dir)).withColumns(
        derived_columns
    )
    df = with_left_closed_quantile_labels(
        df, study.SCORE_COLUMN, study.CATEGORIES, "category"
    )
    df = select_columns(df, keep=[study.KEY_COLUMN, "category", *LOGISTIC_INPUTS])
    ratio_columns = columns_of_type(df, "number", LOGISTIC_INPUTS)
    scaled_df = fitting.standardize(
        fitting.impute_numeric(df, ratio_columns, "median"), ratio_columns
    )
    return select_columns(
        fitting.one_hot_encode(scaled_df, ["gender"]), drop=["gender"]
    )


def knn_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the k-NN features for all scored rows, with preprocessing fitted on the train split.

    Writes the `preparation` table: fill values, scaling and vocabularies. Vocabularies too large
    to embed in a model are applied with joins instead, and written to the `vocabulary` table.
    """
    df = build_neighbour_rows(read_measurements(spark, data_dir))
    train_df = df.filter(is_train())
    outputs = Outputs(spark, output_dir, "knn_features")
    try:
        preprocessor = fitting.fit_preprocessor(train_df, NEIGHBOUR_INPUTS)
        df = df.withColumn("indicators", preprocessor.indicators())
    except RowLimitExceededError:
        preprocessor = fitting.fit_preprocessor(train_df, study.RATIO_COLUMNS)
        vocabulary = outputs.write(
            "vocabulary", fitting.vocabulary_table(train_df, study.GROUP_COLUMNS)
        )
        df = fitting.with_indicators(df, vocabulary, study.GROUP_COLUMNS)
    outputs.write("preparation", preprocessor.to_table(spark))
    scaled_columns = preprocessor.scaled(
        [study.CLUSTER_AXES[name] for name in study.RATIO_COLUMNS]
    )
    passthrough_columns = [study.KEY_COLUMN, "tertile", "data_split"]
    return df.withColumns(scaled_columns).select(
        *passthrough_columns, *scaled_columns, "indicators"
    )
