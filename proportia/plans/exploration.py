"""Exploratory analysis of the cohort's demographics and measurement distributions."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    nullif,
    posexplode,
)

from proportia import study
from proportia.functions.text import normalize_group_label
from proportia.operators import distributions
from proportia.operators.cleaning import nullify_non_finite, rename_columns
from proportia.operators.counting import crosstab, grouped_counts, value_counts
from proportia.operators.ordering import get_page, with_row_numbers, sort_order
from proportia.operators.quantiles import approximate_quantiles, grouped_quantiles
from proportia.operators.reshaping import melt
from proportia.runtime import run_concurrently, materialize
from proportia.sources.store import Outputs
from proportia.sources.tables import read_measurements

PAGE_SIZE = 10
DENSITY_POINTS = 200
RANK_ERROR = 0.001

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def normalize_groups(measurements: DataFrame) -> DataFrame:
    """Trim race and gender, lowercase gender, and replace blank values with null."""
    return measurements.withColumns(
        {
            "race": normalize_group_label("race"),
            "gender": normalize_group_label("gender", lower=True),
        }
    )


def cohort_summary(measurements: DataFrame) -> DataFrame:
    """Compute row counts, mean score and its standard error overall, by race and by gender."""
    df = normalize_groups(measurements).withColumn("all", lit("all"))
    melted = melt(
        df,
        [study.SCORE_COLUMN],
        ["all", *study.GROUP_COLUMNS],
        "attribute",
        "group_value",
    )
    summary = distributions.group_mean_se(
        melted.filter(isnotnull("group_value")),
        ["attribute", "group_value"],
        study.SCORE_COLUMN,
    )
    return rename_columns(
        summary, {"value_count": "scored_rows", "mean_value": "mean_score"}
    )


def _build_race_gender_crosstab(measurements: DataFrame) -> DataFrame:
    return crosstab(normalize_groups(measurements), "race", "gender")


def _build_score_histogram(measurements: DataFrame) -> DataFrame:
    return distributions.histogram(
        measurements, study.SCORE_COLUMN, study.HISTOGRAM_BINS
    )


def _build_score_density(measurements: DataFrame) -> DataFrame:
    curve = distributions.kde(
        measurements, study.SCORE_COLUMN, DENSITY_POINTS, study.HISTOGRAM_BINS
    )
    return rename_columns(curve, {"value": "score"})


def _build_gender_box_stats(measurements: DataFrame) -> DataFrame:
    df = normalize_groups(measurements).filter(isnotnull("gender"))
    return distributions.box_stats(df, study.SCORE_COLUMN, ["gender"])


def build_exploration_tables(measurements: DataFrame) -> dict[str, DataFrame]:
    """Build the tables for the exploratory charts from a single scan of the measurements."""
    measurements = materialize(
        measurements.select(study.SCORE_COLUMN, *study.GROUP_COLUMNS)
    )
    counts, histogram, density, box_stats = run_concurrently(
        measurements.sparkSession,
        lambda: _build_race_gender_crosstab(measurements),
        lambda: _build_score_histogram(measurements),
        lambda: _build_score_density(measurements),
        lambda: _build_gender_box_stats(measurements),
    )
    return {
        "summary": cohort_summary(measurements),
        "race_gender_counts": counts,
        "score_histogram": histogram,
        "score_density": density,
        "score_box_by_gender": box_stats,
    }


def explore_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute row counts, mean score and its standard error overall, by race and by gender.

    Writes the returned `summary` and the other tables from `build_exploration_tables`.
    """
    tables = build_exploration_tables(read_measurements(spark, data_dir))
    return Outputs(spark, output_dir, "explore_cohort").write_all(tables)["summary"]


def race_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos for every combination of race and gender, including zero counts."""
    return _build_race_gender_crosstab(read_measurements(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the scores with 12 equal-width bins."""
    return _build_score_histogram(read_measurements(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's kernel density estimate, both raw and scaled to overlay the histogram."""
    return _build_score_density(read_measurements(spark, data_dir))


def score_box_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the score for each gender."""
    return _build_gender_box_stats(read_measurements(spark, data_dir))


def describe_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return distributions.describe(
        read_measurements(spark, data_dir), study.NUMERIC_COLUMNS
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted raw values of name, race, gender and status with their frequencies."""
    return value_counts(
        read_measurements(spark, data_dir), ["name", *study.GROUP_COLUMNS, "status"]
    )


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 to 100 for each numeric column."""
    melted = melt(read_measurements(spark, data_dir), [], study.NUMERIC_COLUMNS)
    probabilities = [Fraction(pct, 100) for pct in range(101)]
    quantiles_df = grouped_quantiles(melted, ["column_name"], "value", probabilities)
    return quantiles_df.select(
        "column_name", posexplode("quantiles").alias("pct", "quantile_value")
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 for each numeric column in one scan, within 0.1% rank error."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    measurements = read_measurements(spark, data_dir)
    return (
        approximate_quantiles(
            measurements, study.NUMERIC_COLUMNS, probabilities, RANK_ERROR
        )
        .select("*", posexplode("quantiles"))
        .selectExpr("column_name", "pos + 1 AS pct", "value_count", "col AS estimate")
    )


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people per race, using HLL to avoid shuffling names."""
    person_name = nullif(normalize_group_label("name"), lit(study.UNKNOWN))
    distinct_count = hll_sketch_estimate(
        hll_sketch_agg(person_name, _SKETCH_BITS)
    ).alias("people")
    df = normalize_groups(read_measurements(spark, data_dir)).filter(isnotnull("race"))
    return grouped_counts(df, ["race"], distinct_count)


def _score_desc_order() -> list:
    return sort_order([study.SCORE_COLUMN, study.KEY_COLUMN], ascending=[False, True])


def with_pagination(measurements: DataFrame) -> DataFrame:
    """Add `place` (row number by descending score, missing scores last) and `page_no` columns."""
    ranked = with_row_numbers(
        nullify_non_finite(measurements, [study.SCORE_COLUMN]),
        _score_desc_order(),
        "place",
    )
    return ranked.withColumn("page_no", expr(f"(place - 1) DIV {PAGE_SIZE}"))


def ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all photos by score and paginate them, ten per page. Use `ranked_page` for one page."""
    return with_pagination(
        read_measurements(spark, data_dir).select(study.KEY_COLUMN, study.SCORE_COLUMN)
    )


def ranked_page(spark: SparkSession, data_dir: str, page_no: int = 0) -> DataFrame:
    """Return the full rows for one page of the ranking, by default the top ten photos."""
    df = nullify_non_finite(read_measurements(spark, data_dir), study.NUMERIC_COLUMNS)
    return get_page(df, _score_desc_order(), PAGE_SIZE, page_no)


def melt_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the measurements to one value per row, for charts and per-feature statistics."""
    df = nullify_non_finite(read_measurements(spark, data_dir), study.NUMERIC_COLUMNS)
    melted = melt(
        df,
        [study.KEY_COLUMN, *study.GROUP_COLUMNS],
        study.NUMERIC_COLUMNS,
        "feature",
        "feature_value",
    )
    return melted.select(
        study.KEY_COLUMN, "feature", *study.GROUP_COLUMNS, "feature_value"
    )
