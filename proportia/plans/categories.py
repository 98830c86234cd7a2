"""Jobs that bin photos into equal-frequency score categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, lit

from proportia import study
from proportia.functions.geometry import ratio_features
from proportia.functions.numeric import share
from proportia.operators import binning
from proportia.operators.cleaning import drop_missing
from proportia.operators.counting import distinct_values, grouped_counts
from proportia.operators.ordering import sort_rows
from proportia.operators.quantiles import approximate_quantiles, grouped_quantiles
from proportia.operators.reshaping import dedup_first, melt
from proportia.plans.exploration import RANK_ERROR
from proportia.runtime import create_small_df
from proportia.sources.schemas import require_columns
from proportia.sources.store import Outputs
from proportia.sources.tables import locate_table, read_measurements

_CATEGORY_BOUNDS_SCHEMA = (
    "bin_no int, category string, lower_edge double, upper_edge double"
)


def filter_usable_rows(measurements_df: DataFrame) -> DataFrame:
    """Keep the photos that can be categorised: those with a face width, face height and score."""
    return drop_missing(measurements_df, study.REQUIRED_COLUMNS)


def build_distribution_table(measurements_df: DataFrame) -> DataFrame:
    """Return one row per score category with its bin edges, count, share and score statistics."""
    scores_df = melt(filter_usable_rows(measurements_df), [], [study.SCORE_COLUMN])
    probabilities = binning.inner_quantile_probabilities(len(study.CATEGORIES))
    quantile_row = grouped_quantiles(
        scores_df, ["column_name"], "value", probabilities
    ).first()
    total, edges = (
        (quantile_row.value_count, quantile_row.quantiles) if quantile_row else (0, [])
    )

    bounds = [None, *edges, None]
    categories = [
        (bin_no, category, bounds[bin_no], bounds[bin_no + 1])
        for bin_no, category in enumerate(study.CATEGORIES if total else ())
    ]
    bin_stats_df = grouped_counts(
        scores_df.withColumn("bin_no", binning.bin_code("value", edges, closed="left")),
        ["bin_no"],
        share(count("*"), lit(total)).alias("share"),
        F.min("value").alias("min_score"),
        avg("value").alias("mean_score"),
        F.max("value").alias("max_score"),
    )
    categories_df = create_small_df(
        measurements_df.sparkSession, categories, _CATEGORY_BOUNDS_SCHEMA
    )
    distribution_df = categories_df.join(bin_stats_df, "bin_no", "left").fillna(
        0, ["row_count", "share"]
    )
    return sort_rows(distribution_df, ["bin_no"])


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's distribution over five score categories, with edges, counts and shares.

    This is the first job to run on new data, so it validates the files' actual schema.
    """
    measurements_df = spark.read.parquet(locate_table(spark, data_dir, "measurements"))
    require_columns(
        measurements_df, ", ".join(f"{name} double" for name in study.REQUIRED_COLUMNS)
    )
    return build_distribution_table(measurements_df)


def categorize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned dataset: each usable photo's scale-invariant ratios and score category."""
    usable_df = filter_usable_rows(read_measurements(spark, data_dir))
    return (
        binning.with_left_closed_quantile_labels(
            usable_df, study.SCORE_COLUMN, study.CATEGORIES, "category"
        )
        .withColumns(ratio_features(study.SIZE_FREE_RATIOS))
        .select(study.KEY_COLUMN, *study.SIZE_FREE_RATIOS, "category")
    )


def approx_score_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each usable photo's score using single-scan approximate quantiles (0.1% rank error)."""
    usable_df = filter_usable_rows(read_measurements(spark, data_dir)).select(
        study.KEY_COLUMN, study.SCORE_COLUMN
    )
    probabilities = binning.inner_quantile_probabilities(len(study.CATEGORIES))
    # The sketch depends on merge order, so collect it once and apply the edges as literals.
    sketch = approximate_quantiles(
        usable_df, [study.SCORE_COLUMN], probabilities, RANK_ERROR
    ).first()
    bin_no = binning.bin_code(
        study.SCORE_COLUMN, sketch.quantiles if sketch else [], closed="left"
    )
    return usable_df.withColumns(
        {"bin_no": bin_no, "category": binning.bin_label(bin_no, study.CATEGORIES)}
    )


def score_tertiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each photo's score tertile, the target label for the k-NN classifier.

    Also writes the `edges` table, which flags duplicate edges.
    """
    measurements_df = read_measurements(spark, data_dir)
    edges = binning.quantile_edges(measurements_df, study.SCORE_COLUMN, [3])
    Outputs(spark, output_dir, "score_tertiles").write(
        "edges", binning.edge_table(spark, edges)
    )
    return measurements_df.select(
        study.KEY_COLUMN,
        binning.bin_code(study.SCORE_COLUMN, edges[3]).alias("tertile"),
    )


def build_person_bin_table(measurements_df: DataFrame) -> DataFrame:
    """Return the first usable photo per name with its dashboard labels for 3, 4 and 5 bins."""
    usable_df = filter_usable_rows(measurements_df).select(
        "name", study.KEY_COLUMN, study.SCORE_COLUMN
    )
    edges = binning.quantile_edges(
        usable_df, study.SCORE_COLUMN, study.DASHBOARD_LABELS
    )
    label_columns = {
        f"label_{bins}": binning.bin_label(
            binning.bin_code(study.SCORE_COLUMN, edges[bins]), labels
        )
        for bins, labels in study.DASHBOARD_LABELS.items()
    }
    deduplicated_df = dedup_first(
        usable_df.filter(isnotnull("name")), ["name"], study.KEY_COLUMN
    )
    return deduplicated_df.withColumns(label_columns).drop(study.SCORE_COLUMN)


def person_score_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person's score bin for 3, 4 and 5 bins. Use `person_bin` to look up one name."""
    return build_person_bin_table(read_measurements(spark, data_dir))


def person_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted names that `person_bin` can look up, for the dashboard's person picker."""
    return distinct_values(
        filter_usable_rows(read_measurements(spark, data_dir)), "name"
    )


def person_bin(
    spark: SparkSession, data_dir: str, name: str, bins: int = 5
) -> DataFrame:
    """Look up a person's dashboard label using cohort-wide bin edges; empty for an unknown name."""
    usable_df = filter_usable_rows(read_measurements(spark, data_dir)).select(
        "name", study.KEY_COLUMN, study.SCORE_COLUMN
    )
    labels = study.DASHBOARD_LABELS[bins]
    return binning.lookup_bin(
        usable_df, "name", name, study.SCORE_COLUMN, labels, study.KEY_COLUMN
    )
