"""Nearest-neighbour search and PCA on high-dimensional embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_max, array_min, col, size

from proportia import study
from proportia.functions.numeric import is_finite
from proportia.operators.moments import vector_moments
from proportia.operators.neighbours import knn_join, one_row_per_neighbour
from proportia.operators.pca import PrincipalComponents
from proportia.operators.splitting import is_train, train_test_split
from proportia.runtime import create_small_df
from proportia.sources.tables import read_table

EMBEDDING_DIM = 64


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings with exactly `EMBEDDING_DIM` finite values into a double array `point`."""
    # NaN sorts above infinity, so checking the min and max detects any non-finite value.
    all_finite = is_finite(array_min("embedding")) & is_finite(array_max("embedding"))
    is_complete = (size("embedding") == EMBEDDING_DIM) & (
        size(array_compact("embedding")) == EMBEDDING_DIM
    )
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        is_complete & all_finite
    )
    return embeddings_df.select(
        "vec_id", col("embedding").cast("array<double>").alias("point")
    )


def wide_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each test vector's exact `k` nearest neighbours in the training set."""
    embeddings_df = _read_valid_embeddings(spark, data_dir)
    split_df = train_test_split(
        embeddings_df, "vec_id", study.TEST_SHARE, study.SPLIT_SEED
    )
    test_df, train_df = (
        split_df.filter(condition).drop("data_split")
        for condition in (~is_train(), is_train())
    )
    return one_row_per_neighbour(knn_join(test_df, train_df, k, "vec_id"), "vec_id")


def wide_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each standardised vector onto the first two principal components."""
    embeddings_df = _read_valid_embeddings(spark, data_dir)
    components = PrincipalComponents.of(
        vector_moments(embeddings_df, "point", EMBEDDING_DIM)
    )
    if components is None:
        return create_small_df(spark, [], "vec_id bigint, pc1 double, pc2 double")
    return components.project(embeddings_df, "point", 2).drop("point")
