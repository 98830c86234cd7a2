"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`.

A job's output directory can also be used as a data directory for the tables published in it.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from proportia.runtime import get_size_limit, create_small_df
from proportia.sources.filesystem import exists
from proportia.sources.schemas import TABLE_SCHEMAS, SchemaMismatchError
from proportia.sources.store import get_current_version_path


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return `table_path`, or if it does not exist, any version published in `data_dir`."""
    path = table_path(data_dir, table)
    return (
        path
        if exists(spark, path)
        else get_current_version_path(spark, f"{data_dir}/{table}") or path
    )


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema, raising `SchemaMismatchError` if a column is missing.

    Without this check, Spark would silently read missing columns as nulls.
    """
    df = spark.read.schema(schema).parquet(path)
    try:
        stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return df
        raise
    if missing_columns := [
        name for name in df.columns if name.lower() not in stored_columns
    ]:
        raise SchemaMismatchError(
            f"{path} lacks the declared columns {', '.join(missing_columns)}"
        )
    return df


def read_with_table_schema(
    spark: SparkSession, path: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read `path` with the schema of `table`. With `missing_ok`, a missing path reads as empty."""
    if missing_ok and not exists(spark, path):
        return create_small_df(spark, [], TABLE_SCHEMAS[table])
    return read_validated_parquet(spark, path, TABLE_SCHEMAS[table])


def read_table(
    spark: SparkSession, data_dir: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return read_with_table_schema(
        spark, locate_table(spark, data_dir, table), table, missing_ok
    )


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `measurements` table, the input to every analysis."""
    return read_table(spark, data_dir, "measurements")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream of the files added to it."""
    # The file source accepts a directory or a glob but not a single file. This glob matches only
    # the table's own name, so it works for both layouts.
    glob_pattern = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.option(
        "maxFilesPerTrigger", get_size_limit(spark, "filesPerBatch")
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(glob_pattern)
