"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proportia.sources.schemas import TABLE_SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def add_rows(data_dir: Path, table: str, records: Iterable[Mapping]) -> None:
    """Append a Parquet part file to an input table. Columns missing from a record are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(records), schema), table_dir / file_name)


def read_table_records(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_table_as_pandas(data_dir: str | Path, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def to_indexed_pandas(df: DataFrame, *index_columns: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, indexed and sorted by the given key columns, if any."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_columns), verify_integrity=True).sort_index()
        if index_columns
        else pdf
    )


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against views of the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_keys,
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10)
    return one == other


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _values_match(*pair)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (found, wanted): {mismatches[:2]}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema, strict=True
    ):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert_rows(
        df, zip(*(column.to_pylist() for column in expected.columns), strict=True)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class SparkJobMetrics:
    """Shuffle and input metrics aggregated over one or more Spark jobs."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    rows_read: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[SparkJobMetrics]:
    """Aggregate the metrics of the stages run inside the block. Totals are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = SparkJobMetrics()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        try:
            stage = context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages first, and those did no work.
            if "NoSuchElementException" not in str(error):
                raise
            continue
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.rows_read += stage.inputRecords()
