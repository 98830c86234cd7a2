"""Scalability tests: scan volume, shuffle volume and data skew handling."""

import pytest
from pyspark.sql.functions import array, concat_ws, expr, lit, rand, spark_partition_id

from proportia.operators.joins import inner_join_result
from proportia.operators.matching import find_substring_matches
from proportia.plans import exploration, features, people
from proportia.streaming.deduplication import deduplicate_by_key
from tests.helpers import measured_work, settings, read_table_as_pandas

NO_BROADCAST_CONF = {
    "spark.proportia.broadcastBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def generate_random_points(spark, count: int, seed: int):
    point = array(rand(seed), rand(-seed)).alias("point")
    return spark.range(0, count, 1, 4).select("id", point)


@pytest.mark.parametrize("job", [exploration.explore_cohort])
def test_reports_scan_their_source_at_most_five_times(spark, medium_data, job):
    with measured_work(spark) as metrics:
        job(spark, medium_data)
    assert (
        1
        <= metrics.rows_read / len(read_table_as_pandas(medium_data, "measurements"))
        <= 5
    )


def test_substring_matching_without_broadcast_has_bounded_shuffle_per_file(spark):
    name_col = expr("left(md5(string(id % 2000)), 13 + id % 4)")
    names_df = spark.range(2000).select(name_col.alias("name"))
    files_df = spark.range(20_000).withColumn(
        "stem", concat_ws("_", lit("IMG"), "id", name_col)
    )
    with settings(spark, NO_BROADCAST_CONF), measured_work(spark) as metrics:
        assert (
            find_substring_matches(files_df, names_df, "id", "stem", "name")
            .toArrow()
            .num_rows
            == 20_000
        )
    assert metrics.shuffled_rows / 20_000 < 8 and metrics.shuffled_bytes / 20_000 < 250


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark):
    skewed_df = (
        spark.range(0, 8000, 1, 16)
        .select(lit(0).cast("long").alias("id"))
        .repartition(16)
    )
    conf = {"spark.proportia.hotKeyRows": 500, "spark.sql.adaptive.enabled": "false"}
    with settings(spark, NO_BROADCAST_CONF | conf):
        joined_df = inner_join_result(skewed_df, spark.range(3), ["id"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000


def test_redelivered_rows_are_deduplicated_before_shuffle(spark, tmp_path):
    scans_df = spark.range(0, 30_000, 1, 2).selectExpr("if(id % 3 = 0, 0, id) AS id")
    scans_df.write.parquet(f"{tmp_path}/scans")
    stream_df = spark.readStream.schema(scans_df.schema).parquet(f"{tmp_path}/scans")
    shuffle_counts = []
    for i, deduplicated_df in enumerate(
        [stream_df.dropDuplicates(["id"]), deduplicate_by_key(stream_df, "id")]
    ):
        writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
        with measured_work(spark) as metrics:
            writer.start(checkpointLocation=f"{tmp_path}/state{i}").awaitTermination()
        shuffle_counts.append(metrics.shuffled_rows)
    assert shuffle_counts[0] == 30_000 and 20_000 < shuffle_counts[1] < 20_010
