"""Tests that the partition count scales with input size, keeping task size bounded."""

import pytest

from podium.catalog import jobs
from podium.extraction import refresh
from podium.operators import task_size
from podium.operators.task_size import small_tasks
from podium.sources.scratch import materialize
from tests.support.tables import assert_same_rows, to_tuples

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_shuffle_partitions_scale_with_sum_of_input_sizes_not_product(
    spark, monkeypatch
):
    monkeypatch.setattr(task_size, "TASK_BYTES", 4096)
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("xxhash64(id) AS id"))
        for n in (2000, 20_000)
    )

    def count_partitions(df):
        with small_tasks(df):
            return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))

    assert (
        5 * count_partitions(small_df)
        < count_partitions(large_df)
        < count_partitions(large_df.join(small_df, "id"))
        < 2 * count_partitions(large_df)
    )
    assert count_partitions(
        spark.sparkContext.parallelize([(1,)]).toDF("id int")
    ) == int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def test_small_tasks_keeps_lower_limit_and_restores_conf_on_failure(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1k"})
    original_conf = spark.conf.getAll

    with pytest.raises(RuntimeError, match="power cut"), small_tasks(spark.range(1)):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1024"
        raise RuntimeError("power cut")

    assert spark.conf.getAll == original_conf


def test_refresh_scales_row_count_partitions_with_page_data_size(
    spark, awkward_dir, configure, monkeypatch
):
    configure(
        {
            SHUFFLE_PARTITIONS_KEY: "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    file_counts = []

    def materialize_and_count_files(df, **options):
        materialized_df = materialize(df, **options)
        if materialized_df.columns[-2:] == ["before", "after"]:
            file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(refresh, "materialize", materialize_and_count_files)
    single_task_rows = to_tuples(jobs()["refresh_raw_layer"](spark, awkward_dir))
    monkeypatch.setattr(task_size, "TASK_BYTES", 8192)

    assert_same_rows(jobs()["refresh_raw_layer"](spark, awkward_dir), single_task_rows)
    assert file_counts[0] == 1 < file_counts[1]
