from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, sha1

from podium.sources import key_lookup, scratch
from podium.sources.batch_log import BatchLog
from podium.sources.keyed_table import KeyedTable
from podium.sources.layer import Layer, layer_for_copy, read_table
from tests.support.tables import assert_same_rows, make_dataframe

SCHEMA = "key string, value int"


def test_keyed_table_replaces_and_deletes_all_rows_per_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], deleted="value = 0", compact_every=3
    )
    batches = [
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)],
        [("b", 5), ("b", 6), (None, 7)],
        [("b", 8), ("c", 0)],
    ]
    assert table.read().isEmpty()

    version_dfs = []
    for batch_no, rows in enumerate(batches):
        table.replace(make_dataframe(spark, rows, SCHEMA), batch_no)
        version_dfs.append(table.read())
    table.replace(make_dataframe(spark, [("a", 99)], SCHEMA), 2)

    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 8), (None, 7)])

    table.replace(make_dataframe(spark, [("d", 9)], SCHEMA), 3)

    compacted_rows = [("a", 1), ("a", 1), ("b", 8), (None, 7), ("d", 9)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/snapshot/batch=3"), compacted_rows)
    assert_same_rows(table.read(), compacted_rows)
    assert_same_rows(
        version_dfs[1], [("a", 1), ("a", 1), ("b", 5), ("b", 6), (None, 7), ("c", 4)]
    )
    assert_same_rows(table.written_by(3), [("d", 9)])


def test_accumulate_merges_range_boundary_keys_and_null_keys(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    batches = [
        [(key, 1) for key in [*range(5), None]],
        [(1, 10), (3, 10)],
        [(None, 100)],
        [],
    ]

    for batch_no, rows in [*enumerate(batches), (1, batches[1])]:
        increments_df = make_dataframe(spark, rows, schema)
        table.accumulate(
            increments_df,
            batch_no,
            lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        )

    assert_same_rows(
        table.read(), [(0, 1), (1, 11), (2, 1), (3, 11), (4, 1), (None, 101)]
    )


def test_small_changes_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    table.replace(
        spark.range(5000).select(
            sha1(col("id").cast("string")).alias("key"), lit(1).alias("value")
        ),
        0,
    )

    table.replace(make_dataframe(spark, [("new", 2)], SCHEMA), 1)

    assert [path.name for path in tmp_path.glob("snapshot/*")] == ["batch=0"]
    assert table.read().count() == 5001


def test_small_batches_are_compacted_to_limit_directories_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("podium.sources.batch_log.FOLDERS_PER_MERGE", 3)

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], deleted="value % 5 = 0"
        )

    expected = {}
    for batch_no in range(15):
        expected[f"k{batch_no % 7}"] = batch_no + 1
        open_table().replace(
            make_dataframe(spark, [(f"k{batch_no % 7}", batch_no + 1)], SCHEMA),
            batch_no,
        )
        assert (
            len({Path(file).parent for file in open_table().read().inputFiles()}) <= 5
        )

    assert_same_rows(
        open_table().read(), [row for row in expected.items() if row[1] % 5]
    )


def test_version_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_lookup, "BUCKET_BYTES", 2000)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.range(5000).selectExpr("string(id) AS key", "5 AS value"), 0)

    upserts_df = table.news_in(
        make_dataframe(spark, [("7", 4), ("8", 6), ("new", 1)], SCHEMA), ["value"]
    )

    assert_same_rows(upserts_df, [("8", 6), ("new", 1)])
    assert all("/bucket=" in file for file in upserts_df.inputFiles())
    assert len(upserts_df.inputFiles()) <= 3 < len(list(tmp_path.rglob("bucket=*")))


def test_committed_batch_cannot_be_overwritten(spark, tmp_path):
    BatchLog(spark, str(tmp_path), SCHEMA).append(
        make_dataframe(spark, [("a", 1)], SCHEMA), 4
    )

    with pytest.raises(ValueError, match="has reached batch 4"):
        BatchLog(spark, str(tmp_path), SCHEMA).append(
            make_dataframe(spark, [("a", 2)], SCHEMA), 4
        )


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    update_df = make_dataframe(spark, [("a", 2)], SCHEMA)
    open_table().replace(make_dataframe(spark, [("a", 1)], SCHEMA), 0)
    with pytest.raises(PySparkException):
        open_table().replace(
            update_df.repartition(1).withColumn(
                "value", raise_error("lost").cast("int")
            ),
            1,
        )
    # Simulate a crash after the data files are moved into place but before the batch is committed.
    update_df.write.mode("append").parquet(f"{tmp_path}/changes/batch=1")
    Path(tmp_path, "changes/batch=1/_SUCCESS").unlink()

    assert_same_rows(open_table().read(), [("a", 1)])

    open_table().replace(update_df, 1)

    assert_same_rows(open_table().read(), [("a", 2)])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_layer_overwrites_datasets_in_session_default_format(
    spark, configure, tmp_path, file_format
):
    configure({"spark.sql.sources.default": file_format})
    layer = Layer.create(spark, str(tmp_path))
    layer.write(
        "edition_disciplines",
        make_dataframe(spark, [(1, "OLD")], "edition_disciplines"),
    )

    df = make_dataframe(
        spark, [("", 2, 0)], "discipline_id string, edition_id int, surplus int"
    )
    stored_df = layer.write("edition_disciplines", df)

    assert layer.names() == ["edition_disciplines"]
    assert list(tmp_path.glob(f"edition_disciplines/*.{file_format}"))
    assert_same_rows(stored_df, [(2, "")])


def simulate_interrupted_write(df, dataset_path):
    """Create the temporary files left by a write that fails between task commit and job commit."""
    df.write.parquet(f"{dataset_path}/_temporary/0/task_202601010000_0001_m_000000")


def test_partially_written_dataset_is_unreadable_until_rewritten(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    df = make_dataframe(spark, [(1, "RUN")], "edition_disciplines")
    simulate_interrupted_write(df, tmp_path / "edition_disciplines")

    assert layer.names() == []
    with pytest.raises(RuntimeError, match="half written"):
        layer.read("edition_disciplines")
    assert_same_rows(layer.write("edition_disciplines", df), [(1, "RUN")])


def test_partial_write_is_detected_without_committer_markers(
    spark, configure, tmp_path
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    layer = Layer(spark, str(tmp_path))
    df = make_dataframe(spark, [(1, "RUN")], "edition_disciplines")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(
            "podium.sources.files.mark_committed",
            Mock(side_effect=RuntimeError("power cut")),
        )
        layer.write("edition_disciplines", df)

    assert not list(tmp_path.glob("edition_disciplines/_*"))
    with pytest.raises(RuntimeError, match="half written"):
        layer.read("edition_disciplines")
    assert_same_rows(layer.write("edition_disciplines", df), [(1, "RUN")])


def test_append_does_not_commit_files_from_interrupted_append(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    new_df = make_dataframe(spark, [(2, "SKI")], "edition_disciplines")
    layer.write(
        "edition_disciplines",
        make_dataframe(spark, [(1, "RUN")], "edition_disciplines"),
    )
    simulate_interrupted_write(new_df, tmp_path / "edition_disciplines")

    layer.append("edition_disciplines", new_df)

    assert_same_rows(layer.read("edition_disciplines"), [(1, "RUN"), (2, "SKI")])


def test_directory_with_non_spark_files_is_not_overwritten(spark, tmp_path):
    photo = tmp_path / "medals" / "photo.jpg"
    photo.parent.mkdir()
    photo.touch()

    with pytest.raises(FileExistsError, match="Spark did not write"):
        Layer(spark, str(tmp_path)).write("medals", make_dataframe(spark, [], "medals"))
    assert photo.exists()


def test_copy_cannot_overwrite_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="is the input folder"):
        layer_for_copy(spark, str(tmp_path), f"{tmp_path.as_uri()}/below/..")


def test_write_rejects_dataframe_missing_schema_column(spark, tmp_path):
    with pytest.raises(ValueError, match="discipline_id"):
        Layer(spark, str(tmp_path)).write(
            "edition_disciplines", make_dataframe(spark, [(1,)], "edition_id bigint")
        )


def test_multi_site_layer_rejects_single_site_access(spark, tmp_path):
    Layer.create(spark, str(tmp_path), per_site=True)

    with pytest.raises(ValueError, match="several sites"):
        read_table(spark, str(tmp_path), "editions")
    with pytest.raises(ValueError, match="several sites"):
        Layer.create(spark, str(tmp_path))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )

    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()

    assert checkpoint_dir.removeprefix("file:") in file


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3, numPartitions=1))
    (file,) = scratch_df.inputFiles()
    scratch_df.write.parquet(f"{tmp_path}/other")

    scratch.release(scratch_df)

    assert not Path(file.removeprefix("file:")).exists()
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(f"{tmp_path}/other"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(session, "step")
