"""Tests for checkpoint and scratch directories, commit markers (receipts) and StoredTable upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.operators.frames import create_small_df
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.workspace import scratch_folder, get_checkpoint_root


def make_key_value_df(spark, **values):
    return create_small_df(spark, values.items(), "key string, value int")


def collect_as_dict(df):
    return dict(df.select("key", "value").collect())


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub for resolving the checkpoint root."""
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_root(make_stub_session("yarn", "hdfs:///shared")).path
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_root(make_stub_session(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_checkpoint_root(make_stub_session("local[2]")).path).is_dir()


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as scratch_dir:
        (scratch_dir / "rows").write_table(spark.range(3))
        assert scratch_dir.exists()
    assert not scratch_dir.exists() and get_checkpoint_root(spark).exists()


def test_truncated_receipt_is_treated_as_missing(folder):
    assert folder.read_receipt() is None
    folder.write_receipt({"text": "工房"})
    assert folder.read_receipt() == {"text": "工房"}
    Path(folder.path, "torn").mkdir()
    Path(folder.path, "torn", "_receipt.json").write_text('{"te')
    assert (folder / "torn").read_receipt() is None


@pytest.mark.parametrize("compact_every", [2, 16])
def test_upserts_and_deletes(spark, folder, compact_every):
    table = StoredTable(folder, ["key"], compact_every)
    table.upsert("one", make_key_value_df(spark, a=1, b=1, c=1))
    table.upsert(
        "two",
        make_key_value_df(spark, a=None, d=2),
        replacing=make_key_value_df(spark, a=0, b=0, d=0).select("key"),
    )
    table.upsert(
        "three",
        make_key_value_df(spark, d=3),
        replacing=make_key_value_df(spark, c=0, d=0).select("key"),
    )
    table.upsert("four", make_key_value_df(spark, b=4))

    reopened = StoredTable(folder, ["key"], compact_every)
    assert (
        collect_as_dict(reopened.read()) == {"a": None, "b": 4, "d": 3}
        and reopened.read().count() == 3
    )
    assert collect_as_dict(reopened.read(before="three")) == {"a": None, "c": 1, "d": 2}


def test_upsert_is_idempotent_per_load_id(spark, folder):
    table = StoredTable(folder, ["key"])
    for load_id, value in [("one", 1), ("two", 2), ("one", 1)]:
        table.upsert(load_id, make_key_value_df(spark, a=value))
    assert collect_as_dict(table.read()) == {"a": 2}


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder, ["key"])
    table.upsert("one", make_key_value_df(spark, a=1))
    failing_df = spark.range(100).select(
        col("id").cast("string").alias("key"), expr("int(1 / (id - 99)) AS value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert("two", failing_df)
    assert collect_as_dict(table.read()) == {"a": 1}
    table.upsert("two", make_key_value_df(spark, b=2))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 2}


def test_merge_keeps_latest_version_regardless_of_load_order(spark, folder):
    loads = {
        "early": make_key_value_df(spark, a=1, b=5),
        "late": make_key_value_df(spark, a=2, b=4, c=1),
    }
    for name, load_order in [
        ("forwards", list(loads)),
        ("backwards", list(loads)[::-1]),
    ]:
        table = StoredTable(folder / name, ["key"])
        table.upsert("start", make_key_value_df(spark, a=None, z=None))
        for load_id in load_order:
            table.merge_newest(load_id, loads[load_id], ["value"])
        table.merge_newest("again", loads[load_order[0]], ["value"])
        assert collect_as_dict(table.read()) == {"a": 2, "b": 5, "c": 1, "z": None}


def test_rejects_read_before_commit_invalid_load_id_and_schema_mismatch(spark, folder):
    table = StoredTable(folder, ["key"])
    with pytest.raises(FileNotFoundError, match="no committed load"):
        table.read()
    with pytest.raises(ValueError, match="load id"):
        table.upsert("../elsewhere", make_key_value_df(spark, a=1))
    table.upsert("one", make_key_value_df(spark, a=1))
    with pytest.raises(ValueError, match="differs from the stored table"):
        table.upsert(
            "two", make_key_value_df(spark, a=1).withColumn("value", lit("text"))
        )


def test_read_skips_superseded_folders(spark, folder):
    table = StoredTable(folder, ["key"], compact_every=2)
    for i in range(5):
        table.upsert(f"load-{i}", make_key_value_df(spark, a=i))
    superseded_paths = [location.path for location in table.superseded_folders()]
    input_files = table.read().inputFiles() + table.read(before="load-4").inputFiles()
    assert len(superseded_paths) == 2 and not any(
        path in file for path in superseded_paths for file in input_files
    )


def test_drop_superseded_deletes_only_loads_from_same_writer(spark, folder):
    StoredTable(folder, ["id"]).upsert("by-another", spark.range(1))
    table = StoredTable(folder, ["id"], compact_every=2, drop_superseded=True)
    for i in range(1, 4):
        table.upsert(f"load-{i}", spark.range(i, i + 1))
    assert [location.exists() for location in table.superseded_folders()] == [
        True,
        False,
    ] and table.read().count() == 4
