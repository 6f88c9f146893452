import os
from collections import deque
from contextlib import nullcontext
from itertools import count, islice
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, lit, spark_partition_id

from sightline.session import create_local_df
from sightline.sources import files
from sightline.sources.files import list_files, read_files
from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_scratch_dir,
)
from sightline.sources.shards import filter_shard_range, write_shards
from sightline.sources.store import MAX_CHANGE_FOLDERS, Store, StoredTable
from tests.support import tuples


def test_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    assert not table.exists() and table.properties == {}
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(spark.range(3), {"note": "first"})
    table.replace(spark.range(1).select(lit("x").alias("name")))
    assert tuples(StoredTable(spark, tmp_path).read()) == [("x",)]
    assert previous_df.count() == 3 and table.properties == {}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    for write in (table.replace, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().count() == 3


def test_rows_and_derived_properties_are_committed_atomically(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(
        spark.range(3), lambda df: {"rows": df.count(), "was_visible": table.exists()}
    )
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(0), lambda df: {"share": 1 / df.count()})
    assert table.read().count() == 3 and table.properties == {
        "rows": 3,
        "was_visible": False,
    }


@pytest.mark.parametrize("base_rows", [3, 30_000])
def test_compaction_preserves_upsert_results(spark, tmp_path, base_rows):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(base_rows).withColumn("value", lit(-1)))
    base_folder = table.folders[0]
    expected = dict.fromkeys(range(base_rows), -1)
    for step in range(MAX_CHANGE_FOLDERS + 2):
        changes = dict.fromkeys([None, step % 3, -1 - step], step)
        table.upsert(
            create_local_df(spark, changes.items(), "id bigint, value int").coalesce(1),
            ["id"],
        )
        expected |= changes
    stored = tuples(table.read())
    assert dict(stored) == expected and len(stored) == len(expected)
    assert len(table.folders) <= 3
    assert (table.folders[0] == base_folder) == (base_rows > 3)


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    path = StoragePath(spark, tmp_path / "record")
    path.publish(b"first")
    with pytest.raises(FileExistsError):
        path.publish(b"second")
    assert path.read() == b"first"


def test_json_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (2**63 - 1, [1e-45, 3.4028235e38, 0.1, -7.038531e-26], 'a "b"\r\n\\  𠮷'),
        (-(2**63), [], None),
    ]
    df = create_local_df(spark, rows, "id bigint, embedding array<float>, text string")
    (stored_df,) = Store(spark, tmp_path).save_json(export=df)
    assert tuples(stored_df) == tuples(df)


def test_json_supports_strings_over_default_parser_limit(spark, tmp_path):
    long_string_df = spark.range(1).selectExpr("repeat('x', 21000000 + id) AS s")
    (stored_df,) = Store(spark, tmp_path).save_json(export=long_string_df)
    assert stored_df.select(length("s")).first()[0] == 21_000_000


def test_shard_range_filter_prunes_partitions(spark, tmp_path):
    rows = [
        (suffix, {"hits": [1, None]}) for suffix in ["00160801", "20170630", "20170701"]
    ]
    table = StoredTable(spark, tmp_path)
    write_shards(
        create_local_df(
            spark, rows, "table_suffix string, nested struct<hits: array<int>>"
        ),
        table,
    )
    for file in Path(table.folders[0], "table_suffix=20170701").glob("*.parquet"):
        # Corrupt the out-of-range shard so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    assert tuples(filter_shard_range(table.read(), "00160801", "20170631")) == rows[:2]


def test_file_paths_are_relative_and_unescaped(spark, tmp_path):
    root = tmp_path / "my tree"
    for name, content in {
        "a b/ü%20+.txt": b"\xff\xd8\xff!",
        "x=1/deep/er/c.png": b"text",
    }.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_bytes(content)
    assert tuples(read_files(spark, f"{root}/").drop("content")) == [
        ("a b/ü%20+.txt", "image/jpeg", 4),
        ("x=1/deep/er/c.png", "application/octet-stream", 4),
    ]


def test_hidden_and_empty_files_are_listed_regardless_of_task_size(spark, tmp_path):
    sizes = {
        "__init__.py": 1,
        ".env": 2,
        "_lib/u.py": 3,
        "_lib/.u.py.crc": 4,
        "a/[b]/{c}/empty": 0,
        "d/plain.gz": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "d/loop").symlink_to(tmp_path)
    assert (
        dict(tuples(read_files(spark, tmp_path).select("path", "byte_count"))) == sizes
    )
    assert tuples(list_files(spark, tmp_path, entries_per_task=1)) == sorted(
        sizes.items()
    )


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    (tmp_path / "tree").mkdir()
    for name in ("a.txt", "b.txt"):
        (tmp_path / "tree" / name).write_text(name)
    # Simulate a file that can be listed but fails on read.
    (tmp_path / "tree/c.bin").symlink_to("/proc/self/mem")
    files_df = read_files(spark, tmp_path / "tree")
    filtered_df = files_df.filter("path = 'a.txt'").union(
        files_df.filter("path LIKE 'b%' AND byte_count > 0")
    )
    assert tuples(filtered_df.select("content")) == [(b"a.txt",), (b"b.txt",)]
    assert tuples(files_df.select("path")) == [("a.txt",), ("b.txt",), ("c.bin",)]
    with pytest.raises(PySparkException):
        files_df.collect()


def test_directory_walk_is_lazy_with_bounded_queue(tmp_path, monkeypatch):
    infinite_entries = (
        SimpleNamespace(name=str(i), is_dir=lambda follow_symlinks: True)
        for i in count()
    )
    monkeypatch.setattr(os, "scandir", lambda _: nullcontext(infinite_entries))
    pending_dirs = deque([""])
    assert (
        len(list(islice(files._walk(tmp_path.as_uri(), pending_dirs, 100), 5000)))
        == 5000
        and len(pending_dirs) < 100
    )


def test_file_size_lookups_in_large_directory_are_distributed_across_tasks(
    spark, tmp_path
):
    sizes = {f"{i}.json": i % 7 for i in range(600)}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    files_df = list_files(spark, tmp_path, entries_per_task=50)
    assert tuples(files_df) == sorted(sizes.items())
    assert (
        max(
            file_count
            for _, file_count in tuples(files_df.groupBy(spark_partition_id()).count())
        )
        < 100
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
