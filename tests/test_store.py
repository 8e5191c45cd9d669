"""Test the table store's atomic publishing and upsert semantics."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.shops import collect_sorted_rows
from tillmart.session import create_small_dataframe
from tillmart.sources.partitioning import IDS_PER_RANGE_SETTING
from tillmart.sources.store import TableStore

SCHEMA = "key int, value int"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def test_changes_become_visible_atomically_on_publish(spark, root):
    writer = TableStore(spark, root)
    for table in ("a", "b"):
        writer.replace(table, create_small_dataframe(spark, [(1, 1)], SCHEMA))
    assert TableStore(spark, root).tables == []
    writer.publish(note="first")

    early_reader = TableStore(spark, root)
    writer.replace("a", create_small_dataframe(spark, [(2, 2)], SCHEMA))
    writer.append("b", create_small_dataframe(spark, [(2, 2)], SCHEMA))
    writer.publish()
    late_reader = TableStore(spark, root)
    assert [collect_sorted_rows(early_reader.read(table)) for table in "ab"] == [
        [(1, 1)],
        [(1, 1)],
    ]
    assert [collect_sorted_rows(late_reader.read(table)) for table in "ab"] == [
        [(2, 2)],
        [(1, 1), (2, 2)],
    ]
    assert late_reader.notes == {"note": "first"}


def test_second_writer_cannot_overwrite_published_version(spark, root):
    first_writer = TableStore(spark, root)
    second_writer = TableStore(spark, root)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


@pytest.mark.parametrize("stored_rows", [0, 20])
def test_upserts_and_deletes_match_dict_semantics(spark, root, settings, stored_rows):
    settings({IDS_PER_RANGE_SETTING: 2})
    rng = random.Random(4)
    store = TableStore(spark, root)
    expected = {key: key for key in range(stored_rows)}
    if expected:
        store.replace(
            "t", create_small_dataframe(spark, list(expected.items()), SCHEMA)
        )
    lookup_keys_df = create_small_dataframe(
        spark, [(None,), (0,), (1,), (1,)], "key int"
    )
    for step in range(6):
        changes = {
            key: rng.choice([None, step]) for key in rng.sample([None, *range(6)], 4)
        }
        changes_df = create_small_dataframe(spark, list(changes.items()), SCHEMA)
        store.upsert("t", changes_df, ["key"], remove_if=F.col("value").isNull())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        current_rows = collect_sorted_rows(store.read("t"))
        assert len(current_rows) == len(expected)
        assert dict(current_rows) == expected
    actual = dict(collect_sorted_rows(store.lookup("t", lookup_keys_df, ["key"])))
    assert actual == {
        key: value for key, value in expected.items() if key in (None, 0, 1)
    }


def test_lookup_and_upsert_read_only_partitions_with_batch_keys(
    spark, root, settings, capsys
):
    settings({IDS_PER_RANGE_SETTING: 10})
    store = TableStore(spark, root)
    store.replace(
        "t",
        create_small_dataframe(spark, [(key, 0) for key in range(50)], SCHEMA),
        by=["key"],
    )
    store.publish()
    # Corrupt the files in the other partitions so that any attempt to read them fails.
    backups = {
        path: path.read_bytes() for path in Path(root).glob("t/*/part=[123]/*.parquet")
    }
    for path in backups:
        path.write_text("not Parquet")
    changes_df = create_small_dataframe(spark, [(3, None), (49, 7)], SCHEMA)
    assert collect_sorted_rows(store.lookup("t", changes_df, ["key"])) == [
        (3, 0),
        (49, 0),
    ]
    store.upsert("t", changes_df, ["key"], remove_if=F.col("value").isNull())
    store.publish()

    for path, content in backups.items():
        path.write_bytes(content)
    reader = TableStore(spark, root)
    assert collect_sorted_rows(reader.read("t")) == [
        (k, 7 * (k == 49)) for k in range(50) if k != 3
    ]
    reader.read("t").explain()
    assert "Join" not in capsys.readouterr().out
    unused = [path.rpartition("/")[2] for path in reader.unused_paths()]
    assert unused == ["part=0", "part=4", "0000000001.json"]


@pytest.mark.parametrize(("step", "folders"), [(1, range(2, 3)), (10**9, range(1, 17))])
def test_range_partitioning_handles_dense_and_sparse_ids_with_outlier(
    spark, root, step, folders
):
    store = TableStore(spark, root)
    keys = [*range(0, 1000 * step, step), 2**40]
    df = create_small_dataframe(
        spark, [(key, 0) for key in keys], "key bigint, value int"
    )
    for batch_df in (df.limit(0), df):
        store.upsert("t", batch_df, ["key"])
    assert (
        len({path.rpartition("/")[0] for path in store.read("t").inputFiles()})
        in folders
    )


@pytest.mark.parametrize("by", [None, ["key"]])
def test_large_table_upsert_copies_unchanged_rows_without_shuffle(
    spark, root, as_if_large, by
):
    store = TableStore(spark, root)
    initial_values = dict.fromkeys([None, *range(100)], 0)
    store.replace(
        "t", create_small_dataframe(spark, list(initial_values.items()), SCHEMA), by
    )
    changes_df = create_small_dataframe(
        spark, [(None, 1), (3, 1), (4, None), (100, 1)], SCHEMA
    )
    store.upsert("t", changes_df, ["key"], remove_if=F.col("value").isNull())
    keys = [None, *(key for key in range(101) if key != 4)]
    assert collect_sorted_rows(store.read("t")) == [
        (key, int(key in (None, 3, 100))) for key in keys
    ]

    # A shuffle would have put a partition's unchanged and upserted rows in the same file.
    for path in store.read("t").inputFiles():
        file = pq.ParquetFile(path.removeprefix("file:"))
        assert len(file.read()["value"].unique()) == 1
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_upsert_compacts_small_files(spark, root, as_if_large):
    store = TableStore(spark, root)
    store.replace(
        "t", spark.range(200, numPartitions=40).selectExpr("int(id) key", "0 value")
    )
    store.upsert("t", create_small_dataframe(spark, [(3, 1)], SCHEMA), ["key"])
    assert (store.read("t").count(), len(store.read("t").inputFiles())) == (200, 1)


def test_append_keeps_duplicates_without_rewriting_existing_files(spark, root):
    store, files = TableStore(spark, root), set()
    for _ in range(3):
        appended_df = store.append("t", create_small_dataframe(spark, [(1, 1)], SCHEMA))
        files |= set(appended_df.inputFiles())
    assert (
        collect_sorted_rows(store.read("t")),
        set(store.read("t").inputFiles()),
    ) == ([(1, 1)] * 3, files)


def test_publish_deletes_scratch_files(spark, root):
    store = TableStore(spark, root)
    scratch_df = store.scratch(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()]
    assert all(file.exists() for file in files)
    store.publish()
    assert files and not any(file.exists() for file in files)


def test_rejects_schema_mismatch_and_append_to_keyed_table(spark, root):
    store = TableStore(spark, root)
    store.upsert("t", create_small_dataframe(spark, [(1, 1)], SCHEMA), ["key"])
    with pytest.raises(ValueError, match="has the columns"):
        store.upsert(
            "t",
            create_small_dataframe(spark, [(1, "x")], "key int, value string"),
            ["key"],
        )
    with pytest.raises(ValueError, match="kept by key"):
        store.append("t", create_small_dataframe(spark, [(1, 1)], SCHEMA))


def test_unused_paths_exclude_current_version_and_pending_writes(spark, root):
    store = TableStore(spark, root)
    df = create_small_dataframe(spark, [(1, 1)], SCHEMA)
    for _ in range(2):
        store.replace("t", df)
        store.publish()
    store.replace("t", df)
    unused = [
        path.removeprefix(root) for path in TableStore(spark, root).unused_paths()
    ]
    assert [path.partition("-")[0] for path in unused] == [
        "/t/v1",
        "/_manifests/0000000001.json",
    ]
