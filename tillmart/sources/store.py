"""A store of Parquet tables with atomic, manifest-based commits across tables.

A job writes only to new directories, using Spark's standard Parquet writer, and then commits a
small manifest listing every table's directories. Readers use the latest manifest, so a job that
fails partway has no visible effect and can safely be rerun.

    <root>/<table>/<unique name>/part-*.parquet
    <root>/<table>/<unique name>/part=17/part-*.parquet
    <root>/_manifests/0000000007.json

A table is always the union of the rows in its directories. A table updated by key has one
directory per partition, such as an id range, and an update reads and rewrites only the affected
partitions. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Container, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmart.operators.joins import (
    null_safe_join,
    prefilter_by_large_batch,
    semi_join,
    split_by_keys,
)
from tillmart.operators.sizing import input_bytes, is_small
from tillmart.session import Scratch, preferred_settings
from tillmart.sources.files import FileSystemClient
from tillmart.sources.partitioning import Partitioning
from tillmart.sources.views import View, scan_sql

# Unlike Spark's default codec, zstd also compresses hex keys, the largest part of the fact table.
COMPRESSION = "zstd"

_MANIFEST_DIR = "_manifests"
_PART = "part"
# Maximum writer tasks requested per partition. Spark splits large partitions further.
_MAX_WRITERS = 8
_INPUT_BYTES_PER_WRITER = 2**20
# Without a shuffle each task writes one file per partition, so shuffle above this limit.
_MAX_FILES_PER_TASK = 64
# Above this many small files per partition, a rewrite compacts them with a shuffle.
_MAX_SMALL_FILES = 32
# Keep input splits small: each task sorts its rows, which take 10x their on-disk size in memory.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "24m"}

_log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class _ManifestEntry:
    """Table metadata. Directories are keyed by partition number, or append order if unpartitioned."""

    schema: dict[str, Any]
    folders: Mapping[str, str] = dataclasses.field(default_factory=dict)
    partitioning: Partitioning | None = None


class TableStore:
    """A snapshot of the tables under one root, loaded from the latest manifest when opened.

    Writes are visible to this instance immediately, and to other readers after ``publish``.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark, root)
        self._scratch: list[Scratch] = []
        latest_manifest = self._files.last_name(f"{self.root}/{_MANIFEST_DIR}/*.json")
        manifest = {"version": 0, "notes": {}, "tables": {}, "views": {}}
        if latest_manifest:
            manifest = json.loads(
                self._files.read_text(f"{self.root}/{_MANIFEST_DIR}/{latest_manifest}")
            )
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._views = {table: View(*view) for table, view in manifest["views"].items()}
        self._tables = {
            table: _ManifestEntry(
                schema, folders, partitioning and Partitioning(*partitioning)
            )
            for table, (schema, folders, partitioning) in manifest["tables"].items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._tables)

    def partitioning(self, table: str) -> Partitioning | None:
        """Return the table's partitioning, or None if it is unpartitioned."""
        return self._entry(table).partitioning

    def read(self, table: str, partitions: Container[int] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, as a plain Parquet scan."""
        entry = self._entry(table)
        paths = (
            f"{self.root}/{folder}"
            for partition_id, folder in entry.folders.items()
            if partitions is None or int(partition_id) in partitions
        )
        return self.spark.read.schema(StructType.fromJson(entry.schema)).parquet(*paths)

    def lookup(self, table: str, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows matching ``batch`` on ``columns``, pruning partitions where possible."""
        entry = self._entry(table)
        affected_partitions = None
        if (
            entry.partitioning
            and len(entry.folders) > 1
            and entry.partitioning.follows(columns)
        ):
            affected_partitions = entry.partitioning.touched_by(batch)
        existing_df = prefilter_by_large_batch(
            self.read(table, affected_partitions), batch, columns
        )
        return semi_join(existing_df, batch, columns)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table, _ManifestEntry(schema.jsonValue()))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        by: Sequence[str] | Partitioning | None = None,
        keys: DataFrame | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, optionally partitioned ``by`` a key, and return it.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame of its keys as ``keys``. The
        partition ranges are then derived from it, and if there are few, a large input is written
        without a shuffle. ``options`` are passed to the Parquet writer.
        """
        if by and not isinstance(by, Partitioning):
            by = Partitioning.for_key(rows if keys is None else keys, by)
        if by and (keys is None or is_small(rows) or not _has_few_partitions(keys, by)):
            rows = _dealt(rows, by)
        if by:
            folders = self._write_partitions(table, rows, by, **options)
        else:
            folders = {"0": self._write(table, rows, **options)}
        self._tables[table] = _ManifestEntry(rows.schema.jsonValue(), folders, by)
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data, and return them as written."""
        entry = self._entry_for(table, rows)
        if entry.partitioning:
            raise ValueError(f"{table!r} is kept by key; add rows to it with upsert.")
        next_index = len(entry.folders)
        folders = {**entry.folders, str(next_index): self._write(table, rows)}
        self._tables[table] = dataclasses.replace(entry, folders=folders)
        return self.read(table, [next_index])

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        remove_if: Column | None = None,
    ) -> DataFrame:
        """Insert or replace one row per key, and delete keys whose row matches ``remove_if``.

        Returns all input rows, including the deletes, materialized with ``scratch``.
        """
        rows = self.scratch(rows)
        upserts_df = (
            rows if remove_if is None else rows.filter(~remove_if.eqNullSafe(True))
        )
        self.replace_keys(table, rows.select(*key), upserts_df)
        return rows

    def replace_keys(self, table: str, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``, whose keys must all be in ``keys``.

        An unpartitioned table is partitioned by the key columns, so only its first update is a
        full rewrite. Unchanged rows in large partitions are copied to the new files without a
        shuffle.
        """
        entry = self._entry_for(table, rows)
        affected_partitions = (
            entry.partitioning.touched_by(keys) if entry.partitioning else None
        )
        if affected_partitions == set():
            return
        existing_df = self.read(table, affected_partitions)
        partitioning = entry.partitioning or Partitioning.for_key(
            existing_df.unionByName(rows), keys.columns
        )
        passthrough_df = None
        if _has_large_files(
            existing_df, len(affected_partitions or entry.folders)
        ) and (entry.partitioning or _has_few_partitions(existing_df, partitioning)):
            existing_df, passthrough_df = split_by_keys(existing_df, keys, keys.columns)
        unmatched_df = null_safe_join(existing_df, keys, keys.columns, "left_anti")
        rows = _dealt(
            (unmatched_df if entry.folders else existing_df).unionByName(rows),
            partitioning,
        )
        rows = rows if passthrough_df is None else passthrough_df.unionByName(rows)
        written = self._write_partitions(table, rows, partitioning)
        unchanged = {
            n: f
            for n, f in entry.folders.items()
            if affected_partitions and int(n) not in affected_partitions
        }
        # If the table is empty, defer choosing partition ranges until the first rows arrive.
        folders = unchanged | written
        partitioning = partitioning if folders else entry.partitioning
        self._tables[table] = _ManifestEntry(entry.schema, folders, partitioning)

    def scratch(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse. The result is valid until the next ``publish``."""
        self._scratch.append(scratch := Scratch(self.spark, "batch"))
        return scratch.keep(rows)

    def name(self, views: Mapping[str, View]) -> bool:
        """Register views to refresh on each ``publish``. Return whether any is new or changed."""
        previous_views, self._views = self._views, {**self._views, **views}
        return self._views != previous_views

    def point_views(self) -> None:
        """Refresh the registered catalog views to read their tables' current directories."""
        root = self._files.qualified(self.root)
        for table, view in self._views.items():
            entry = self._entry(table)
            schema = StructType.fromJson(entry.schema)
            view.define(
                self.spark, scan_sql(root, list(entry.folders.values()), schema)
            )

    def publish(self, **notes: Any) -> None:
        """Commit all writes atomically, along with metadata such as the last processed batch."""
        manifest = {
            "version": self.version + 1,
            "notes": {**self.notes, **notes},
            "tables": {
                name: dataclasses.astuple(entry) for name, entry in self._tables.items()
            },
            "views": self._views,
        }
        path = f"{self.root}/{_MANIFEST_DIR}/{manifest['version']:010d}.json"
        self._files.create_text(path, json.dumps(manifest))
        self.version, self.notes = manifest["version"], manifest["notes"]
        _log.info("Published version %d of %s", self.version, self.root)
        self.point_views()
        while self._scratch:
            self._scratch.pop().release()

    def unused_paths(self) -> list[str]:
        """List paths orphaned by earlier versions and aborted runs, for the storage retention job.

        Excludes directories that a running job may still be writing for the next version.
        """
        in_use = {
            folder
            for entry in self._tables.values()
            for folder in entry.folders.values()
        }
        partly_in_use = {
            folder.partition(f"/{_PART}=")[0] for folder in in_use
        } - in_use
        write_dirs = {
            f"{table}/{name}"
            for table in self.tables
            for name in self._files.names(f"{self.root}/{table}/v*")
            if not name.startswith(f"v{self.version + 1}-")
        }
        partition_dirs = {
            path
            for write_dir in partly_in_use
            for path in self._partitions(write_dir).values()
        }
        old_manifests = (
            f"{_MANIFEST_DIR}/{name}"
            for name in self._files.names(f"{self.root}/{_MANIFEST_DIR}/*.json")
            if int(name.removesuffix(".json")) < self.version
        )
        unused_dirs = sorted((write_dirs - partly_in_use | partition_dirs) - in_use)
        return [f"{self.root}/{path}" for path in (*unused_dirs, *old_manifests)]

    def _entry(self, table: str) -> _ManifestEntry:
        if table not in self:
            raise KeyError(f"{self.root} has no table {table!r}.")
        return self._tables[table]

    def _entry_for(self, table: str, rows: DataFrame) -> _ManifestEntry:
        self.create(table, rows.schema)
        entry = self._tables[table]
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(entry.schema)
        }
        if expected_types != dict(rows.dtypes):
            raise ValueError(
                f"{table!r} has the columns {expected_types}, not {dict(rows.dtypes)}."
            )
        return entry

    def _new_folder(self, table: str) -> str:
        return f"{table}/v{self.version + 1}-{uuid.uuid4().hex[:16]}"

    def _write(self, table: str, rows: DataFrame, **options: str) -> str:
        folder = self._new_folder(table)
        rows.write.options(**options).parquet(
            f"{self.root}/{folder}", compression=COMPRESSION
        )
        return folder

    def _write_partitions(
        self, table: str, rows: DataFrame, by: Partitioning, **options: str
    ) -> dict[str, str]:
        sorted_df = rows.withColumn(_PART, by.number).sortWithinPartitions(
            _PART, *by.columns
        )
        path = f"{self.root}/{(folder := self._new_folder(table))}"
        with preferred_settings(rows.sparkSession, _SMALL_SPLIT_CONF):
            writer = sorted_df.write.options(**options).partitionBy(_PART)
            writer.parquet(path, compression=COMPRESSION)
        return self._partitions(folder)

    def _partitions(self, folder: str) -> dict[str, str]:
        names = self._files.names(f"{self.root}/{folder}/{_PART}=*")
        return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in names}


def _dealt(rows: DataFrame, by: Partitioning) -> DataFrame:
    """Rebalance rows so that each table partition is written by a small number of tasks."""
    num_writers = min(input_bytes(rows) // _INPUT_BYTES_PER_WRITER + 1, _MAX_WRITERS)
    # Include the leading columns in the salt to spread a hot key across writers.
    salt = F.pmod(F.hash(*by.columns, *rows.columns[:2]), F.lit(num_writers))
    salted_df = rows.withColumns({_PART: by.number, "_writer": salt})
    return salted_df.hint("rebalance", _PART, "_writer").drop(_PART, "_writer")


def _has_large_files(df: DataFrame, num_partitions: int) -> bool:
    max_files = (
        input_bytes(df) // _INPUT_BYTES_PER_WRITER + _MAX_SMALL_FILES * num_partitions
    )
    return not is_small(df) and 0 < len(df.inputFiles()) <= max_files


def _has_few_partitions(keys: DataFrame, by: Partitioning) -> bool:
    return len(by.touched_by(keys)) <= _MAX_FILES_PER_TASK
