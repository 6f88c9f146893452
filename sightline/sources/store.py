"""Named, versioned tables with atomic overwrites.

Overwriting a Parquet directory deletes the old rows before the new ones exist. A stored table instead writes
to a new directory and then commits a small numbered manifest that points to it::

    <store>/<table>/_versions/00000002.json
    <store>/<table>/data-<id>/part-*.parquet

Readers use the latest manifest, so an interrupted job leaves the previous version intact. This module never
deletes data: directories not in ``StoredTable.folders`` are left to the storage's retention policy.
Each table supports one writer at a time.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from sightline.operators.joins import join_null_safe
from sightline.operators.ranking import latest
from sightline.session import run_concurrently
from sightline.sources.buckets import read_bucketed, write_bucketed
from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import new_scratch_path

MAX_CHANGE_FOLDERS = 8
COMPACTION_THRESHOLD = 0.25
REMOVED = "_removed"

# JSON options: fail on malformed lines, and raise the string length limit so anything written can be read back.
READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: a base directory followed by change directories, oldest first."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    file_format: str = "parquet"
    partition_by: list[str] = field(default_factory=list)
    cluster_by: list[str] = field(default_factory=list)
    buckets: int = 0
    key: list[str] = field(default_factory=list)
    properties: dict = field(default_factory=dict)


class StoredTable:
    """A path-based, versioned table with free-form JSON ``properties``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def exists(self) -> bool:
        return self._record(1).exists()

    @property
    def properties(self) -> dict:
        """Properties of the latest version; empty if the table doesn't exist yet."""
        return self._current().properties

    @property
    def folders(self) -> list[str]:
        """Data directories of the current version, for external readers."""
        return [self.path(folder) for folder in self._current().folders]

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def read(self) -> DataFrame:
        """Read the current version. Later writes don't affect the returned DataFrame."""
        return self.snapshot()[0]

    def snapshot(self) -> tuple[DataFrame, dict]:
        """Return the current rows and properties, both from the same version."""
        version = self._current()
        if not version.folders:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return self._rows(version), version.properties

    def layers(self) -> list[DataFrame]:
        """Read the base and each change directory separately, preserving the bucketing that a union would lose."""
        version = self._current()
        return [self._scan(version, folder) for folder in version.folders]

    def replace(
        self,
        rows: DataFrame,
        properties: dict | Callable[[DataFrame], dict] | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame of the stored data.

        ``partition_by`` creates one directory per value. ``cluster_by`` colocates equal values in the files while
        still splitting skewed values across tasks. If ``buckets`` is set, it is used as the bucket key instead.
        ``properties`` may be a function of the written rows; data and properties are committed atomically.
        """
        layout = TableVersion(
            number=self._current().number + 1,
            schema=rows.schema.jsonValue(),
            file_format=file_format,
            partition_by=list(partition_by),
            cluster_by=list(cluster_by),
            buckets=buckets,
        )
        version = dataclasses.replace(layout, folders=[self._write(rows, layout)])
        stored_df = self._rows(version)
        resolved_properties = (
            properties(stored_df) if callable(properties) else properties or {}
        )
        self._publish(dataclasses.replace(version, properties=resolved_properties))
        return stored_df

    def upsert(
        self,
        changes_df: DataFrame,
        key_cols: Sequence[str],
        properties: dict | None = None,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``changes_df`` by ``key_cols`` and delete the keys in ``deletes_df``. Keys must be unique across both.

        Only the changes are written. ``properties`` are merged into the stored ones in the same atomic commit. Null is
        a valid key value, except in partitioning and clustering columns.
        """
        current = self._current()
        properties = current.properties | (properties or {})
        if not current.folders:
            self.replace(changes_df, properties)
            return
        changes_df = changes_df.select(StructType.fromJson(current.schema).names)
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.select(*key_cols, lit(True).alias(REMOVED)),
                allowMissingColumns=True,
            )
        folders = [*current.folders, self._write(changes_df, current)]
        version = dataclasses.replace(
            current,
            number=current.number + 1,
            folders=folders,
            key=list(key_cols),
            properties=properties,
        )
        self._publish(
            self._compacted(version)
            if len(folders) > MAX_CHANGE_FOLDERS + 1
            else version
        )

    def replace_properties(self, properties: dict) -> None:
        """Commit a version with properties and no rows, for example to store a model."""
        self._publish(TableVersion(self._current().number + 1, properties=properties))

    def _compacted(self, version: TableVersion) -> TableVersion:
        """Compact the changes. The base is rewritten only once they reach ``COMPACTION_THRESHOLD`` times its size."""
        base_size, *change_sizes = (
            StoragePath(self.spark, self.path(f)).size() for f in version.folders
        )
        if sum(change_sizes) >= COMPACTION_THRESHOLD * base_size:
            return dataclasses.replace(
                version, folders=[self._write(self._rows(version), version)]
            )
        compacted_folder = self._write(
            self._newest(self._change_log(version), version), version
        )
        return dataclasses.replace(
            version, folders=[version.folders[0], compacted_folder]
        )

    def _rows(self, version: TableVersion) -> DataFrame:
        base_df = self._scan(version, version.folders[0])
        if len(version.folders) == 1:
            return base_df
        changes_df = self._change_log(version)
        # Join on layout columns with plain equality so that a reader's filters are pushed down to the changes too.
        layout_cols = [*version.partition_by, *version.cluster_by]
        unchanged_df = join_null_safe(
            base_df,
            changes_df.select(version.key),
            version.key,
            "left_anti",
            never_null=layout_cols,
        )
        return unchanged_df.unionByName(
            self._newest(changes_df, version)
            .filter(col(REMOVED).isNull())
            .drop(REMOVED)
        )

    def _change_log(self, version: TableVersion) -> DataFrame:
        change_dfs = (
            self._scan(version, folder, StructField(REMOVED, BooleanType()))
            for folder in version.folders[1:]
        )
        return reduce(
            DataFrame.union,
            (df.withColumn("_change", lit(i)) for i, df in enumerate(change_dfs)),
        )

    def _newest(self, changes_df: DataFrame, version: TableVersion) -> DataFrame:
        needs_dedup = len(version.folders) > 2
        return (
            latest(changes_df, version.key, "_change") if needs_dedup else changes_df
        ).drop("_change")

    def _scan(
        self, version: TableVersion, folder: str, *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*StructType.fromJson(version.schema), *extra_fields])
        if version.buckets:
            return read_bucketed(
                self.spark,
                self.path(folder),
                schema,
                version.cluster_by,
                version.buckets,
            )
        df = self.spark.read.load(
            self.path(folder), version.file_format, schema, **READ_OPTIONS
        )
        return df.select(schema.names) if version.partition_by else df

    def _write(self, rows: DataFrame, layout: TableVersion) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        if layout.buckets:
            write_bucketed(rows, self.path(folder), layout.cluster_by, layout.buckets)
            return folder
        if layout.cluster_by:
            rows = rows.hint("rebalance", *layout.cluster_by).sortWithinPartitions(
                layout.cluster_by
            )
        rows.write.save(
            self.path(folder),
            layout.file_format,
            partitionBy=layout.partition_by or None,
        )
        return folder

    def _publish(self, version: TableVersion) -> None:
        self._record(version.number).publish(json.dumps(asdict(version)).encode())

    def _record(self, version_number: int) -> StoragePath:
        return StoragePath(
            self.spark, self.path(f"_versions/{version_number:08d}.json")
        )

    def _current(self) -> TableVersion:
        """Find the latest version by binary search, since streaming writes create too many manifests to list."""
        low, high = 0, 1
        while self._record(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._record(mid).exists() else (low, mid)
        return (
            TableVersion(**json.loads(self._record(low).read()))
            if low
            else TableVersion()
        )


class Store:
    """A directory of stored tables and models, accessed by name. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)

    def __getitem__(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def save_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite Parquet tables concurrently and return the stored DataFrames."""
        return self._save(tables, "parquet")

    def save_json(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite JSON Lines reports or exports concurrently and return the stored DataFrames."""
        return self._save(tables, "json")

    def _save(self, tables: dict[str, DataFrame], file_format: str) -> list[DataFrame]:
        writes = (
            partial(self[name].replace, df, file_format=file_format)
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)
