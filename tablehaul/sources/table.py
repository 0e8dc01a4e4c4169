"""A table stored as Parquet folders, with a manifest that tracks which folders hold its committed rows.

Loads write to a new folder and publish the next manifest only after the rows have been validated. Readers never see
uncommitted rows, a failed load changes nothing, and a commit moves no data, which matters on object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablehaul.definitions import (
    ERROR_COLUMN,
    LEAF_COLUMN,
    RAW_COLUMN,
    SHARD_COLUMN,
    UNPARTITIONED_LEAF,
    Check,
    ColumnDef,
    SequenceState,
    TableDef,
)
from tablehaul.errors import InvalidRequest, NotFound, WriteConflict
from tablehaul.functions.columns import quoted
from tablehaul.names import TableName
from tablehaul.sources.frames import create_local_df, union_all
from tablehaul.sources.serialization import from_json, to_json

if TYPE_CHECKING:
    from tablehaul.sources.warehouse import Warehouse

LOAD_COLUMN = "_load"
LOAD_FOLDER_PREFIX = f"{LOAD_COLUMN}="

# Key in `Manifest.progress` for the source's change markers at the time each leaf partition was copied.
SOURCE_MARKERS = "source_markers"

FAULT_FIELD = StructField(
    ERROR_COLUMN, StructType().add("reason", StringType()).add("detail", StringType())
)
_METADATA_FIELDS = [
    StructField(LOAD_COLUMN, StringType()),
    StructField(LEAF_COLUMN, StringType()),
    StructField(SHARD_COLUMN, IntegerType()),
]
_FILE_METADATA_SCHEMA = (
    "struct<file_path:string,file_name:string,file_size:bigint,row_index:bigint>"
)


@dataclass(frozen=True)
class Part:
    """A data folder for one leaf partition. An ``attached`` part was written for another table or by another tool."""

    leaf: str
    folder: str
    rows: int | None
    attached: bool = False

    @property
    def load_id(self) -> str | None:
        """The value of `LOAD_COLUMN` for this part's rows."""
        return (
            None
            if self.attached
            else self.folder.split("/")[-2].removeprefix(LOAD_FOLDER_PREFIX)
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version, committed atomically with the data."""

    definition: TableDef
    data_folder: str
    version: int = 0
    parts: tuple[Part, ...] = ()
    # Error table folders, keyed by the data type of their rejected rows.
    error_folders: dict[str, tuple[str, ...]] = field(default_factory=dict)
    sequences: dict[str, SequenceState] = field(default_factory=dict)
    # Checkpoint state for streams, merges, syncs and restartable loads, each under its own key.
    progress: dict[str, object] = field(default_factory=dict)
    # Change markers: the number of commits that modified each leaf, and when the definition was last set (UTC).
    mod_counts: dict[str, int] = field(default_factory=dict)
    defined_at: str | None = None
    # Path of a commit marker file. If set, this version is visible only once that file exists.
    awaits: str | None = None

    def with_parts(
        self, new_parts: Iterable[Part], cleared_leaves: Collection[str] = ()
    ) -> Manifest:
        parts = (
            *(part for part in self.parts if part.leaf not in cleared_leaves),
            *new_parts,
        )
        updated_counts = {
            part.leaf: self.mod_counts.get(part.leaf, 0) + 1
            for part in set(parts) ^ set(self.parts)
        }
        return replace(self, parts=parts, mod_counts=self.mod_counts | updated_counts)

    def with_definition(self, definition: TableDef) -> Manifest:
        return replace(
            self,
            definition=definition,
            defined_at=dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(),
        )

    def markers(self) -> dict[str, list]:
        """Return the change markers for each declared leaf, or for the whole table under `UNPARTITIONED_LEAF`."""
        if self.definition.tree is None:
            return {
                UNPARTITIONED_LEAF: [sum(self.mod_counts.values()), self.defined_at]
            }
        return {
            leaf: [self.mod_counts.get(leaf, 0), self.defined_at]
            for leaf in self.definition.tree.leaves()
        }

    def with_progress(self, key: str, value: object) -> Manifest:
        return replace(self, progress={**self.progress, key: value})


class Table:
    """A handle to a stored table, obtained from a `Warehouse`."""

    def __init__(self, warehouse: Warehouse, name: TableName):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self._files = warehouse.files
        self._folder = warehouse.catalog_folder(*name)
        if not warehouse.has_table(name):
            raise NotFound(f"table {name} does not exist")
        self._newest = self._read(self._last_version(0))
        self.data_folder = self._newest.data_folder

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def definition(self) -> TableDef:
        return (self.manifest() if self._newest.awaits else self._newest).definition

    def _last_version(self, known_version: int) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this takes only a few probes even after many streaming commits.
        """
        step = 1
        while step:
            if self._files.exists(manifest_path(self._folder, known_version + step)):
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version

    def _read(self, version: int) -> Manifest:
        return from_json(
            Manifest, self._files.read_text(manifest_path(self._folder, version))
        )

    def manifest(self) -> Manifest:
        """Return the current manifest, including commits made by other processes."""
        if (version := self._last_version(self._newest.version)) > self._newest.version:
            self._newest = self._read(version)
        latest = current = self._newest
        while current.awaits and not self._files.exists(current.awaits):
            current = self._read(current.version - 1)
        committed = replace(current, version=latest.version, awaits=None)
        if current is latest:
            self._newest = committed
        return committed

    def commit(self, updated_manifest: Manifest) -> None:
        """Publish an updated copy of `manifest`. Raise `WriteConflict` if there has been a commit since it was read."""
        next_manifest = replace(updated_manifest, version=updated_manifest.version + 1)
        try:
            self._files.publish(
                manifest_path(self._folder, next_manifest.version),
                to_json(next_manifest),
            )
        except FileExistsError:
            raise WriteConflict(f"{self.name} was changed by another writer") from None
        self._newest = next_manifest

    def add_checks(self, *checks: Check) -> None:
        """Add check constraints for all future loads. Existing rows are not validated."""
        manifest = self.manifest()
        self.commit(
            manifest.with_definition(
                replace(self.definition, checks=self.definition.checks + checks)
            )
        )

    def add_column(self, name: str, data_type: str) -> None:
        """Append a column that is null for existing rows. No data files are rewritten."""
        manifest = self.manifest()
        new_column = ColumnDef(name, data_type)
        self.commit(
            manifest.with_definition(
                replace(self.definition, columns=(*self.definition.columns, new_column))
            )
        )

    def redefined(self, definition: TableDef) -> Table:
        """Return a handle with no rows and a new definition.

        Its first commit atomically replaces the table's data and definition.
        """
        handle = Table(self.warehouse, self.name)
        current = self.manifest()
        truncated = current.with_parts([], {part.leaf for part in current.parts})
        handle._newest = replace(truncated.with_definition(definition), sequences={})
        return handle

    def sequences(self) -> dict[str, SequenceState]:
        return self.manifest().sequences

    def leaves(self) -> list[str]:
        """Return the declared leaf partitions, or the non-empty ones if the table is partitioned by value."""
        if self.definition.tree:
            return self.definition.tree.leaves()
        if self.definition.partitioning:
            return sorted({part.leaf for part in self.manifest().parts})
        return [UNPARTITIONED_LEAF]

    def leaf_name(self, leaf: str) -> TableName:
        """Return the leaf's name as used in lists and the ledger. Undeclared leaves use the table name."""
        return (
            self.name.partition(leaf)
            if self.definition.tree and leaf != UNPARTITIONED_LEAF
            else self.name
        )

    def row_estimate(self, leaves: Collection[str] | None = None) -> int | None:
        """Return the row count recorded at load time, or None if files were attached without one."""
        counts = [part.rows for part in self._parts(leaves)]
        return None if None in counts else sum(counts)

    def _parts(self, leaves: Collection[str] | None) -> list[Part]:
        selected_leaves = None if leaves is None else set(leaves)
        return [
            part
            for part in self.manifest().parts
            if selected_leaves is None or part.leaf in selected_leaves
        ]

    def scan(
        self,
        *extra: Column | str,
        leaves: Collection[str] | None = None,
        shard: int | None = None,
    ) -> DataFrame:
        """Read the committed rows, optionally filtered by leaf partition and shard. Other folders are pruned.

        ``extra`` columns come first. They may reference `LEAF_COLUMN`, `SHARD_COLUMN` and Spark's ``_metadata`` to
        identify where a row is stored.
        """
        if not self.definition.stores_rows:
            raise InvalidRequest(
                f"{self.name} stores no rows; read it with read_relation"
            )
        if shard is None or self.definition.distribution.replicated:
            return self.read_parts(self._parts(leaves), extra)
        if not self.definition.distribution.shards:
            raise InvalidRequest(f"{self.name} is not stored by shard")
        return self.read_parts(self._parts(leaves), extra, F.col(SHARD_COLUMN) == shard)

    def read_parts(
        self,
        parts: Sequence[Part],
        extra: Sequence[Column | str] = (),
        predicate: Column | None = None,
    ) -> DataFrame:
        """Read parts, committed or not, using the table's schema. All non-attached parts are read in a single scan."""
        schema = StructType([*self.definition.schema, FAULT_FIELD, *_METADATA_FIELDS])
        scans = [
            self.spark.read.schema(schema)
            .parquet(part.folder)
            .withColumn(LEAF_COLUMN, F.lit(part.leaf))
            for part in parts
            if part.attached
        ]
        managed_folders = [part.folder for part in parts if not part.attached]
        if managed_folders:
            scans.append(
                self.spark.read.schema(schema)
                .option("basePath", self.data_folder)
                .parquet(*managed_folders)
            )
        elif not scans:
            scans.append(
                create_local_df(self.spark, [], schema).withColumn(
                    "_metadata", F.lit(None).cast(_FILE_METADATA_SCHEMA)
                )
            )
        if predicate is not None:
            scans = [scan.filter(predicate) for scan in scans]
        return union_all(
            scan.select(*extra, *map(quoted, self.definition.names)) for scan in scans
        )

    def errors(self) -> DataFrame:
        """Return the error table: rejected rows in their original form, with ``reason`` and ``detail`` columns.

        A source column with either name is prefixed with ``row_``.
        """
        folders = self.manifest().error_folders
        if not folders:
            return create_local_df(self.spark, [], FAULT_FIELD.dataType)
        return union_all(
            self.read_errors(raw_type, paths) for raw_type, paths in folders.items()
        )

    def stored_errors(self, raw_type: str, folders: Sequence[str]) -> DataFrame:
        schema = f"{RAW_COLUMN} {raw_type}, {ERROR_COLUMN} {FAULT_FIELD.dataType.simpleString()}"
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*folders)
            if folders
            else create_local_df(self.spark, [], schema)
        )

    def read_errors(self, raw_type: str, folders: Sequence[str]) -> DataFrame:
        errors_df = self.stored_errors(raw_type, folders)
        source_cols = (
            F.col(RAW_COLUMN)[name].alias(
                f"row_{name}" if name.lower() in FAULT_FIELD.dataType.names else name
            )
            for name in errors_df.schema[RAW_COLUMN].dataType.names
        )
        return errors_df.select(*source_cols, f"{ERROR_COLUMN}.*")


def manifest_path(folder: str, version: int) -> str:
    return f"{folder}/{version:010d}.json"


def commit_atomically(changes: Sequence[tuple[Table, Manifest]]) -> None:
    """Commit to multiple tables atomically. A shared commit marker, written last, makes all new versions visible."""
    warehouse = changes[0][0].warehouse
    marker_path = f"{warehouse.root}/commits/{uuid.uuid4().hex}"
    for table, manifest in changes:
        table.commit(replace(manifest, awaits=marker_path))
    warehouse.files.publish(marker_path, "")
