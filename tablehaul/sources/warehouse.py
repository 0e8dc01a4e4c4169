"""A warehouse of databases, schemas and tables under one root directory on a shared file system."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tablehaul.definitions import UNPARTITIONED_LEAF, SequenceState, TableDef
from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.names import SchemaName, TableName
from tablehaul.scale.concurrency import CATALOG_JOBS, run_concurrently
from tablehaul.sources.filesystem import FileSystem
from tablehaul.sources.ledger import Ledger
from tablehaul.sources.serialization import to_json
from tablehaul.sources.table import Manifest, Part, Table, manifest_path

DEFAULT_LOCATION = "default"


class Warehouse:
    """Stores table definitions under ``root/catalog`` and table data in named storage locations.

    ``locations`` maps location names to custom directories; other locations default to ``root/data/<name>``. Each
    table's manifest records its data directory, so only the process that creates the table needs this mapping.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.files = FileSystem(spark)
        self.root = self.files.qualified(root)
        self._locations = {
            name: self.files.qualified(folder)
            for name, folder in (locations or {}).items()
        }
        self.ledger = Ledger(spark, self.files, self.root)

    def catalog_folder(self, *names: str) -> str:
        return "/".join([self.root, "catalog", *map(_encode_folder_name, names)])

    def location_folder(self, location: str | None) -> str:
        location = location or DEFAULT_LOCATION
        return self._locations.get(
            location, f"{self.root}/data/{_encode_folder_name(location)}"
        )

    def _names_in(self, *names: str) -> list[str]:
        return sorted(map(unquote, self.files.children(self.catalog_folder(*names))))

    def databases(self) -> list[str]:
        return self._names_in()

    def schemas(self, database: str | None = None) -> list[SchemaName]:
        databases = self.databases() if database is None else [database]
        return [
            SchemaName(name, schema)
            for name in databases
            for schema in self._names_in(name)
        ]

    def table_names(self, schema: SchemaName | str | None = None) -> list[TableName]:
        """List the tables and views in one schema or the whole warehouse, excluding leaf partitions."""
        schemas = self.schemas() if schema is None else [SchemaName.parse(schema)]
        names = (
            parent.child(table)
            for parent in schemas
            for table in self._names_in(*parent)
        )
        return [name for name in names if self.has_table(name)]

    def tables(self, schema: SchemaName | str | None = None) -> list[Table]:
        return run_concurrently(
            self.spark, self.table, self.table_names(schema), CATALOG_JOBS
        )

    def has_table(self, name: TableName | str) -> bool:
        return self.files.exists(
            manifest_path(self.catalog_folder(*TableName.parse(name)), 0)
        )

    def table(self, name: TableName | str) -> Table:
        return Table(self, TableName.parse(name))

    def children_of(self, parent: TableName) -> list[Table]:
        """Return tables that inherit directly from ``parent``. Markers written at creation avoid a catalog scan."""
        child_names = (
            TableName.parse(unquote(marker))
            for marker in self.files.children(self._children_folder(parent))
        )
        tables = (self.table(name) for name in child_names if self.has_table(name))
        return [table for table in tables if parent in table.definition.inherits]

    def _children_folder(self, parent: TableName) -> str:
        return "/".join([self.root, "children", *map(_encode_folder_name, parent)])

    def create_schema(self, schema: SchemaName | str) -> None:
        self.files.make_folder(self.catalog_folder(*SchemaName.parse(schema)))

    def create_table(
        self,
        name: TableName | str,
        definition: TableDef,
        sequences: Mapping[str, SequenceState] | None = None,
    ) -> Table:
        """Create an empty table, along with its schema and database. An existing table is left unchanged."""
        if not self.has_table(name):
            self._register(
                TableName.parse(name), definition, sequences=dict(sequences or {})
            )
        return self.table(name)

    def attach(
        self,
        name: TableName | str,
        path: str,
        definition: TableDef | None = None,
        row_estimate: int | None = None,
    ) -> Table:
        """Register existing Parquet files as a table without copying them. Later loads never modify these files."""
        if not self.files.exists(path):
            raise NotFound(f"there is nothing at {path}")
        definition = definition or TableDef.of(self.spark.read.parquet(path).schema)
        if definition.kind != "table" or definition.distribution.shards:
            raise InvalidRequest(
                "only a plain table can be attached; load rows to partition or shard them"
            )
        part = Part(
            UNPARTITIONED_LEAF, self.files.qualified(path), row_estimate, attached=True
        )
        self._register(TableName.parse(name), definition, parts=(part,))
        return self.table(name)

    def drop_table(self, name: TableName | str) -> None:
        """Remove a table from the catalog. Its manifests move to ``root/dropped``, and its data files stay on disk."""
        name = self.table(name).name
        self.files.move(
            self.catalog_folder(*name),
            f"{self.root}/dropped/{_encode_folder_name(str(name))}-{uuid.uuid4().hex}",
        )

    def unused_folders(self) -> list[str]:
        """List data directories that no table references, left behind by overwrites or uncommitted loads.

        The library does not delete them, as a reader or a load that is running or awaiting restart may still need them.
        """
        manifests = [table.manifest() for table in self.tables()]
        referenced = {part.folder for manifest in manifests for part in manifest.parts}
        referenced.update(
            *(
                folders
                for manifest in manifests
                for folders in manifest.error_folders.values()
            )
        )

        def list_subdirs(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in self.files.children(folder)
                if "=" in name
            ]

        load_dirs = (
            path
            for manifest in manifests
            for path in list_subdirs(manifest.data_folder)
        )
        return [
            folder
            for path in load_dirs
            for folder in list_subdirs(path) or [path]
            if folder not in referenced
        ]

    def _register(
        self, name: TableName, definition: TableDef, **manifest_fields
    ) -> None:
        data_folder = "/".join(
            [self.location_folder(definition.location), *map(_encode_folder_name, name)]
        )
        manifest = Manifest(definition, data_folder, **manifest_fields).with_definition(
            definition
        )
        for parent in definition.inherits:
            self.files.make_folder(
                f"{self._children_folder(parent)}/{_encode_folder_name(str(name))}"
            )
        try:
            self.files.publish(
                manifest_path(self.catalog_folder(*name), 0), to_json(manifest)
            )
        except FileExistsError:
            raise InvalidRequest(f"table {name} exists already") from None


def _encode_folder_name(name: str) -> str:
    return quote(name, safe="").replace(".", "%2E")
