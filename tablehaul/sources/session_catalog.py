"""The Spark session catalog as a migration source or destination, using regular tables visible to any SQL reader."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablehaul.definitions import Distribution, SequenceState, TableDef, View
from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.functions.columns import quoted, sql_string_literal
from tablehaul.names import SchemaName, TableName
from tablehaul.partitioning import PartitionByColumns
from tablehaul.sources.filesystem import FileSystem, OwnedFolder
from tablehaul.sources.ledger import Ledger

CATALOG = "spark_catalog"


class CatalogWarehouse:
    """A warehouse backed by the session catalog.

    Names are lowercase, in the form ``spark_catalog.schema.table``. New tables and all logs are stored under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark)
        self.root = self.files.qualified(root)
        self.ledger = Ledger(spark, self.files, self.root)

    def databases(self) -> list[str]:
        return [CATALOG]

    def schemas(self, database: str | None = None) -> list[SchemaName]:
        rows = (
            self.spark.sql(f"SHOW SCHEMAS IN {CATALOG}").collect()
            if database in (None, CATALOG)
            else []
        )
        return sorted(SchemaName(CATALOG, name.strip("`")) for (name,) in rows)

    def tables(self, schema: SchemaName | str) -> list[CatalogTable]:
        schema = SchemaName.parse(schema)
        rows = (
            self.spark.sql(f"SHOW TABLES IN {_sql_name(schema)}").collect()
            if schema in self.schemas()
            else []
        )
        return [
            CatalogTable(self, schema.child(row.tableName))
            for row in rows
            if not row.isTemporary
        ]

    def has_table(self, name: TableName | str) -> bool:
        name = TableName.parse(name)
        return _is_catalog_name(name) and self.spark.catalog.tableExists(
            _sql_name(name)
        )

    def table(self, name: TableName | str) -> CatalogTable:
        if not self.has_table(name):
            raise NotFound(f"table {name} does not exist")
        return CatalogTable(self, TableName.parse(name))

    def create_schema(self, schema: SchemaName | str) -> None:
        schema = SchemaName.parse(schema)
        _require_catalog_name(schema)
        location = sql_string_literal(f"{self.root}/data/{schema.schema}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_sql_name(schema)} LOCATION {location}"
        )

    def create_table(
        self,
        name: TableName | str,
        definition: TableDef,
        sequences: Mapping[str, SequenceState] | None = None,
    ) -> CatalogTable:
        """Create an empty Parquet table if it does not exist.

        Partition columns are preserved, and key-based shards become buckets.
        """
        table = CatalogTable(self, TableName.parse(name))
        if definition.kind not in ("table", "root") or sequences:
            raise InvalidRequest(
                f"{table.name}: views, external tables and sequences cannot be created in the catalog"
            )
        partition_cols = (
            definition.partitioning.keys
            if isinstance(definition.partitioning, PartitionByColumns)
            else ()
        )
        if (
            partition_cols
            and tuple(definition.names[-len(partition_cols) :]) != partition_cols
        ):
            raise InvalidRequest(
                f"{table.name}: the catalog would move the partition columns to the end"
            )
        _require_catalog_name(table.name)
        self.create_schema(table.name.parent)

        def format_comment(text: str | None) -> str:
            return f" COMMENT {sql_string_literal(text)}" if text else ""

        columns_ddl = ", ".join(
            f"{quoted(c.name)} {c.type}{format_comment(c.comment)}"
            for c in definition.columns
        )
        clauses = [
            f"LOCATION {sql_string_literal(table.new_folder().path)}",
            format_comment(definition.comment),
        ]
        if partition_cols:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})")
        if (distribution := definition.distribution).keys and distribution.shards:
            clauses.append(
                f"CLUSTERED BY ({', '.join(map(quoted, distribution.keys))}) INTO {distribution.shards} BUCKETS"
            )
        if not self.has_table(table.name):
            self.spark.sql(
                f"CREATE TABLE {table.sql_name} ({columns_ddl}) USING parquet {' '.join(clauses)}"
            )
            self.files.make_folder(table.location())
        return table


class CatalogTable:
    """A catalog table implementing the subset of the `Table` interface that migrations need."""

    def __init__(self, warehouse: CatalogWarehouse, name: TableName):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.sql_name = _sql_name(name)

    @cached_property
    def _details(self) -> dict:
        return self._described()

    def _described(self, partition_spec: str = "") -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.sql_name} {partition_spec} AS JSON"
            ).first()[0]
        )

    @cached_property
    def definition(self) -> TableDef:
        details = self._details
        return TableDef.of(
            self.scan().schema,
            partitioning=(
                PartitionByColumns(self.partition_columns)
                if self.partition_columns
                else None
            ),
            distribution=Distribution(
                tuple(details.get("bucket_columns", ())), details.get("num_buckets")
            ),
            view=(
                View(details["view_text"], {}, portable=False)
                if "view_text" in details
                else None
            ),
            comment=details.get("comment"),
        )

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return tuple(self._details.get("partition_columns", ()))

    @property
    def provider(self) -> str:
        return self._details.get("provider", "").lower()

    def partitions(self) -> set[str]:
        """Return the Hive-style partition names, e.g. ``year=2024/month=1``."""
        if not self.partition_columns:
            return set()
        return {
            name
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        }

    def location(self, partition_spec: str = "") -> str:
        """Return the table's location, or a partition's location given a spec like ``PARTITION (year = 2024)``."""
        return self._described(partition_spec)["location"]

    def new_folder(self) -> OwnedFolder:
        parent = f"{self.warehouse.root}/data/{self.name.schema}/{self.name.table}"
        return OwnedFolder(self.warehouse.files, parent, "load-")

    def sequences(self) -> dict[str, SequenceState]:
        return {}

    def row_estimate(self, leaves: Collection[str] | None = None) -> None:
        return None

    def scan(self, leaves: Collection[str] | None = None) -> DataFrame:
        return self.spark.table(self.sql_name)


def _is_catalog_name(name: SchemaName | TableName) -> bool:
    """Return whether the name is lowercase and belongs to the session catalog.

    The catalog is case-insensitive, so a name with uppercase letters could resolve to a different table.
    """
    return name.database == CATALOG and str(name) == str(name).lower()


def _require_catalog_name(name: SchemaName | TableName) -> None:
    if not _is_catalog_name(name):
        raise InvalidRequest(f"{name} is not a lower-case name within {CATALOG}")


def _sql_name(name: SchemaName | TableName) -> str:
    return ".".join(map(quoted, name))
