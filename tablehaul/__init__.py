"""Migrate warehouse tables with Spark and verify their integrity."""

from tablehaul.definitions import (
    Check,
    ColumnDef,
    Distribution,
    External,
    ForeignKey,
    Policy,
    RejectLimit,
    SequenceState,
    TableDef,
    UniqueKey,
)
from tablehaul.errors import (
    HaulError,
    InvalidRequest,
    LoadFailed,
    NotFound,
    WriteConflict,
)
from tablehaul.migration.audit import audit_database
from tablehaul.migration.changes import migrate_changes
from tablehaul.migration.lists import read_mapping, read_table_list
from tablehaul.migration.rewrite import Rewrite
from tablehaul.migration.run import migrate
from tablehaul.migration.scopes import (
    Databases,
    Everything,
    Schemas,
    TablePairs,
    Tables,
)
from tablehaul.migration.transfer import Transfer, copy_table
from tablehaul.names import SchemaName, TableName
from tablehaul.operators.load import load
from tablehaul.partitioning import (
    Months,
    Partition,
    PartitionByColumns,
    PartitionByValue,
    PartitionTree,
    stepped,
)
from tablehaul.session import build_session
from tablehaul.sources.formats import CsvFormat, FixedWidthFormat, TextFormat
from tablehaul.sources.jdbc import Database
from tablehaul.sources.session_catalog import CatalogWarehouse
from tablehaul.sources.sql_warehouse import SqlWarehouse
from tablehaul.sources.table import Table
from tablehaul.sources.warehouse import Warehouse

__all__ = [
    "CatalogWarehouse",
    "Check",
    "ColumnDef",
    "CsvFormat",
    "Database",
    "Databases",
    "Distribution",
    "Everything",
    "External",
    "FixedWidthFormat",
    "ForeignKey",
    "HaulError",
    "InvalidRequest",
    "LoadFailed",
    "Months",
    "NotFound",
    "Partition",
    "PartitionByColumns",
    "PartitionByValue",
    "PartitionTree",
    "Policy",
    "RejectLimit",
    "Rewrite",
    "SchemaName",
    "Schemas",
    "SequenceState",
    "SqlWarehouse",
    "Table",
    "TableDef",
    "TableName",
    "TablePairs",
    "Tables",
    "TextFormat",
    "Transfer",
    "UniqueKey",
    "Warehouse",
    "WriteConflict",
    "audit_database",
    "build_session",
    "copy_table",
    "load",
    "migrate",
    "migrate_changes",
    "read_mapping",
    "read_table_list",
    "stepped",
]
