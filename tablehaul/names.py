"""Three-level, case-sensitive relation names and reserved system names."""

from __future__ import annotations

import csv
from typing import NamedTuple

from tablehaul.errors import InvalidRequest

# Databases and schemas reserved by the source cluster. They are never migrated.
TEMPLATE_DATABASES = ("template0", "template1")
SYSTEM_SCHEMAS = (
    "information_schema",
    "gp_toolkit",
    "gpexpand",
    "pg_bitmapindex",
    "pg_ext_aux",
)
TEMPORARY_SCHEMA_PREFIX = "pg_temp_"

# Identifiers containing any of these characters are double-quoted.
QUOTED_NAME_CHARACTERS = '."\t'


class SchemaName(NamedTuple):
    database: str
    schema: str

    @classmethod
    def parse(cls, name: str | SchemaName) -> SchemaName:
        return (
            name
            if isinstance(name, cls)
            else cls(*_split_qualified_name(name, "database.schema"))
        )

    @property
    def is_system(self) -> bool:
        return (
            self.database in TEMPLATE_DATABASES
            or self.schema in SYSTEM_SCHEMAS
            or self.schema.startswith(TEMPORARY_SCHEMA_PREFIX)
        )

    def child(self, table: str) -> TableName:
        return TableName(self.database, self.schema, table)

    def __str__(self) -> str:
        return _join_qualified_name(self)


class TableName(NamedTuple):
    database: str
    schema: str
    table: str

    @classmethod
    def parse(cls, name: str | TableName) -> TableName:
        """Parse ``database.schema.table``. Identifiers containing a dot must be double-quoted."""
        return (
            name
            if isinstance(name, cls)
            else cls(*_split_qualified_name(name, "database.schema.table"))
        )

    @property
    def parent(self) -> SchemaName:
        return SchemaName(self.database, self.schema)

    def partition(self, name: str) -> TableName:
        """Return the fully qualified name of a partition of this table, such as ``shop.core.orders:y2024``."""
        return self._replace(table=f"{self.table}:{name}")

    def __str__(self) -> str:
        return _join_qualified_name(self)


def _split_qualified_name(text: str, expected_format: str) -> list[str]:
    try:
        parts = next(csv.reader([text], delimiter=".", strict=True))
    except csv.Error:
        parts = []
    if len(parts) != len(expected_format.split(".")) or not all(parts):
        raise InvalidRequest(f"{text!r} is not a name of the form {expected_format}")
    return parts


def _join_qualified_name(parts: tuple[str, ...]) -> str:
    return ".".join(
        (
            '"' + part.replace('"', '""') + '"'
            if set(part) & set(QUOTED_NAME_CHARACTERS)
            else part
        )
        for part in parts
    )
