"""SQL databases as a migration source or destination.

Columns, defaults and keys are discovered through JDBC. Partition trees, inheritance and distribution come from the
system catalog, if `sql_layout` supports the database. Partitions are represented as tables that inherit from their root.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import replace
from functools import cache, cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tablehaul.definitions import (
    ColumnDef,
    Distribution,
    ForeignKey,
    SequenceState,
    TableDef,
    UniqueKey,
    View,
)
from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.functions.columns import quoted
from tablehaul.functions.text import NESTED_TYPES
from tablehaul.names import SchemaName, TableName
from tablehaul.sources.filesystem import FileSystem
from tablehaul.sources.frames import create_local_df
from tablehaul.sources.jdbc import Database, identifier, shard_predicate
from tablehaul.sources.ledger import Ledger
from tablehaul.sources.sql_layout import (
    POSTGRES,
    SHARDED_POSTGRES,
    TableLayout,
    LayoutSource,
    parse_layouts,
)
from tablehaul.sources.sql_splits import SPLITTABLE_TYPES, build_split_predicates

log = logging.getLogger(__name__)

READERS = 8

# JDBC type codes for CHAR and VARCHAR, and the column size reported for unbounded text.
_BOUNDED_TEXT_TYPES = ("1", "12")
_NO_LIMIT = 2**31 - 1

# TABLE_TYPE values reported by JDBC.
_TABLE_KINDS = ("TABLE", "PARTITIONED TABLE")
_VIEW_KINDS = ("VIEW", "MATERIALIZED VIEW", "FOREIGN TABLE")

# Matches a default that is portable across SQL dialects, optionally followed by a cast.
_CONSTANT_DEFAULT_PATTERN = re.compile(
    r"(-?\d+(?:\.\d+)?|'[^'\\]*'|true|false|current_date)(?:::[\w ]+)?", re.IGNORECASE
)


class SqlWarehouse:
    """A JDBC warehouse with connection settings per database. The ledger and result lists are stored under ``root``.

    Tables are read with one task per value of ``shard_column``, which may be a hidden column identifying a row's
    segment. Without it, tables are divided into splits of at most ``1 / readers`` of their rows. ``layout`` is
    detected automatically for PostgreSQL-family databases.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        databases: Mapping[str, Database],
        shard_column: str | None = None,
        readers: int = READERS,
        layout: LayoutSource | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark)
        self.root = self.files.qualified(root)
        self.ledger = Ledger(spark, self.files, self.root)
        self.shard_column = shard_column
        self.readers = readers
        self._databases = dict(databases)
        self.layout_source = cache(
            lambda name: layout or _detect_layout_source(self.database(name))
        )
        self.layouts = cache(self._discover)

    def database(self, name: str) -> Database:
        if name not in self._databases:
            raise NotFound(f"there are no connection settings for database {name}")
        return self._databases[name]

    def databases(self) -> list[str]:
        return sorted(self._databases)

    def _discover(self, database: str) -> dict[tuple[str, str], TableLayout]:
        source = self.layout_source(database)
        return (
            parse_layouts(self.database(database).ask(source.query)) if source else {}
        )

    def _find(
        self, database: str, schema: str | None = None, table: str | None = None
    ) -> list[SqlTable]:
        """List matching tables and views. JDBC treats names as patterns, so the result may include extra matches."""
        if database not in self._databases:
            return []
        fields = ("TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE")
        rows = self.database(database).describe(
            lambda metadata: metadata.getTables(None, schema, table, None), *fields
        )
        kinds = {
            TableName(database, *name): kind
            for *name, kind in rows
            if kind in (*_TABLE_KINDS, *_VIEW_KINDS)
        }
        return [
            SqlTable(self, name, kind in _VIEW_KINDS) for name, kind in kinds.items()
        ]

    def schemas(self, database: str | None = None) -> list[SchemaName]:
        """Return the schemas that contain at least one table or view."""
        databases = self.databases() if database is None else [database]
        return sorted(
            {table.name.parent for name in databases for table in self._find(name)}
        )

    def tables(self, schema: SchemaName | str) -> list[SqlTable]:
        schema = SchemaName.parse(schema)
        return [table for table in self._find(*schema) if table.name.parent == schema]

    def has_table(self, name: TableName | str) -> bool:
        name = TableName.parse(name)
        return any(table.name == name for table in self._find(*name))

    def table(self, name: TableName | str) -> SqlTable:
        name = TableName.parse(name)
        for table in self._find(*name):
            if table.name == name:
                return table
        raise NotFound(f"table {name} does not exist")

    def create_schema(self, schema: SchemaName) -> None:
        database = self.database(schema.database)
        if (schema.schema,) not in database.describe(
            lambda metadata: metadata.getSchemas(), "TABLE_SCHEM"
        ):
            database.execute(f"CREATE SCHEMA {identifier(schema.schema)}")

    def create_table(
        self,
        name: TableName | str,
        definition: TableDef,
        sequences: Mapping[str, SequenceState] | None = None,
    ) -> SqlTable:
        """Create a regular table if it does not exist. Nested types are stored as strings.

        Primary and unique keys, constant defaults and comments are applied where the database accepts them.
        Migrations report anything else in the definition as omitted.
        """
        table = SqlTable(self, TableName.parse(name))
        if definition.kind not in ("table", "root") or sequences:
            raise InvalidRequest(
                f"{table.name}: views, external tables and sequences cannot be created over JDBC"
            )
        if self.has_table(table.name):
            return table
        self.create_schema(table.name.parent)
        schema = StructType()
        for column, field in zip(definition.columns, definition.schema, strict=True):
            data_type = (
                StringType()
                if isinstance(field.dataType, NESTED_TYPES)
                else field.dataType
            )
            schema.add(column.name, data_type, column.name not in definition.required)
        varchar_ddl = ", ".join(
            f"{quoted(c.name)} VARCHAR({c.max_length})"
            for c in definition.columns
            if c.max_length
        )
        options = {"createTableColumnTypes": varchar_ddl} if varchar_ddl else {}
        table.database.append(
            create_local_df(self.spark, [], schema), table.sql_name, **options
        )
        for statement in _generate_alter_statements(table.sql_name, definition):
            try:
                table.database.execute(statement)
            except Py4JJavaError:
                log.warning("%s: the database refused %s", table.name, statement)
        return table


def _detect_layout_source(database: Database) -> LayoutSource | None:
    if not database.url.startswith("jdbc:postgresql:"):
        return None
    is_sharded = database.ask(
        "SELECT 1 FROM pg_catalog.pg_class WHERE relname = 'gp_distribution_policy'"
    )
    return SHARDED_POSTGRES if is_sharded else POSTGRES


def _generate_alter_statements(table: str, definition: TableDef) -> Iterator[str]:
    def quote_literal(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    for key in definition.unique_keys:
        constraint_type = "PRIMARY KEY" if key.primary else "UNIQUE"
        yield f"ALTER TABLE {table} ADD {constraint_type} ({', '.join(map(identifier, key.columns))})"
    for column in definition.columns:
        if constant := _CONSTANT_DEFAULT_PATTERN.fullmatch(column.default or ""):
            yield f"ALTER TABLE {table} ALTER COLUMN {identifier(column.name)} SET DEFAULT {constant[1]}"
        if column.comment:
            yield f"COMMENT ON COLUMN {table}.{identifier(column.name)} IS {quote_literal(column.comment)}"


class SqlTable:
    """A JDBC table implementing the subset of the `Table` interface that migrations need."""

    def __init__(self, warehouse: SqlWarehouse, name: TableName, is_view: bool = False):
        self.warehouse = warehouse
        self.name = name
        self.database = warehouse.database(name.database)
        self.sql_name = identifier(name.schema, name.table)
        self._layout = warehouse.layouts(name.database).get(name[1:], TableLayout())
        self._is_view = is_view and name[1:] not in warehouse.layouts(name.database)

    @cached_property
    def definition(self) -> TableDef:
        base_definition = TableDef.of(self.database.read(self.sql_name).schema)
        if self._is_view:
            return replace(base_definition, view=View("", {}, portable=False))
        _, schema, table = self.name
        fields = "TABLE_SCHEM TABLE_NAME COLUMN_NAME DATA_TYPE COLUMN_SIZE REMARKS COLUMN_DEF IS_NULLABLE".split()
        rows = self.database.describe(
            lambda metadata: metadata.getColumns(None, schema, table, None), *fields
        )
        column_metadata = {row[:3]: row[3:] for row in rows}

        def apply_metadata(column: ColumnDef) -> ColumnDef:
            type_code, size, comment, default, nullable = column_metadata[
                schema, table, column.name
            ]
            max_length = (
                int(size)
                if type_code in _BOUNDED_TEXT_TYPES and int(size) < _NO_LIMIT
                else None
            )
            default = (
                constant[1]
                if (constant := _CONSTANT_DEFAULT_PATTERN.fullmatch(default or ""))
                else default
            )
            not_null = nullable == "NO"
            return replace(
                column,
                not_null=not_null,
                max_length=max_length,
                default=default,
                comment=comment or None,
            )

        return TableDef(
            tuple(map(apply_metadata, base_definition.columns)),
            distribution=Distribution(
                self._layout.keys, replicated=self._layout.replicated
            ),
            unique_keys=tuple(
                key
                for key in self._unique_keys()
                if set(key.columns) <= set(base_definition.names)
            ),
            foreign_keys=tuple(self._foreign_keys()),
            inherits=tuple(
                TableName(self.name.database, *parent)
                for parent in self._layout.parents
            ),
        )

    def _unique_keys(self) -> Iterator[UniqueKey]:
        table_args = (None, *self.name[1:])
        describe = self.database.describe
        fields = ("PK_NAME", "KEY_SEQ", "COLUMN_NAME")
        primary_keys = _group_fields_by_key(
            describe(lambda metadata: metadata.getPrimaryKeys(*table_args), *fields)
        )
        fields = ("INDEX_NAME", "ORDINAL_POSITION", "COLUMN_NAME", "FILTER_CONDITION")
        indexes = _group_fields_by_key(
            describe(
                lambda metadata: metadata.getIndexInfo(*table_args, True, True), *fields
            )
        )
        for (key_cols,) in primary_keys.values():
            yield UniqueKey(f"{self.name.table}_pkey", key_cols, primary=True)
        for index_name, (key_cols, conditions) in indexes.items():
            if (key_cols,) not in primary_keys.values() and not any(conditions):
                yield UniqueKey(index_name, key_cols)

    def _foreign_keys(self) -> Iterator[ForeignKey]:
        fields = (
            "FK_NAME",
            "KEY_SEQ",
            "FKCOLUMN_NAME",
            "PKTABLE_SCHEM",
            "PKTABLE_NAME",
            "PKCOLUMN_NAME",
        )
        rows = self.database.describe(
            lambda metadata: metadata.getImportedKeys(None, *self.name[1:]), *fields
        )
        for key_name, (key_cols, schemas, tables, parent_cols) in _group_fields_by_key(
            rows
        ).items():
            yield ForeignKey(
                key_name,
                key_cols,
                str(TableName(self.name.database, schemas[0], tables[0])),
                parent_cols,
            )

    def sequences(self) -> dict[str, SequenceState]:
        return {}

    def row_estimate(self, leaves: Collection[str] | None = None) -> int | None:
        return self._layout.row_estimate

    def own_rows_sql(self) -> str:
        """Return a FROM clause expression that yields each of the table's own rows exactly once.

        The bare table name would also return rows from child tables, or every segment's copy of a replicated table.
        """
        table_expr = self.sql_name
        shard_column = self.warehouse.shard_column
        if not self._layout.has_own_rows:
            return f"(SELECT * FROM {table_expr} WHERE 1 = 0) no_rows"
        if self._layout.has_children:
            table_expr = self.warehouse.layout_source(
                self.name.database
            ).own_rows.format(table=table_expr, name=self.name.table)
        if self._layout.replicated and shard_column in self.definition.names:
            min_shard = min(
                self.database.shard_counts(table_expr, shard_column).keys() - {None},
                default=None,
            )
            return f"(SELECT * FROM {table_expr} WHERE {shard_predicate(shard_column, min_shard)}) one_copy"
        return table_expr

    def count(self) -> int:
        return self.database.count(self.own_rows_sql())

    def scan(self, leaves: Collection[str] | None = None) -> DataFrame:
        table_expr = self.own_rows_sql()
        shard_column = self.warehouse.shard_column
        if shard_column and self._layout.has_own_rows and not self._layout.replicated:
            return self.database.read_shards(table_expr, shard_column)
        keys = [
            field
            for field in self.definition.schema
            if isinstance(field.dataType, SPLITTABLE_TYPES)
        ]
        return self.database.read(
            table_expr,
            build_split_predicates(
                self.database, table_expr, keys, self.warehouse.readers
            ),
        )


def _group_fields_by_key(rows: Iterable[tuple]) -> dict[str, tuple[tuple, ...]]:
    """Group ``(key name, position, *fields)`` rows by key name, with one tuple per field, ordered by position."""
    rows_by_key = defaultdict(list)
    for name, _, *fields in sorted(rows, key=lambda row: int(row[1])):
        rows_by_key[name].append(fields)
    return {
        name: tuple(zip(*key_rows, strict=True))
        for name, key_rows in rows_by_key.items()
    }
