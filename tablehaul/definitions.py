"""Table metadata: columns, storage layout, constraints and policies.

Definitions are immutable. Conditions, defaults and types are expressed in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StructField, StructType, VarcharType

from tablehaul.errors import InvalidRequest
from tablehaul.functions.columns import quoted, type_to_sql
from tablehaul.names import TableName
from tablehaul.partitioning import PartitionByColumns, PartitionByValue, PartitionTree

# Internal metadata columns added during a load. Tables cannot use these names.
LEAF_COLUMN = "_leaf"
SHARD_COLUMN = "_shard"
ERROR_COLUMN = "_fault"
RAW_COLUMN = "_raw"
RESERVED_COLUMNS = (LEAF_COLUMN, SHARD_COLUMN, ERROR_COLUMN, RAW_COLUMN)

# Name of the single leaf partition of an unpartitioned table.
UNPARTITIONED_LEAF = "_all"


@dataclass(frozen=True)
class ColumnDef:
    """A column definition. ``max_length`` limits string length in code points; ``labels`` defines an ordered enum."""

    name: str
    type: str
    not_null: bool = False
    default: str | None = None
    generated: str | None = None
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    comment: str | None = None

    @classmethod
    def of(cls, column: StructField) -> ColumnDef:
        """Convert a Spark field. Char and varchar become strings with ``max_length``, as casts do not enforce length."""
        comment = column.metadata.get("comment")
        if isinstance(column.dataType, (CharType, VarcharType)):
            return cls(
                column.name,
                "string",
                max_length=column.dataType.length,
                comment=comment,
            )
        return cls(column.name, type_to_sql(column.dataType), comment=comment)


@dataclass(frozen=True)
class Distribution:
    """How rows are distributed across shards: hashed on ``keys``, random, or replicated (one shared copy).

    If ``shards`` is set, each shard is a directory that can be read independently.
    """

    keys: tuple[str, ...] = ()
    shards: int | None = None
    replicated: bool = False

    def __post_init__(self) -> None:
        if self.replicated and (self.keys or self.shards):
            raise InvalidRequest(
                "a replicated table has neither a distribution key nor shards of its own"
            )
        if self.shards is not None and self.shards < 1:
            raise InvalidRequest("a table needs at least one shard")

    @property
    def policy(self) -> str:
        return "replicated" if self.replicated else "hash" if self.keys else "random"


@dataclass(frozen=True)
class Check:
    """A CHECK constraint that passes on true or null. Violations are only reported if it is not ``enforced``."""

    name: str
    condition: str
    enforced: bool = True


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint. Keys containing nulls never count as duplicates, but violate a ``primary`` key."""

    name: str
    columns: tuple[str, ...]
    primary: bool = False

    def widened(self, partition_columns: tuple[str, ...]) -> UniqueKey:
        """Return this key extended with the partition columns, so a destination can enforce it per leaf partition."""
        return replace(
            self, columns=tuple(dict.fromkeys(self.columns + partition_columns))
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``columns`` to ``parent_columns`` of ``parent``. Keys containing nulls are not checked."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Policy:
    """A row-level security policy for ``command`` (select, insert, update, delete or all).

    ``using`` filters the existing rows visible to a role; ``check`` validates written rows and defaults to ``using``.
    In both, ``{role}`` is a placeholder for the current role. If ``roles`` is empty, the policy applies to all roles.
    """

    name: str
    command: str
    using: str | None = None
    check: str | None = None
    roles: tuple[str, ...] = ()
    restrictive: bool = False


@dataclass(frozen=True)
class SequenceState:
    """The saved state of a sequence. The next value is ``last_value``, plus ``increment`` if ``is_called`` is set."""

    last_value: int = 1
    is_called: bool = False
    increment: int = 1
    min_value: int = 1
    max_value: int = 2**63 - 1
    cycle: bool = False

    def __post_init__(self) -> None:
        if (
            self.increment == 0
            or not self.min_value <= self.last_value <= self.max_value
        ):
            raise InvalidRequest(
                "a sequence needs an increment and a last value within its bounds"
            )


@dataclass(frozen=True)
class View:
    """A view query whose ``{placeholders}`` refer to the relations in ``inputs``.

    Views that use another system's SQL dialect or identifiers are not ``portable``, and migrations skip them.
    """

    sql: str
    inputs: dict[str, TableName]
    materialized: bool = False
    portable: bool = True


@dataclass(frozen=True)
class RejectLimit:
    """The inclusive upper limit on malformed records in a load, in ``rows`` or ``percent``."""

    amount: int
    unit: str = "rows"

    def __post_init__(self) -> None:
        if self.unit not in ("rows", "percent") or self.amount < 0:
            raise InvalidRequest(
                "a reject limit is a number of rows or percent, and not negative"
            )

    def exceeded(self, rejected_count: Column, total_count: Column) -> Column:
        return (
            rejected_count > self.amount
            if self.unit == "rows"
            else rejected_count * 100 > total_count * self.amount
        )


@dataclass(frozen=True)
class External:
    """An external table's data source: files of a single ``format`` at the given ``locations``, or another system.

    ``options`` are passed to the format class in `tablehaul.sources.formats`, or to the Spark data source.
    """

    format: str
    locations: tuple[str, ...] = ()
    options: dict[str, object] = field(default_factory=dict)
    force_not_null: tuple[str, ...] = ()
    reject_limit: RejectLimit | None = None
    writable: bool = False
    compression: str | None = None


@dataclass(frozen=True)
class TableDef:
    """A table or view. ``storage`` is a list of options such as ``compresstype=zstd``."""

    columns: tuple[ColumnDef, ...]
    partitioning: PartitionTree | PartitionByValue | PartitionByColumns | None = None
    distribution: Distribution = Distribution()
    cluster_by: tuple[str, ...] = ()
    storage: tuple[str, ...] = ()
    location: str | None = None
    checks: tuple[Check, ...] = ()
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    policies: tuple[Policy, ...] = ()
    inherits: tuple[TableName, ...] = ()
    view: View | None = None
    external: External | None = None
    owner: str | None = None
    comment: str | None = None

    def __post_init__(self) -> None:
        lowercase_names = [name.lower() for name in (*self.names, *RESERVED_COLUMNS)]
        if len(set(lowercase_names)) != len(lowercase_names):
            raise InvalidRequest(
                f"column names must differ in more than case and avoid {RESERVED_COLUMNS}"
            )
        referenced_cols = {
            *self.distribution.keys,
            *self.cluster_by,
            *(self.tree.columns if self.tree else ()),
        }
        referenced_cols.update(
            name
            for key in (*self.unique_keys, *self.foreign_keys)
            for name in key.columns
        )
        if unknown_cols := referenced_cols - set(self.names):
            raise InvalidRequest(f"no such column: {', '.join(sorted(unknown_cols))}")

    @classmethod
    def of(cls, schema: StructType | str, **properties) -> TableDef:
        """Build a definition from a Spark schema or a DDL string such as ``"id bigint, name string"``."""
        fields = _parse_schema(schema) if isinstance(schema, str) else schema
        return cls(tuple(map(ColumnDef.of, fields)), **properties)

    def with_column(self, name: str, **changes) -> TableDef:
        """Return a copy of this definition with the named column's properties updated."""
        if name not in self.names:
            raise InvalidRequest(f"no such column: {name}")
        return replace(
            self,
            columns=tuple(
                replace(c, **changes) if c.name == name else c for c in self.columns
            ),
        )

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        """The names of non-nullable columns, including primary key columns."""
        primary_key_cols = {
            name for key in self.unique_keys if key.primary for name in key.columns
        }
        return [
            c.name for c in self.columns if c.not_null or c.name in primary_key_cols
        ]

    @property
    def types(self) -> dict[str, str]:
        return {c.name: c.type for c in self.columns}

    @cached_property
    def schema(self) -> StructType:
        return _parse_schema(
            ", ".join(f"{quoted(c.name)} {c.type}" for c in self.columns)
        )

    @property
    def tree(self) -> PartitionTree | None:
        return (
            self.partitioning if isinstance(self.partitioning, PartitionTree) else None
        )

    @property
    def kind(self) -> str:
        if self.view:
            return "matview" if self.view.materialized else "view"
        return "external" if self.external else "root" if self.partitioning else "table"

    @property
    def stores_rows(self) -> bool:
        return self.kind not in ("view", "external")

    @property
    def needs(self) -> list[TableName]:
        """The dependencies that must be created first: parent tables and view inputs."""
        return [*self.inherits, *(self.view.inputs.values() if self.view else ())]

    def leaf(self) -> Column:
        """Return an expression for each row's leaf partition, which is null if no partition matches."""
        if self.partitioning is None:
            return F.lit(UNPARTITIONED_LEAF)
        return F.expr(self.partitioning.leaf_sql(self.types))


@lru_cache(maxsize=1024)
def _parse_schema(text: str) -> StructType:
    return StructType.fromDDL(text)
