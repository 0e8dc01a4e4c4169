"""Migration scopes: select source relations and map them to destination names."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablehaul.definitions import UNPARTITIONED_LEAF
from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.names import SchemaName, TableName
from tablehaul.sources.frames import collect_at_most
from tablehaul.sources.ledger import MAX_TABLES, Outcome
from tablehaul.sources.table import Table
from tablehaul.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MigrationItem:
    """A source relation and its destination. For ``leaves`` and ``into``, see `copy_table`."""

    source: Table
    destination: TableName
    leaves: tuple[str, ...] | None = None
    into: str | None = None

    @classmethod
    def whole(cls, source: Table, destination: TableName) -> MigrationItem:
        return cls(
            source,
            destination,
            tuple(source.leaves()) if source.definition.tree else None,
        )

    def outcomes(
        self, status: str, reason: str | None = None, error: str | None = None
    ) -> list[Outcome]:
        """Build an outcome with the given status for an unpartitioned table, or for each selected leaf partition."""

        def build_outcome(source: TableName, leaf: str | None) -> Outcome:
            target_leaf = self.into or leaf or UNPARTITIONED_LEAF
            destination = (
                self.destination
                if target_leaf == UNPARTITIONED_LEAF
                else self.destination.partition(target_leaf)
            )
            return Outcome(
                destination, status, reason, error=error, source=source, leaf=leaf
            )

        if self.leaves is None:
            return [build_outcome(self.source.name, None)]
        return [
            build_outcome(self.source.leaf_name(leaf), leaf) for leaf in self.leaves
        ]


@dataclass(frozen=True)
class Selection:
    items: list[MigrationItem]
    not_found: list[TableName] = field(default_factory=list)
    # Destination schemas to create even if no tables are migrated into them.
    schemas: list[SchemaName] = field(default_factory=list)


class ResolvedTable(NamedTuple):
    """A table, optionally restricted to one ``partition``."""

    table: Table
    partition: str | None = None

    def leaves(self) -> list[str]:
        tree = self.table.definition.tree
        return (
            []
            if tree is None
            else tree.leaves(self.partition) if self.partition else tree.leaves()
        )


class TableResolver:
    """Resolves tables and partitions by name, caching each schema's listing.

    A partition name needs no table qualifier unless another table in the schema has a partition with the same name.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._schemas: dict[SchemaName, dict[TableName, list[ResolvedTable]]] = {}

    def find(self, name: TableName) -> ResolvedTable | None:
        if name.parent not in self._schemas:
            self._schemas[name.parent] = self._list(name.parent)
        matches = self._schemas[name.parent].get(name, [None])
        if len(matches) > 1:
            raise InvalidRequest(
                f"{name} is ambiguous; write it like {matches[0].table.name.partition(name.table)}"
            )
        return matches[0]

    def _list(self, schema: SchemaName) -> dict[TableName, list[ResolvedTable]]:
        tables = self._warehouse.tables(schema)
        partitions = defaultdict(list)
        for table in tables:
            for node in table.definition.tree.nodes() if table.definition.tree else ():
                for name in (schema.child(node.name), table.name.partition(node.name)):
                    partitions[name].append(ResolvedTable(table, node.name))
        return {
            **partitions,
            **{table.name: [ResolvedTable(table)] for table in tables},
        }


class Scope(ABC):
    creates_tables = True

    @abstractmethod
    def select(self, source: Warehouse, destination: Warehouse) -> Selection:
        """Select the source relations to migrate, raising an error if the request cannot be satisfied."""

    @abstractmethod
    def rename(self, name: TableName) -> TableName:
        """Map a source name to its destination name. Mappings are not chained, and out-of-scope names are unchanged."""

    def _all_of(self, source: Warehouse, schemas: Iterable[SchemaName]) -> Selection:
        schemas = [schema for schema in schemas if not schema.is_system]
        items = [
            MigrationItem.whole(table, self.rename(table.name))
            for schema in schemas
            for table in source.tables(schema)
        ]
        return Selection(
            items, schemas=[self.rename(schema.child("")).parent for schema in schemas]
        )


class Everything(Scope):
    """All non-template databases, excluding system and temporary schemas."""

    def select(self, source: Warehouse, destination: Warehouse) -> Selection:
        if not source.databases():
            raise NotFound(f"there are no databases in {source.root}")
        return self._all_of(source, source.schemas())

    def rename(self, name: TableName) -> TableName:
        return name


class Databases(Scope):
    """The listed databases, optionally renamed by position to ``new_names``."""

    def __init__(self, names: Sequence[str], new_names: Sequence[str] | None = None):
        self.mapping = pair_names(
            names, names if new_names is None else new_names, "databases"
        )

    def select(self, source: Warehouse, destination: Warehouse) -> Selection:
        if missing := self.mapping.keys() - set(source.databases()):
            raise NotFound(f"the source has no database {', '.join(sorted(missing))}")
        return self._all_of(
            source, (schema for name in self.mapping for schema in source.schemas(name))
        )

    def rename(self, name: TableName) -> TableName:
        return name._replace(database=self.mapping.get(name.database, name.database))


class Schemas(Scope):
    """Schemas from one database, given as a list of names or a mapping to names in one destination database."""

    def __init__(self, schemas: Sequence[str] | Mapping[str, str]):
        new_names = schemas.values() if isinstance(schemas, Mapping) else schemas
        self.mapping = pair_names(
            [*map(SchemaName.parse, schemas)],
            [*map(SchemaName.parse, new_names)],
            "schemas",
        )
        _require_one_database(self.mapping.keys(), "source schemas")
        _require_one_database(self.mapping.values(), "destination schemas")

    def select(self, source: Warehouse, destination: Warehouse) -> Selection:
        if missing := self.mapping.keys() - set(
            source.schemas(next(iter(self.mapping)).database)
        ):
            raise NotFound(
                f"the source has no schema {', '.join(map(str, sorted(missing)))}"
            )
        return self._all_of(source, self.mapping)

    def rename(self, name: TableName) -> TableName:
        return self.mapping.get(name.parent, name.parent).child(name.table)


class Tables(Scope):
    """The listed relations, optionally mapped ``into`` one schema. A partition expands to its leaf partitions."""

    def __init__(
        self, names: Iterable[str | TableName], into: str | SchemaName | None = None
    ):
        self.names = list(dict.fromkeys(map(TableName.parse, names)))
        self.into = SchemaName.parse(into) if into else None
        self._moved = set(self.names)

    @classmethod
    def planned(
        cls, plan_df: DataFrame, into: str | SchemaName | None = None
    ) -> Tables:
        """Build a scope from a `tablehaul.plans` result, using its three name columns or, if absent, ``full_name``."""
        name_columns = ["db_name", "schema_name", "rel_name"]
        names_df = plan_df.select(
            name_columns if set(name_columns) <= set(plan_df.columns) else "full_name"
        )
        rows = collect_at_most(names_df, MAX_TABLES, "planned tables")
        return cls((TableName(*row) if len(row) > 1 else row[0] for row in rows), into)

    def select(self, source: Warehouse, destination: Warehouse) -> Selection:
        resolver = TableResolver(source)
        leaves_by_table = {}
        not_found = []
        for name in self.names:
            resolved = None if name.parent.is_system else resolver.find(name)
            if resolved is None:
                not_found.append(name)
            else:
                leaves_by_table.setdefault(resolved.table, set()).update(
                    resolved.leaves()
                )
        self._moved.update(table.name for table in leaves_by_table)
        items = [
            MigrationItem(table, self.rename(table.name), tuple(sorted(leaves)) or None)
            for table, leaves in leaves_by_table.items()
        ]
        return Selection(items, not_found)

    def rename(self, name: TableName) -> TableName:
        return (
            self.into.child(name.table) if self.into and name in self._moved else name
        )


class TablePairs(Scope):
    """Unpartitioned tables or leaf partitions, paired by position with existing ones in ``destinations``."""

    creates_tables = False

    def __init__(
        self,
        sources: Iterable[str | TableName],
        destinations: Iterable[str | TableName],
    ):
        self.mapping = pair_names(
            [*map(TableName.parse, sources)],
            [*map(TableName.parse, destinations)],
            "tables",
        )

    def select(self, source: Warehouse, destination: Warehouse) -> Selection:
        source_resolver = TableResolver(source)
        destination_resolver = TableResolver(destination)
        items = []
        for source_name, destination_name in self.mapping.items():
            source_table, source_leaf = _resolve_table_or_leaf(
                source_resolver, source_name
            )
            target_table, target_leaf = _resolve_table_or_leaf(
                destination_resolver, destination_name
            )
            items.append(
                MigrationItem(
                    source_table,
                    target_table.name,
                    (source_leaf,) if source_leaf else None,
                    target_leaf or UNPARTITIONED_LEAF,
                )
            )
        return Selection(items)

    def rename(self, name: TableName) -> TableName:
        return self.mapping.get(name, name)


def _resolve_table_or_leaf(resolver: TableResolver, name: TableName) -> ResolvedTable:
    resolved = resolver.find(name)
    if resolved is None:
        raise NotFound(f"table {name} does not exist")
    if resolved.table.definition.kind != "table" and resolved.leaves() != [
        resolved.partition
    ]:
        raise InvalidRequest(f"{name} is neither a plain table nor a leaf")
    return resolved


def pair_names[N: Hashable](
    sources: Sequence[N], destinations: Sequence[N], label: str
) -> dict[N, N]:
    """Pair two lists of names by position."""
    if not sources or len(sources) != len(destinations):
        raise InvalidRequest(
            f"{len(sources)} source {label} cannot be paired with {len(destinations)} destinations"
        )
    require_distinct(sources, f"source {label}")
    require_distinct(destinations, f"destination {label}")
    return dict(zip(sources, destinations, strict=True))


def require_distinct(names: Iterable[Hashable], label: str) -> None:
    if duplicates := [str(name) for name, count in Counter(names).items() if count > 1]:
        raise InvalidRequest(f"repeated {label}: {', '.join(duplicates)}")


def _require_one_database(schemas: Iterable[SchemaName], label: str) -> None:
    if len(databases := {schema.database for schema in schemas}) > 1:
        raise InvalidRequest(
            f"the {label} must lie in one database, not in {', '.join(sorted(databases))}"
        )
