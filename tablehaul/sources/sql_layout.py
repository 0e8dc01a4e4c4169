"""SQL source metadata not exposed by JDBC: partition trees, inheritance, replication, distribution keys and sizes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

_POSTGRES_LAYOUT_SQL = """
SELECT n.nspname, c.relname, c.relkind, pn.nspname, p.relname, CAST(c.reltuples AS bigint), {distribution}
FROM pg_catalog.pg_class c
JOIN pg_catalog.pg_namespace n ON n.oid = c.relnamespace
LEFT JOIN pg_catalog.pg_inherits i ON i.inhrelid = c.oid
LEFT JOIN pg_catalog.pg_class p ON p.oid = i.inhparent
LEFT JOIN pg_catalog.pg_namespace pn ON pn.oid = p.relnamespace
{joins} WHERE c.relkind IN ('r', 'p') ORDER BY i.inhseqno
"""
_DISTRIBUTION_POLICY_JOINS = """
LEFT JOIN pg_catalog.gp_distribution_policy d ON d.localoid = c.oid
LEFT JOIN LATERAL unnest(CAST(d.distkey AS int2[])) WITH ORDINALITY k (attnum, place) ON true
LEFT JOIN pg_catalog.pg_attribute a ON a.attrelid = c.oid AND a.attnum = k.attnum
"""


@dataclass(frozen=True)
class LayoutSource:
    """Dialect-specific SQL for querying table layouts and for selecting from a parent table without its children.

    ``query`` returns one row per combination of table, parent and distribution key column, containing: the schema,
    table name, relation kind (``p`` if all rows are stored in partitions), parent schema and name, row estimate
    (below one if unknown), distribution policy (``r`` if replicated), and the key column's position and name.
    """

    query: str
    own_rows: str = "ONLY {table}"


POSTGRES = LayoutSource(
    _POSTGRES_LAYOUT_SQL.format(distribution="NULL, NULL, NULL", joins="")
)
SHARDED_POSTGRES = LayoutSource(
    _POSTGRES_LAYOUT_SQL.format(
        distribution="d.policytype, k.place, a.attname",
        joins=_DISTRIBUTION_POLICY_JOINS,
    )
)


@dataclass
class TableLayout:
    """Inheritance, distribution and size metadata for a source table. Tables are identified by (schema, name)."""

    parents: list[tuple[str, str]] = field(default_factory=list)
    has_children: bool = False
    has_own_rows: bool = True
    replicated: bool = False
    key_columns: dict[int, str] = field(default_factory=dict)
    row_estimate: int | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return (
            ()
            if self.replicated
            else tuple(name for _, name in sorted(self.key_columns.items()))
        )


def parse_layouts(catalog_rows: Iterable[tuple]) -> dict[tuple[str, str], TableLayout]:
    layouts = defaultdict(TableLayout)
    for (
        schema,
        name,
        kind,
        parent_schema,
        parent_name,
        estimate,
        policy,
        key_position,
        key_column,
    ) in catalog_rows:
        layout = layouts[schema, name]
        parent = (parent_schema, parent_name)
        layout.has_own_rows, layout.replicated = kind != "p", policy == "r"
        layout.row_estimate = int(estimate) if int(estimate or 0) > 0 else None
        if key_column is not None:
            layout.key_columns[int(key_position)] = key_column
        if parent_name is not None and parent not in layout.parents:
            layout.parents.append(parent)
            layouts[parent].has_children = True
    return dict(layouts)
