"""Read any relation by name: tables with their descendants, external tables and views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablehaul.definitions import TableDef, View
from tablehaul.errors import InvalidRequest
from tablehaul.functions.columns import columns
from tablehaul.names import TableName
from tablehaul.operators.load import TRUNCATE, LoadResult, load
from tablehaul.sources.external import read_external
from tablehaul.sources.frames import union_all
from tablehaul.sources.table import Table
from tablehaul.sources.warehouse import Warehouse


def read_relation(table: Table, only: bool = False) -> DataFrame:
    """Read a table or view. Unless ``only`` is set, include descendants' rows projected to the parent's columns."""
    definition = table.definition
    if definition.kind == "view":
        return run_view(table.warehouse, definition.view)
    base_df = (
        read_external(table.spark, definition) if definition.external else table.scan()
    )
    if only or definition.kind != "table":
        return base_df
    descendant_dfs = (
        read_relation(child, only=True).select(*columns(definition.names))
        for child in list_descendants(table)
    )
    return union_all([base_df, *descendant_dfs])


def list_descendants(parent: Table) -> list[Table]:
    """Return the distinct tables that inherit from ``parent``, directly or indirectly."""
    visited = {parent.name: parent}
    stack = [parent.name]
    while stack:
        for child in parent.warehouse.children_of(stack.pop()):
            if child.name not in visited:
                visited[child.name] = child
                stack.append(child.name)
    return list(visited.values())[1:]


def run_view(warehouse: Warehouse, view: View) -> DataFrame:
    inputs = {
        placeholder: read_relation(warehouse.table(name))
        for placeholder, name in view.inputs.items()
    }
    return warehouse.spark.sql(view.sql, **inputs)


def create_view(
    warehouse: Warehouse,
    name: TableName | str,
    sql: str,
    inputs: Mapping[str, TableName | str],
    materialized: bool = False,
) -> Table:
    """Create a view over existing relations. A materialized view is empty until it is refreshed."""
    view = View(
        sql,
        {
            placeholder: TableName.parse(source)
            for placeholder, source in inputs.items()
        },
        materialized,
    )
    return warehouse.create_table(
        name, TableDef.of(run_view(warehouse, view).schema, view=view)
    )


def refresh_view(view: Table) -> LoadResult:
    """Recompute a materialized view and overwrite its stored rows."""
    if view.definition.kind != "matview":
        raise InvalidRequest(f"{view.name} is not a materialized view")
    return load(
        view, run_view(view.warehouse, view.definition.view), TRUNCATE, skip_empty=False
    )
