"""Export a warehouse's catalog as DataFrames for use with the planning functions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablehaul.definitions import UNPARTITIONED_LEAF
from tablehaul.partitioning import Partition
from tablehaul.scale.concurrency import CATALOG_JOBS, run_concurrently
from tablehaul.sources.frames import create_local_df
from tablehaul.sources.table import SOURCE_MARKERS, Table
from tablehaul.sources.warehouse import Warehouse

PAGE_BYTES = 32_768

RELATIONS_SCHEMA = (
    "rel_id bigint, db_name string, schema_name string, rel_name string, kind string, parent_id bigint, "
    "row_estimate bigint, page_count bigint, dist_policy string, owner_name string, space_name string, "
    "storage_opts string, mod_count bigint, last_ddl_at timestamp_ntz"
)
COLUMNS_SCHEMA = (
    "rel_id bigint, col_num int, col_name string, type_name string, not_null boolean, default_expr string, "
    "is_dropped boolean"
)


class CatalogExport(NamedTuple):
    relations: DataFrame
    columns: DataFrame
    depends: DataFrame


def export_catalog(
    warehouse: Warehouse,
    first_id: int = 1,
    *,
    sizes: bool = True,
    markers_of_source: bool = False,
) -> CatalogExport:
    """Export the warehouse's relations, columns and dependencies.

    Relation IDs start at ``first_id``. Use non-overlapping ID ranges for catalogs that will be compared.

    If ``sizes`` is false, directory listing is skipped and all page counts are zero. If ``markers_of_source`` is true,
    ``mod_count`` and ``last_ddl_at`` hold the source's values as of the last copy of each table or leaf partition.
    """
    id_sequence = itertools.count(first_id)
    tables = warehouse.tables()
    ids = {table.name: next(id_sequence) for table in tables}
    table_sizes = run_concurrently(
        warehouse.spark,
        _bytes_by_leaf if sizes else lambda _: Counter(),
        tables,
        CATALOG_JOBS,
    )
    relations = [
        row
        for table, leaf_bytes in zip(tables, table_sizes, strict=True)
        for row in _iter_relation_rows(
            table, ids[table.name], id_sequence, leaf_bytes, markers_of_source
        )
    ]
    columns = [
        (
            ids[table.name],
            col_num,
            column.name,
            column.type,
            column.not_null,
            column.default,
            False,
        )
        for table in tables
        for col_num, column in enumerate(table.definition.columns, 1)
    ]
    dependencies = [
        (ids[table.name], ids[name])
        for table in tables
        for name in table.definition.needs
        if name in ids
    ]
    return CatalogExport(
        create_local_df(warehouse.spark, relations, RELATIONS_SCHEMA),
        create_local_df(warehouse.spark, columns, COLUMNS_SCHEMA),
        create_local_df(warehouse.spark, dependencies, "rel_id bigint, ref_id bigint"),
    )


def _bytes_by_leaf(table: Table) -> Counter:
    leaf_bytes = Counter()
    for part in table.manifest().parts:
        leaf_bytes[part.leaf] += table.warehouse.files.size(part.folder)
    return leaf_bytes


def _iter_relation_rows(
    table: Table,
    table_id: int,
    id_sequence: Iterator[int],
    leaf_bytes: Counter,
    markers_of_source: bool,
) -> Iterator[tuple]:
    manifest, row_counts = table.manifest(), Counter()
    for part in manifest.parts:
        row_counts[part.leaf] += part.rows or 0
    definition = manifest.definition
    markers = (
        manifest.progress.get(SOURCE_MARKERS, {})
        if markers_of_source
        else manifest.markers()
    )
    storage_opts = ", ".join(definition.storage) or None
    properties = (
        definition.distribution.policy,
        definition.owner,
        definition.location,
        storage_opts,
    )

    def build_row(
        rel_id: int,
        node: str,
        kind: str,
        parent_id: int | None,
        estimate: int,
        size_bytes: int,
    ) -> tuple:
        mod_count, defined_at = markers.get(node, (None, None))
        name = table.name if node == UNPARTITIONED_LEAF else table.name.partition(node)
        pages = -(-size_bytes // PAGE_BYTES)
        last_ddl_at = defined_at and dt.datetime.fromisoformat(defined_at)
        return (
            rel_id,
            *name,
            kind,
            parent_id,
            estimate,
            pages,
            *properties,
            mod_count,
            last_ddl_at,
        )

    def iter_partition_rows(
        parent_id: int, partitions: Sequence[Partition]
    ) -> Iterator[tuple]:
        for node in partitions:
            node_id = next(id_sequence)
            kind = (
                "middle" if node.children else "external" if node.external else "leaf"
            )
            yield build_row(
                node_id,
                node.name,
                kind,
                parent_id,
                row_counts[node.name],
                leaf_bytes[node.name],
            )
            yield from iter_partition_rows(node_id, node.children)

    if definition.tree:
        yield build_row(table_id, UNPARTITIONED_LEAF, "root", None, 0, 0)
        yield from iter_partition_rows(table_id, definition.tree.partitions)
    else:
        kind = "table" if definition.partitioning else definition.kind
        estimate = table.row_estimate()
        yield build_row(
            table_id,
            UNPARTITIONED_LEAF,
            kind,
            None,
            -1 if estimate is None else estimate,
            leaf_bytes.total(),
        )
