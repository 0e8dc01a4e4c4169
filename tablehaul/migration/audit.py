"""Read-only reconciliation of a migrated database against its source before cutover."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN, UNPARTITIONED_LEAF
from tablehaul.errors import NotFound
from tablehaul.operators.verify import fingerprints, row_differences
from tablehaul.partitioning import MAX_LEAVES
from tablehaul.scale.concurrency import DEFAULT_JOBS, run_concurrently
from tablehaul.sources.frames import collect_at_most, create_local_df
from tablehaul.sources.stores import AnyTable, AnyWarehouse
from tablehaul.sources.table import Table

_SOURCE_LEAF = "_source_leaf"

AUDIT_SCHEMA = (
    "schema_name string, table_name string, status string, "
    "src_rows bigint, dst_rows bigint, lost_rows bigint, surplus_rows bigint"
)


def audit_database(
    source: AnyWarehouse,
    destination: AnyWarehouse,
    database: str,
    dst_database: str | None = None,
    jobs: int = DEFAULT_JOBS,
) -> DataFrame:
    """Return the status of each data table on either side: missing, extra, columns_differ, rows_differ or match.

    Fingerprints identify matching tables and leaf partitions in a single scan. Only mismatches are rescanned and
    shuffled, to get exact counts of missing and surplus rows in the destination.
    """
    if database not in source.databases():
        raise NotFound(f"the source has no database {database}")
    src_tables = _list_data_tables(source, database)
    dst_tables = _list_data_tables(destination, dst_database or database)

    def audit_table(name: tuple[str, str]) -> tuple:
        return (*name, *_compare_tables(src_tables.get(name), dst_tables.get(name)))

    results = run_concurrently(
        source.spark, audit_table, sorted(src_tables.keys() | dst_tables.keys()), jobs
    )
    return create_local_df(source.spark, results, AUDIT_SCHEMA)


def _list_data_tables(
    warehouse: AnyWarehouse, database: str
) -> dict[tuple[str, str], AnyTable]:
    schemas = (schema for schema in warehouse.schemas(database) if not schema.is_system)
    tables = (table for schema in schemas for table in warehouse.tables(schema))
    return {table.name[1:]: table for table in tables if table.definition.stores_rows}


def _compare_tables(source: AnyTable | None, destination: AnyTable | None) -> tuple:
    if (
        source is None
        or destination is None
        or source.definition.schema != destination.definition.schema
    ):
        status = (
            "missing"
            if destination is None
            else "extra" if source is None else "columns_differ"
        )
        return (
            status,
            *(table and table.scan().count() for table in (source, destination)),
            None,
            None,
        )

    leaf = source.definition.leaf()
    src, dst = summaries = run_concurrently(
        source.warehouse.spark,
        lambda table: _TableSummary(table, leaf),
        (source, destination),
    )
    mismatched_leaves = {
        name
        for name in src.sums.keys() | dst.sums.keys()
        if src.sums.get(name) != dst.sums.get(name)
    }
    if not mismatched_leaves:
        return ("match", src.rows, dst.rows, 0, 0)

    diff_df = row_differences(
        *(summary.rows_of(mismatched_leaves) for summary in summaries)
    )
    count_diff = F.col("src_copies") - F.col("dst_copies")
    lost_rows, surplus_rows = diff_df.agg(
        *(F.sum(F.greatest(diff, F.lit(0))) for diff in (count_diff, -count_diff))
    ).first()
    return ("rows_differ", src.rows, dst.rows, lost_rows, surplus_rows)


class _TableSummary:
    """A table's fingerprints per source leaf partition, and which of its own leaf partitions store those rows."""

    def __init__(self, table: AnyTable, leaf: Column):
        self._table, self._leaf = table, leaf
        self._is_stored_by_leaf = (
            isinstance(table, Table) and table.definition.partitioning is not None
        )
        df = (
            table.scan(LEAF_COLUMN)
            if self._is_stored_by_leaf
            else table.scan().withColumn(LEAF_COLUMN, F.lit(UNPARTITIONED_LEAF))
        )
        fingerprints_df = fingerprints(
            df.withColumn(_SOURCE_LEAF, leaf), [_SOURCE_LEAF, LEAF_COLUMN]
        )
        self.rows = 0
        self.sums = defaultdict(Counter)
        self._homes = defaultdict(set)
        for source_leaf, storage_leaf, count, fingerprint in collect_at_most(
            fingerprints_df, 10 * MAX_LEAVES, "pairs of leaves"
        ):
            self.rows += count
            self.sums[source_leaf].update(
                dict(enumerate(map(int, fingerprint.split(":"))))
            )
            self._homes[source_leaf].add(storage_leaf)

    def rows_of(self, source_leaves: set[str | None]) -> DataFrame:
        storage_leaves = (
            {leaf for name in source_leaves for leaf in self._homes[name]}
            if self._is_stored_by_leaf
            else None
        )
        predicate = F.when(self._leaf.isNull(), None in source_leaves).otherwise(
            self._leaf.isin(list(source_leaves - {None}))
        )
        return self._table.scan(leaves=storage_leaves).filter(predicate)
