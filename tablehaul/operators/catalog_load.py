"""Validated loads into Spark session catalog tables.

Rows are written once to a staging folder that no table references, and counted there. Truncate mode then points the
table, or each partition that received rows, at its new location. Append mode moves the files into the existing
locations, as Spark's writer does on commit. In both modes, readers see only validated rows and no second copy is kept.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest, LoadFailed
from tablehaul.faults import fault, flag_errors, require_valid_rows
from tablehaul.functions.columns import column, quoted, sql_string_literal
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.load import TRUNCATE, require_mode
from tablehaul.partitioning import MAX_LEAVES
from tablehaul.scale.concurrency import CATALOG_JOBS, run_concurrently
from tablehaul.sources.frames import collect_at_most
from tablehaul.sources.session_catalog import CatalogTable

_FORMATS = ("parquet", "orc")


class _StagedPartition(NamedTuple):
    """A folder of staged rows. ``partition`` is its SQL PARTITION clause, or empty for an unpartitioned table."""

    partition: str
    folder: str
    rows: int


def load_catalog_table(
    table: CatalogTable, df: DataFrame, mode: str, codec: str | None = None
) -> int:
    """Load a DataFrame into a Parquet or ORC table, matching columns by position, and return the row count.

    Truncate mode atomically replaces an unpartitioned table, or each individual partition that receives rows. Empty
    input truncates nothing. Replaced files stay on disk because active readers may still need them.
    """
    require_mode(mode)
    if table.provider not in _FORMATS:
        raise InvalidRequest(f"{table.name} is not stored as {' or '.join(_FORMATS)}")
    # The catalog would store an empty partition value as null.
    error_checks = [
        fault(column(name).cast("string") == "", "does_not_fit", name)
        for name in table.partition_columns
    ]
    validated_df = require_valid_rows(
        flag_errors(conform_to_schema(df, table.definition), *error_checks)
    )
    observation = Observation()
    staging_folder = table.new_folder()
    try:
        _write_staging_files(
            table,
            validated_df.observe(observation, F.count("*").alias("rows")),
            staging_folder.path,
            codec,
        )
        rows_sent = observation.get["rows"]
        written = _count_staged_rows(table, staging_folder.path)
        if rows_sent != (rows_loaded := sum(part.rows for part in written)):
            raise LoadFailed(
                f"{table.name}: {rows_sent} rows sent, but {rows_loaded} loaded"
            )
    except BaseException:
        staging_folder.remove()
        raise

    existing_partitions = table.partitions()
    depth = len(table.partition_columns)
    new_partitions = {
        part
        for part in written
        if depth
        and "/".join(part.folder.split("/")[-depth:]) not in existing_partitions
    }
    try:
        (_set_locations if mode == TRUNCATE else _move_staged_files)(
            table, [part for part in written if part not in new_partitions]
        )
        if new_partitions:
            partition_clauses = " ".join(
                f"{part.partition} LOCATION {sql_string_literal(part.folder)}"
                for part in new_partitions
            )
            table.spark.sql(f"ALTER TABLE {table.sql_name} ADD {partition_clauses}")
    finally:
        table.spark.catalog.refreshTable(table.sql_name)
    if not written:
        staging_folder.remove()
    return rows_sent


def _write_staging_files(
    table: CatalogTable, df: DataFrame, staging_path: str, codec: str | None
) -> None:
    writer = (
        df.write.format(table.provider)
        .partitionBy(*table.partition_columns)
        .option("path", staging_path)
    )
    writer = writer.option("compression", codec) if codec else writer
    bucket_spec = table.definition.distribution
    if not bucket_spec.shards:
        writer.save()
        return
    # Spark only supports bucketed writes to a table. The staging table is external, so dropping it keeps the files.
    staging_table = CatalogTable(
        table.warehouse, table.name.parent.child(f"staging_{uuid.uuid4().hex}")
    ).sql_name
    writer.bucketBy(bucket_spec.shards, *bucket_spec.keys).saveAsTable(staging_table)
    table.spark.sql(f"DROP TABLE {staging_table}")


def _count_staged_rows(
    table: CatalogTable, staging_path: str
) -> list[_StagedPartition]:
    partition_keys = table.partition_columns
    staged_df = (
        table.spark.read.format(table.provider)
        .schema(table.definition.schema)
        .load(staging_path)
    )
    by_partition = staged_df.groupBy(
        *(column(key).cast("string") for key in partition_keys)
    )
    counts_df = by_partition.agg(F.min("_metadata.file_path"), F.count("*"))
    written = []
    for *values, path, count in collect_at_most(counts_df, MAX_LEAVES, "partitions"):
        assignments = (
            f"{quoted(k)} = {'NULL' if v is None else sql_string_literal(v)}"
            for k, v in zip(partition_keys, values, strict=True)
        )
        if count:
            partition_clause = (
                f"PARTITION ({', '.join(assignments)})" if partition_keys else ""
            )
            written.append(
                _StagedPartition(
                    partition_clause, unquote(path.rpartition("/")[0]), count
                )
            )
    return written


def _set_locations(table: CatalogTable, written: list[_StagedPartition]) -> None:
    statements = (
        f"ALTER TABLE {table.sql_name} {p.partition} SET LOCATION {sql_string_literal(p.folder)}"
        for p in written
    )
    run_concurrently(table.spark, table.spark.sql, statements, CATALOG_JOBS)


def _move_staged_files(table: CatalogTable, written: list[_StagedPartition]) -> None:
    """Move staged files to their table or partition locations, rolling back completed moves on failure."""
    files, moved_files = table.warehouse.files, []

    def move_partition_files(part: _StagedPartition) -> None:
        target_path = table.location(part.partition)
        for name in files.children(part.folder):
            if name.startswith("part-"):
                files.move(f"{part.folder}/{name}", f"{target_path}/{name}")
                moved_files.append((f"{target_path}/{name}", f"{part.folder}/{name}"))

    try:
        run_concurrently(table.spark, move_partition_files, written, CATALOG_JOBS)
    except BaseException:
        for path, original_path in moved_files:
            files.move(path, original_path)
        raise
