"""Load data into a SQL database with row count validation.

Rows are written in parallel to a staging table and counted by the database. Only after validation are they moved to
the target table in a single transaction, so the table keeps its definition and a failed load leaves existing rows
intact. A task retried after executor loss may insert duplicates; the count check detects this and the write is retried.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tablehaul.definitions import TableDef
from tablehaul.errors import LoadFailed
from tablehaul.faults import fault, flag_errors, require_valid_rows
from tablehaul.functions.columns import column
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.load import TRUNCATE, require_mode
from tablehaul.sources.jdbc import Database, shard_predicate

MAX_ATTEMPTS = 3

# JDBC's calendar omits the Gregorian cutover days and would silently shift these dates to 1582-10-15.
_GREGORIAN_CUTOVER_GAP = ("1582-10-05", "1582-10-14")


def load_sql_table(
    database: Database,
    table: str,
    df: DataFrame,
    mode: str,
    expected_count: int | None = None,
) -> int:
    """Load rows into an existing table by column position and return the row count. Empty input never truncates.

    ``expected_count`` is the row count reported by the source; providing it avoids an extra pass over the data.
    """
    require_mode(mode)
    expected_count = df.count() if expected_count is None else expected_count
    if not expected_count:
        return 0
    conformed_df = _conform_to_sql_table(df, database, table)
    with _staging_table(database, table) as staging_table:
        for _ in range(MAX_ATTEMPTS):
            database.append(conformed_df, staging_table)
            loaded_count = database.count(staging_table)
            if loaded_count == expected_count:
                _load_from_staging(database, staging_table, table, mode)
                return expected_count
            database.execute(f"DELETE FROM {staging_table}")
    raise LoadFailed(f"{table}: {expected_count} rows sent, but {loaded_count} loaded")


def copy_sql_table(
    source: Database,
    source_table: str,
    destination: Database,
    table: str,
    mode: str,
    shard_column: str,
) -> int:
    """Like `load_sql_table`, but read from another database with one task per shard, retrying only mismatched shards."""
    require_mode(mode)
    source_counts = source.shard_counts(source_table, shard_column)
    if not source_counts:
        return 0
    pending_shards = list(source_counts)
    with _staging_table(destination, table) as staging_table:
        for _ in range(MAX_ATTEMPTS):
            source_df = source.read_shards(source_table, shard_column, pending_shards)
            conformed_df = _conform_to_sql_table(source_df, destination, table)
            destination.append(conformed_df, staging_table)
            dst_shard_column = conformed_df.columns[
                source_df.columns.index(shard_column)
            ]
            loaded_counts = destination.shard_counts(staging_table, dst_shard_column)
            pending_shards = [
                shard
                for shard, count in source_counts.items()
                if loaded_counts.get(shard) != count
            ]
            if not pending_shards:
                _load_from_staging(destination, staging_table, table, mode)
                return sum(source_counts.values())
            destination.execute(
                *(
                    f"DELETE FROM {staging_table} WHERE {shard_predicate(dst_shard_column, shard)}"
                    for shard in pending_shards
                )
            )
    raise LoadFailed(
        f"{table}: rows sent and rows loaded disagree in shards {pending_shards}"
    )


def _conform_to_sql_table(df: DataFrame, database: Database, table: str) -> DataFrame:
    conformed_df = conform_to_schema(df, TableDef.of(database.read(table).schema))
    date_columns = (
        name
        for name, dtype in conformed_df.dtypes
        if dtype in ("date", "timestamp", "timestamp_ntz")
    )
    date_checks = (
        fault(
            column(name).cast("date").between(*_GREGORIAN_CUTOVER_GAP),
            "does_not_fit",
            name,
        )
        for name in date_columns
    )
    return require_valid_rows(flag_errors(conformed_df, *date_checks))


@contextmanager
def _staging_table(database: Database, table: str) -> Iterator[str]:
    staging_table = f"staging_{uuid.uuid4().hex}"
    database.create_like(staging_table, table)
    try:
        yield staging_table
    finally:
        database.execute(f"DROP TABLE {staging_table}")


def _load_from_staging(
    database: Database, staging_table: str, table: str, mode: str
) -> None:
    delete_statements = [f"DELETE FROM {table}"] if mode == TRUNCATE else []
    database.execute(
        *delete_statements, f"INSERT INTO {table} SELECT * FROM {staging_table}"
    )
