"""Load parsed records with an error table, a reject limit, or per-file validation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import ERROR_COLUMN, RESERVED_COLUMNS, RejectLimit, TableDef
from tablehaul.functions.columns import columns, first_matching_label
from tablehaul.operators.load import APPEND, LoadResult, load, publish
from tablehaul.operators.staging import ERRORS, stage
from tablehaul.scale.scratch import materialize, materialize_and_test, temporary_steps
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.external import read_external
from tablehaul.sources.frames import union_all
from tablehaul.sources.ledger import FAILED, SKIPPED, SUCCEEDED, Outcome
from tablehaul.sources.records import RECORD_NO
from tablehaul.sources.table import Table

FAILED_TRANSFER_STATUSES = ("broken", "count_mismatch")


def select_table_columns(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and any reserved columns by name, dropping other file metadata."""
    return parsed_df.select(
        *columns(table.definition.names),
        *(c for c in parsed_df.columns if c in RESERVED_COLUMNS),
    )


def load_records(table: Table, parsed_df: DataFrame, mode: str = APPEND) -> LoadResult:
    """Load valid records and quarantine the rest in the error table. Each file is parsed once."""
    return load(table, select_table_columns(parsed_df, table), mode, quarantine=True)


class RejectLimitResult(NamedTuple):
    """A load result, with ``record_count``, ``rejects`` and ``exceeded`` for each non-empty group in ``tallies``."""

    result: LoadResult
    tallies: DataFrame


def load_with_reject_limit(
    table: Table,
    parsed_df: DataFrame,
    limit: RejectLimit,
    per: Sequence[str] = (),
    mode: str = APPEND,
) -> RejectLimitResult:
    """Load like `load_records`, but commit only the error table if any group exceeds the reject limit.

    ``per`` lists the file metadata columns to group by, such as the source segment. The table must also store them.
    """
    staged = stage(table, select_table_columns(parsed_df, table), quarantine=True)
    records_df = union_all(
        [staged.rows().select(*per), staged.errors().select(*per, "reason")]
    )
    record_count = F.count("*")
    reject_count = F.count("reason")
    counts_df = records_df.groupBy(*per).agg(
        record_count.alias("record_count"),
        reject_count.alias("rejects"),
        limit.exceeded(reject_count, record_count).alias("exceeded"),
    )
    counts_df, exceeded = materialize_and_test(counts_df, F.col("exceeded"))
    if exceeded:
        table.commit(staged.with_errors(table.manifest()))
        staged.discard(keep={ERRORS})
        error = f"more than {limit.amount} {limit.unit} were rejected"
        result = LoadResult(
            (Outcome(table.name, FAILED, "reject_limit", error=error),),
            staged.rows_rejected,
        )
    else:
        result = publish(staged, mode)
    table.warehouse.ledger.record(result.outcomes)
    return RejectLimitResult(result, counts_df)


@temporary_steps()
def load_external(table: Table, feed: TableDef, mode: str = APPEND) -> LoadResult:
    """Load an external table using its declared reject limit. Without a limit, any malformed record fails the load."""
    rows = read_external(table.spark, feed, keep_faults=True)
    limit = feed.external.reject_limit
    if limit is None:
        return load(table, select_table_columns(rows, table), mode)
    return load_with_reject_limit(table, rows, limit, mode=mode).result.or_raise()


def summarize_files(
    parsed_df: DataFrame, file_columns: Sequence[str], status: Column
) -> DataFrame:
    """Return one row per file with ``record_count``, ``rejects`` and a ``status`` derived from them.

    Empty files are included only if they were split with ``keep_empty``.
    """
    counts = F.count(RECORD_NO).alias("record_count"), F.count(ERROR_COLUMN).alias(
        "rejects"
    )
    return parsed_df.groupBy(*file_columns).agg(*counts).withColumn("status", status)


def transfer_status() -> Column:
    """Derive a transfer's status from its record counts and the source row count in ``rows_sent``."""
    rows_sent = F.col("rows_sent")
    cases = {
        "broken": F.col("rejects") > 0,
        "unverified": rows_sent.isNull(),
        "count_mismatch": rows_sent != F.col("record_count"),
    }
    return first_matching_label(cases, "ok")


def reject_limit_status(limit: RejectLimit) -> Column:
    """Derive a file's status by applying the reject limit to each file separately."""
    record_count = F.col("record_count")
    return first_matching_label(
        {
            FAILED: limit.exceeded(F.col("rejects"), record_count),
            SKIPPED: record_count == 0,
        },
        SUCCEEDED,
    )


class ValidatedFiles(NamedTuple):
    records: DataFrame
    files: DataFrame


def validate_files(
    parsed_df: DataFrame,
    file_columns: Sequence[str],
    status: Column,
    failed_statuses: Sequence[str] = (FAILED,),
) -> ValidatedFiles:
    """Summarize each file and drop the valid records of files whose status is in ``failed_statuses``.

    All malformed records are retained for the error table. The first of ``file_columns`` identifies a file. Only the
    file summaries are materialized, so the records are written once, by the load.
    """
    files_df = materialize(summarize_files(parsed_df, file_columns, status))
    failed_files_df = files_df.filter(F.col("status").isin(*failed_statuses)).select(
        file_columns[0], F.lit(True).alias("_failed")
    )
    is_loadable = F.col(RECORD_NO).isNotNull() & F.col("_failed").isNull()
    records_df = lookup_join(parsed_df, failed_files_df, file_columns[:1]).filter(
        is_loadable | F.col(ERROR_COLUMN).isNotNull()
    )
    return ValidatedFiles(records_df.drop("_failed"), files_df)
