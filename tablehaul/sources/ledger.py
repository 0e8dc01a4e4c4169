"""Audit log of the outcome of every table and leaf partition load requested for a warehouse."""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.names import TableName
from tablehaul.sources.filesystem import FileSystem
from tablehaul.sources.frames import collect_at_most, create_local_df

log = logging.getLogger(__name__)

SUCCEEDED, SKIPPED, FAILED = STATUSES = ("succeeded", "skipped", "failed")

# Reasons for skipping a table that already exists at the destination, in increasing order of precedence.
EXISTS, ROOT_EXISTS, HALF_BUILT_LEAF = EXISTING_REASONS = (
    "exists",
    "root_exists",
    "half_built_leaf",
)
EMPTY = "empty"

# A migration tracks its tables by name. Larger catalogs are planned with `tablehaul.plans` and migrated in batches.
MAX_TABLES = 1_000_000

LEDGER_SCHEMA = (
    "entry_id bigint, run_stamp string, logged_at timestamp_ntz, db_name string, schema_name string, "
    "rel_name string, dest_name string, status string, reason string, route string, rows_sent bigint, "
    "rows_loaded bigint, elapsed_s double, error_text string"
)


@dataclass(frozen=True)
class Outcome:
    """Load result for one table or leaf partition. ``source`` is None if the rows did not come from a named table."""

    destination: TableName
    status: str
    reason: str | None = None
    rows_sent: int = 0
    rows_loaded: int = 0
    error: str | None = None
    source: TableName | None = None
    leaf: str | None = None
    route: str | None = None
    elapsed_s: float | None = None
    # Number of rows that would have violated a key constraint, if that is why the load failed.
    bad_rows: int = 0


def apportion_duration(outcomes: Sequence[Outcome], seconds: float) -> list[Outcome]:
    """Split a load's duration across its leaf partitions in proportion to the rows sent."""
    total_rows = sum(outcome.rows_sent for outcome in outcomes)
    return [
        replace(
            outcome,
            elapsed_s=seconds * outcome.rows_sent / total_rows if total_rows else None,
        )
        for outcome in outcomes
    ]


def new_run_stamp() -> str:
    return dt.datetime.now(dt.UTC).strftime("%Y%m%d%H%M%S")


class Ledger:
    """An append-only directory of JSON Lines files. The reports in `tablehaul.plans.history` query its `entries`."""

    def __init__(self, spark: SparkSession, fs: FileSystem, root: str):
        self._spark = spark
        self._files = fs
        self._root = root
        self.folder = f"{root}/ledger"

    def record(self, outcomes: Sequence[Outcome], run_stamp: str | None = None) -> None:
        """Append outcomes to the ledger. Write errors are only logged, so a committed load is not reported as failed."""
        if not outcomes:
            return
        first_id, run_stamp = time.time_ns(), run_stamp or new_run_stamp()
        lines = (
            json.dumps(_build_entry(outcome, first_id + n, run_stamp)) + "\n"
            for n, outcome in enumerate(outcomes)
        )
        try:
            self._files.publish(
                f"{self.folder}/{run_stamp}-{uuid.uuid4().hex}.json", "".join(lines)
            )
        except (OSError, Py4JJavaError):
            log.exception(
                "the ledger %s could not be written; it lacks %s", self.folder, outcomes
            )

    def write_lists(self, outcomes: Sequence[Outcome], run_stamp: str) -> str:
        """Write a run's result lists to a new directory and return its path.

        Each status gets a file of source table names. Failed tables are also listed with their errors, and tables that
        already existed with their skip reason and destination.
        """
        folder = f"{self._root}/runs/{run_stamp}-{uuid.uuid4().hex[:8]}"
        lines_by_file = defaultdict(list, {f"{status}.txt": [] for status in STATUSES})
        for outcome in outcomes:
            table_name = outcome.source or outcome.destination
            lines_by_file[f"{outcome.status}.txt"].append(f"{table_name}\n")
            if outcome.status == FAILED:
                lines_by_file["errors.tsv"].append(f"{table_name}\t{outcome.error}\n")
            elif outcome.reason in EXISTING_REASONS:
                lines_by_file["existing.tsv"].append(
                    f"{outcome.reason}\t{table_name}\t{outcome.destination}\n"
                )
        for file_name, lines in lines_by_file.items():
            self._files.publish(f"{folder}/{file_name}", "".join(lines))
        return folder

    def entries(self) -> DataFrame:
        if not self._files.exists(self.folder):
            return create_local_df(self._spark, [], LEDGER_SCHEMA)
        return self._spark.read.schema(LEDGER_SCHEMA).json(self.folder)

    def succeeded_since(self, run_stamp: str) -> list[TableName]:
        """Return the source tables copied successfully by the given run or a later one, including interrupted runs."""
        succeeded_df = self.entries().filter(
            (F.col("run_stamp") >= run_stamp) & (F.col("status") == SUCCEEDED)
        )
        tables_df = succeeded_df.select("db_name", "schema_name", "rel_name").distinct()
        return [
            TableName(*row)
            for row in collect_at_most(tables_df, MAX_TABLES, "copied tables")
        ]


def _build_entry(outcome: Outcome, entry_id: int, run_stamp: str) -> dict[str, object]:
    source = outcome.source or outcome.destination
    return {
        "entry_id": entry_id,
        "run_stamp": run_stamp,
        "logged_at": dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(),
        "db_name": source.database,
        "schema_name": source.schema,
        "rel_name": source.table,
        "dest_name": str(outcome.destination),
        "status": outcome.status,
        "reason": outcome.reason,
        "route": outcome.route,
        "rows_sent": outcome.rows_sent,
        "rows_loaded": outcome.rows_loaded,
        "elapsed_s": outcome.elapsed_s,
        "error_text": outcome.error,
    }
