"""Micro-batch sinks to pass to `tablehaul.streaming.batches.start`.

Running aggregates are stored in regular tables rather than in Spark's state store. They can be queried at any time,
and there is no watermark, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import RejectLimit, TableDef
from tablehaul.functions.digests import digest_to_longs, longs_to_digest
from tablehaul.operators.ingest import (
    select_table_columns,
    validate_files,
    reject_limit_status,
)
from tablehaul.operators.verify import checksums
from tablehaul.partitioning import PartitionByValue
from tablehaul.plans.catalog import NAME
from tablehaul.plans.history import STATUS_SCHEMA, latest_status
from tablehaul.scale.scratch import temporary_steps
from tablehaul.sources.formats import RecordFormat
from tablehaul.sources.records import Field, parse_records, split_files
from tablehaul.sources.table import Table
from tablehaul.streaming.batches import MicroBatch


@dataclass(frozen=True)
class AppendSink:
    """Append incoming rows to a table. Each batch's written row count is verified and recorded in the ledger."""

    table: Table

    def __call__(self, batch: MicroBatch) -> None:
        batch.append(self.table, batch.rows)


@dataclass(frozen=True)
class FileLoadSink:
    """Load incoming files, applying the reject limit to each file separately.

    Malformed records go to the table's error table. ``file_log`` gets one row per file with its ID, ``record_count``,
    ``rejects`` and ``status``.
    """

    table: Table
    file_log: Table
    file_format: RecordFormat
    fields: Sequence[Field]
    limit: RejectLimit
    file_id: str = "file_id"

    @temporary_steps()
    def __call__(self, batch: MicroBatch) -> None:
        records_df = split_files(batch.rows, self.file_format, keep_empty=True)
        parsed_df = parse_records(records_df, self.file_format, self.fields)
        validated = validate_files(
            parsed_df, [self.file_id], reject_limit_status(self.limit)
        )
        batch.append(
            self.table,
            select_table_columns(validated.records, self.table),
            quarantine=True,
        )
        batch.append(self.file_log, validated.files)


@dataclass(frozen=True)
class RunningChecksumSink:
    """Maintain a running ``row_count``, additional ``sums`` and a ``checksum`` of each row's ``line`` per group.

    All three aggregates are mergeable, so each batch updates the stored totals without rescanning earlier rows.
    """

    totals: Table
    groups: Mapping[str, Column]
    line: Column
    sums: Mapping[str, Column] = field(default_factory=dict)

    def __call__(self, batch: MicroBatch) -> None:
        groups, sums = (
            [expr.alias(name) for name, expr in exprs.items()]
            for exprs in (self.groups, self.sums)
        )
        batch_totals_df = checksums(batch.rows, self.line, groups, *sums)
        batch.update(
            self.totals,
            lambda existing_df: self._combine(batch_totals_df.unionByName(existing_df)),
            batch.rows.select(*groups),
        )

    def _combine(self, parts: DataFrame) -> DataFrame:
        checksum = longs_to_digest(*map(F.bit_xor, digest_to_longs(F.col("checksum"))))
        sums = (F.sum(name).alias(name) for name in ("row_count", *self.sums))
        return parts.groupBy(*self.groups).agg(*sums, checksum.alias("checksum"))


@dataclass(frozen=True)
class LatestStatusSink:
    """Upsert incoming log entries into a table of each relation's latest status."""

    statuses: Table

    @staticmethod
    def definition(parts: int) -> TableDef:
        """Define a status table hashed by name into ``parts`` partitions. A batch rewrites only the affected ones."""
        return TableDef.of(
            STATUS_SCHEMA,
            partitioning=PartitionByValue(
                f"pmod(xxhash64({', '.join(NAME)}), {parts})"
            ),
        )

    def __call__(self, batch: MicroBatch) -> None:
        batch.update(
            self.statuses,
            lambda existing_df: latest_status(batch.rows, existing_df),
            batch.rows,
        )
