"""The staging phase of a load: write rows to a location invisible to readers and verify the row counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablehaul.definitions import (
    ERROR_COLUMN,
    LEAF_COLUMN,
    RAW_COLUMN,
    SHARD_COLUMN,
    UNPARTITIONED_LEAF,
    TableDef,
)
from tablehaul.errors import InvalidRequest
from tablehaul.faults import fault, flag_errors, preserve_raw_record
from tablehaul.functions.columns import column, type_to_sql
from tablehaul.operators.conform import conform_to_schema, with_generated_columns
from tablehaul.operators.layout import arrange_for_write, get_routing_columns
from tablehaul.operators.rules import flag_rule_violations
from tablehaul.partitioning import MAX_LEAVES
from tablehaul.sources.filesystem import OwnedFolder
from tablehaul.sources.frames import collect_at_most
from tablehaul.sources.ledger import EMPTY, FAILED, SKIPPED, SUCCEEDED, Outcome
from tablehaul.sources.table import (
    FAULT_FIELD,
    LOAD_FOLDER_PREFIX,
    Manifest,
    Part,
    Table,
)
from tablehaul.storage import get_storage_codec

# Placeholder leaf name for quarantined rows and rows that match no partition.
ERRORS = "_errors"

REFUSED = "refused"
COUNT_MISMATCH = "count_mismatch"


@dataclass(frozen=True)
class LeafCounts:
    """Counts of rows sent to a leaf and read back from its folder, with a sample error if any row is invalid."""

    sent: int = 0
    loaded: int = 0
    fault: str | None = None
    folder: str | None = None


@dataclass(frozen=True)
class StagedLoad:
    table: Table
    tallies: Mapping[str, LeafCounts]
    # SQL type of the raw records, if invalid rows are quarantined.
    raw_type: str | None = None
    # Set only in the process that wrote the rows.
    written_to: OwnedFolder | None = None

    @property
    def rows_written(self) -> int:
        return sum(counts.loaded for counts in self.tallies.values())

    @property
    def rows_rejected(self) -> int:
        return self.tallies.get(ERRORS, LeafCounts()).loaded

    def verdict(self, leaf: str, validate: bool = True) -> Outcome:
        """Return the validation outcome that determines whether a leaf can be committed."""
        counts = self.tallies.get(leaf, LeafCounts())
        name = self.table.name if leaf == ERRORS else self.table.leaf_name(leaf)
        base_outcome = Outcome(name, FAILED, leaf=leaf, rows_sent=counts.sent)
        if not counts.sent and not counts.loaded:
            return replace(base_outcome, status=SKIPPED, reason=EMPTY)
        if counts.fault:
            return replace(
                base_outcome, reason=REFUSED, error=f"a row was refused: {counts.fault}"
            )
        if validate and counts.sent != counts.loaded:
            return replace(
                base_outcome,
                reason=COUNT_MISMATCH,
                error=f"{counts.sent} rows sent, but {counts.loaded} loaded",
            )
        return replace(base_outcome, status=SUCCEEDED, rows_loaded=counts.loaded)

    def parts(self, leaves: Collection[str] | None = None) -> list[Part]:
        selected_leaves = set(self.tallies if leaves is None else leaves) - {ERRORS}
        return [
            Part(leaf, c.folder, c.loaded)
            for leaf, c in self.tallies.items()
            if leaf in selected_leaves and c.loaded
        ]

    def rows(self) -> DataFrame:
        return self.table.read_parts(self.parts())

    def errors(self) -> DataFrame:
        return self.table.read_errors(self.raw_type, self._error_folders())

    def _error_folders(self) -> tuple[str, ...]:
        return (self.tallies[ERRORS].folder,) if self.rows_rejected else ()

    def with_errors(self, manifest: Manifest) -> Manifest:
        """Return the manifest with the quarantined rows added to the table's error table."""
        if self.raw_type is None:
            return manifest
        folders = manifest.error_folders.get(self.raw_type, ()) + self._error_folders()
        return replace(
            manifest, error_folders={**manifest.error_folders, self.raw_type: folders}
        )

    def discard(self, keep: Collection[str] = ()) -> None:
        """Delete the files staged by this process, except those of the leaves in ``keep``."""
        if self.written_to is None:
            return
        to_discard = [
            counts
            for leaf, counts in self.tallies.items()
            if leaf not in keep or not counts.loaded
        ]
        if len(to_discard) == len(self.tallies):
            self.written_to.remove()
            return
        for counts in to_discard:
            if counts.folder:
                self.written_to.remove(counts.folder.rpartition("/")[2])


def stage(
    table: Table,
    rows: DataFrame,
    *,
    quarantine: bool = False,
    sent: Mapping[str, int] | None = None,
    codec: str | None = None,
    single_file: bool = False,
    folder: OwnedFolder | None = None,
) -> StagedLoad:
    """Conform, validate, partition and write rows in one pass, then count the rows in the written files.

    Columns are matched by position. Existing `LEAF_COLUMN` and `SHARD_COLUMN` assignments are preserved. With
    ``quarantine``, invalid rows are quarantined; otherwise they fail their leaf. ``sent`` is the source's row count
    per leaf, if available. ``codec`` applies unless the table's storage options override it. Callers that need to know
    the ``folder`` in advance can get one from `new_load_folder`.
    """
    definition = table.definition
    if not definition.stores_rows:
        raise InvalidRequest(f"{table.name} stores no rows")
    newly_routed = (
        definition.partitioning is not None and LEAF_COLUMN not in rows.columns
    )
    output_df, row_counts = arrange_for_write(
        _assign_leaves(rows, definition, quarantine), definition, newly_routed
    )
    if single_file:
        # Unlike coalesce(1), repartition(1) keeps the upstream scan, casts and validation parallel.
        sort_columns = [column(name).asc_nulls_last() for name in definition.cluster_by]
        output_df = (
            output_df.repartition(1).sortWithinPartitions(*sort_columns)
            if sort_columns
            else output_df.repartition(1)
        )
    if sent is None and row_counts:
        sent = row_counts.by_leaf

    # Fall back to counting rows in the write stage, where retried tasks are only counted once.
    observation = Observation()
    if sent is None:
        is_rejected = F.col(LEAF_COLUMN) == ERRORS if quarantine else F.lit(False)
        output_df = output_df.observe(
            observation,
            F.count_if(~is_rejected).alias(UNPARTITIONED_LEAF),
            F.count_if(is_rejected).alias(ERRORS),
        )

    folder = folder or new_load_folder(table)
    path = (
        folder.path
        if LEAF_COLUMN in output_df.columns
        else f"{folder.path}/{LEAF_COLUMN}={UNPARTITIONED_LEAF}"
    )
    codec = get_storage_codec(definition.storage) or codec
    try:
        output_df.write.parquet(
            path, partitionBy=get_routing_columns(output_df), compression=codec
        )
        sent = observation.get if sent is None else sent
        leaf_counts = verify_staged_counts(
            table,
            folder.path,
            sent,
            find_faults=ERROR_COLUMN in output_df.columns and not quarantine,
        )
    except BaseException:
        folder.remove()
        raise
    return StagedLoad(
        table,
        leaf_counts,
        type_to_sql(output_df.schema[RAW_COLUMN].dataType) if quarantine else None,
        folder,
    )


def new_load_folder(table: Table) -> OwnedFolder:
    return OwnedFolder(table.warehouse.files, table.data_folder, LOAD_FOLDER_PREFIX)


def _assign_leaves(
    rows: DataFrame, definition: TableDef, quarantine: bool
) -> DataFrame:
    if LEAF_COLUMN in rows.columns and definition.partitioning is None:
        raise InvalidRequest(
            "the rows name their leaf, but the table is not partitioned"
        )
    if SHARD_COLUMN in rows.columns and not definition.distribution.shards:
        raise InvalidRequest(
            "the rows name their shard, but the table is not stored by shard"
        )

    rows = conform_to_schema(
        preserve_raw_record(rows) if quarantine else rows.drop(RAW_COLUMN), definition
    )
    rows = flag_rule_violations(with_generated_columns(rows, definition), definition)
    if definition.partitioning is not None:
        rows = (
            rows
            if LEAF_COLUMN in rows.columns
            else rows.withColumn(LEAF_COLUMN, definition.leaf())
        )
        if rows.schema[LEAF_COLUMN].nullable:
            rows = flag_errors(
                rows, fault(F.col(LEAF_COLUMN).isNull(), "no_partition")
            ).fillna({LEAF_COLUMN: ERRORS})
    if not quarantine:
        return rows

    rows = (
        rows
        if ERROR_COLUMN in rows.columns
        else rows.withColumn(ERROR_COLUMN, F.lit(None).cast(FAULT_FIELD.dataType))
    )
    has_error = F.col(ERROR_COLUMN).isNotNull()
    leaf = (
        F.col(LEAF_COLUMN) if LEAF_COLUMN in rows.columns else F.lit(UNPARTITIONED_LEAF)
    )
    return rows.withColumns(
        {
            LEAF_COLUMN: F.when(has_error, ERRORS).otherwise(leaf),
            RAW_COLUMN: F.when(has_error, F.col(RAW_COLUMN)),
        }
    )


def verify_staged_counts(
    table: Table, folder: str, sent: Mapping[str, int], find_faults: bool = True
) -> dict[str, LeafCounts]:
    """Count the staged rows in each leaf and pair the result with the source's row count."""
    schema = StructType([FAULT_FIELD, StructField(LEAF_COLUMN, StringType())])
    staged_df = table.spark.read.schema(schema).parquet(folder)
    loaded_counts, errors_by_leaf = Counter(), {}
    for leaf, error, count in (
        staged_df.groupBy(
            LEAF_COLUMN, F.col(ERROR_COLUMN) if find_faults else F.lit(None)
        )
        .count()
        .collect()
    ):
        loaded_counts[leaf] += count
        if error:
            errors_by_leaf[leaf] = " ".join(filter(None, error))

    folder_names = (
        name
        for name in table.warehouse.files.children(folder)
        if name.startswith(f"{LEAF_COLUMN}=")
    )
    leaf_folders = {
        unquote(name.partition("=")[2]): f"{folder}/{name}" for name in folder_names
    }
    return {
        leaf: LeafCounts(
            sent.get(leaf, 0),
            loaded_counts[leaf],
            errors_by_leaf.get(leaf),
            leaf_folders.get(leaf),
        )
        for leaf in sorted(Counter(sent) + loaded_counts)
    }


def count_by_leaf(rows: DataFrame, definition: TableDef) -> dict[str, int]:
    """Return the source row count per leaf, reading only the partition columns."""
    counts_df = rows.groupBy(F.coalesce(definition.leaf(), F.lit(ERRORS))).count()
    return dict(collect_at_most(counts_df, MAX_LEAVES, "leaves"))
