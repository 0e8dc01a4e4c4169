"""Copy data between stored tables."""

from __future__ import annotations

import itertools
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from tablehaul.definitions import (
    LEAF_COLUMN,
    SHARD_COLUMN,
    UNPARTITIONED_LEAF,
    SequenceState,
    TableDef,
)
from tablehaul.errors import InvalidRequest, WriteConflict
from tablehaul.operators.catalog_load import load_catalog_table
from tablehaul.operators.keys import KeyViolations, broken_keys
from tablehaul.operators.load import TRUNCATE, LoadResult, load, publish, require_mode
from tablehaul.operators.sequences import merge_sequence_states
from tablehaul.operators.sql_load import load_sql_table
from tablehaul.operators.staging import StagedLoad, stage
from tablehaul.sources.external import unload
from tablehaul.sources.formats import CsvFormat, RecordFormat
from tablehaul.sources.ledger import (
    EMPTY,
    FAILED,
    SKIPPED,
    SUCCEEDED,
    Outcome,
    apportion_duration,
)
from tablehaul.sources.records import fields_from_schema, parse_records, read_records
from tablehaul.sources.sql_warehouse import SqlTable
from tablehaul.sources.stores import AnyTable
from tablehaul.sources.table import SOURCE_MARKERS, Manifest, Table

SINGLE = "single"
PARALLEL = "parallel"
EXTERNAL = "external"
BROKEN_KEY = "broken_key"
OLD_ROWS_KEPT = "old_rows_kept"
COMPRESSION_TYPES = ("gzip", "snappy", "zstd")


@dataclass(frozen=True)
class Transfer:
    """Data transfer options.

    With ``single_stream`` enabled, a replicated table or one estimated at no more than ``single_stream_rows`` rows is
    written to a single file. Setting ``compression_type`` enables ``compression``. ``validate`` compares sent and
    loaded row counts, and ``check_keys`` fails the copy if it would violate a key constraint of a stored destination.
    With ``skip_empty`` disabled, truncating a stored destination also clears tables or partitions that receive no rows.
    """

    single_stream_rows: int = 1_000_000
    compression: bool = False
    compression_type: str | None = None
    validate: bool = True
    single_stream: bool = True
    check_keys: bool = True
    skip_empty: bool = True

    def __post_init__(self) -> None:
        if self.compression_type not in (None, *COMPRESSION_TYPES):
            raise InvalidRequest(
                f"{self.compression_type!r} is not one of {', '.join(COMPRESSION_TYPES)}"
            )

    def route(self, replicated: bool, row_estimate: int | None) -> str:
        """Choose single-stream or parallel transfer. A table of unknown size may be huge, so it is treated as large."""
        is_small = row_estimate is not None and row_estimate <= self.single_stream_rows
        return SINGLE if self.single_stream and (replicated or is_small) else PARALLEL

    def codec(self, route: str) -> str:
        if not self.compression and not self.compression_type:
            return "none"
        return "snappy" if route == SINGLE else self.compression_type or "zstd"


def copy_table(
    source: AnyTable,
    destination: AnyTable,
    mode: str,
    *,
    leaves: Collection[str] | None = None,
    into: str | None = None,
    transfer: Transfer = Transfer(),
    run_stamp: str | None = None,
    leaf_by_leaf: bool = True,
) -> LoadResult:
    """Copy a table's own rows, or only the selected ``leaves``, and record each outcome in the destination's ledger.

    If the destination has matching leaf partitions or shards, rows are written directly to them without a shuffle, and
    each leaf commits or fails independently unless ``leaf_by_leaf`` is disabled. Otherwise, rows are repartitioned and
    the copy commits as a unit. External leaves are skipped. ``into`` names a single target leaf for all rows, or is
    `UNPARTITIONED_LEAF` for an unpartitioned table. Source sequences and change markers are committed with the data.
    """
    require_mode(mode)
    start_time, tree, external_leaves = time.monotonic(), source.definition.tree, []
    if tree:
        selected_leaves = (
            tree.leaves() if leaves is None else tree.leaves(*leaves) if leaves else []
        )
        external_leaves = sorted(tree.external_leaves().intersection(selected_leaves))
        leaves = [leaf for leaf in selected_leaves if leaf not in external_leaves]
    table_copy = _TableCopy(source, destination, mode, leaves, transfer)

    if tree and into is None and table_copy.has_counterparts():
        outcomes = table_copy.to_counterparts(leaf_by_leaf)
    elif (
        tree
        and into is None
        and mode == TRUNCATE
        and set(selected_leaves) != set(tree.leaves())
    ):
        raise InvalidRequest(
            f"{destination.name} lacks these leaves, so truncating would clear the rows of others"
        )
    else:
        outcomes = table_copy.as_a_whole(into)
    outcomes += [
        Outcome(
            destination.name,
            SKIPPED,
            EXTERNAL,
            source=source.leaf_name(leaf),
            leaf=leaf,
        )
        for leaf in external_leaves
    ]
    outcomes = apportion_duration(
        [replace(outcome, route=table_copy.route) for outcome in outcomes],
        time.monotonic() - start_time,
    )
    destination.warehouse.ledger.record(outcomes, run_stamp)
    return LoadResult(tuple(outcomes))


@dataclass(frozen=True)
class _TableCopy:
    source: AnyTable
    destination: AnyTable
    mode: str
    leaves: Collection[str] | None
    transfer: Transfer

    @cached_property
    def route(self) -> str:
        """The transfer route. Always parallel for partitioned or sharded destinations and tables in other systems."""
        definition = self.destination.definition
        if (
            definition.partitioning
            or definition.distribution.shards
            or not isinstance(self.destination, Table)
        ):
            return PARALLEL
        replicated = self.source.definition.distribution.replicated
        return self.transfer.route(replicated, self.source.row_estimate(self.leaves))

    def has_counterparts(self) -> bool:
        """Return whether each selected leaf has a destination leaf with the same name and partition bounds."""
        source_tree = self.source.definition.tree
        destination_tree = self.destination.definition.tree
        if (
            destination_tree is None
            or source_tree.columns != destination_tree.columns
            or not self._same_columns(source_tree.columns)
        ):
            return False
        source_bounds = source_tree.extents()
        destination_bounds = destination_tree.extents()
        return all(
            source_bounds[leaf] == destination_bounds.get(leaf) for leaf in self.leaves
        )

    def to_counterparts(self, leaf_by_leaf: bool) -> list[Outcome]:
        outcomes = self._load([LEAF_COLUMN], self.leaves, leaf_by_leaf)
        return [
            replace(outcome, source=self.source.leaf_name(outcome.leaf))
            for outcome in outcomes
        ]

    def as_a_whole(self, into: str | None) -> list[Outcome]:
        """Copy all selected rows in a single load.

        Retries are keyed by source leaf name, so the outcome is repeated for each leaf. Only the first has row counts.
        """
        summary, *retained_outcomes = (
            self._into_files(into)
            if isinstance(self.destination, Table)
            else [self._into_other_system()]
        )
        if not self.source.definition.tree:
            return [replace(summary, source=self.source.name), *retained_outcomes]
        leaf_outcomes = itertools.chain(
            [summary], itertools.repeat(replace(summary, rows_sent=0, rows_loaded=0))
        )
        return [
            replace(next(leaf_outcomes), source=self.source.leaf_name(leaf), leaf=leaf)
            for leaf in self.leaves
        ] + retained_outcomes

    def _into_other_system(self) -> Outcome:
        table = self.destination
        source_df = self.source.scan(leaves=self.leaves)
        if isinstance(table, SqlTable):
            rows_sent = (
                self.source.count() if isinstance(self.source, SqlTable) else None
            )
            row_count = load_sql_table(
                table.database, table.sql_name, source_df, self.mode, rows_sent
            )
        else:
            row_count = load_catalog_table(
                table, source_df, self.mode, self.transfer.codec(self.route)
            )
        return (
            Outcome(table.name, SUCCEEDED, None, row_count, row_count)
            if row_count
            else Outcome(table.name, SKIPPED, EMPTY)
        )

    def _into_files(self, into: str | None) -> list[Outcome]:
        """Run the load and return its overall outcome, plus one per leaf that retained old rows after a truncate."""
        outcomes = self._load([], [into] if into else None)
        primary_outcome = min(
            outcomes,
            key=lambda outcome: (FAILED, SUCCEEDED, SKIPPED).index(outcome.status),
        )
        summary = replace(
            primary_outcome,
            destination=self.destination.leaf_name(into or UNPARTITIONED_LEAF),
            leaf=None,
            rows_sent=sum(outcome.rows_sent for outcome in outcomes),
            rows_loaded=sum(outcome.rows_loaded for outcome in outcomes),
        )
        if self.mode != TRUNCATE or summary.status != SUCCEEDED:
            return [summary]
        populated_leaves = {part.leaf for part in self.destination.manifest().parts}
        retained_outcomes = (
            outcome
            for outcome in outcomes
            if outcome.status == SKIPPED and outcome.leaf in populated_leaves
        )
        return [
            summary,
            *(
                replace(
                    o, reason=OLD_ROWS_KEPT, source=self.source.name.partition(o.leaf)
                )
                for o in retained_outcomes
            ),
        ]

    def _load(
        self,
        metadata_columns: list[str],
        leaves: Collection[str] | None,
        leaf_by_leaf: bool = False,
    ) -> Sequence[Outcome]:
        definition = self.destination.manifest().definition
        source_dist = self.source.definition.distribution
        destination_dist = definition.distribution
        shard_columns = (
            [SHARD_COLUMN]
            if source_dist.shards
            and source_dist == destination_dist
            and self._same_columns(source_dist.keys)
            else []
        )
        # Read markers before the data and sequences after it, so a concurrent load cannot leave the markers ahead of
        # the copied rows or the sequences behind them.
        markers = (
            self.source.manifest().markers() if isinstance(self.source, Table) else {}
        )
        source_df = self.source.scan(
            *metadata_columns, *shard_columns, leaves=self.leaves
        )
        codec = self.transfer.codec(self.route)
        staged = stage(
            self.destination, source_df, codec=codec, single_file=self.route == SINGLE
        )

        manifest = self.destination.manifest()
        outcomes = [
            staged.verdict(leaf, self.transfer.validate)
            for leaf in leaves or staged.tallies
        ]
        failed_leaves = {
            outcome.leaf
            for outcome in outcomes
            if outcome.status == FAILED and leaf_by_leaf
        }
        try:
            if manifest.definition != definition:
                raise WriteConflict(
                    f"{self.destination.name} was redefined by another writer"
                )
            violations = self._broken_keys(
                staged,
                manifest,
                set(leaves or self.destination.leaves()),
                failed_leaves,
            )
        except BaseException:
            staged.discard()
            raise
        if violations.rows:
            staged.discard()
            error = f"{violations.rows} rows break {', '.join(violations.names)}"
            failure_fields = {
                "status": FAILED,
                "reason": BROKEN_KEY,
                "rows_loaded": 0,
                "bad_rows": violations.rows,
            }
            return [
                replace(outcome, error=error, **failure_fields) for outcome in outcomes
            ]

        copied_leaves = (
            set(markers if self.leaves is None else self.leaves) - failed_leaves
        )
        updated_markers = manifest.progress.get(SOURCE_MARKERS, {}) | {
            leaf: markers[leaf] for leaf in copied_leaves & markers.keys()
        }
        return publish(
            staged,
            self.mode,
            leaves=leaves,
            leaf_by_leaf=leaf_by_leaf,
            skip_empty=self.transfer.skip_empty,
            validate=self.transfer.validate,
            manifest=replace(
                manifest.with_progress(SOURCE_MARKERS, updated_markers),
                sequences=self._sequences(manifest),
            ),
        ).outcomes

    def _broken_keys(
        self,
        staged: StagedLoad,
        manifest: Manifest,
        target_leaves: set[str],
        failed_leaves: set[str],
    ) -> KeyViolations:
        """Check key constraints against the expected post-commit state, where ``failed_leaves`` keep their old rows."""
        incoming_parts = staged.parts(staged.tallies.keys() - failed_leaves)
        has_keys = manifest.definition.unique_keys or manifest.definition.foreign_keys
        if not has_keys or not self.transfer.check_keys or not incoming_parts:
            return KeyViolations(0, [])
        replaced_leaves = (
            {part.leaf for part in incoming_parts}
            if self.transfer.skip_empty
            else target_leaves - failed_leaves
        )
        retained_parts = [
            part
            for part in manifest.parts
            if self.mode != TRUNCATE or part.leaf not in replaced_leaves
        ]
        return broken_keys(
            self.destination,
            *map(self.destination.read_parts, (incoming_parts, retained_parts)),
        )

    def _sequences(self, manifest: Manifest) -> dict[str, SequenceState]:
        column_mapping = dict(
            zip(self.source.definition.names, manifest.definition.names, strict=True)
        )
        source_sequences = {
            column_mapping.get(name, name): state
            for name, state in self.source.sequences().items()
        }
        return manifest.sequences | {
            name: merge_sequence_states(manifest.sequences.get(name), s)
            for name, s in source_sequences.items()
        }

    def _same_columns(self, names: Sequence[str]) -> bool:
        def get_positions_and_types(definition: TableDef) -> list:
            return [
                (definition.names.index(name), definition.schema[name].dataType)
                for name in names
            ]

        return get_positions_and_types(
            self.source.definition
        ) == get_positions_and_types(self.destination.definition)


def copy_through_files(
    df: DataFrame,
    folder: str,
    destination: Table,
    mode: str,
    file_format: RecordFormat = CsvFormat(),
    compression: str | None = None,
    apart_by: Sequence[str] = (),
) -> LoadResult:
    """Unload a DataFrame to a new folder, then load only those files into the destination using its column types."""
    unload_result = unload(
        df, folder, file_format, apart_by=apart_by, compression=compression
    )
    records_df = read_records(destination.spark, [folder], file_format)
    parsed_df = parse_records(
        records_df, file_format, fields_from_schema(destination.definition.schema)
    )
    return load(destination, parsed_df, mode, rows_read=unload_result.rows)
