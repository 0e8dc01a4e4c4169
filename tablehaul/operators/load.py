"""Write-audit-publish loads: rows become visible only after they are written and their counts are verified."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablehaul.definitions import UNPARTITIONED_LEAF
from tablehaul.errors import InvalidRequest, LoadFailed, WriteConflict
from tablehaul.operators.staging import ERRORS, REFUSED, StagedLoad, stage
from tablehaul.sources.ledger import (
    FAILED,
    SKIPPED,
    SUCCEEDED,
    Outcome,
    new_run_stamp,
    apportion_duration,
)
from tablehaul.sources.table import Manifest, Table

log = logging.getLogger(__name__)

APPEND = "append"
TRUNCATE = "truncate"


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: one outcome per leaf partition, or a single outcome for an unpartitioned table."""

    outcomes: tuple[Outcome, ...]
    rows_rejected: int = 0

    @property
    def rows_loaded(self) -> int:
        return sum(outcome.rows_loaded for outcome in self.outcomes)

    @property
    def failures(self) -> list[Outcome]:
        return [outcome for outcome in self.outcomes if outcome.status == FAILED]

    def or_raise(self) -> LoadResult:
        if self.failures:
            raise LoadFailed(
                f"{self.failures[0].destination}: {self.failures[0].error}"
            )
        return self


def load(
    table: Table,
    rows: DataFrame,
    mode: str = APPEND,
    *,
    leaves: Collection[str] | None = None,
    quarantine: bool = False,
    leaf_by_leaf: bool = False,
    skip_empty: bool = True,
    sent: Mapping[str, int] | None = None,
    rows_read: int | None = None,
    manifest: Manifest | None = None,
) -> LoadResult:
    """Append to or overwrite a table, and record the outcome in the warehouse's ledger.

    Runs `stage` followed by `publish`; see them for the options. A failed load changes nothing and raises, unless
    ``leaf_by_leaf`` is set: then valid leaf partitions are committed and failed ones are reported in the result lists.
    If ``rows_read`` is given, it must equal the sum of loaded and quarantined rows.
    """
    require_mode(mode)
    start_time = time.monotonic()
    ledger = table.warehouse.ledger
    run_stamp = new_run_stamp()
    try:
        staged = stage(table, rows, quarantine=quarantine, sent=sent)
        if rows_read not in (None, staged.rows_written):
            staged.discard()
            raise LoadFailed(
                f"{table.name}: {rows_read} rows read, but {staged.rows_written} written"
            )
        result = publish(
            staged,
            mode,
            leaves=leaves,
            leaf_by_leaf=leaf_by_leaf,
            skip_empty=skip_empty,
            manifest=manifest,
        )
    except Exception as error:
        ledger.record(
            [Outcome(table.name, FAILED, error=summarize_error(error))], run_stamp
        )
        raise
    ledger.record(
        apportion_duration(result.outcomes, time.monotonic() - start_time), run_stamp
    )
    if result.rows_rejected:
        log.warning(
            "%s: %d rows went to the error table", table.name, result.rows_rejected
        )
    if not leaf_by_leaf:
        return result.or_raise()
    ledger.write_lists(result.outcomes, run_stamp)
    return result


def publish(
    staged: StagedLoad,
    mode: str,
    *,
    leaves: Collection[str] | None = None,
    leaf_by_leaf: bool = False,
    skip_empty: bool = True,
    validate: bool = True,
    manifest: Manifest | None = None,
) -> LoadResult:
    """Commit a staged load and discard its uncommitted data.

    A leaf partition fails if it contains an invalid row or, with ``validate``, has a row count mismatch. A failure
    rolls back all leaves, or only that leaf with ``leaf_by_leaf``. Rows outside ``leaves`` always fail the whole load.

    Truncate mode overwrites the leaves that receive rows. Other leaves keep their existing rows unless
    ``skip_empty`` is false. A job that has read the table passes the ``manifest`` it read, with its changes applied.
    These commit atomically with the rows, and only if no other writer has committed since that read.
    """
    require_mode(mode)
    table = staged.table
    if leaves is None:
        leaves = [
            leaf
            for leaf in dict.fromkeys([*table.leaves(), *staged.tallies])
            if leaf != ERRORS
        ] or [UNPARTITIONED_LEAF]
    outcomes = [staged.verdict(leaf, validate) for leaf in leaves]

    fatal_failures = _failures_outside(staged, leaves, validate)
    if not leaf_by_leaf:
        fatal_failures += [outcome for outcome in outcomes if outcome.status == FAILED]
    if fatal_failures:
        staged.discard()
        return LoadResult(
            tuple(
                _mark_rolled_back(outcome, fatal_failures[0])
                for outcome in outcomes or fatal_failures
            )
        )

    committed_leaves = {
        outcome.leaf for outcome in outcomes if outcome.status == SUCCEEDED
    }
    empty_leaves = {
        outcome.leaf
        for outcome in outcomes
        if outcome.status == SKIPPED and not skip_empty
    }
    if committed_leaves or empty_leaves or manifest or staged.raw_type:
        truncated_leaves = committed_leaves | empty_leaves if mode == TRUNCATE else ()
        updated_manifest = staged.with_errors(manifest or table.manifest()).with_parts(
            staged.parts(committed_leaves), truncated_leaves
        )
        try:
            table.commit(updated_manifest)
        except WriteConflict:
            staged.discard()
            raise
    staged.discard(keep=committed_leaves | {ERRORS})
    outcomes = [
        replace(o, status=SUCCEEDED, reason=None) if o.leaf in empty_leaves else o
        for o in outcomes
    ]
    return LoadResult(tuple(outcomes), staged.rows_rejected)


def _failures_outside(
    staged: StagedLoad, leaves: Collection[str], validate: bool
) -> list[Outcome]:
    failures = []
    for leaf in sorted(staged.tallies.keys() - set(leaves)):
        outcome = staged.verdict(leaf, validate)
        if leaf != ERRORS:
            outcome = replace(
                outcome,
                status=FAILED,
                reason=REFUSED,
                error=f"rows belong to another leaf, {leaf}",
            )
        if outcome.status == FAILED:
            failures.append(outcome)
    return failures


def _mark_rolled_back(outcome: Outcome, cause: Outcome) -> Outcome:
    if outcome.status == FAILED:
        return replace(outcome, rows_loaded=0)
    return replace(
        outcome, status=FAILED, reason=cause.reason, rows_loaded=0, error=cause.error
    )


def require_mode(mode: str) -> None:
    if mode not in (APPEND, TRUNCATE):
        raise InvalidRequest(
            f"the load mode must be {APPEND} or {TRUNCATE}, not {mode!r}"
        )


def summarize_error(error: BaseException) -> str:
    """Return the first line of an exception message, omitting the stack trace that Spark appends."""
    message = str(getattr(error, "java_exception", error)).strip()
    return message.splitlines()[0] if message else type(error).__name__
