"""Restartable loads that a new process can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.load import APPEND, LoadResult, publish, require_mode
from tablehaul.operators.staging import (
    ERRORS,
    StagedLoad,
    verify_staged_counts,
    new_load_folder,
    stage,
)
from tablehaul.sources.ledger import SUCCEEDED
from tablehaul.sources.table import Manifest, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    attempt: int = 0
    # The attempt that committed each leaf partition.
    committed: dict[str, int] = field(default_factory=dict)
    # The staging folder of uncommitted rows, and the source row count for each leaf in it.
    folder: str | None = None
    pending: dict[str, int] = field(default_factory=dict)
    finished: bool = False
    # Orphaned folders from interrupted attempts. They are never read or reused, so they are safe to delete.
    abandoned: list[str] = field(default_factory=list)


class RestartableLoad:
    """An idempotent load that commits each leaf partition of a named request exactly once across retries.

    Progress is stored in the table's manifest, so a leaf's data and its checkpoint commit atomically.
    """

    def __init__(self, table: Table, request_id: str, mode: str = APPEND):
        require_mode(mode)
        self.table = table
        self.mode = mode
        self._key = f"request:{request_id}"

    def progress(self) -> Progress:
        return self._progress_in(self.table.manifest())

    def _progress_in(self, manifest: Manifest) -> Progress:
        return Progress(**manifest.progress.get(self._key, {}))

    def run(self, rows: DataFrame) -> LoadResult:
        """Start or resume the load. This is a no-op if the request has already finished."""
        if self.progress().finished:
            return LoadResult(())
        return self.commit(self.prepare(rows))

    def prepare(self, rows: DataFrame) -> StagedLoad:
        """Start an attempt and stage all uncommitted leaves.

        Data staged by an interrupted attempt is recounted and reused if intact, which avoids duplicate writes and
        orphaned files. Otherwise, its folders are added to ``abandoned`` and the leaves are staged again.
        The new folder is recorded before writing starts, so it is tracked even if the write is interrupted.
        """
        previous_progress = self.progress()
        progress = replace(previous_progress, attempt=previous_progress.attempt + 1)
        if staged := self._leftovers(previous_progress):
            self._record(progress)
            return staged

        folder = new_load_folder(self.table)
        abandoned = self._uncommitted_folders(previous_progress.folder)
        if abandoned:
            log.warning(
                "%s: a stopped attempt left files that cannot be used in %s",
                self.table.name,
                abandoned,
            )
        progress = replace(
            progress,
            folder=folder.path,
            pending={},
            abandoned=[*previous_progress.abandoned, *abandoned],
        )
        self._record(progress)
        is_committed = F.coalesce(
            self.table.definition.leaf().isin(list(previous_progress.committed)),
            F.lit(False),
        )
        staged = stage(
            self.table,
            conform_to_schema(rows, self.table.definition).filter(~is_committed),
            folder=folder,
        )
        self._record(
            replace(
                progress,
                pending={leaf: counts.sent for leaf, counts in staged.tallies.items()},
            )
        )
        return staged

    def _record(self, progress: Progress) -> None:
        manifest = self.table.manifest()
        updated_progress = replace(
            progress, committed=self._progress_in(manifest).committed
        )
        self.table.commit(manifest.with_progress(self._key, asdict(updated_progress)))

    def _uncommitted_folders(self, folder: str | None) -> list[str]:
        committed_folders = {part.folder for part in self.table.manifest().parts}
        child_paths = (
            [f"{folder}/{name}" for name in self.table.warehouse.files.children(folder)]
            if folder
            else []
        )
        if child_paths and committed_folders.isdisjoint(child_paths):
            return [folder]
        return [
            path
            for path in child_paths
            if f"/{LEAF_COLUMN}=" in path and path not in committed_folders
        ]

    def _leftovers(self, progress: Progress) -> StagedLoad | None:
        if not progress.pending or not self.table.warehouse.files.exists(
            progress.folder
        ):
            return None
        leaf_counts = verify_staged_counts(
            self.table, progress.folder, progress.pending
        )
        staged = StagedLoad(
            self.table, {leaf: leaf_counts[leaf] for leaf in progress.pending}
        )
        return (
            staged
            if all(
                staged.verdict(leaf).status == SUCCEEDED for leaf in progress.pending
            )
            else None
        )

    def commit(
        self, staged: StagedLoad, leaves: Collection[str] | None = None
    ) -> LoadResult:
        """Commit the staged leaves that pass validation, optionally limited to ``leaves``. The rest stay pending."""
        manifest = self.table.manifest()
        progress = self._progress_in(manifest)
        selected_leaves = staged.tallies.keys() - progress.committed.keys()
        if leaves is not None:
            selected_leaves &= {*leaves, ERRORS}
        staged_subset = StagedLoad(
            self.table, {leaf: staged.tallies[leaf] for leaf in selected_leaves}
        )
        valid_leaves = [
            leaf
            for leaf in selected_leaves
            if staged_subset.verdict(leaf).status == SUCCEEDED
        ]
        committed = {
            **progress.committed,
            **dict.fromkeys(valid_leaves, progress.attempt),
        }
        pending = {
            leaf: rows_sent
            for leaf, rows_sent in progress.pending.items()
            if leaf not in committed
        }
        folder = progress.folder if pending else None
        updated_progress = replace(
            progress,
            committed=committed,
            folder=folder,
            pending=pending,
            finished=not pending,
        )

        updated_manifest = manifest.with_progress(self._key, asdict(updated_progress))
        result = publish(
            staged_subset,
            self.mode,
            leaves=sorted(selected_leaves - {ERRORS}),
            leaf_by_leaf=True,
            manifest=updated_manifest,
        )
        staged.discard(
            keep=staged.tallies.keys() - {outcome.leaf for outcome in result.failures}
        )
        self.table.warehouse.ledger.record(result.outcomes)
        return result
