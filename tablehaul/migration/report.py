"""Per-table results and summary statistics for a migration run."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

from tablehaul.errors import LoadFailed
from tablehaul.names import TableName
from tablehaul.sources.ledger import FAILED, SKIPPED, STATUSES, Outcome


@dataclass(frozen=True)
class MigrationRun:
    """Results of a migration, with one outcome per unpartitioned table or leaf partition in the source.

    ``folder`` contains the result lists. ``omitted`` lists source declarations that could not be applied to new tables.
    """

    stamp: str
    folder: str
    outcomes: tuple[Outcome, ...]
    excluded: tuple[TableName, ...] = ()
    omitted: tuple[tuple[TableName, str], ...] = ()

    def with_status(self, status: str) -> list[Outcome]:
        return [outcome for outcome in self.outcomes if outcome.status == status]

    @property
    def ok(self) -> bool:
        return not self.with_status(FAILED)

    def or_raise(self) -> MigrationRun:
        if failures := self.with_status(FAILED):
            raise LoadFailed(
                f"{len(failures)} tables failed, first {failures[0].source}: {failures[0].error}"
            )
        return self

    def list_path(self, status: str) -> str:
        """Return the path of the source table list for ``status``. Use the success list as a retry's exclude list."""
        return f"{self.folder}/{status}.txt"

    def summary(self) -> dict[str, object]:
        """Return table counts by source database and status, and skip counts by reason."""
        counts_by_database = defaultdict(lambda: dict.fromkeys(STATUSES, 0))
        for outcome in self.outcomes:
            counts_by_database[outcome.source.database][outcome.status] += 1
        skip_counts = Counter(outcome.reason for outcome in self.with_status(SKIPPED))
        summary = {
            "run": self.stamp,
            "ok": self.ok,
            "databases": dict(counts_by_database),
            "skipped": dict(skip_counts),
        }
        return summary | ({"omitted": len(self.omitted)} if self.omitted else {})
