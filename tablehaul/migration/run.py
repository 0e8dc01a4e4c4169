"""Orchestrate bulk table migrations between warehouses."""

from __future__ import annotations

import itertools
import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from graphlib import TopologicalSorter

from tablehaul.definitions import TableDef
from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.migration.omissions import find_omitted_declarations
from tablehaul.migration.report import MigrationRun
from tablehaul.migration.rewrite import Rewrite
from tablehaul.migration.scopes import (
    TableResolver,
    MigrationItem,
    Scope,
    require_distinct,
)
from tablehaul.migration.transfer import Transfer, copy_table
from tablehaul.names import SchemaName, TableName
from tablehaul.operators.load import APPEND, TRUNCATE, summarize_error
from tablehaul.operators.relations import refresh_view
from tablehaul.scale.concurrency import CATALOG_JOBS, DEFAULT_JOBS, run_concurrently
from tablehaul.sources import ledger
from tablehaul.sources.ledger import FAILED, SKIPPED, Outcome
from tablehaul.sources.stores import AnyWarehouse
from tablehaul.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIP_EXISTING = "skip_existing"
MODES = (APPEND, TRUNCATE, SKIP_EXISTING)

ALL, DEFINITIONS, DATA = CONTENTS = ("all", "definitions", "data")

NOT_FOUND = "not_found"
DEFINITION_ONLY = "definition_only"
FOREIGN_VIEW = "foreign_view"
MAX_JOBS = 512


def migrate(
    source: AnyWarehouse,
    destination: AnyWarehouse,
    scope: Scope,
    mode: str | None = None,
    *,
    content: str = ALL,
    exclude: Iterable[str | TableName] = (),
    rewrite: Rewrite = Rewrite(),
    transfer: Transfer = Transfer(),
    redefine: bool = False,
    jobs: int = DEFAULT_JOBS,
) -> MigrationRun:
    """Create the scope's tables and views on the destination and copy their rows, ``jobs`` tables at a time.

    ``mode`` is append, truncate or skip_existing, and is optional for ``content="definitions"``. Exclusions override
    the scope, and excluding a partition also excludes its leaves. Invalid requests are rejected before any changes are
    made. After that, a failed table is rolled back and the run continues; see `MigrationRun.ok` and the result lists.

    Parent tables are copied before the tables that reference them. With ``redefine``, a stored table that is fully
    truncated also has its definition replaced with the source's.
    """
    _validate_request(scope, mode, content, jobs)
    if redefine and (
        mode != TRUNCATE or content != ALL or not isinstance(destination, Warehouse)
    ):
        raise InvalidRequest(
            "only stored tables can be redefined, and only together with replacing their rows"
        )
    selection = scope.select(source, destination)
    items, excluded = _apply_exclusions(
        selection.items, set(map(TableName.parse, exclude)), TableResolver(source)
    )
    if scope.creates_tables:
        require_distinct((item.destination for item in items), "destination tables")
    if source.root == destination.root and any(
        item.source.name == item.destination for item in items
    ):
        raise InvalidRequest("a table cannot be migrated onto itself")
    load_mode = TRUNCATE if mode == TRUNCATE else APPEND
    rewrite_definition = partial(rewrite.apply, rename=scope.rename)
    migration = _Migration(
        destination,
        load_mode,
        transfer,
        rewrite_definition,
        redefine,
        ledger.new_run_stamp(),
    )
    log.info("run %s takes %d relations", migration.stamp, len(items))

    not_copied = [
        Outcome(scope.rename(name), SKIPPED, NOT_FOUND, source=name)
        for name in selection.not_found
    ]
    if mode == SKIP_EXISTING:
        items, existing = _exclude_existing(items, destination)
        not_copied += existing

    non_portable_views = [
        item
        for item in items
        if item.source.definition.view and not item.source.definition.view.portable
    ]
    not_copied += [
        outcome
        for item in non_portable_views
        for outcome in item.outcomes(SKIPPED, FOREIGN_VIEW)
    ]

    items, omitted = (
        _sort_by_creation_order(
            [item for item in items if item not in non_portable_views]
        ),
        [],
    )
    if content != DATA and scope.creates_tables:
        items, not_created, omitted = migration.create_all(selection.schemas, items)
        not_copied += not_created

    tables = []
    for item in items:
        if content == DEFINITIONS or not item.source.definition.stores_rows:
            not_copied += item.outcomes(SKIPPED, DEFINITION_ONLY)
        elif not item.source.definition.view:
            tables.append(item)
    destination.ledger.record(not_copied, migration.stamp)
    outcomes = not_copied + migration.copy_all(tables, jobs)
    if content != DEFINITIONS:
        outcomes += migration.refresh_all(
            items, {outcome.source for outcome in outcomes if outcome.status == FAILED}
        )

    folder = destination.ledger.write_lists(outcomes, migration.stamp)
    run = MigrationRun(
        migration.stamp, folder, tuple(outcomes), tuple(excluded), tuple(omitted)
    )
    if omitted:
        destination.files.publish(
            f"{folder}/omitted.tsv",
            "".join(f"{name}\t{declaration}\n" for name, declaration in omitted),
        )
    destination.files.publish(
        f"{folder}/summary.json", json.dumps(run.summary(), indent=2) + "\n"
    )
    log.log(
        logging.INFO if run.ok else logging.WARNING,
        "migration finished: %s",
        run.summary(),
    )
    return run


@dataclass(frozen=True)
class _Migration:
    destination: AnyWarehouse
    mode: str
    transfer: Transfer
    rewritten: Callable[[TableDef], TableDef]
    redefine: bool
    stamp: str

    def create_all(
        self, schemas: list[SchemaName], items: list[MigrationItem]
    ) -> tuple[list[MigrationItem], list[Outcome], list[tuple[TableName, str]]]:
        """Create schemas and tables. Return the items that now exist, the failures, and any omitted declarations."""
        for schema in schemas:
            self.destination.create_schema(schema)
        is_native_warehouse = isinstance(self.destination, Warehouse)
        failed = []
        omitted = []

        def try_create_table(item: MigrationItem) -> bool:
            try:
                definition = self.rewritten(item.source.definition)
                check_omissions = (
                    not is_native_warehouse
                    and not self.destination.has_table(item.destination)
                )
                table = self.destination.create_table(
                    item.destination, definition, item.source.sequences()
                )
                if check_omissions:
                    omitted.extend(
                        (table.name, declaration)
                        for declaration in find_omitted_declarations(
                            definition, table.definition
                        )
                    )
            except Exception as error:
                failed.extend(item.outcomes(FAILED, error=summarize_error(error)))
                return False
            return True

        # Create tables serially in external systems, which lock their catalogs against concurrent changes.
        created = run_concurrently(
            self.destination.spark,
            try_create_table,
            items,
            CATALOG_JOBS if is_native_warehouse else 1,
        )
        return list(itertools.compress(items, created)), failed, omitted

    def copy_all(self, items: list[MigrationItem], jobs: int) -> list[Outcome]:
        """Copy tables by dependency level, largest first within each. Items sharing a destination run sequentially."""

        def process_queue(queue: list[MigrationItem]) -> list[Outcome]:
            return [outcome for item in queue for outcome in self.copy(item)]

        outcomes = []
        for level in _group_by_foreign_key_level(items):
            queues = defaultdict(list)
            for item in sorted(level, key=_estimate_size, reverse=True):
                queues[item.destination].append(item)
            outcomes += itertools.chain(
                *run_concurrently(
                    self.destination.spark, process_queue, queues.values(), jobs
                )
            )
        return outcomes

    def copy(self, item: MigrationItem) -> Iterable[Outcome]:
        log.info("copying %s to %s", item.source.name, item.destination)
        try:
            return self._copy_unless_empty(item)
        except Exception as error:
            log.debug("%s failed", item.source.name, exc_info=True)
            return self._noted(item.outcomes(FAILED, error=summarize_error(error)))

    def _copy_unless_empty(self, item: MigrationItem) -> Iterable[Outcome]:
        try:
            table = self.destination.table(item.destination)
            definition = self.rewritten(item.source.definition)
            is_full_table = item.into is None and (
                item.leaves is None or set(item.leaves) >= _stored_leaves(definition)
            )
            should_redefine = (
                self.redefine and is_full_table and definition != table.definition
            )
            return copy_table(
                item.source,
                table.redefined(definition) if should_redefine else table,
                self.mode,
                leaves=item.leaves,
                into=item.into,
                transfer=self.transfer,
                run_stamp=self.stamp,
                leaf_by_leaf=not should_redefine,
            ).outcomes
        except (NotFound, InvalidRequest):
            # Skip an empty source even if the destination is missing or incompatible.
            if not item.source.scan(leaves=item.leaves).isEmpty():
                raise
            return self._noted(item.outcomes(SKIPPED, ledger.EMPTY))

    def refresh_all(
        self, items: list[MigrationItem], failed: set[TableName]
    ) -> list[Outcome]:
        """Refresh materialized views in order. A view that depends on a failed table is also marked as failed."""
        outcomes, failed = [], set(failed)
        for item in items:
            table = item.source
            dependencies = (
                *table.definition.needs,
                *(table.leaf_name(leaf) for leaf in item.leaves or ()),
            )
            failed_dependency = next(
                (name for name in dependencies if name in failed), None
            )
            error = failed_dependency and f"it needs {failed_dependency}, which failed"
            if table.definition.kind == "matview":
                outcomes += self._noted(
                    item.outcomes(FAILED, error=error) if error else self._refresh(item)
                )
                error = outcomes[-1].error
            if error:
                failed.add(table.name)
        return outcomes

    def _refresh(self, item: MigrationItem) -> list[Outcome]:
        try:
            [outcome] = refresh_view(self.destination.table(item.destination)).outcomes
        except Exception as error:
            return item.outcomes(FAILED, error=summarize_error(error))
        return [replace(outcome, source=item.source.name)]

    def _noted(self, outcomes: list[Outcome]) -> list[Outcome]:
        self.destination.ledger.record(outcomes, self.stamp)
        return outcomes


def _validate_request(scope: Scope, mode: str | None, content: str, jobs: int) -> None:
    if content not in CONTENTS:
        raise InvalidRequest(f"the content must be one of {', '.join(CONTENTS)}")
    if mode not in MODES and (mode is not None or content != DEFINITIONS):
        raise InvalidRequest(f"the load mode must be one of {', '.join(MODES)}")
    if content == DEFINITIONS and not scope.creates_tables:
        raise InvalidRequest("loading into named tables creates no definitions")
    if not 1 <= jobs <= MAX_JOBS:
        raise InvalidRequest(f"the number of jobs must be between 1 and {MAX_JOBS}")


def _apply_exclusions(
    items: list[MigrationItem], exclusions: set[TableName], resolver: TableResolver
) -> tuple[list[MigrationItem], list[TableName]]:
    resolved = filter(None, map(resolver.find, exclusions))
    excluded_leaves = {
        entry.table.leaf_name(leaf) for entry in resolved for leaf in entry.leaves()
    }
    included, excluded = [], []
    for item in items:
        table = item.source
        if table.name in exclusions:
            excluded.append(table.name)
        elif item.leaves is None:
            included.append(item)
        else:
            excluded += [
                name
                for name in map(table.leaf_name, item.leaves)
                if name in excluded_leaves
            ]
            if leaves := tuple(
                leaf
                for leaf in item.leaves
                if table.leaf_name(leaf) not in excluded_leaves
            ):
                included.append(replace(item, leaves=leaves))
    return included, excluded


def _exclude_existing(
    items: list[MigrationItem], destination: AnyWarehouse
) -> tuple[list[MigrationItem], list[Outcome]]:
    """Skip items that already exist in the destination, matching by name only.

    If a root table exists, all its partitions are skipped. A leaf that exists as a standalone table is left untouched.
    """
    schemas = {item.destination.parent for item in items}
    existing_names = {
        table.name for schema in schemas for table in destination.tables(schema)
    }
    included, skipped = [], []
    for item in items:
        if item.destination in existing_names:
            skipped += item.outcomes(
                SKIPPED,
                ledger.ROOT_EXISTS if item.leaves and not item.into else ledger.EXISTS,
            )
        elif item.leaves is None:
            included.append(item)
        else:
            standalone_leaves = tuple(
                leaf
                for leaf in item.leaves
                if item.destination.parent.child(leaf) in existing_names
            )
            skipped += replace(item, leaves=standalone_leaves).outcomes(
                SKIPPED, ledger.HALF_BUILT_LEAF
            )
            included.append(
                replace(
                    item,
                    leaves=tuple(
                        leaf for leaf in item.leaves if leaf not in standalone_leaves
                    ),
                )
            )
    return included, skipped


def _sort_by_creation_order(items: list[MigrationItem]) -> list[MigrationItem]:
    """Sort items topologically so that views follow their inputs and child tables follow their parents."""
    dependencies = {item.source.name: item.source.definition.needs for item in items}
    positions = {
        name: index
        for index, name in enumerate(TopologicalSorter(dependencies).static_order())
    }
    return sorted(items, key=lambda item: positions[item.source.name])


def _group_by_foreign_key_level(
    items: list[MigrationItem],
) -> Iterator[list[MigrationItem]]:
    """Yield groups of tables in foreign key dependency order. Tables blocked by a cycle form the last group."""

    def get_parents(item: MigrationItem) -> set[TableName]:
        return {
            TableName.parse(key.parent) for key in item.source.definition.foreign_keys
        } - {item.source.name}

    while items:
        pending_names = {item.source.name for item in items}
        deferred = [item for item in items if get_parents(item) & pending_names]
        deferred = deferred if len(deferred) < len(items) else []
        yield [
            item
            for item in items
            if not deferred or not get_parents(item) & pending_names
        ]
        items = deferred


def _stored_leaves(definition: TableDef) -> set[str]:
    return set(definition.tree.leaves()) - definition.tree.external_leaves()


def _estimate_size(item: MigrationItem) -> float:
    estimate = item.source.row_estimate(item.leaves)
    return math.inf if estimate is None else estimate
