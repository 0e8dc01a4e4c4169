"""Incremental sync of a migrated warehouse: build a plan from change markers, then copy only what it selects."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablehaul.migration.report import MigrationRun
from tablehaul.migration.rewrite import Rewrite
from tablehaul.migration.run import migrate
from tablehaul.migration.scopes import Tables
from tablehaul.migration.transfer import Transfer
from tablehaul.operators.load import TRUNCATE
from tablehaul.plans.export import export_catalog
from tablehaul.plans.selection import changed_tables
from tablehaul.scale.concurrency import DEFAULT_JOBS
from tablehaul.sources.warehouse import Warehouse


class PlannedRun(NamedTuple):
    plan: DataFrame
    run: MigrationRun


def plan_changes(source: Warehouse, destination: Warehouse) -> DataFrame:
    """Run `changed_tables` on two warehouses using the markers committed with each copy. Reads metadata only."""
    current = export_catalog(source, sizes=False)
    last_copied = export_catalog(destination, sizes=False, markers_of_source=True)
    return changed_tables(current.relations, last_copied.relations)


def migrate_changes(
    source: Warehouse,
    destination: Warehouse,
    *,
    rewrite: Rewrite = Rewrite(),
    transfer: Transfer = Transfer(),
    jobs: int = DEFAULT_JOBS,
) -> PlannedRun:
    """Copy new or changed tables and leaf partitions, preserving their names. No other data is read or written.

    Partitions that are now empty in the source are truncated. If a table's definition changed, both its definition
    and its data are replaced. Tables dropped from the source are retained in the destination.
    """
    plan = plan_changes(source, destination)
    run = migrate(
        source,
        destination,
        Tables.planned(plan.filter("recopy")),
        TRUNCATE,
        rewrite=rewrite,
        transfer=replace(transfer, skip_empty=False),
        redefine=True,
        jobs=jobs,
    )
    return PlannedRun(plan, run)
