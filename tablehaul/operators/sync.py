"""Incrementally sync a partitioned table by overwriting only the leaf partitions that differ from the source."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN
from tablehaul.faults import require_valid_rows
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.load import TRUNCATE, publish
from tablehaul.operators.staging import ERRORS, StagedLoad, stage
from tablehaul.operators.verify import fingerprints
from tablehaul.partitioning import MAX_LEAVES
from tablehaul.scale.concurrency import run_concurrently
from tablehaul.sources.frames import collect_at_most
from tablehaul.sources.table import Part, Table

CHANGE_MARKERS_KEY = "change_markers"


class LeafChange(NamedTuple):
    """The sync result for one leaf. ``action`` is unchanged, added, cleared or replaced."""

    leaf: str
    action: str
    rows_written: int


def sync_leaves(table: Table, rows: DataFrame) -> list[LeafChange]:
    """Sync a table to exactly match ``rows`` in a single commit.

    Leaves are compared by fingerprint. Each fingerprint is cached with the folders it describes, so the next run
    scans only the source and any destination leaves that another writer has modified since.
    """
    manifest = table.manifest()
    rows = conform_to_schema(rows, table.definition)
    leaf_expr = F.coalesce(table.definition.leaf(), F.lit(ERRORS))

    folders = _folders_by_leaf(manifest.parts)
    markers = manifest.progress.get(CHANGE_MARKERS_KEY, {})
    dst_fingerprints = {
        name: marker["fingerprint"]
        for name, marker in markers.items()
        if marker["folders"] == folders.get(name)
    }
    input_dfs = require_valid_rows(rows).withColumn(LEAF_COLUMN, leaf_expr), table.scan(
        LEAF_COLUMN, leaves=folders.keys() - dst_fingerprints.keys()
    )
    src_stats, uncached_dst_stats = run_concurrently(
        table.spark, _fingerprint_leaves, input_dfs
    )
    dst_fingerprints.update(
        {name: stats.fingerprint for name, stats in uncached_dst_stats.items()}
    )

    changed_counts = {
        name: stats.row_count
        for name, stats in src_stats.items()
        if stats.fingerprint != dst_fingerprints.get(name)
    }
    cleared_leaves = dst_fingerprints.keys() - src_stats.keys()
    tree = table.definition.tree if ERRORS not in changed_counts else None
    in_changed_leaf = (
        F.expr(tree.bounds_sql(changed_counts, table.definition.types))
        if tree
        else leaf_expr.isin(list(changed_counts))
    )
    staged = (
        stage(table, rows.filter(in_changed_leaf), sent=changed_counts)
        if changed_counts
        else StagedLoad(table, {})
    )

    folders.update(_folders_by_leaf(staged.parts()))
    markers = {
        name: {"fingerprint": stats.fingerprint, "folders": folders.get(name)}
        for name, stats in src_stats.items()
    }
    affected_leaves = sorted((changed_counts.keys() | cleared_leaves) - {ERRORS})
    updated_manifest = manifest.with_progress(CHANGE_MARKERS_KEY, markers)
    result = publish(
        staged,
        TRUNCATE,
        leaves=affected_leaves,
        skip_empty=False,
        manifest=updated_manifest,
    )
    table.warehouse.ledger.record(result.outcomes)
    result.or_raise()

    def get_action(name: str) -> str:
        if name in changed_counts:
            return "replaced" if name in dst_fingerprints else "added"
        return "cleared" if name in cleared_leaves else "unchanged"

    return [
        LeafChange(name, get_action(name), changed_counts.get(name, 0))
        for name in dict.fromkeys([*table.leaves(), *affected_leaves])
    ]


def _fingerprint_leaves(rows: DataFrame) -> dict[str, Row]:
    return {
        row[LEAF_COLUMN]: row
        for row in collect_at_most(
            fingerprints(rows, [LEAF_COLUMN]), MAX_LEAVES, "leaves"
        )
    }


def _folders_by_leaf(parts: Iterable[Part]) -> dict[str, list[str]]:
    folders = defaultdict(list)
    for part in parts:
        folders[part.leaf].append(part.folder)
    return dict(folders)
