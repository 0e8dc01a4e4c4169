"""Compact the folders created by many small loads, preserving each row's leaf partition and shard."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace

from tablehaul.definitions import LEAF_COLUMN, SHARD_COLUMN
from tablehaul.errors import HaulError
from tablehaul.operators.load import LoadResult
from tablehaul.operators.staging import ERRORS, new_load_folder, stage
from tablehaul.sources.table import Table


def compact(table: Table, max_parts: int = 1) -> LoadResult:
    """Compact each leaf to at most ``max_parts`` folders. A limit of 1 also restores a clustered table's key order.

    With a higher limit, only the smallest folders are merged, so a row is rewritten only when its folder grows by at
    least 50%. Compaction does not change the data, so it updates neither the ledger nor the change markers.
    """
    manifest = table.manifest()
    definition = table.definition
    sizes_by_leaf = defaultdict(dict)
    for part in manifest.parts:
        sizes_by_leaf[part.leaf][part] = (
            float("inf") if part.rows is None else part.rows
        )
    parts_to_merge = {
        part
        for part_sizes in sizes_by_leaf.values()
        for part in select_folders_to_merge(part_sizes, max_parts)
    }
    if not parts_to_merge:
        return LoadResult(())

    metadata_columns = [LEAF_COLUMN] * bool(definition.partitioning) + [
        SHARD_COLUMN
    ] * bool(definition.distribution.shards)
    staged = stage(
        table,
        table.read_parts(
            [part for part in manifest.parts if part in parts_to_merge],
            metadata_columns,
        ),
    )
    leaves = sorted({part.leaf for part in parts_to_merge})
    result = LoadResult(tuple(map(staged.verdict, leaves)))
    try:
        result.or_raise()
        retained_parts = (part for part in manifest.parts if part not in parts_to_merge)
        table.commit(replace(manifest, parts=(*retained_parts, *staged.parts())))
    except HaulError:
        staged.discard()
        raise
    return result


def compact_errors(table: Table, max_folders: int = 1) -> None:
    """Compact the table's error table to at most ``max_folders`` folders per raw record type."""
    manifest = table.manifest()
    files = table.warehouse.files
    compacted_folders = dict(manifest.error_folders)
    for raw_type, folders in manifest.error_folders.items():
        if len(folders) > max_folders:
            folders_to_merge = select_folders_to_merge(
                {folder: files.size(folder) for folder in folders}, max_folders
            )
            target_path = f"{new_load_folder(table).path}/{LEAF_COLUMN}={ERRORS}"
            table.stored_errors(raw_type, folders_to_merge).write.parquet(target_path)
            compacted_folders[raw_type] = (
                *(folder for folder in folders if folder not in folders_to_merge),
                target_path,
            )
    if compacted_folders != manifest.error_folders:
        table.commit(replace(manifest, error_folders=compacted_folders))


def select_folders_to_merge[K](sizes: Mapping[K, float], max_folders: int) -> list[K]:
    """Select the smallest folders to merge so that at most ``max_folders`` remain.

    Once the limit is met, keep adding folders while the next one is at most twice the total size selected so far.
    """
    if len(sizes) <= max_folders:
        return []
    selected, total_size = [], 0
    for key in sorted(sizes, key=sizes.get):
        if len(sizes) - len(selected) < max_folders and sizes[key] > 2 * total_size:
            break
        selected.append(key)
        total_size += sizes[key]
    return selected
