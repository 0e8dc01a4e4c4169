"""Upsert rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN
from tablehaul.functions.columns import column, columns
from tablehaul.operators.load import APPEND, publish
from tablehaul.operators.staging import stage
from tablehaul.scale.scratch import materialize, temporary_steps
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import union_all
from tablehaul.sources.table import LOAD_COLUMN, Table

INSERTED, REPLACED, KEPT = ACTIONS = ("inserted", "replaced", "kept")
LAST_MERGE = "last_merge"


@temporary_steps()
def merge_latest(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    version: str,
    action_column: str | None = None,
) -> dict[str, int]:
    """Upsert the latest rows for each source key, keep unmatched target rows, and return row counts per action.

    A key's latest rows are its distinct rows with the highest ``version``. Columns are matched by name. If given,
    ``action_column`` records the last merge's action for each row, where null means kept. The counts commit atomically
    with the rows. Only folders that contain a source key or a stale action value are rewritten.
    """
    manifest = table.manifest()
    data_columns = [name for name in table.definition.names if name != action_column]
    target_df = table.read_parts(manifest.parts, [LEAF_COLUMN, LOAD_COLUMN])
    source_df = rows.select(*columns(data_columns))
    source_keys_df = materialize(
        _resolve_merge_keys(source_df, target_df, keys, version)
    )
    actions_df = source_keys_df.select(*columns(keys), "_action")

    has_stale_action = (
        F.coalesce(column(action_column) != KEPT, F.lit(False))
        if action_column
        else F.lit(False)
    )
    joined_df = lookup_join(
        target_df.select(
            LEAF_COLUMN,
            LOAD_COLUMN,
            *columns(keys),
            has_stale_action.alias("_outdated"),
        ),
        actions_df,
        keys,
        "left",
        True,
    )
    is_matched = F.isnotnull("_action")
    folder_stats = (
        joined_df.groupBy(LEAF_COLUMN, LOAD_COLUMN)
        .agg(F.bool_or(is_matched | F.col("_outdated")), F.count_if(~is_matched))
        .collect()
    )
    affected_folders = {
        (leaf, load_id) for leaf, load_id, has_changes, _ in folder_stats if has_changes
    }
    parts_to_rewrite = [
        part for part in manifest.parts if (part.leaf, part.load_id) in affected_folders
    ]

    upserts_df = _get_latest_rows(source_df, source_keys_df, keys, version)
    existing_df = table.read_parts(parts_to_rewrite).select(*columns(data_columns))
    unmatched_df = lookup_join(
        existing_df, actions_df.drop("_action"), keys, "left_anti", nulls_match=True
    )
    if action_column:
        upserts_df = lookup_join(
            upserts_df,
            actions_df.withColumnRenamed("_action", action_column),
            keys,
            nulls_match=True,
        )
        unmatched_df = unmatched_df.withColumn(action_column, F.lit(KEPT))
    staged = stage(
        table,
        upserts_df.unionByName(unmatched_df).select(*columns(table.definition.names)),
    )

    staged_actions_df = lookup_join(
        staged.rows().select(*columns(keys)),
        actions_df,
        keys,
        "inner",
        nulls_match=True,
    )
    counts = dict.fromkeys(ACTIONS, 0) | dict(
        staged_actions_df.groupBy("_action").count().collect()
    )
    counts[KEPT] = sum(rows_kept for *_, rows_kept in folder_stats)

    unchanged_parts = tuple(
        part
        for part in manifest.parts
        if (part.leaf, part.load_id) not in affected_folders
    )
    updated_manifest = manifest.with_parts(
        unchanged_parts, {part.leaf for part in manifest.parts}
    ).with_progress(LAST_MERGE, counts)
    result = publish(staged, APPEND, manifest=updated_manifest)
    table.warehouse.ledger.record(result.outcomes)
    result.or_raise()
    return counts


def _resolve_merge_keys(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Aggregate each source key's row count, latest version and action, so no task has to hold all rows of a key.

    Unmatched target keys are filtered out first, which avoids shuffling them as long as there are few source keys.
    """
    matched_keys_df = lookup_join(
        target_df.select(*columns(keys)),
        source_df.select(*columns(keys)).distinct(),
        keys,
        "left_semi",
        True,
    )
    return (
        union_all(
            [
                source_df.select(
                    *columns(keys), column(version), F.lit(True).alias("_new")
                ),
                matched_keys_df,
            ]
        )
        .groupBy(*columns(keys))
        .agg(
            F.count("_new").alias("_offers"),
            F.max(column(version)).alias("_latest"),
            F.when(F.count("_new") < F.count("*"), REPLACED)
            .otherwise(INSERTED)
            .alias("_action"),
        )
    )


def _get_latest_rows(
    source_df: DataFrame, source_keys_df: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return the distinct latest rows for each key. Most keys occur once, and their rows skip deduplication."""
    duplicate_keys_df = source_keys_df.filter(F.col("_offers") > 1).drop("_action")
    joined_df = lookup_join(source_df, duplicate_keys_df, keys, nulls_match=True)
    has_duplicate_key = F.isnotnull("_offers")
    latest_df = joined_df.filter(
        has_duplicate_key & column(version).eqNullSafe(F.col("_latest"))
    )
    # Deduplicate with groupBy because distinct does not support map columns.
    return (
        joined_df.filter(~has_duplicate_key)
        .select(*columns(source_df.columns))
        .union(latest_df.groupBy(*columns(source_df.columns)).agg({}))
    )
