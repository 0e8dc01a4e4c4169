"""Select the relations to copy from catalogs of any size, using only metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import first_matching_label, apply_name_mapping
from tablehaul.migration.transfer import PARALLEL, SINGLE, Transfer
from tablehaul.plans.catalog import (
    DATA_KINDS,
    INNER_KINDS,
    NAME,
    TABLE_KINDS,
    data_tables,
    full_name,
    has_kind,
    is_system,
    lineage,
)
from tablehaul.scale.ordering import number_rows_by_group
from tablehaul.scale.scratch import materialize
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.ledger import EXISTS, HALF_BUILT_LEAF, ROOT_EXISTS


def full_copy(relations_df: DataFrame, transfer: Transfer = Transfer()) -> DataFrame:
    """Return every data table with its ``route``, ``codec`` and ``copy_order`` (largest first within each database)."""
    is_small = F.col("row_estimate") <= transfer.single_stream_rows
    route = first_matching_label(
        {SINGLE: is_small | (F.col("dist_policy") == "replicated")}, PARALLEL
    )
    tables_df = data_tables(relations_df).select(
        "rel_id", *NAME, "page_count", route.alias("route")
    )
    ranked_df = number_rows_by_group(
        tables_df,
        ["db_name"],
        [F.desc("page_count"), "schema_name", "rel_name"],
        "copy_order",
    )
    codec = apply_name_mapping(
        F.col("route"), {name: transfer.codec(name) for name in (SINGLE, PARALLEL)}
    )
    return ranked_df.select(
        "rel_id",
        full_name().alias("full_name"),
        "route",
        codec.alias("codec"),
        "copy_order",
    )


def listed_copy(
    relations_df: DataFrame,
    include_df: DataFrame,
    exclude_df: DataFrame,
    max_depth: int | None = None,
) -> DataFrame:
    """Resolve include and exclude lists against the catalog.

    Each list has a ``line`` column of fully qualified names. A name matches a relation and all of its descendants.
    The ``action`` of an included relation is copy, define_only or excluded. An unmatched include line is not_found.
    """
    entries_df = include_df.select("line", F.lit(True).alias("wanted")).union(
        exclude_df.select("line", F.lit(False))
    )
    rules_df = entries_df.groupBy(F.col("line").alias("full_name")).agg(
        F.bool_or("wanted").alias("included"),
        F.bool_or(~F.col("wanted")).alias("excluded"),
    )
    catalog_df = relations_df.filter(~is_system()).select(
        full_name().alias("full_name"), "rel_id", "kind", "parent_id"
    )
    joined_df = materialize(catalog_df.join(rules_df, "full_name", "full"))

    listed_df = joined_df.filter(F.isnotnull("included")).select(
        F.col("rel_id").alias("ancestor_id"), "included", "excluded"
    )
    inherited_df = (
        lookup_join(
            lineage(relations_df, max_depth),
            listed_df.dropna(),
            ["ancestor_id"],
            "inner",
        )
        .groupBy("parent_id")
        .agg(
            F.bool_or("included").alias("included_above"),
            F.bool_or("excluded").alias("excluded_above"),
        )
    )
    cases = {
        "not_found": F.isnull("rel_id"),
        "excluded": F.col("excluded") | F.col("excluded_above"),
        "copy": has_kind(*DATA_KINDS),
    }
    return (
        lookup_join(
            joined_df.filter(F.isnull("kind") | ~has_kind(*INNER_KINDS)),
            inherited_df,
            ["parent_id"],
        )
        .filter(F.col("included") | F.col("included_above"))
        .select(
            "full_name",
            "rel_id",
            first_matching_label(cases, "define_only").alias("action"),
        )
    )


def skip_existing(
    source_df: DataFrame,
    dest_df: DataFrame,
    schema_mapping: Mapping[str, str],
    max_depth: int | None = None,
) -> DataFrame:
    """Return a ``decision`` for each table and partition based on whether its mapped name exists in the destination.

    If a root exists, its entire partition tree is skipped. A leaf that exists without its root is marked half built.
    """
    tables_df = source_df.filter(has_kind(*TABLE_KINDS)).withColumn(
        "system", is_system()
    )
    renamed_df = tables_df.withColumn(
        "schema_name", apply_name_mapping(F.col("schema_name"), schema_mapping)
    )
    existing_df = (
        dest_df.filter(has_kind(*TABLE_KINDS))
        .select(*NAME, F.lit(True).alias("present"))
        .distinct()
    )
    joined_df = renamed_df.join(existing_df, NAME, "left").withColumn(
        "dest_name", full_name()
    )
    joined_df = materialize(
        joined_df.select(
            "rel_id", "dest_name", "kind", "parent_id", "system", "present"
        )
    )

    roots_df = joined_df.filter(has_kind("root")).select(
        F.col("rel_id").alias("ancestor_id"), "present"
    )
    nearest_root_df = (
        lookup_join(lineage(source_df, max_depth), roots_df, ["ancestor_id"], "inner")
        .groupBy("parent_id")
        .agg(F.min_by("present", "steps").alias("root_present"))
    )
    cases = {
        ROOT_EXISTS: has_kind("middle", "leaf") & F.col("root_present"),
        EXISTS: has_kind("table", "root") & F.col("present"),
        HALF_BUILT_LEAF: has_kind("leaf") & F.col("present"),
    }
    decision = first_matching_label(cases, "create")
    moves_rows = has_kind(*DATA_KINDS) & (decision == "create")
    with_root_df = lookup_join(
        joined_df.filter(~F.col("system")), nearest_root_df, ["parent_id"]
    )
    return with_root_df.select(
        "rel_id",
        "dest_name",
        decision.alias("decision"),
        moves_rows.alias("moves_rows"),
    )


def changed_tables(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Compare each data table's change markers with those of the last copy to derive ``change_kind`` and ``recopy``."""

    def select_markers(relations_df: DataFrame, alias: str) -> DataFrame:
        return data_tables(relations_df).select(
            *NAME, F.struct("mod_count", "last_ddl_at").alias(alias)
        )

    ddl_changed = F.col("now.last_ddl_at") != F.col("then.last_ddl_at")
    data_changed = F.col("now.mod_count") != F.col("then.mod_count")
    cases = {
        "new": F.isnull("then"),
        "dropped": F.isnull("now"),
        "unknown": ddl_changed.isNull() | data_changed.isNull(),
        "definition": ddl_changed,
        "rows": data_changed,
    }
    change = first_matching_label(cases, "unchanged")
    joined_df = select_markers(current_df, "now").join(
        select_markers(previous_df, "then"), NAME, "full"
    )
    return joined_df.select(
        *NAME,
        change.alias("change_kind"),
        (~change.isin("dropped", "unchanged")).alias("recopy"),
    )
