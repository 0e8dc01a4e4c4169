"""Shared helpers for querying catalog metadata stored as tables, which may be too large for one machine.

``relations_df`` has one row per relation in a cluster: ``rel_id``, the three `NAME`, ``kind`` (table, root,
middle, leaf, external, view, matview or sequence), the partition ``parent_id``, and sizes and storage settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.names import SYSTEM_SCHEMAS, TEMPLATE_DATABASES, TEMPORARY_SCHEMA_PREFIX
from tablehaul.scale.scratch import materialize_and_test
from tablehaul.scale.skew import lookup_join

NAME = ["db_name", "schema_name", "rel_name"]
DATA_KINDS = ("table", "leaf")
INNER_KINDS = ("root", "middle")
TABLE_KINDS = (*DATA_KINDS, *INNER_KINDS)
VIEW_KINDS = ("view", "matview")


def full_name() -> Column:
    return F.concat_ws(".", *NAME)


def has_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def is_system() -> Column:
    schema = F.col("schema_name")
    in_system_schema = schema.isin(*SYSTEM_SCHEMAS) | schema.startswith(
        TEMPORARY_SCHEMA_PREFIX
    )
    return F.col("db_name").isin(*TEMPLATE_DATABASES) | in_system_schema


def data_tables(relations_df: DataFrame) -> DataFrame:
    """Return the non-system relations that store rows directly."""
    return relations_df.filter(has_kind(*DATA_KINDS) & ~is_system())


def active_columns(columns_df: DataFrame) -> DataFrame:
    """Filter out dropped columns, which retain their row and ``col_num`` in the catalog."""
    return columns_df.filter(~F.col("is_dropped"))


def lineage(relations_df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """For each ``parent_id``, return every ``ancestor_id`` of its children and its distance from them in ``steps``.

    Only relations with children are traversed, so the many leaves are joined just once, by the caller. Each iteration
    doubles the path length. In a corrupt catalog with a cycle, a relation appears among its own ancestors. Paths are
    followed to the root unless ``max_depth`` is set, beyond which they are assumed corrupt and truncated.
    """
    parent_ids_df = (
        relations_df.select(F.col("parent_id").alias("rel_id")).dropna().distinct()
    )
    inner_nodes_df = relations_df.join(parent_ids_df, "rel_id", "left_semi")
    paths_df = inner_nodes_df.select(
        "rel_id", F.array("rel_id").alias("path"), F.col("parent_id").alias("above")
    )

    path_length = 1
    is_incomplete = ~F.array_contains("path", F.col("above"))
    paths_df, has_incomplete_paths = materialize_and_test(paths_df, is_incomplete)
    while has_incomplete_paths and (max_depth is None or path_length < max_depth):
        joined_df = lookup_join(
            paths_df, paths_df.toDF("above", "more", "next"), ["above"]
        )
        extended_path = F.coalesce(F.array_union("path", "more"), "path")
        paths_df, has_incomplete_paths = materialize_and_test(
            joined_df.select("rel_id", extended_path, "next").toDF(*paths_df.columns),
            is_incomplete,
        )
        path_length *= 2
    exploded_path = F.posexplode(
        F.slice("path", 1, max_depth) if max_depth else "path"
    ).alias("place", "ancestor_id")
    ancestors_df = paths_df.select(F.col("rel_id").alias("parent_id"), exploded_path)
    return ancestors_df.select(
        "parent_id", "ancestor_id", (F.col("place") + 1).alias("steps")
    )


def tree_sizes(relations_df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Return the ``tree_level`` and the subtree's leaf, row and page totals for each root and middle partition.

    Leaves are pre-aggregated by parent, and only those subtotals are rolled up to the ancestors.
    """
    lineage_df = lineage(relations_df, max_depth)
    row_estimate = F.col("row_estimate")
    metrics = {
        "leaf_count": F.lit(1),
        "unknown_leaves": (row_estimate < 0).cast("int"),
        "row_estimate": F.greatest(row_estimate, F.lit(0)),
        "page_count": F.col("page_count"),
    }
    largest_leaf = F.max(
        F.struct("page_count", F.bitwise_not("rel_id").alias("reversed_id"), "rel_id")
    )
    parent_totals_df = (
        relations_df.filter(has_kind("leaf"))
        .groupBy("parent_id")
        .agg(
            *(F.sum(value).alias(name) for name, value in metrics.items()),
            largest_leaf.alias("largest"),
        )
    )
    subtree_totals_df = (
        parent_totals_df.join(lineage_df, "parent_id")
        .groupBy(F.col("ancestor_id").alias("rel_id"))
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("largest")["rel_id"].alias("largest_leaf"),
        )
    )
    ancestors_df = lineage_df.groupBy("parent_id").agg(
        F.collect_list("ancestor_id").alias("ancestors")
    )
    inner_nodes_df = lookup_join(
        relations_df.filter(has_kind(*INNER_KINDS)).select("rel_id", "parent_id"),
        ancestors_df,
        ["parent_id"],
    )
    tree_level = F.array_size(F.array_remove("ancestors", F.col("rel_id")))
    return inner_nodes_df.join(subtree_totals_df, "rel_id", "left").select(
        "rel_id",
        F.zeroifnull(tree_level).alias("tree_level"),
        *(F.zeroifnull(name).alias(name) for name in metrics),
        "largest_leaf",
    )
