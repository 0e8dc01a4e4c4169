"""Catalog dependency graph traversal. Each row of ``dependencies_df`` means that ``rel_id`` depends on ``ref_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.plans.catalog import DATA_KINDS, NAME, VIEW_KINDS, has_kind
from tablehaul.plans.history import latest_status
from tablehaul.scale.graphs import longest_path, nearest_origin
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.ledger import FAILED


def _dependency_edges(
    dependencies_df: DataFrame, dependents_df: DataFrame
) -> DataFrame:
    edges_df = dependencies_df.filter("rel_id != ref_id").select(
        F.col("rel_id").alias("node"), F.col("ref_id").alias("target")
    )
    return lookup_join(
        edges_df,
        dependents_df.select(F.col("rel_id").alias("node")),
        ["node"],
        "left_semi",
    )


def creation_waves(relations_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    """Return each relation's direct dependency count (``needs``) and topological level (``wave``).

    Relations in the same wave can be created in parallel. A relation that is in a cycle, or depends on one, has no wave.
    """
    nodes_df = relations_df.select(F.col("rel_id").alias("node"))
    edges_df = lookup_join(
        _dependency_edges(dependencies_df, relations_df),
        nodes_df.toDF("target"),
        ["target"],
        "left_semi",
    )
    dependency_counts_df = edges_df.groupBy("node").agg(
        F.count_distinct("target").alias("needs")
    )
    return (
        longest_path(edges_df, nodes_df)
        .join(dependency_counts_df, "node", "left")
        .select(
            F.col("node").alias("rel_id"),
            F.zeroifnull("needs").cast("int").alias("needs"),
            F.col("distance").cast("int").alias("wave"),
        )
    )


def failure_impact(
    relations_df: DataFrame, dependencies_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return the views downstream of a table whose latest copy failed, with the nearest such table and ``hops`` to it.

    Failures propagate from a partition to its parent, and from any relation to the views that depend on it.
    """
    views_df = relations_df.filter(has_kind(*VIEW_KINDS))
    partition_dependencies_df = relations_df.select(
        F.col("parent_id").alias("rel_id"), F.col("rel_id").alias("ref_id")
    )
    edges_df = _dependency_edges(dependencies_df, views_df).union(
        _dependency_edges(partition_dependencies_df, relations_df)
    )
    failures_df = latest_status(log_df).filter(F.col("status") == FAILED)
    failed_tables_df = relations_df.filter(has_kind(*DATA_KINDS)).join(
        failures_df, NAME, "left_semi"
    )
    origins_df = failed_tables_df.select(
        F.col("rel_id").alias("node"),
        F.lit(0).alias("distance"),
        F.col("rel_id").alias("origin"),
    )
    impacted_df = nearest_origin(edges_df, origins_df).select(
        F.col("node").alias("rel_id"),
        F.col("distance").cast("int").alias("hops"),
        F.col("origin").alias("failed_rel_id"),
    )
    return impacted_df.join(views_df, "rel_id", "left_semi")
