"""Data distribution statistics: table and partition sizes, shard skew and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN
from tablehaul.functions.columns import column, stack_rows
from tablehaul.sources.frames import create_local_df, union_all
from tablehaul.sources.table import Table
from tablehaul.sources.warehouse import Warehouse

_FILE_SCHEMA = "relation string, table_name string, kind string, row_count bigint, file_size bigint"


def compute_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Compute ``row_count``, ``file_count`` and ``byte_size`` for each table and leaf partition from its data files."""
    tables = [table for table in warehouse.tables() if table.definition.stores_rows]
    placeholder_rows = []
    for table in tables:
        leaves = table.leaves() if table.definition.partitioning else []
        names = [
            (table.name.table, table.definition.kind),
            *((leaf, "leaf") for leaf in leaves),
        ]
        placeholder_rows += [
            (str(table.name), name, kind, 0, None) for name, kind in names
        ]
    return (
        union_all(
            [
                create_local_df(warehouse.spark, placeholder_rows, _FILE_SCHEMA),
                *map(_get_file_stats, tables),
            ]
        )
        .groupBy("relation", "table_name", "kind")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("file_size").alias("file_count"),
            F.zeroifnull(F.sum("file_size")).alias("byte_size"),
        )
    )


def _get_file_stats(table: Table) -> DataFrame:
    """Return one row of statistics per file, plus a second for the file's leaf partition in a partitioned table."""
    df = table.scan(
        LEAF_COLUMN,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_size").alias("_size"),
    )
    rollup_keys = [[F.lit(table.name.table), F.lit(table.definition.kind)]]
    if table.definition.partitioning:
        rollup_keys.append([F.col(LEAF_COLUMN), F.lit("leaf")])
    files_df = df.groupBy(LEAF_COLUMN, "_path", F.col("_size").alias("file_size")).agg(
        F.count("*").alias("row_count")
    )
    relation = F.lit(str(table.name)).alias("relation")
    return files_df.select(
        relation,
        stack_rows(rollup_keys, "table_name", "kind"),
        "row_count",
        "file_size",
    )


def compute_shard_skew(
    df: DataFrame, shard_col: str, key_col: str, shards: int
) -> DataFrame:
    """Compute each shard's row, distinct key and null key counts, most frequent key, and ``skew`` versus the mean."""
    count = F.col("_rows")
    has_key = F.isnotnull("_key")
    avg_rows_per_shard = df.agg(F.count("*") / shards).scalar()
    return (
        df.groupBy(column(shard_col), column(key_col).alias("_key"))
        .agg(F.count("*").alias("_rows"))
        .groupBy(column(shard_col))
        .agg(
            F.sum(count).alias("row_count"),
            F.count("_key").alias("keys"),
            F.sum(F.when(has_key, 0).otherwise(count)).alias("null_key_rows"),
            F.min(
                F.when(has_key, F.struct((-count).alias("negated_rows"), "_key"))
            ).alias("_top"),
        )
        .withColumn("skew", F.col("row_count") / avg_rows_per_shard)
        .withColumns(
            {
                "top_key": F.col("_top._key"),
                "top_rows": F.zeroifnull(-F.col("_top.negated_rows")),
            }
        )
        .drop("_top")
    )


def evaluate_distribution_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]], shards: int
) -> DataFrame:
    """Compute each candidate distribution key's ``distinct_keys`` and the row count of its most frequent value.

    Equal keys, including nulls, hash to the same shard. ``least_skew`` is therefore a lower bound on the ratio of the
    largest shard to the mean, for any hash function.
    """
    key_cols = list(dict.fromkeys(name for key in candidates for name in key))

    def project_key(key: Sequence[str]) -> list[Column]:
        return [
            F.lit(", ".join(key)),
            *(column(name) if name in key else F.lit(None) for name in key_cols),
        ]

    keys_df = df.select(
        stack_rows(
            map(project_key, candidates),
            "key_columns",
            *(f"_part_{n}" for n in range(len(key_cols))),
        )
    )
    key_counts_df = keys_df.groupBy(*keys_df.columns).count()
    max_count = F.max("count")
    return key_counts_df.groupBy("key_columns").agg(
        F.count("*").alias("distinct_keys"),
        max_count.alias("top_key_rows"),
        F.greatest(max_count * shards / F.sum("count"), F.lit(1.0)).alias("least_skew"),
    )
