"""Catalog-wide reports on destination table definitions, schema drift and column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import (
    first_matching_label,
    apply_name_mapping,
    stack_rows,
)
from tablehaul.functions.types import max_length, spark_type
from tablehaul.migration.rewrite import Rewrite
from tablehaul.plans.catalog import (
    NAME,
    TABLE_KINDS,
    data_tables,
    has_kind,
    is_system,
    active_columns,
)
from tablehaul.scale.ordering import number_rows_by_group
from tablehaul.scale.skew import lookup_join


def destination_definitions(
    relations_df: DataFrame, columns_df: DataFrame, rewrite: Rewrite
) -> DataFrame:
    """Return each user table's rewritten owner, location and storage options, along with its column DDL."""
    column_ddl = F.concat_ws(
        " ",
        "col_name",
        "type_name",
        F.concat(F.lit("DEFAULT "), "default_expr"),
        F.when(F.col("not_null"), "NOT NULL"),
    )
    location = (
        F.lit(rewrite.only_location)
        if rewrite.only_location
        else apply_name_mapping(F.col("space_name"), rewrite.locations)
    )
    tables_df = relations_df.filter(has_kind(*TABLE_KINDS) & ~is_system())
    # The output needs one value per table. collect_list is safe because databases limit the columns per table.
    sorted_ddl = F.sort_array(
        F.collect_list(F.struct("col_num", column_ddl.alias("text")))
    )["text"]
    ddl_df = (
        active_columns(columns_df).groupBy("rel_id").agg(sorted_ddl.alias("columns"))
    )
    # Force a sort-merge join: the optimizer would estimate the lists from the compressed file size and broadcast them.
    return tables_df.join(ddl_df.hint("merge"), "rel_id", "left").select(
        "rel_id",
        apply_name_mapping(F.col("owner_name"), rewrite.owners).alias("dest_owner"),
        F.when(F.isnotnull("space_name"), location).alias("dest_space"),
        rewrite.storage.apply_to_text(F.col("storage_opts")).alias("dest_opts"),
        F.concat_ws(", ", "columns").alias("column_list"),
    )


def schema_drift(
    source_df: DataFrame, dest_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Return the column positions where source and destination data tables with the same name differ.

    A positional load would fail or write values to the wrong columns at these positions.
    """
    source_tables_df, dest_tables_df = (
        data_tables(df).select(*NAME, "rel_id") for df in (source_df, dest_df)
    )
    pairs_df = source_tables_df.withColumnRenamed("rel_id", "pair").join(
        dest_tables_df, NAME
    )
    sides = stack_rows(
        [[F.lit("src"), "pair"], [F.lit("dst"), "rel_id"]], "side", "rel_id"
    )
    active_columns_df = active_columns(columns_df).select(
        "rel_id", "col_num", "col_name", "type_name"
    )
    paired_columns_df = lookup_join(
        active_columns_df, pairs_df.select("pair", sides), ["rel_id"], "inner"
    )
    pivot_aggs = (
        F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{suffix}")
        for side in ("src", "dst")
        for suffix, name in (("name", "col_name"), ("type", "type_name"))
    )
    positions_df = (
        number_rows_by_group(paired_columns_df, ["rel_id"], ["col_num"], "col_pos")
        .groupBy(
            F.col("pair").alias("rel_id"), F.col("col_pos").cast("int").alias("col_pos")
        )
        .agg(*pivot_aggs)
    )
    cases = {
        "missing": F.isnull("dst_name"),
        "extra": F.isnull("src_name"),
        "type_differs": F.col("src_type") != F.col("dst_type"),
        "name_differs": F.col("src_name") != F.col("dst_name"),
    }
    return positions_df.withColumn("problem", first_matching_label(cases)).filter(
        F.isnotnull("problem")
    )


def column_types(relations_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return each type used in data tables with its ``spark_type``, ``max_length``, and column and table counts.

    Types marked ``kept_as_text`` are copied losslessly as strings but cannot be used in computations.
    """
    type_counts_df = active_columns(columns_df).groupBy("rel_id", "type_name").count()
    grouped_by_type = type_counts_df.join(
        data_tables(relations_df), "rel_id", "left_semi"
    ).groupBy("type_name")
    target_type = spark_type(F.col("type_name"))
    return grouped_by_type.agg(
        F.sum("count").alias("column_count"), F.count("*").alias("table_count")
    ).select(
        "type_name",
        F.coalesce(target_type, F.lit("string")).alias("spark_type"),
        max_length(F.col("type_name")).alias("max_length"),
        target_type.isNull().alias("kept_as_text"),
        "column_count",
        "table_count",
    )
