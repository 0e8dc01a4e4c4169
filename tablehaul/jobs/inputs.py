"""Helpers for reading the jobs' input tables and creating temporary destinations."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from tablehaul.definitions import TableDef
from tablehaul.names import SchemaName
from tablehaul.partitioning import MAX_LEAVES, Partition, PartitionTree
from tablehaul.scale.scratch import scratch_folder
from tablehaul.sources.frames import collect_at_most
from tablehaul.sources.session_catalog import CATALOG, CatalogWarehouse
from tablehaul.sources.table import Table
from tablehaul.sources.warehouse import Warehouse

SOURCE_SEGMENTS = 16


def input_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir}/{name}.parquet"


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(sf_dir, name))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_temp_table(spark: SparkSession, name: str, definition: TableDef) -> Table:
    """Create an empty table in a new temporary warehouse."""
    return create_temp_warehouse(spark).create_table(f"dw.public.{name}", definition)


def create_temp_catalog_schema(
    spark: SparkSession, prefix: str
) -> tuple[CatalogWarehouse, SchemaName]:
    """Create an empty, uniquely named schema in the session catalog."""
    catalog = CatalogWarehouse(spark, scratch_folder(spark, "catalog"))
    schema = SchemaName(CATALOG, f"{prefix}_{uuid.uuid4().hex}")
    catalog.create_schema(schema)
    return catalog, schema


def build_transaction_partition_tree(spark: SparkSession, sf_dir: str) -> PartitionTree:
    """Build the transaction tables' partition tree (date range, then region) from one rule per leaf partition."""
    rules = collect_at_most(
        read_input(spark, sf_dir, "partition_rules"), MAX_LEAVES, "partition rules"
    )

    def date_range_key(rule: Row) -> tuple[list[str], str]:
        return [str(bound) for bound in rule.date_bounds], rule.range_name

    range_partitions = []
    for (bounds, name), range_rules in itertools.groupby(
        sorted(rules, key=date_range_key), date_range_key
    ):
        leaves = tuple(
            Partition(rule.leaf_name, values=tuple(rule.regions))
            for rule in sorted(range_rules)
        )
        range_partitions.append(Partition(name, *bounds, children=leaves))
    return PartitionTree(("trans_date", "region"), tuple(range_partitions))


def read_partitioned_transactions(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, TableDef]:
    """Return the source transactions and their table definition, including the partition tree."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    return transactions, TableDef.of(
        transactions.schema,
        partitioning=build_transaction_partition_tree(spark, sf_dir),
    )
