"""Jobs that copy tables into a new partition, shard or clustering layout, or through the transfer format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablehaul.definitions import LEAF_COLUMN, SHARD_COLUMN, Distribution, TableDef
from tablehaul.functions.digests import delimited_line
from tablehaul.functions.text import texts_of, to_text
from tablehaul.jobs.inputs import (
    SOURCE_SEGMENTS,
    create_temp_catalog_schema,
    create_temp_table,
    create_temp_warehouse,
    read_input,
)
from tablehaul.migration.transfer import copy_through_files
from tablehaul.operators.catalog_load import load_catalog_table
from tablehaul.operators.layout import select_first_replica, read_with_file_positions
from tablehaul.operators.load import TRUNCATE, load
from tablehaul.operators.verify import (
    checksums,
    compare_summaries,
    control_totals,
    leaf_totals,
    reconcile,
)
from tablehaul.partitioning import Months, PartitionByValue, PartitionTree, stepped
from tablehaul.scale.concurrency import run_concurrently
from tablehaul.scale.scratch import scratch_folder
from tablehaul.sources.formats import TextFormat
from tablehaul.sources.frames import union_all
from tablehaul.sources.table import Table


def _stored(rows: DataFrame, name: str, **properties) -> Table:
    table = create_temp_table(
        rows.sparkSession, name, TableDef.of(rows.schema, **properties)
    )
    load(table, rows, TRUNCATE)
    return table


def copy_verified_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the orders into one partition per year, and compare each year's count and checksum with the source's."""
    orders = read_input(spark, sf_dir, "orders")
    table = _stored(
        orders, "orders", partitioning=PartitionByValue("year(o_orderdate)")
    )

    price_type = DecimalType(18, 2)
    text_columns = dict(zip(orders.columns, texts_of(orders.schema), strict=True))
    text_columns["o_totalprice"] = to_text(
        F.col("o_totalprice").try_cast(price_type), price_type
    )
    line = delimited_line(list(text_columns.values()), ",", "")
    source_checksums = checksums(
        orders, line, [F.year("o_orderdate").alias("order_year")]
    )
    dest_checksums = checksums(
        table.scan(LEAF_COLUMN),
        line,
        [F.col(LEAF_COLUMN).try_cast("int").alias("order_year")],
    )
    return compare_summaries(
        source_checksums, dest_checksums, ["order_year"], "checksum"
    )


def copy_all_types_through_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the accounts, which cover every kind of data type, losslessly through headerless CSV."""
    accounts = read_input(spark, sf_dir, "src_accounts")
    table = create_temp_table(spark, "accounts", TableDef.of(accounts.schema))
    copy_through_files(accounts, scratch_folder(spark, "transfer"), table, TRUNCATE)
    return table.scan()


def copy_through_compressed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transfer the transactions as gzip files, for sites without shared storage, then reconcile each segment."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    table = create_temp_table(spark, "transactions", TableDef.of(transactions.schema))
    copy_through_files(
        transactions,
        scratch_folder(spark, "transfer"),
        table,
        TRUNCATE,
        TextFormat(),
        compression="gzip",
    )
    return reconcile(transactions, table.scan(), ["segment_no"])


def transfer_in_default_codecs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transfer each segment's transactions as snappy and as zstd CSV, and load both sets.

    The ``magic`` column holds the files' leading magic bytes in hex.
    """
    transactions = read_input(spark, sf_dir, "src_transactions")

    def transfer_with_codec(codec: str) -> DataFrame:
        table = create_temp_table(
            spark, "transactions", TableDef.of(transactions.schema)
        )
        folder = scratch_folder(spark, codec)
        copy_through_files(
            transactions,
            folder,
            table,
            TRUNCATE,
            compression=codec,
            apart_by=["segment_no"],
        )
        files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
        magic = (
            files.select(F.lower(F.hex(F.substring("content", 1, 4)))).limit(1).scalar()
        )
        return table.scan(F.lit(codec).alias("codec"), magic.alias("magic"))

    return union_all(run_concurrently(spark, transfer_with_codec, ("snappy", "zstd")))


def copy_replicated_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the rates into a replicated table, reading only one segment since each holds a full replica."""
    rates = select_first_replica(
        read_input(spark, sf_dir, "replica_rates"), "segment_no"
    )
    return _stored(rates, "rates", distribution=Distribution(replicated=True)).scan()


def copy_shard_to_shard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy each segment's transactions to the shard with the same number, without a shuffle."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    definition = TableDef.of(
        transactions.schema, distribution=Distribution(shards=SOURCE_SEGMENTS)
    )
    table = create_temp_table(spark, "transactions", definition)
    load(table, transactions.withColumn(SHARD_COLUMN, F.col("segment_no")))
    return table.scan(F.col(SHARD_COLUMN).alias("dest_shard"))


def reshard_grow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard the transactions into 24 shards by account. A shard with a hot key is written by several tasks."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    table = _stored(
        transactions,
        "transactions",
        distribution=Distribution(("account_id",), shards=24),
    )
    return table.scan(F.col(SHARD_COLUMN).alias("dest_shard"))


def reshard_shrink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard the transactions into 6 shards by id and date, and report the receiver for each row's source segment."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    num_shards = 6
    table = _stored(
        transactions,
        "transactions",
        distribution=Distribution(("trans_id", "trans_date"), num_shards),
    )
    return table.scan(
        F.pmod("segment_no", F.lit(num_shards)).alias("receiver"),
        F.col(SHARD_COLUMN).alias("dest_shard"),
    )


def distribute_colocated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Co-locate accounts and transactions by account, replicate the nations, and report each key's shard placement."""
    warehouse = create_temp_warehouse(spark)
    account_distribution = Distribution(("account_id",), shards=12)
    distributions = {
        "src_accounts": account_distribution,
        "src_transactions": account_distribution,
        "nation": Distribution(replicated=True),
    }

    def load_table(name: str) -> Table:
        df = read_input(spark, sf_dir, name)
        table = warehouse.create_table(
            f"dw.public.{name}",
            TableDef.of(df.schema, distribution=distributions[name]),
        )
        load(table, df)
        return table

    def read_shard_assignments(table: Table, is_account: bool) -> DataFrame:
        return table.scan(SHARD_COLUMN).select(
            "account_id", SHARD_COLUMN, F.lit(is_account).alias("is_account")
        )

    accounts, transactions, nations = run_concurrently(spark, load_table, distributions)
    shard_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.col(SHARD_COLUMN))
    )
    return (
        read_shard_assignments(accounts, True)
        .union(read_shard_assignments(transactions, False))
        .groupBy("account_id")
        .agg(
            F.count_if("is_account").alias("account_rows"),
            F.count_if(~F.col("is_account")).alias("transaction_rows"),
            F.bit_count(shard_bitmask).alias("shards_used"),
            F.min(SHARD_COLUMN).alias("dest_shard"),
        )
        .withColumn("replicated_rows", nations.scan().agg(F.count("*")).scalar())
    )


def join_colocated_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load accounts and transactions into catalog tables with 12 buckets by account, and run a bucketed join."""
    catalog, schema = create_temp_catalog_schema(spark, "colocated")

    def load_bucketed_table(name: str) -> DataFrame:
        df = read_input(spark, sf_dir, name)
        definition = TableDef.of(
            df.schema, distribution=Distribution(("account_id",), shards=12)
        )
        table = catalog.create_table(schema.child(name), definition)
        load_catalog_table(table, df, TRUNCATE)
        return table.scan()

    accounts, transactions = run_concurrently(
        spark, load_bucketed_table, ("src_accounts", "src_transactions")
    )
    # Each task builds a hash table from its own bucket of accounts, avoiding a broadcast, sort or shuffle.
    joined_df = transactions.join(accounts.hint("shuffle_hash"), "account_id")
    return joined_df.select(
        "account_id", "trans_id", "trans_date", "amount", "holder", "tier"
    )


def distribute_randomly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribute the transactions evenly across 12 shards, and return per-shard row counts with table-wide totals."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    num_shards = 12
    sharded_df = _stored(
        transactions, "transactions", distribution=Distribution(shards=num_shards)
    ).scan(SHARD_COLUMN)
    shard_row_counts = F.array(
        *(F.count_if(F.col(SHARD_COLUMN) == shard) for shard in range(num_shards))
    )
    totals = sharded_df.agg(
        shard_row_counts.alias("per_shard"), *control_totals("trans_id")
    )
    return totals.select(
        F.posexplode("per_shard").alias("dest_shard", "shard_rows"),
        "dest_rows",
        "id_sum",
    )


def route_stepped_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Range-partition the line items by half-year and quantity. Rows outside all date ranges go to the error table."""
    line_items = read_input(spark, sf_dir, "lineitem")
    partition_levels = {
        "l_shipdate": stepped(dt.date(1996, 1, 1), dt.date(2001, 3, 1), Months(6)),
        "l_quantity": stepped(1, 41, 20, default="default"),
    }
    table = create_temp_table(
        spark,
        "lineitem",
        TableDef.of(
            line_items.schema, partitioning=PartitionTree.nested(partition_levels)
        ),
    )
    load(table, line_items, quarantine=True)
    totals = control_totals("l_orderkey")
    rejected_totals = table.errors().agg(F.lit("rejected"), *totals)
    return (
        leaf_totals(table, *totals)
        .withColumnRenamed("leaf_name", "leaf_label")
        .union(rejected_totals)
    )


def cluster_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the transactions by account and date, so that a lookup by account skips most files."""
    transactions = read_input(spark, sf_dir, "src_transactions")
    return read_with_file_positions(
        _stored(transactions, "transactions", cluster_by=("account_id", "trans_date"))
    )
