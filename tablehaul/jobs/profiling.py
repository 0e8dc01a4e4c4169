"""Jobs that profile the source data to plan its layout and provide initial statistics for the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.jobs.inputs import (
    SOURCE_SEGMENTS,
    read_partitioned_transactions,
    read_input,
)
from tablehaul.sources.frames import union_all
from tablehaul.stats.columns import (
    profile_columns,
    compute_most_common_values,
    compute_functional_dependencies,
    find_unencodable_code_points,
)
from tablehaul.stats.order import compute_histogram, compute_order_correlation
from tablehaul.stats.partitions import (
    estimate_distinct_by_partition,
    estimate_quantiles_by_partition,
)
from tablehaul.stats.placement import evaluate_distribution_keys, compute_shard_skew

FREE_TEXT_COLUMNS = {
    "src_transactions": ("memo", "region"),
    "src_accounts": ("holder",),
    "documents": ("text",),
}


def _read_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "src_transactions")


def column_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the null fraction, average width and distinct count of every transaction and document column."""
    return union_all(
        profile_columns(read_input(spark, sf_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("src_transactions", "documents")
    )


def distinct_counts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of IDs, accounts and memos per leaf partition, per date range and for the whole table."""
    return estimate_distinct_by_partition(
        *read_partitioned_transactions(spark, sf_dir),
        ["trans_id", "account_id", "memo"],
    )


def most_common_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most common values and their frequencies for each of seven transaction columns."""
    columns = [
        "account_id",
        "trans_date",
        "region",
        "amount",
        "status",
        "settled",
        "memo",
    ]
    return compute_most_common_values(
        _read_transactions(spark, sf_dir), columns, top=100
    )


def histogram_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact bounds of a 100-bucket equi-depth histogram for numeric, date and string columns."""
    return compute_histogram(
        _read_transactions(spark, sf_dir),
        ["account_id", "trans_date", "amount", "memo"],
        buckets=100,
    )


def histogram_bounds_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the deciles of ``amount`` per leaf partition and for the whole table."""
    return estimate_quantiles_by_partition(
        *read_partitioned_transactions(spark, sf_dir), "amount", parts=10
    )


def storage_order_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each column's sort order with storage order. Nearly sorted columns gain little from clustering."""
    columns = ["trans_id", "account_id", "trans_date", "amount"]
    return compute_order_correlation(
        _read_transactions(spark, sf_dir), columns, stored_by=["loaded_at", "trans_id"]
    )


def extended_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the functional dependencies between account, region, status and segment."""
    return compute_functional_dependencies(
        _read_transactions(spark, sf_dir),
        ["account_id", "region", "status", "segment_no"],
    )


def shard_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report transaction data skew across the source segments, with each segment's most frequent account."""
    report = compute_shard_skew(
        _read_transactions(spark, sf_dir), "segment_no", "account_id", SOURCE_SEGMENTS
    )
    return report.withColumnsRenamed({"keys": "accounts", "top_key": "top_account"})


def encoding_preflight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find characters in free-text columns that would cause a copy to a Latin-1 destination to fail."""
    return union_all(
        find_unencodable_code_points(
            read_input(spark, sf_dir, table), columns, "LATIN1"
        ).withColumn("col_name", F.concat(F.lit(f"{table}."), "col_name"))
        for table, columns in FREE_TEXT_COLUMNS.items()
    )


def compare_distribution_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the best-case skew of four candidate distribution keys for the transactions across 24 shards."""
    candidates = [
        ["account_id"],
        ["account_id", "trans_date"],
        ["region"],
        ["trans_id"],
    ]
    return evaluate_distribution_keys(
        _read_transactions(spark, sf_dir), candidates, shards=24
    )
