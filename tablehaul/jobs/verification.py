"""Validate the existing destination copy of the transactions against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.jobs.inputs import read_partitioned_transactions, read_input
from tablehaul.operators import verify


def _read_source_and_destination(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, sf_dir, "src_transactions"), read_input(
        spark, sf_dir, "dst_transactions"
    )


def checksum_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an order-independent checksum of the lines in uncompressed files, per feed and segment."""
    files_df = read_input(spark, sf_dir, "unload_files").filter(
        F.col("feed") != "packed"
    )
    return verify.file_checksums(files_df, ["feed", "segment_no"])


def fingerprint_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a fingerprint for each source and destination segment, small enough to compare across sites."""
    source_df, destination_df = (
        verify.portable_fingerprints(df, ["segment_no"]).select(
            F.lit(side).alias("side"), "*"
        )
        for side, df in zip(
            ("src", "dst"), _read_source_and_destination(spark, sf_dir), strict=True
        )
    )
    return source_df.union(destination_df)


def reconcile_leaves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each non-empty leaf partition matches, differs, is missing or is extra in the destination."""
    source_df, partition_spec = read_partitioned_transactions(spark, sf_dir)
    dfs = source_df, read_input(spark, sf_dir, "dst_transactions")
    return verify.reconcile(
        *(df.withColumn("leaf_name", partition_spec.leaf()) for df in dfs),
        by=["leaf_name"],
    )


def diff_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact rows that are missing, extra or duplicated in the destination."""
    return verify.row_differences(*_read_source_and_destination(spark, sf_dir))


def diff_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-column mismatches between rows with the same ID, to help diagnose what corrupted the copy."""
    return verify.column_differences(
        *_read_source_and_destination(spark, sf_dir), keys=["trans_id"]
    )


def check_replica_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that all segments hold the same rates. Only one replica is copied, so drift would go unnoticed."""
    return verify.replica_drift(
        read_input(spark, sf_dir, "replica_rates"), "segment_no"
    )
