"""Jobs that plan a migration from the source and destination catalogs and the log of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.jobs.inputs import read_input
from tablehaul.migration.rewrite import Rewrite
from tablehaul.migration.transfer import Transfer
from tablehaul.plans import catalog, dependencies, forecast, history, selection, tables
from tablehaul.scale.scratch import scratch_folder
from tablehaul.sources.ledger import SUCCEEDED
from tablehaul.storage import ZSTD_STORAGE

# Maximum partition tree depth in this warehouse. A longer parent chain indicates a corrupt catalog.
MAX_STEPS = 16

SCHEMA_MAP = {"stage": "landing"}
REWRITE = Rewrite(
    owners={"etl": "loader", "loader": "svc_load"},
    locations={"fast": "bulk", "bulk": "deep"},
    storage=ZSTD_STORAGE,
)


def _read_catalogs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    relations = read_input(spark, sf_dir, "catalog_relations")
    return relations.filter("side = 'src'"), relations.filter("side = 'dst'")


def _read_source_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_catalogs(spark, sf_dir)[0]


def plan_full_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a full migration with compression, returning each table's route, codec and copy order."""
    return selection.full_copy(
        _read_source_catalog(spark, sf_dir), Transfer(compression=True)
    )


def plan_listed_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select relations using the user's include and exclude lists, and report unmatched include entries."""
    table_lists = read_input(spark, sf_dir, "table_lists")
    include, exclude = (
        table_lists.filter(F.col("list_name") == name)
        for name in ("include", "exclude")
    )
    return selection.listed_copy(
        _read_source_catalog(spark, sf_dir), include, exclude, MAX_STEPS
    )


def plan_skip_existing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify tables that already exist at the destination, after mapping the staging schema to its new name."""
    return selection.skip_existing(
        *_read_catalogs(spark, sf_dir), SCHEMA_MAP, MAX_STEPS
    )


def plan_changed_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect which tables and leaf partitions have changed since they were last copied."""
    return selection.changed_tables(*_read_catalogs(spark, sf_dir))


def plan_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tables not yet copied successfully, with their failure count and latest error."""
    return history.find_pending_tables(
        _read_source_catalog(spark, sf_dir), read_input(spark, sf_dir, "copy_log")
    )


def plan_table_definitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's definition, rewritten for the destination."""
    columns = read_input(spark, sf_dir, "catalog_columns")
    return tables.destination_definitions(
        _read_source_catalog(spark, sf_dir), columns, REWRITE
    )


def find_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find column mismatches between source and destination tables."""
    return tables.schema_drift(
        *_read_catalogs(spark, sf_dir), read_input(spark, sf_dir, "catalog_columns")
    )


def map_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each source column type to a Spark type, and count the columns that would fall back to strings."""
    return tables.column_types(
        _read_source_catalog(spark, sf_dir),
        read_input(spark, sf_dir, "catalog_columns"),
    )


def rollup_partition_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size of every partitioned table and each of its intermediate partitions."""
    return catalog.tree_sizes(_read_source_catalog(spark, sf_dir), MAX_STEPS)


def order_object_creation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the source relations into creation waves in topological order."""
    return dependencies.creation_waves(
        _read_source_catalog(spark, sf_dir),
        read_input(spark, sf_dir, "catalog_depends"),
    )


def trace_failure_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find views that would return incorrect data because an upstream table failed to copy."""
    dependency_edges = read_input(spark, sf_dir, "catalog_depends")
    copy_log = read_input(spark, sf_dir, "copy_log")
    return dependencies.failure_impact(
        _read_source_catalog(spark, sf_dir), dependency_edges, copy_log
    )


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's result lists, and count its tables per database and status."""
    outcomes = history.run_outcomes(read_input(spark, sf_dir, "copy_log"))
    history.write_result_lists(outcomes, scratch_folder(spark, "result-lists"))
    return history.run_totals(outcomes)


def compact_skip_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return each run's list of tables skipped because they already existed."""
    skipped_tables = history.skip_list(read_input(spark, sf_dir, "copy_log"))
    history.write_skip_lists(skipped_tables, scratch_folder(spark, "skip-lists"))
    return skipped_tables


def predict_copy_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the duration of each successful copy in the latest run, using a model fitted on earlier runs."""
    copy_log = read_input(spark, sf_dir, "copy_log")
    is_latest_run = F.col("run_stamp") == copy_log.agg(F.max("run_stamp")).first()[0]
    copies = (
        copy_log.filter(is_latest_run & (F.col("status") == SUCCEEDED))
        .select("entry_id", "route", "rows_sent")
        .distinct()
    )
    return forecast.predict_copy_times(
        copies, forecast.fit_copy_times(copy_log.filter(~is_latest_run))
    )
