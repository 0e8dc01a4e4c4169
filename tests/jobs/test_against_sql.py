"""Check that every job with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from tablehaul.jobs import (
    constraints,
    constraints_sql,
    copies,
    copies_sql,
    planning,
    planning_sql,
    profiling,
    profiling_sql,
    unloads,
    unloads_sql,
    values,
    values_sql,
    verification,
    verification_sql,
)
from tests.jobs.results import run_job
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    constraints.conform_to_destination: constraints_sql.CONFORM_TO_DESTINATION,
    constraints.fill_default_and_generated: constraints_sql.FILL_DEFAULT_AND_GENERATED,
    constraints.check_row_rules: constraints_sql.CHECK_ROW_RULES,
    constraints.check_unique_keys: constraints_sql.CHECK_UNIQUE_KEYS,
    constraints.check_foreign_keys: constraints_sql.CHECK_FOREIGN_KEYS,
    constraints.apply_row_policies: constraints_sql.APPLY_ROW_POLICIES,
    constraints.assign_sequence_values: constraints_sql.ASSIGN_SEQUENCE_VALUES,
    constraints.load_constrained_table: constraints_sql.LOAD_CONSTRAINED_TABLE,
    constraints.load_with_cascading_rejects: constraints_sql.LOAD_WITH_CASCADING_REJECTS,
    copies.copy_verified_by_year: copies_sql.COPY_VERIFIED_BY_YEAR,
    copies.copy_all_types_through_csv: copies_sql.COPY_ALL_TYPES_THROUGH_CSV,
    copies.copy_through_compressed_files: copies_sql.COPY_THROUGH_COMPRESSED_FILES,
    copies.transfer_in_default_codecs: copies_sql.TRANSFER_IN_DEFAULT_CODECS,
    copies.join_colocated_tables: copies_sql.JOIN_COLOCATED_TABLES,
    copies.copy_replicated_once: copies_sql.COPY_REPLICATED_ONCE,
    copies.copy_shard_to_shard: copies_sql.COPY_SHARD_TO_SHARD,
    copies.route_stepped_ranges: copies_sql.ROUTE_STEPPED_RANGES,
    planning.plan_full_copy: planning_sql.PLAN_FULL_COPY,
    planning.plan_listed_copy: planning_sql.PLAN_LISTED_COPY,
    planning.plan_skip_existing: planning_sql.PLAN_SKIP_EXISTING,
    planning.plan_changed_tables: planning_sql.PLAN_CHANGED_TABLES,
    planning.plan_retry: planning_sql.PLAN_RETRY,
    planning.plan_table_definitions: planning_sql.PLAN_TABLE_DEFINITIONS,
    planning.find_schema_drift: planning_sql.FIND_SCHEMA_DRIFT,
    planning.rollup_partition_trees: planning_sql.ROLLUP_PARTITION_TREES,
    planning.order_object_creation: planning_sql.ORDER_OBJECT_CREATION,
    planning.trace_failure_impact: planning_sql.TRACE_FAILURE_IMPACT,
    planning.run_report: planning_sql.RUN_REPORT,
    planning.compact_skip_list: planning_sql.COMPACT_SKIP_LIST,
    profiling.column_stats: profiling_sql.COLUMN_STATS,
    profiling.most_common_values: profiling_sql.MOST_COMMON_VALUES,
    profiling.histogram_bounds: profiling_sql.HISTOGRAM_BOUNDS,
    profiling.storage_order_correlation: profiling_sql.STORAGE_ORDER_CORRELATION,
    profiling.extended_stats: profiling_sql.EXTENDED_STATS,
    profiling.shard_skew_report: profiling_sql.SHARD_SKEW_REPORT,
    profiling.encoding_preflight: profiling_sql.ENCODING_PREFLIGHT,
    profiling.compare_distribution_keys: profiling_sql.COMPARE_DISTRIBUTION_KEYS,
    unloads.unload_csv: unloads_sql.UNLOAD_CSV,
    unloads.unload_text_format: unloads_sql.UNLOAD_TEXT_FORMAT,
    unloads.unload_fixed_width: unloads_sql.UNLOAD_FIXED_WIDTH,
    unloads.unload_legacy_encoding: unloads_sql.UNLOAD_LEGACY_ENCODING,
    unloads.external_table_round_trip: unloads_sql.EXTERNAL_TABLE_ROUND_TRIP,
    values.encode_nested_values: values_sql.ENCODE_NESTED_VALUES,
    values.decode_ranges: values_sql.DECODE_RANGES,
    verification.fingerprint_shards: verification_sql.FINGERPRINT_SHARDS,
    verification.reconcile_leaves: verification_sql.RECONCILE_LEAVES,
    verification.diff_rows: verification_sql.DIFF_ROWS,
    verification.diff_columns: verification_sql.DIFF_COLUMNS,
    verification.check_replica_copies: verification_sql.CHECK_REPLICA_COPIES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, sf_dir, job):
    assert_matches_sql(run_job(job, spark, sf_dir), sf_dir, EXPECTED_SQL[job])
