"""Reports on the run log, which has the same schema as a warehouse's ledger.

Entries may arrive late or be duplicated. A higher ``entry_id`` is more recent, and entries sharing an ID are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import escape_regex, replace_all
from tablehaul.functions.text import enum_rank
from tablehaul.names import QUOTED_NAME_CHARACTERS
from tablehaul.plans.catalog import NAME, data_tables, full_name
from tablehaul.scale.ordering import number_rows_by_group
from tablehaul.sources.formats import TextFormat
from tablehaul.sources.ledger import (
    EMPTY,
    EXISTING_REASONS,
    FAILED,
    SKIPPED,
    STATUSES,
    SUCCEEDED,
)

STATUS_SCHEMA = (
    "db_name string, schema_name string, rel_name string, "
    "last_entry_id bigint, run_stamp string, status string, rows_loaded bigint, first_success string"
)


def _has_status(status: str) -> Column:
    return F.col("status") == status


def latest_status(log_df: DataFrame, previous_df: DataFrame | None = None) -> DataFrame:
    """Return each relation's latest entry and its ``first_success``.

    Pass an earlier result as ``previous_df`` to update it incrementally.
    """
    status_cols = ["run_stamp", "status", "rows_loaded"]
    success_stamp = F.when(_has_status(SUCCEEDED), F.col("run_stamp"))
    entries_df = log_df.select(
        *NAME,
        F.col("entry_id").alias("last_entry_id"),
        *status_cols,
        success_stamp.alias("first_success"),
    )
    if previous_df is not None:
        entries_df = entries_df.unionByName(previous_df)
    return entries_df.groupBy(*NAME).agg(
        F.max("last_entry_id").alias("last_entry_id"),
        *(F.max_by(name, "last_entry_id").alias(name) for name in status_cols),
        F.min("first_success").alias("first_success"),
    )


def find_pending_tables(relations_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return data tables with no successful copy, with their ``failures``, ``last_status`` and ``last_error``."""
    failure_id = F.when(_has_status(FAILED), F.col("entry_id"))
    history_df = log_df.groupBy(*NAME).agg(
        F.bool_or(_has_status(SUCCEEDED)).alias("copied"),
        F.count_distinct(failure_id).alias("failures"),
        F.max_by("status", "entry_id").alias("last_status"),
        F.max_by("error_text", failure_id).alias("last_error"),
    )
    return (
        data_tables(relations_df)
        .join(history_df, NAME, "left")
        .fillna({"copied": False, "failures": 0, "last_status": "never_tried"})
        .filter(~F.col("copied"))
        .select(
            "rel_id",
            full_name().alias("full_name"),
            "failures",
            "last_status",
            "last_error",
        )
    )


def run_outcomes(log_df: DataFrame) -> DataFrame:
    """Return the latest entry for each relation in each run."""
    latest_values = (
        F.max_by(name, "entry_id").alias(name)
        for name in ("status", "reason", "rows_loaded")
    )
    return log_df.groupBy("run_stamp", *NAME).agg(*latest_values)


def run_totals(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate `run_outcomes` per run and database into relation counts by status and total rows loaded."""
    return outcomes_df.groupBy("run_stamp", "db_name").agg(
        *(F.count_if(_has_status(status)).alias(status) for status in STATUSES),
        F.count_if(_has_status(SKIPPED) & (F.col("reason") == EMPTY)).alias(
            "skipped_empty"
        ),
        F.zeroifnull(F.sum(F.when(_has_status(SUCCEEDED), F.col("rows_loaded")))).alias(
            "rows_loaded"
        ),
    )


def write_result_lists(outcomes_df: DataFrame, output_dir: str) -> None:
    """Write the fully qualified names from `run_outcomes` as include/exclude lists, partitioned by run and status."""

    def quote_identifier(part: str) -> Column:
        quoted = F.concat(F.lit('"'), replace_all(F.col(part), {'"': '""'}), F.lit('"'))
        return F.when(
            F.col(part).rlike(f"[{escape_regex(QUOTED_NAME_CHARACTERS)}]"), quoted
        ).otherwise(F.col(part))

    names_df = outcomes_df.select(
        "run_stamp",
        "status",
        F.concat_ws(".", *map(quote_identifier, NAME)).alias("name"),
    )
    names_df.write.partitionBy("run_stamp", "status").text(output_dir)


def skip_list(log_df: DataFrame) -> DataFrame:
    """Return one record per run and destination that was skipped because it already existed.

    Each record has the first source logged and the highest-priority reason.
    """
    skips_df = log_df.filter(
        _has_status(SKIPPED) & F.col("reason").isin(*EXISTING_REASONS)
    )
    records_df = skips_df.groupBy("run_stamp", "dest_name").agg(
        F.min_by(full_name(), "entry_id").alias("source_name"),
        F.max_by("reason", enum_rank(F.col("reason"), EXISTING_REASONS)).alias(
            "reason"
        ),
        F.min("entry_id").alias("first_seen"),
    )
    return number_rows_by_group(
        records_df, ["run_stamp"], ["first_seen"], "list_pos"
    ).drop("first_seen")


def write_skip_lists(skips_df: DataFrame, output_dir: str) -> None:
    """Write each run's `skip_list` records as TSV, sorted across files, plus a JSON summary of counts by reason."""
    line = TextFormat().record(
        skips_df.select("reason", "source_name", "dest_name").schema
    )
    sorted_df = skips_df.orderBy("run_stamp", "list_pos").select(
        "run_stamp", line.alias("line")
    )
    sorted_df.write.partitionBy("run_stamp").text(f"{output_dir}/lists")
    skips_df.groupBy("run_stamp", "reason").count().write.json(f"{output_dir}/summary")
