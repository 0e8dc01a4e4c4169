"""Distribute rows across shards and sort them by clustering key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tablehaul.definitions import (
    LEAF_COLUMN,
    SHARD_COLUMN,
    UNPARTITIONED_LEAF,
    TableDef,
)
from tablehaul.errors import InvalidRequest
from tablehaul.functions.columns import column, columns
from tablehaul.partitioning import MAX_LEAVES
from tablehaul.scale.ordering import number_rows, sort_into_partitions
from tablehaul.scale.sizing import task_count
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import collect_at_most, create_local_df
from tablehaul.sources.table import Table

_HASH_BUCKETS = 4096
_MIN_ROWS_PER_WRITER = 1000

# Without a shuffle, each task writes one file per leaf and shard in its data. Up to this multiple of the post-shuffle
# file count, the extra files are cheaper than moving all rows across the network.
_SHUFFLE_FILE_THRESHOLD = 8


def hash_shard(keys: Sequence[StructField], shards: int) -> Column:
    """Hash a key to a shard, consistently across tables with the same shard count and regardless of integer width."""
    values = (
        (
            column(key.name).cast("bigint")
            if isinstance(key.dataType, IntegralType)
            else column(key.name)
        )
        for key in keys
    )
    return F.pmod(F.hash(*values), F.lit(shards))


def round_robin_shard(shards: int) -> Column:
    """Assign shards round-robin from a per-task offset. The distribution is even regardless of row values."""
    offset = F.xxhash64(F.spark_partition_id()) % shards
    return F.pmod(F.monotonically_increasing_id() + offset, F.lit(shards)).cast("int")


class DistributionStats:
    """Row and source task counts for leaf partitions and shards. Only the routing columns are read.

    Leaf and shard pairs are hashed into `_HASH_BUCKETS` buckets to bound the data collected and broadcast.
    """

    def __init__(self, rows: DataFrame):
        self._slot = F.pmod(
            F.hash(*get_routing_columns(rows)), F.lit(_HASH_BUCKETS)
        ).alias("_slot")
        leaf = (
            F.col(LEAF_COLUMN)
            if LEAF_COLUMN in rows.columns
            else F.lit(UNPARTITIONED_LEAF).alias(LEAF_COLUMN)
        )
        routing_df = rows.select(leaf, self._slot, F.spark_partition_id().alias("task"))
        grouped = (
            routing_df.groupBy(*routing_df.columns)
            .count()
            .groupingSets([[LEAF_COLUMN], ["_slot"], []], LEAF_COLUMN, "_slot")
        )
        totals_df = grouped.agg(
            F.sum("count"), F.count("*"), F.approx_count_distinct("task")
        )

        self.by_leaf = {}
        self._by_slot = {}
        self._files = 0
        self._tasks = 0
        for leaf, bucket, num_rows, num_files, num_tasks in collect_at_most(
            totals_df, MAX_LEAVES + _HASH_BUCKETS, "leaves"
        ):
            if leaf is not None:
                self.by_leaf[leaf] = num_rows
            elif bucket is not None:
                self._by_slot[bucket] = num_rows
            else:
                self._files, self._tasks = num_files, num_tasks

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition rows evenly across write tasks if that avoids many small files or improves parallelism.

        Small leaves and shards share a writer. Skewed ones are salted across writers in proportion to their row count.
        """
        total_rows = sum(self._by_slot.values())
        num_writers = min(task_count(rows), total_rows // _MIN_ROWS_PER_WRITER + 1)
        too_many_files = self._files > _SHUFFLE_FILE_THRESHOLD * (
            num_writers + len(self._by_slot)
        )
        has_idle_cores = 2 * self._tasks < min(
            num_writers, rows.sparkSession.sparkContext.defaultParallelism
        )
        if not total_rows or not (too_many_files or has_idle_cores):
            return rows

        rows_per_writer = total_rows / num_writers
        rows_assigned = 0
        assignments = []
        for bucket, num_rows in Counter(self._by_slot).most_common():
            assignments.append(
                (
                    bucket,
                    int(rows_assigned / rows_per_writer),
                    max(round(num_rows / rows_per_writer), 1),
                )
            )
            rows_assigned += num_rows
        assignments_df = create_local_df(
            rows.sparkSession, assignments, "_slot int, _first int, _ways int"
        )
        writer_id = (F.col("_first") + F.spark_partition_id() % F.col("_ways")).alias(
            "_writer"
        )
        joined_df = rows.select("*", self._slot).join(
            F.broadcast(assignments_df), "_slot", "left"
        )
        return (
            joined_df.select(*columns(rows.columns), writer_id)
            .repartitionById(num_writers, "_writer")
            .drop("_writer")
        )


def get_routing_columns(rows: DataFrame) -> list[str]:
    return [name for name in (LEAF_COLUMN, SHARD_COLUMN) if name in rows.columns]


def arrange_for_write(
    rows: DataFrame, definition: TableDef, newly_routed: bool
) -> tuple[DataFrame, DistributionStats | None]:
    """Add `SHARD_COLUMN`, then repartition and sort the rows for writing.

    Rows that arrive with a leaf and shard already assigned are not shuffled unless the table is clustered.
    """
    distribution = definition.distribution
    needs_shard = bool(distribution.shards) and SHARD_COLUMN not in rows.columns
    if needs_shard and distribution.keys:
        keys = [definition.schema[name] for name in distribution.keys]
        rows = rows.withColumn(SHARD_COLUMN, hash_shard(keys, distribution.shards))
        newly_routed = True

    stats = DistributionStats(rows) if newly_routed or definition.partitioning else None
    sort_order = [column(name).asc_nulls_last() for name in definition.cluster_by]
    if sort_order:
        rows = sort_into_partitions(rows, [*get_routing_columns(rows), *sort_order])
    elif newly_routed:
        rows = stats.gather(rows)

    if needs_shard and not distribution.keys:
        # Assign round-robin shards after any shuffle, so a task retry cannot route rows to different partitions.
        rows = rows.withColumn(SHARD_COLUMN, round_robin_shard(distribution.shards))
        rows = (
            rows.sortWithinPartitions(*get_routing_columns(rows), *sort_order)
            if sort_order
            else rows
        )
    return rows, stats


def select_first_replica(rows: DataFrame, shard_column: str) -> DataFrame:
    """Return the lowest-numbered shard's copy of a replicated table that was read from all shards."""
    min_shard = rows.agg(F.min(column(shard_column))).first()[0]
    return rows.filter(column(shard_column) == min_shard).drop(shard_column)


def read_with_file_positions(table: Table) -> DataFrame:
    """Read a freshly clustered table, adding ``file_no`` (in key order) and ``row_no`` (within each file)."""
    if (
        not table.definition.cluster_by
        or len(table.manifest().parts) > 1
        or table.definition.distribution.shards
    ):
        raise InvalidRequest(f"{table.name} is not one sorted run of files")
    rows = table.scan(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("row_no"),
    )
    task_id, file_index = (
        F.regexp_extract("_file", r"^part-(\d+)-.*c(\d+)\.", group).cast("int")
        for group in (1, 2)
    )
    numbered_df, _ = number_rows(
        rows.select("_file").distinct(), [task_id, file_index], "file_no"
    )
    files_df = numbered_df.withColumn("file_no", (F.col("file_no") - 1).cast("int"))
    return lookup_join(rows, files_df, ["_file"], "inner").select(
        "file_no", "row_no", *columns(table.definition.names)
    )
