"""Global sorting and row numbering without an unpartitioned window."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import column, columns
from tablehaul.scale.scratch import materialize
from tablehaul.scale.sizing import task_count
from tablehaul.scale.skew import lookup_join

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def sort_into_partitions(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows globally by range partitioning them and sorting within each partition.

    The input partition ID breaks ties, so even a heavily skewed key is split across several partitions.
    """
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    return (
        tagged_df.repartitionByRange(task_count(rows), *order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def partition_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the total size of all preceding partitions. The lookup array is bounded by the shuffle partition count."""
    offsets = itertools.accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at 1 and return the result with its row count. Ties are broken arbitrarily.

    The sorted partitions are materialized first, so row numbers are stable across repeated reads.
    """
    sorted_df = materialize(
        sort_into_partitions(rows, order).withColumn(
            name, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(column(name), _ROW_BITS).cast("int")
    row_index = column(name).bitwiseAND(2**_ROW_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    return sorted_df.withColumn(
        name, partition_offset(partition_id, sizes) + row_index + 1
    ), sum(sizes.values())


def number_rows_by_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window function, this distributes a large group across many tasks."""
    numbered_df, _ = number_rows(rows, [*columns(group_cols), *order], name)
    group_starts_df = numbered_df.groupBy(*columns(group_cols)).agg(
        F.min(column(name)).alias("_first")
    )
    joined_df = lookup_join(
        numbered_df, group_starts_df, group_cols, "inner", nulls_match=True
    )
    return joined_df.withColumn(name, column(name) - F.col("_first") + 1).drop("_first")
