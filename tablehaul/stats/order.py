"""Exact order statistics: equi-depth histograms and storage order correlation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablehaul.functions.columns import column, columns
from tablehaul.scale.concurrency import run_concurrently
from tablehaul.scale.ordering import number_rows, sort_into_partitions
from tablehaul.scale.scratch import materialize
from tablehaul.sources.frames import create_local_df, union_all
from tablehaul.stats.cells import Cells


def compute_histogram(
    df: DataFrame, col_names: Sequence[str], buckets: int = 100
) -> DataFrame:
    """Compute exact equi-depth bounds. Bound b of n sorted values is at zero-based position b * (n - 1) // buckets.

    Value counts are sorted into range partitions (slices), whose sizes determine which slice contains each bound.
    Only those slices are scanned again: at most one per bound, regardless of table size.
    """
    cells = Cells(df, col_names)
    sorted_df = sort_into_partitions(cells.value_counts(), ["_column", *cells.slots])
    sliced_df = materialize(sorted_df.withColumn("_slice", F.spark_partition_id()))
    bound_slices = list(
        _find_slices_with_bounds(
            sliced_df.groupBy("_column", "_slice").sum("row_count").collect(), buckets
        )
    )
    offsets_df = create_local_df(
        df.sparkSession,
        bound_slices,
        "_column int, _slice int, _start bigint, _last bigint",
    )

    def count_bounds_before(position: Column) -> Column:
        ceiling = F.call_function(
            "div", position * buckets + F.col("_last") - 1, F.col("_last")
        )
        return (
            F.when(position == 0, 0)
            .when(position > F.col("_last"), buckets + 1)
            .otherwise(ceiling)
            .cast("int")
        )

    running_window = (
        Window.partitionBy("_column", "_slice")
        .orderBy(*cells.slots)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_bound = count_bounds_before(F.col("_end") - F.col("row_count"))
    end_bound = count_bounds_before(F.col("_end"))
    bound_numbers = F.explode(F.sequence(start_bound, end_bound - 1))
    return (
        sliced_df.filter(
            F.col("_slice").isin(list({slice_id for _, slice_id, _, _ in bound_slices}))
        )
        .join(F.broadcast(offsets_df), ["_column", "_slice"])
        .withColumn("_end", F.col("_start") + F.sum("row_count").over(running_window))
        .filter(start_bound < end_bound)
        .select(
            cells.name(),
            bound_numbers.alias("bound_no"),
            cells.text().alias("bound_text"),
        )
    )


def _find_slices_with_bounds(
    slice_sizes: list[Row], buckets: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (column index, slice ID, start position, column's last position) for each slice containing a bound."""
    totals, offsets = Counter(), Counter()
    for col_index, _, size in slice_sizes:
        totals[col_index] += size
    for col_index, slice_id, size in sorted(slice_sizes):
        start, last = offsets[col_index], totals[col_index] - 1
        if any(
            start <= bound * last // buckets < start + size
            for bound in range(buckets + 1)
        ):
            yield col_index, slice_id, start, last
        offsets[col_index] += size


def compute_order_correlation(
    df: DataFrame, col_names: Sequence[str], stored_by: Sequence[str]
) -> DataFrame:
    """Compute the correlation, from -1 to 1, between each column's sort order and the storage order.

    Non-null values are ranked in both orders, and Spearman's rank correlation is computed from the squared rank
    differences.
    """

    def compute_correlation(name: str) -> DataFrame:
        sort_cols = columns(dict.fromkeys([*stored_by, name]))
        stored_df, count = number_rows(
            df.filter(column(name).isNotNull()).select(*sort_cols), sort_cols, "_stored"
        )
        ranked_df, _ = number_rows(
            stored_df.select(column(name), "_stored"),
            [column(name), "_stored"],
            "_sorted",
        )
        rank_diff = (F.col("_stored") - F.col("_sorted")).cast("double")
        correlation = 1 - F.try_divide(
            6 * F.sum(rank_diff * rank_diff), F.lit(float(count**3 - count))
        )
        value_count = F.lit(count).cast("bigint").alias("value_count")
        return ranked_df.agg(
            F.lit(name).alias("col_name"), value_count, correlation.alias("correlation")
        )

    return union_all(run_concurrently(df.sparkSession, compute_correlation, col_names))
