"""Choose the task count and join strategy based on input size."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 128 << 20
_MAX_TASKS = 200_000

# Sources without size statistics, such as SQL databases, report the maximum possible size.
_UNKNOWN_BYTES = 2**60


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes, based on plan statistics."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())
    )


def task_count(df: DataFrame) -> int:
    """Return a task count that uses all cores and limits the input per task, without creating tiny tasks."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return min(max(1, parallelism, size_bytes // _MAX_TASK_BYTES), _MAX_TASKS)


def repartition_small_input(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition an input that is too small to be scanned by all cores. Use before expensive per-row operations.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    num_tasks = task_count(df)
    return (
        df.repartition(num_tasks, *cols)
        if num_tasks > 1 and input_bytes(df) < num_tasks * (2 << 20)
        else df
    )
