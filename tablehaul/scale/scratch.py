"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.sources.filesystem import FileSystem, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_intermediate_folders: ContextVar[list[OwnedFolder]] = ContextVar("steps")
_one_machine_folders: list[str] = []


def set_local_scratch_folder(folder: str) -> None:
    """Set the fallback scratch directory for local-mode sessions that have no checkpoint directory."""
    _one_machine_folders.append(folder)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if (
        not folder
        and _one_machine_folders
        and spark.sparkContext.master.partition("[")[0] == "local"
    ):
        folder = _one_machine_folders[-1]
    if not folder:
        raise InvalidRequest(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete all tables materialized within the block on exit. Use for jobs that write their results elsewhere."""
    tracked_folders = []
    token = _intermediate_folders.set(tracked_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize_tracked(_intermediate_folders.get([]), rows)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it materialized."""
    outer_folders = _intermediate_folders.get([])
    with temporary_steps():
        return _materialize_tracked(outer_folders, compute())


def materialize_and_test(rows: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """Materialize the DataFrame and check in the same pass whether any row matches ``condition``."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("hits"))
    )
    return materialized_df, observation.get["hits"] > 0


def _materialize_tracked(
    tracked_folders: list[OwnedFolder], rows: DataFrame
) -> DataFrame:
    spark = rows.sparkSession
    folder = OwnedFolder(FileSystem(spark), shared_folder(spark), "step-")
    tracked_folders.append(folder)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
