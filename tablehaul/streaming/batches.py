"""Apply each streaming micro-batch to destination tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tablehaul.definitions import UNPARTITIONED_LEAF
from tablehaul.operators.compaction import compact, compact_errors
from tablehaul.operators.load import APPEND, TRUNCATE, load
from tablehaul.operators.staging import count_by_leaf
from tablehaul.sources.table import Manifest, Table

# Maximum number of data directories per leaf partition after a micro-batch.
MOST_PARTS = 12


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent table writes.

    Spark replays the last batch after a crash, so each table records the batch ID in the same commit as the data and
    skips batches that it has already committed.
    """

    stream_id: str
    number: int
    rows: DataFrame

    def append(self, table: Table, rows: DataFrame, quarantine: bool = False) -> None:
        """Append rows and compact small directories to keep manifest size and scan overhead bounded across batches."""
        if manifest := self._claim(table):
            load(table, rows, APPEND, quarantine=quarantine, manifest=manifest)
        compact(table, MOST_PARTS)
        compact_errors(table, MOST_PARTS)

    def update(
        self, table: Table, merge: Callable[[DataFrame], DataFrame], keys_df: DataFrame
    ) -> None:
        """Overwrite a table's rows with the result of applying ``merge`` to them.

        For a partitioned table, only the leaf partitions that ``keys_df`` maps to are read and rewritten.
        """
        if manifest := self._claim(table):
            leaves = (
                list(count_by_leaf(keys_df, table.definition))
                if table.definition.partitioning
                else [UNPARTITIONED_LEAF]
            )
            existing_df = table.read_parts(
                [part for part in manifest.parts if part.leaf in leaves]
            )
            load(
                table,
                merge(existing_df),
                TRUNCATE,
                leaves=leaves,
                skip_empty=False,
                manifest=manifest,
            )

    def _claim(self, table: Table) -> Manifest | None:
        manifest = table.manifest()
        key = f"stream:{self.stream_id}"
        return (
            manifest.with_progress(key, self.number)
            if manifest.progress.get(key, -1) < self.number
            else None
        )


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    sink: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream. Process available data and stop, unless ``interval`` (e.g. "1 minute") is set."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint directory, so it has the same lifetime as the batch ID sequence.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(MicroBatch(stream_id or checkpoint_dir, batch_id, batch_df))

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
