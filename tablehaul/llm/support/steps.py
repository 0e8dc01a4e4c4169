"""Shared helpers for text operators: checkpointing DataFrames and computing per-document columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from tablehaul.llm.support.texts import iter_chunks
from tablehaul.scale.scratch import materialize, materialize_result
from tablehaul.scale.sizing import repartition_small_input

# Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each write's shuffle files as soon as the write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` like `checkpoint`, and discard its intermediate tables."""
    with freeing_shuffles(spark):
        return materialize_result(compute)


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any with the same names. The struct is evaluated once."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_text_udf(compute: Callable[[pa.Array], Mapping], schema: str) -> Column:
    """Apply ``compute`` to chunks of texts in an Arrow UDF that returns a struct. Only the text is sent to Python."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(compute(chunk), pa.schema(arrow_type))
            for chunk in iter_chunks(texts)
        ]
        return pa.chunked_array(
            [chunk.to_struct_array() for chunk in chunks], arrow_type
        ).combine_chunks()

    return F.arrow_udf(compute_batch, struct_type)(sanitize_utf8())


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    return with_struct_fields(
        repartition_small_input(docs), apply_text_udf(compute, schema)
    )
