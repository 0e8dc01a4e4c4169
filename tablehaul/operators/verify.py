"""Validate copied data using checksums, fingerprints and exact diffs.

Checksums and fingerprints are pre-aggregated within each task, so only one row per group and task is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablehaul.definitions import LEAF_COLUMN
from tablehaul.functions.charsets import encode
from tablehaul.functions.columns import column, columns, first_matching_label
from tablehaul.functions.digests import (
    digest_to_longs,
    digest_to_uint32s,
    longs_to_digest,
    exact_sum,
    length_prefixed_row,
    row_hash,
)
from tablehaul.functions.text import to_text
from tablehaul.scale.scratch import materialize
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.sources.formats import TextFormat
from tablehaul.sources.frames import create_local_df
from tablehaul.sources.records import RECORD, RECORD_NO, split_files
from tablehaul.sources.table import Table

_SUM_COLUMNS = ("sum_1", "sum_2", "sum_3", "sum_4")


def _with_digest(df: DataFrame, line: Column) -> DataFrame:
    high, low = digest_to_longs(F.col("_md5"))
    return df.withColumn("_md5", F.md5(line)).withColumns({"_high": high, "_low": low})


def _xor_of_digests() -> Column:
    return longs_to_digest(F.bit_xor("_high"), F.bit_xor("_low"))


def checksums(
    df: DataFrame, line: Column, by: Sequence[Column | str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, ``extra_aggs`` and ``checksum`` (the XOR of the MD5 digests of ``line``) per group.

    The checksum is order-independent, but duplicate lines cancel out in pairs; `portable_fingerprints` detects them.
    """
    aggs = (
        F.count("*").alias("row_count"),
        *extra_aggs,
        _xor_of_digests().alias("checksum"),
    )
    return _with_digest(repartition_small_input(df), line).groupBy(*by).agg(*aggs)


def file_checksums(files_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``file_count``, ``line_count`` and the ``checksum`` of the lines in ``content`` per group of files.

    Bytes are split on LF and one trailing CR is stripped from each line, regardless of file format or encoding.
    """
    # Latin-1 maps every byte to a character, so any file can be split as text.
    latin1_format = TextFormat(charset="LATIN1")
    line = F.col(RECORD)
    lines_df = split_files(
        repartition_small_input(files_df.select(*by, "content")),
        latin1_format,
        keep_empty=True,
    )
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return (
        _with_digest(lines_df, encode(stripped_line, latin1_format.charset))
        .groupBy(*by)
        .agg(
            F.count_if(F.zeroifnull(RECORD_NO) <= 1).alias("file_count"),
            F.count(line).alias("line_count"),
            _xor_of_digests().alias("checksum"),
        )
    )


def portable_fingerprints(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a per-group fingerprint that any database with MD5 can reproduce, for validating remote copies.

    It consists of ``row_count``, ``xor_digest``, and ``sum_1`` to ``sum_4``, the sums of the digests' four 32-bit
    words. The sums detect differences that XOR misses, such as a row appearing three times instead of once.
    """
    return _sum_digests(
        _with_digest(repartition_small_input(df), length_prefixed_row(df.schema)), by
    )


def fingerprints(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and a ``fingerprint`` of the non-key columns per group, from two fast 64-bit row hashes.

    Groups with the same multiset of rows have the same fingerprint; collisions are extremely unlikely.
    """
    value_fields = [field for field in df.schema if field.name not in by]
    totals_df = _sum_digests(
        df.withColumns(
            {"_high": row_hash(value_fields, 1), "_low": row_hash(value_fields, 2)}
        ),
        by,
    )
    return totals_df.select(
        *columns(by),
        "row_count",
        F.concat_ws(":", "row_count", *_SUM_COLUMNS).alias("fingerprint"),
    )


def _sum_digests(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate digests in two phases, first per task and then per group.

    Per-task sums of 32-bit words fit in 64 bits, so only the final aggregation needs the much slower decimals.
    """
    digest_words = zip(
        _SUM_COLUMNS, digest_to_uint32s(F.col("_high"), F.col("_low")), strict=True
    )
    grouped_by_task = df.withColumn("_task", F.spark_partition_id()).groupBy(
        *columns(by), "_task"
    )
    subtotals_df = grouped_by_task.agg(
        F.count("*").alias("row_count"),
        *(F.bit_xor(name).alias(name) for name in ("_high", "_low")),
        *(F.sum(word).alias(name) for name, word in digest_words),
    )
    return subtotals_df.groupBy(*columns(by)).agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        _xor_of_digests().alias("xor_digest"),
        *(exact_sum(name).alias(name) for name in _SUM_COLUMNS),
    )


def _union_with_source_flag(src_df: DataFrame, dst_df: DataFrame) -> DataFrame:
    return src_df.withColumn("_in_source", F.lit(True)).union(
        dst_df.withColumn("_in_source", F.lit(False))
    )


def _contains_floats(field: StructField) -> bool:
    return bool(re.search(r"\b(float|double)\b", field.dataType.simpleString()))


def _normalize_for_comparison(field: StructField) -> Column:
    """Convert columns containing floats to text, because Spark's equality ignores the sign of zero."""
    return (
        to_text(column(field.name), field.dataType)
        if _contains_floats(field)
        else column(field.name)
    )


def compare_summaries(
    src_df: DataFrame, dst_df: DataFrame, by: Sequence[str], digest_column: str
) -> DataFrame:
    """Compare source and destination summaries per group, using null-safe key matching.

    The result has ``src_rows``, ``dst_rows``, the destination's ``digest_column``, and a ``status`` of match, differs,
    missing (source only) or extra (destination only).
    """
    in_source = F.col("_in_source")

    def get_value(side_filter: Column, name: str) -> Column:
        return F.max(F.when(side_filter, F.col(name)))

    src_rows, dst_rows = (
        F.coalesce(get_value(side_filter, "row_count"), F.lit(0))
        for side_filter in (in_source, ~in_source)
    )
    is_match = (src_rows == dst_rows) & (
        get_value(in_source, digest_column) == get_value(~in_source, digest_column)
    )
    status = first_matching_label(
        {"match": is_match, "missing": dst_rows == 0, "extra": src_rows == 0}, "differs"
    )
    return (
        _union_with_source_flag(src_df, dst_df)
        .groupBy(*columns(by))
        .agg(
            src_rows.alias("src_rows"),
            dst_rows.alias("dst_rows"),
            get_value(~in_source, digest_column).alias(digest_column),
            status.alias("status"),
        )
    )


def reconcile(
    src_df: DataFrame, dst_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the per-group `fingerprints` of two tables with the same columns, using `compare_summaries`."""
    comparison_df = compare_summaries(
        fingerprints(src_df, by), fingerprints(dst_df, by), by, "fingerprint"
    )
    return comparison_df.drop("fingerprint")


def replica_drift(df: DataFrame, shard_column: str) -> DataFrame:
    """Return the ``row_count`` of each shard's replica and whether it ``matches`` the replica on the lowest shard."""
    replicas_df = materialize(fingerprints(df, [shard_column]))
    baseline = replicas_df.agg(F.min_by("fingerprint", column(shard_column))).scalar()
    return replicas_df.select(
        column(shard_column),
        "row_count",
        (F.col("fingerprint") == baseline).alias("matches"),
    )


def row_differences(src_df: DataFrame, dst_df: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence counts, ``src_copies`` and ``dst_copies``, differ.

    Uses a single aggregation and no join. Duplicates are counted before the shuffle, so they do not cause skew.
    NaN equals NaN, and 0.0 differs from -0.0.
    """
    in_source = F.col("_in_source")
    float_columns = [field.name for field in src_df.schema if _contains_floats(field)]
    count_aggs = F.count_if(in_source).alias("src_copies"), F.count_if(
        ~in_source
    ).alias("dst_copies")
    return (
        _union_with_source_flag(src_df, dst_df)
        .groupBy(*map(_normalize_for_comparison, src_df.schema))
        .agg(
            *count_aggs, *(F.first(column(name)).alias(name) for name in float_columns)
        )
        .filter(F.col("src_copies") != F.col("dst_copies"))
        .select(*columns(src_df.columns), "src_copies", "dst_copies")
    )


def column_differences(
    src_df: DataFrame, dst_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each non-key column, count the key-matched row ``pairs``, the mismatches, and the nulls on only one side.

    A key is matched only if it has exactly one distinct row on each side, i.e. its min and max rows are equal.
    Values are compared as in `row_differences`.
    """
    value_columns = [name for name in src_df.columns if name not in keys]
    in_source = F.col("_in_source")
    row_struct = F.struct(
        *(
            _normalize_for_comparison(src_df.schema[name]).alias(name)
            for name in value_columns
        )
    )

    def get_unique_row(side_filter: Column) -> Column:
        min_row = F.min(F.when(side_filter, row_struct))
        max_row = F.max(F.when(side_filter, row_struct))
        return F.when(min_row == max_row, min_row)

    def count_mismatches(name: str) -> Column:
        src_value = F.col("src")[name]
        dst_value = F.col("dst")[name]
        return F.struct(
            F.lit(name).alias("col_name"),
            F.count("*").alias("pairs"),
            F.count_if(~src_value.eqNullSafe(dst_value)).alias("differing"),
            F.count_if(src_value.isNotNull() & dst_value.isNull()).alias("null_in_dst"),
            F.count_if(src_value.isNull() & dst_value.isNotNull()).alias("null_in_src"),
        )

    pairs_df = (
        _union_with_source_flag(src_df, dst_df)
        .groupBy(
            *(
                column(key).alias(f"_key_{position}")
                for position, key in enumerate(keys)
            )
        )
        .agg(
            get_unique_row(in_source).alias("src"),
            get_unique_row(~in_source).alias("dst"),
        )
        .dropna(subset=["src", "dst"])
    )
    return pairs_df.agg(
        F.array(*map(count_mismatches, value_columns)).alias("counts")
    ).select(F.inline("counts"))


def control_totals(key: str) -> list[Column]:
    """Return aggregates for auditing a load: ``dest_rows``, and ``id_sum``, the exact sum of a key column."""
    return [F.count("*").alias("dest_rows"), exact_sum(key).alias("id_sum")]


def leaf_totals(table: Table, *aggs: Column) -> DataFrame:
    """Compute numeric aggregates per ``leaf_name`` from the table's files. Empty leaves report zeros."""
    all_leaves_df = create_local_df(
        table.spark, zip(table.leaves()), "leaf_name string"
    )
    totals_df = (
        table.scan(F.col(LEAF_COLUMN).alias("leaf_name"))
        .groupBy("leaf_name")
        .agg(*aggs)
    )
    return all_leaves_df.join(totals_df, "leaf_name", "left").fillna(0)
