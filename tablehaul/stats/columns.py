"""Column profiling and value frequency statistics."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.functions.charsets import find_unencodable_characters
from tablehaul.functions.columns import column, columns, stack_rows
from tablehaul.functions.text import to_text
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.sources.frames import create_local_df, union_all
from tablehaul.stats.cells import Cells

# Width in bytes that a database reports for each fixed-width type.
FIXED_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    DateType: 4,
    FloatType: 4,
    IntegerType: 4,
    DecimalType: 8,
    DoubleType: 8,
    LongType: 8,
    TimestampNTZType: 8,
    TimestampType: 8,
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's ``null_frac``, ``avg_width`` and exact ``distinct_count``.

    ``n_distinct`` equals the distinct count if that is at most 10% of the row count. Otherwise the cardinality is
    likely to grow with the table, so it is reported as a negative fraction of the row count, where -1 means unique.
    """
    cells = Cells(
        repartition_small_input(df).select(*map(_encode_with_width, df.schema)),
        df.columns,
    )
    widths = (
        F.when(F.isnotnull(slot), FIXED_WIDTHS.get(type(dtype)) or F.col(slot)["width"])
        for slot, dtype in cells.slots.items()
    )
    counts_df = cells.value_counts(with_nulls=True).select(
        "_column", "row_count", F.coalesce(*widths).alias("width")
    )
    all_columns_df = create_local_df(
        df.sparkSession, zip(range(len(df.columns))), "_column int"
    )

    count, width = F.col("row_count"), F.col("width")
    total = F.sum(count)
    non_null = F.sum(F.when(width.isNotNull(), count).otherwise(0))
    distinct = F.count(width)
    return (
        union_all([counts_df, all_columns_df])
        .groupBy(cells.name())
        .agg(
            F.zeroifnull(F.try_divide(total - non_null, total)).alias("null_frac"),
            F.try_divide(F.sum(width * count), non_null).alias("avg_width"),
            distinct.alias("distinct_count"),
            F.when(distinct * 10 > total, -distinct / total)
            .otherwise(distinct)
            .alias("n_distinct"),
        )
    )


def _encode_with_width(field: StructField) -> Column:
    """Encode variable-width values as a struct of ``width`` and bytes. Fixed-width values are returned unchanged."""
    value = column(field.name)
    if type(field.dataType) in FIXED_WIDTHS:
        return value
    data = (
        value
        if isinstance(field.dataType, BinaryType)
        else to_text(value, field.dataType).cast("binary")
    )
    return F.when(
        value.isNotNull(), F.struct(F.length(data).alias("width"), data.alias("key"))
    ).alias(field.name)


def compute_most_common_values(
    df: DataFrame, col_names: Sequence[str], top: int = 100
) -> DataFrame:
    """Return each column's ``top`` values that occur at least twice, ranked by descending count and then by text.

    Each task keeps only its local top values before the final shuffle, so no task ranks an entire column.
    """
    cells = Cells(repartition_small_input(df), col_names)
    rank = F.row_number().over(
        Window.partitionBy("col_name").orderBy(F.desc("row_count"), "value_text")
    )
    return (
        cells.value_counts()
        .filter(F.col("row_count") > 1)
        .select(cells.name(), cells.text().alias("value_text"), "row_count")
        .select("col_name", rank.alias("value_rank"), "value_text", "row_count")
        .filter(F.col("value_rank") <= top)
        .withColumn("frequency", F.col("row_count") / df.agg(F.count("*")).scalar())
    )


def compute_functional_dependencies(
    df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Compute the ``joint_distinct`` count and dependency ``degree`` for each ordered column pair (a, b).

    The degree is the fraction of rows whose value of a maps to exactly one value of b. Null counts as a regular value.
    """
    text_cols = {
        name: to_text(column(name), df.schema[name].dataType) for name in col_names
    }
    column_pairs = (
        [F.lit(a), text_cols[a], F.lit(b), text_cols[b]]
        for a, b in itertools.combinations(col_names, 2)
    )
    pair_cols = ["a", "value_a", "b", "value_b"]
    directed_pairs = [["a", "b", "value_a"], ["b", "a", "value_b"]]
    total_rows = F.sum("_rows").alias("_rows")
    value_stats_df = (
        df.groupBy(*columns(col_names))
        .agg(F.count("*").alias("_rows"))
        .select(stack_rows(column_pairs, *pair_cols), "_rows")
        .groupBy(*pair_cols)
        .agg(total_rows)
        .select(stack_rows(directed_pairs, "col_a", "col_b", "value"), "_rows")
        .groupBy("col_a", "col_b", "value")
        .agg(F.count("*").alias("partners"), total_rows)
    )
    all_pairs_df = create_local_df(
        df.sparkSession,
        itertools.permutations(col_names, 2),
        "col_a string, col_b string",
    )
    supporting_rows = F.sum(F.when(F.col("partners") == 1, F.col("_rows")).otherwise(0))
    return (
        union_all([value_stats_df, all_pairs_df])
        .groupBy("col_a", "col_b")
        .agg(
            F.zeroifnull(F.sum("partners")).alias("joint_distinct"),
            (supporting_rows / F.sum("_rows")).alias("degree"),
        )
    )


def find_unencodable_code_points(
    df: DataFrame, col_names: Sequence[str], charset: str
) -> DataFrame:
    """Return the code points in each text column that ``charset`` cannot encode, with row and occurrence counts."""
    cells = Cells(repartition_small_input(df), col_names)
    # Each array holds the deduplicated characters (to count rows), followed by the full list (to count occurrences).
    in_distinct_prefix = F.col("place") < F.col("kinds")
    return (
        cells.rows.select(
            cells.name(),
            find_unencodable_characters(cells.text(), charset).alias("found"),
        )
        .withColumn("once", F.array_distinct("found"))
        .select(
            "col_name",
            F.array_size("once").alias("kinds"),
            F.concat("once", "found").alias("listed"),
        )
        .select(
            "col_name",
            "kinds",
            F.posexplode_outer("listed").alias("place", "character"),
        )
        .filter(F.isnotnull("character"))
        .groupBy("col_name", F.ascii("character").alias("code_point"))
        .agg(
            F.count_if(in_distinct_prefix).alias("row_count"),
            F.count_if(~in_distinct_prefix).alias("occurrences"),
        )
    )
