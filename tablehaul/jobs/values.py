"""Jobs that convert columns to and from their database text representation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tablehaul.functions.columns import first_matching_label
from tablehaul.functions.intervals import interval_from_text, interval_to_text
from tablehaul.functions.ranges import make_range, range_from_text, range_to_text
from tablehaul.functions.text import enum_rank, from_text, to_text
from tablehaul.jobs.inputs import read_input

PRIORITIES = ("low", "medium", "high", "urgent")
ADDRESS = (
    StructType()
    .add("street", StringType())
    .add("city", StringType())
    .add("zip", IntegerType())
)
SCALAR_TYPES = {
    "int": LongType(),
    "numeric": DecimalType(38, 10),
    "float": DoubleType(),
    "bool": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "bytes": BinaryType(),
}


def _column_to_text(rows: DataFrame, name: str) -> Column:
    return to_text(F.col(name), rows.schema[name].dataType)


def values_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize the accounts' scalar and interval columns to text that a database can parse losslessly."""
    accounts = read_input(spark, sf_dir, "src_accounts")
    return accounts.select(
        "account_id",
        _column_to_text(accounts, "active").alias("active_text"),
        _column_to_text(accounts, "balance").alias("balance_text"),
        _column_to_text(accounts, "opened_on").alias("opened_text"),
        _column_to_text(accounts, "changed_at").alias("changed_text"),
        _column_to_text(accounts, "badge").alias("badge_text"),
        interval_to_text(F.col("term")).alias("term_text"),
        _column_to_text(accounts, "score").alias("score_text"),
        _column_to_text(accounts, "ratio").alias("ratio_text"),
    )


def encode_nested_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each account's tags, address and open period as array, composite and range literals."""
    accounts = read_input(spark, sf_dir, "src_accounts")
    return accounts.withColumn(
        "period", make_range(F.col("opened_on"), F.col("closed_on"))
    ).select(
        "account_id",
        _column_to_text(accounts, "tags").alias("tags_text"),
        _column_to_text(accounts, "address").alias("address_text"),
        range_to_text(F.col("period"), DateType()).alias("period_text"),
    )


def values_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse scalar literals into typed values. ``bad_values`` counts each row's non-null inputs that fail to parse."""
    value_exprs = {
        type_name: from_text(F.col(f"{type_name}_text"), data_type)
        for type_name, data_type in SCALAR_TYPES.items()
    }
    value_exprs["enum"] = enum_rank(F.col("enum_text"), PRIORITIES)
    parsed = read_input(spark, sf_dir, "text_values").withColumns(
        {f"{type_name}_value": expr for type_name, expr in value_exprs.items()}
    )
    invalid_count = sum(
        (F.isnotnull(f"{type_name}_text") & F.isnull(f"{type_name}_value")).cast("int")
        for type_name in value_exprs
    )
    return parsed.select(
        "value_id",
        *(f"{type_name}_value" for type_name in SCALAR_TYPES if type_name != "bytes"),
        F.lower(F.hex("bytes_value")).alias("bytes_hex"),
        F.col("enum_value").alias("enum_rank"),
        invalid_count.alias("bad_values"),
    )


def _decode_input_column(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    decode: Callable[[Column], Column],
    is_empty: str = "false",
) -> DataFrame:
    """Return ``value_id``, the decoded ``value``, and a ``state`` of absent, invalid, empty or ok."""
    decoded = read_input(spark, sf_dir, "text_values").withColumn(
        "value", decode(F.col(name))
    )
    state = first_matching_label(
        {
            "absent": F.isnull(name),
            "invalid": F.isnull("value"),
            "empty": F.expr(is_empty),
        },
        "ok",
    )
    return decoded.select("value_id", "value", state.alias("state"))


def decode_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse interval literals into months, days and microseconds."""
    return _decode_input_column(
        spark, sf_dir, "interval_text", interval_from_text
    ).select("value_id", "state", "value.*")


def decode_composites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse composite literals into typed address fields."""
    decoded = _decode_input_column(
        spark, sf_dir, "composite_text", lambda text: from_text(text, ADDRESS)
    )
    return decoded.select("value_id", "state", "value.*")


def decode_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse numeric range literals into bounds and inclusivity flags."""
    bound_type = DecimalType(12, 2)
    decoded = _decode_input_column(
        spark,
        sf_dir,
        "range_text",
        lambda text: range_from_text(text, bound_type),
        "value.empty",
    )
    bounds = (
        F.col(f"value.{side}").alias(f"{side}_bound") for side in ("lower", "upper")
    )
    return decoded.select(
        "value_id", "state", *bounds, "value.lower_inc", "value.upper_inc"
    )


def decode_arrays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and explode array literals into one row per element. Input with no elements yields one row with ``elem_no`` 0."""
    array_type = ArrayType(StringType())
    decoded = _decode_input_column(
        spark,
        sf_dir,
        "array_text",
        lambda text: from_text(text, array_type),
        "size(value) = 0",
    )
    elements = decoded.select(
        "value_id", F.posexplode_outer("value").alias("place", "elem_text"), "state"
    )
    return elements.select(
        "value_id",
        F.zeroifnull(F.col("place") + 1).alias("elem_no"),
        "elem_text",
        "state",
    )
