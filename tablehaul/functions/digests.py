"""Row digests and helpers for order-independent checksums."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tablehaul.functions.columns import column
from tablehaul.functions.text import NESTED_TYPES, texts_of, to_text


def delimited_line(
    text_cols: Iterable[Column], delimiter: str, null_marker: str
) -> Column:
    """Join string columns with ``delimiter`` and no quoting, replacing nulls with ``null_marker``."""
    return F.concat_ws(
        delimiter, *(F.coalesce(text, F.lit(null_marker)) for text in text_cols)
    )


def length_prefixed_row(schema: StructType | Sequence[StructField]) -> Column:
    """Serialize a row unambiguously, encoding nulls as ``N`` and other values as ``<byte length>:<value>``."""
    prefixed_values = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts_of(schema)
    )
    return delimited_line(prefixed_values, "", "N")


def row_hash(schema: StructType | Sequence[StructField], seed: int = 0) -> Column:
    """Compute a fast 64-bit row hash that is comparable across tables with the same column types.

    Spark's hash skips nulls, so each value is prefixed with a null flag and nested values are hashed as text. It
    also ignores the sign of zero, so floating-point zeros are followed by their string representation.
    """
    hash_inputs = []
    for field in schema:
        value = column(field.name)
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        hash_inputs += [
            value.isNull(),
            to_text(value, field.dataType) if is_nested else value,
        ]
        if isinstance(field.dataType, (FloatType, DoubleType)):
            hash_inputs.append(F.when(value == 0, value.cast("string")))
    return F.xxhash64(F.lit(seed), *hash_inputs)


def digest_to_longs(digest: Column) -> tuple[Column, Column]:
    """Split a 32-digit hex digest into two signed 64-bit integers that Spark can XOR."""
    high, low = (
        F.conv(F.substring(digest, start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    )
    return high, low


def longs_to_digest(high: Column, low: Column) -> Column:
    """Rebuild a hex digest, reversing `digest_to_longs`. Null inputs, e.g. from an empty group, are treated as zero."""
    return F.lower(
        F.concat(
            *(
                F.lpad(F.hex(F.coalesce(half, F.lit(0))), 16, "0")
                for half in (high, low)
            )
        )
    )


def digest_to_uint32s(high: Column, low: Column) -> list[Column]:
    """Split a digest's two 64-bit halves into four unsigned 32-bit integers."""
    return [
        part
        for half in (high, low)
        for part in (F.shiftrightunsigned(half, 32), half.bitwiseAND(0xFFFFFFFF))
    ]


def exact_sum(value: Column | str, scale: int = 0) -> Column:
    """Sum as a 38-digit decimal to avoid overflow on 64-bit values. Empty or all-null input returns zero."""
    decimal_type = f"decimal(38,{scale})"
    value = column(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value.cast(decimal_type)), F.lit(0).cast(decimal_type))
