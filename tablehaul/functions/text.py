"""Lossless conversion between values and the canonical text format that databases use to exchange them.

`from_text` is strict: it does not trim, and returns null for any text that is invalid for the type. A null result from
non-null input therefore indicates a parse failure. Nothing here depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.errors import InvalidRequest
from tablehaul.functions import nested
from tablehaul.functions.columns import any_of, evaluate_once, column, matches_fully

NESTED_TYPES = (ArrayType, MapType, StructType)

# Serialized values of these types contain only the characters listed below.
SIMPLE_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
SIMPLE_TYPE_CHARACTERS = frozenset("0123456789 +-.: e t f NaN Infinity")

_INTEGER = r"-?\d++"
_NUMBER = r"-?\d++(?:\.\d++)?"
_FLOAT = rf"{_NUMBER}(?:e[+-]?\d++)?"
_SPECIAL_FLOAT_LITERALS = ("NaN", "Infinity", "-Infinity")
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:0\d|1[0-5])(?::[0-5]\d)?"
_BYTES = r"\\x(?:\p{XDigit}{2})*+"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to canonical text.

    Uses ISO dates, six fractional-second digits, ``t`` and ``f`` for booleans, exact floats, ``\\x`` hex for bytes,
    and array or composite literals for nested types.
    """
    match data_type:
        case StringType():
            return value
        case BooleanType():
            return F.when(value, "t").when(~value, "f")
        case FloatType() | DoubleType():
            return F.replace(value.cast("string"), F.lit("E"), F.lit("e"))
        case TimestampNTZType():
            text = value.cast("string")
            dot_pos = F.instr(text, ".")
            return F.when(dot_pos > 0, F.rpad(text, dot_pos + 6, "0")).otherwise(
                F.concat(text, F.lit(".000000"))
            )
        case TimestampType():
            return F.concat(
                to_text(_to_utc_ntz(value), TimestampNTZType()), F.lit("+00")
            )
        case BinaryType():
            return F.concat(F.lit("\\x"), F.lower(F.hex(value)))
        case ArrayType(elementType=element_type):
            elements = F.transform(
                value, lambda element: to_text(element, element_type)
            )
            return nested.format_array(
                elements, sub_arrays=isinstance(element_type, ArrayType)
            )
        case StructType():
            fields = [to_text(value[field.name], field.dataType) for field in data_type]
            return F.when(value.isNotNull(), nested.format_composite(fields))
        case MapType():
            return to_text(F.array_sort(F.map_entries(value)), _entries_type(data_type))
    # Unlike a plain cast, try_cast never formats a decimal in scientific notation.
    return value.try_cast("string")


def texts_of(schema: StructType | Sequence[StructField]) -> list[Column]:
    """Apply `to_text` to each column in the schema."""
    return [to_text(column(field.name), field.dataType) for field in schema]


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse canonical text as ``data_type``. Decimals are rounded half away from zero to their scale."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return F.when(text == "t", True).when(text == "f", False)
        case IntegralType():
            return F.when(matches_fully(text, _INTEGER), text.try_cast(data_type))
        case DecimalType():
            return F.when(matches_fully(text, _NUMBER), text.try_cast(data_type))
        case FloatType() | DoubleType():
            number = text.try_cast(data_type)
            return F.when(
                text.isin(*_SPECIAL_FLOAT_LITERALS)
                | matches_fully(text, _FLOAT) & (F.abs(number) < float("inf")),
                number,
            )
        case DateType():
            return F.when(matches_fully(text, _DATE), text.try_cast(data_type))
        case TimestampNTZType():
            return _parse_utc_timestamp(text)
        case TimestampType():
            return F.concat(
                _parse_utc_timestamp(text).cast("string"), F.lit("Z")
            ).try_cast(data_type)
        case BinaryType():
            return F.when(
                matches_fully(text, _BYTES), F.unhex(F.substr(text, F.lit(3)))
            )
        case ArrayType():
            return evaluate_once(
                nested.array_elements(text),
                lambda element_texts: _parse_array(
                    element_texts, data_type.elementType
                ),
            )
        case StructType():
            return evaluate_once(
                nested.parse_composite_fields(text, len(data_type)),
                lambda field_texts: _parse_struct(field_texts, data_type),
            )
        case MapType():
            return evaluate_once(
                from_text(text, _entries_type(data_type)), _entries_to_map
            )
        case AnsiIntervalType():
            return text.try_cast(data_type)
    raise InvalidRequest(f"values of type {data_type.simpleString()} have no text form")


def exact_decimal_pattern(data_type: DecimalType) -> str:
    """Return a regex matching the literals that fit a decimal type without rounding."""
    fraction = rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
    return rf"-?\d{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}"


def enum_rank(text: Column, labels: Sequence[str]) -> Column:
    """Return an enum label's 1-based ordinal, which defines its sort order, or null for an unknown label."""
    return F.nullif(F.array_position(F.lit(list(labels)), text), F.lit(0)).cast("int")


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp and convert it to UTC. A timestamp without an offset is assumed to be in UTC."""
    return F.when(
        matches_fully(text, f"{_DATE} {_TIME}"), text.try_cast("timestamp_ntz")
    ).when(
        matches_fully(text, f"{_DATE} {_TIME}{_OFFSET}"),
        _to_utc_ntz(text.try_cast("timestamp_ltz")),
    )


def _to_utc_ntz(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def _parse_array(element_texts: Column, element_type: DataType) -> Column:
    if isinstance(element_type, StringType):
        return element_texts
    return evaluate_once(
        F.transform(element_texts, lambda element: from_text(element, element_type)),
        lambda values: F.when(
            F.size(F.array_compact(values)) == F.size(F.array_compact(element_texts)),
            values,
        ),
    )


def _parse_struct(field_texts: Column, data_type: StructType) -> Column:
    def null_if_invalid(values: Column) -> Column:
        has_invalid_field = any_of(
            field_texts[i].isNotNull() & values[name].isNull()
            for i, name in enumerate(data_type.names)
        )
        return F.when(field_texts.isNotNull() & ~has_invalid_field, values)

    fields = (
        from_text(field_texts[i], field.dataType).alias(field.name)
        for i, field in enumerate(data_type)
    )
    return evaluate_once(F.struct(*fields), null_if_invalid)


def _entries_to_map(entries: Column) -> Column:
    keys = F.array_distinct(F.array_compact(entries["key"]))
    return F.map_from_entries(F.when(F.size(keys) == F.size(entries), entries))


def _entries_type(data_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
