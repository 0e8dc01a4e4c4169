"""Map source database column types to Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablehaul.functions.columns import map_lookup, matches_fully

_MAX_PRECISION = 38


def _range_type_ddl(bound_type: str) -> str:
    return f"struct<lower:{bound_type},upper:{bound_type},lower_inc:boolean,upper_inc:boolean,empty:boolean>"


# Keyed by type name as reported by a PostgreSQL-family catalog, without length or precision modifiers.
SPARK_TYPES = {
    "bigint": "bigint",
    "boolean": "boolean",
    "bytea": "binary",
    "character": "string",
    "character varying": "string",
    "date": "date",
    "daterange": _range_type_ddl("date"),
    "double precision": "double",
    "int4range": _range_type_ddl("int"),
    "int8range": _range_type_ddl("bigint"),
    "integer": "int",
    "interval": "struct<months:int,days:int,micros:bigint>",
    "real": "float",
    "smallint": "smallint",
    "text": "string",
    "timestamp with time zone": "timestamp",
    "timestamp without time zone": "timestamp_ntz",
    "tsrange": _range_type_ddl("timestamp_ntz"),
}


def spark_type(type_name: Column) -> Column:
    """Return the Spark type for a source type name.

    Returns null if there is no lossless mapping, as for an unconstrained numeric. Such types are transferred as text.
    """
    element_type = F.regexp_replace(type_name, r"\[\]\z", "")
    precision = _extract_first_int(element_type)
    scale = F.zeroifnull(
        F.regexp_substr(element_type, F.lit(r"(?<=,)\d+")).try_cast("int")
    )
    is_decimal = (
        matches_fully(element_type, r"numeric\(\d+(?:,\d+)?\)")
        & (precision <= _MAX_PRECISION)
        & (scale <= precision)
    )
    mapped_type = map_lookup(
        F.regexp_replace(element_type, r"\(\d+\)", ""), SPARK_TYPES
    )
    scalar_type = F.when(
        is_decimal, F.format_string("decimal(%d,%d)", precision, scale)
    ).otherwise(mapped_type)
    return F.when(element_type == type_name, scalar_type).otherwise(
        F.concat(F.lit("array<"), scalar_type, F.lit(">"))
    )


def max_length(type_name: Column) -> Column:
    """Return a character type's length limit, or null if it has none. The mapped Spark types do not enforce it."""
    return F.when(
        type_name.rlike(r"\Acharacter( varying)?\("), _extract_first_int(type_name)
    )


def _extract_first_int(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(r"\d+")).try_cast("int")
