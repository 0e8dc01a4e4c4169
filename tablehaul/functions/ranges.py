"""Represent database ranges such as ``[1.5,7)`` as ``struct<lower, upper, lower_inc, upper_inc, empty>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tablehaul.functions.columns import evaluate_once
from tablehaul.functions.nested import field_text, field_value
from tablehaul.functions.text import exact_decimal_pattern, from_text, to_text

_EMPTY = "empty"
_ANY_BOUND = r'"(?:[^"\\]++|""|\\.)*+"|[^()\[\],"\\]++'


def make_range(
    lower: Column,
    upper: Column,
    lower_inc: Column | bool = True,
    upper_inc: Column | bool = False,
) -> Column:
    """Build a normalized range.

    A null bound is unbounded and never inclusive. In an empty range, every field except ``empty`` is null.
    """
    lower_inc = lower.isNotNull() & F.lit(lower_inc)
    upper_inc = upper.isNotNull() & F.lit(upper_inc)
    is_empty = (lower > upper) | (lower == upper) & ~(lower_inc & upper_inc)
    return F.when(is_empty, _empty_range()).otherwise(
        _range_struct(lower, upper, lower_inc, upper_inc, F.lit(False))
    )


def range_to_text(value: Column, bound_type: DataType) -> Column:
    lower, upper = (
        field_text(to_text(value[side], bound_type), also_quote=r"\[\]")
        for side in ("lower", "upper")
    )
    opening = F.when(value["lower_inc"], "[").otherwise("(")
    closing = F.when(value["upper_inc"], "]").otherwise(")")
    return F.when(value["empty"], _EMPTY).when(
        ~value["empty"], F.concat(opening, lower, F.lit(","), upper, closing)
    )


def range_from_text(text: Column, bound_type: DataType) -> Column:
    """Parse a range literal. Return null if it is invalid, its bounds are reversed, or a decimal needs rounding."""
    bound_pattern = (
        exact_decimal_pattern(bound_type)
        if isinstance(bound_type, DecimalType)
        else _ANY_BOUND
    )
    range_pattern = rf"(?s)\A[\[(]({bound_pattern})?,({bound_pattern})?[\])]\z"

    def parse_bound(group: int) -> Column:
        raw_bound = F.regexp_extract(text, range_pattern, group)
        return F.struct(
            (raw_bound != "").alias("given"),
            from_text(field_value(raw_bound), bound_type).alias("value"),
        )

    def build_range_if_valid(bounds: Column) -> Column:
        lower = bounds[0]["value"]
        upper = bounds[1]["value"]
        has_invalid_bound = F.exists(
            bounds, lambda bound: bound["given"] & bound["value"].isNull()
        )
        is_ordered = F.coalesce(lower <= upper, F.lit(True))
        return F.when(
            is_ordered & ~has_invalid_bound,
            make_range(lower, upper, text.startswith("["), text.endswith("]")),
        )

    parsed_range = evaluate_once(
        F.array(parse_bound(1), parse_bound(2)), build_range_if_valid
    )
    return F.when(text == _EMPTY, _empty_range()).when(
        text.rlike(range_pattern), parsed_range
    )


def _range_struct(*fields: Column) -> Column:
    names = ("lower", "upper", "lower_inc", "upper_inc", "empty")
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _empty_range() -> Column:
    return _range_struct(*[F.lit(None)] * 4, F.lit(True))
