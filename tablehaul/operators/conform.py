"""Conform DataFrames to a table schema, by column position or name, without silently changing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.definitions import RESERVED_COLUMNS, TableDef
from tablehaul.errors import InvalidRequest
from tablehaul.faults import data_columns, fault, flag_errors
from tablehaul.functions.columns import column, columns, type_to_sql
from tablehaul.functions.text import from_text, to_text


def cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value as if it were serialized to text and parsed. Return null if the target type cannot represent it."""
    if type_to_sql(source_type) == type_to_sql(target_type):
        return value
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        converted = value.try_cast(target_type)
        if isinstance(target_type, IntegralType):
            return F.when(converted == value, converted)
        if isinstance(target_type, FloatType):
            return F.when(
                (F.abs(converted) != float("inf")) | (converted == value), converted
            )
        return converted
    if isinstance(source_type, NullType):
        return value.cast(target_type)
    if isinstance(source_type, DateType) and isinstance(
        target_type, (TimestampNTZType, TimestampType)
    ):
        return cast_value(value.cast("timestamp_ntz"), TimestampNTZType(), target_type)
    return from_text(to_text(value, source_type), target_type)


def conform_to_schema(df: DataFrame, definition: TableDef) -> DataFrame:
    """Rename and cast columns by position to match the table schema, flagging failed casts and length violations."""
    source_fields = [field for field in df.schema if field.name not in RESERVED_COLUMNS]
    if len(source_fields) != len(definition.columns):
        raise InvalidRequest(
            f"the rows have {len(source_fields)} columns, but the table has {len(definition.columns)}"
        )
    target_names = iter(definition.names)
    renamed_df = df.toDF(
        *(
            name if name in RESERVED_COLUMNS else next(target_names)
            for name in df.columns
        )
    )

    cast_exprs, error_checks = {}, []
    for source, target, column_def in zip(
        source_fields, definition.schema, definition.columns, strict=True
    ):
        value = column(target.name)
        if type_to_sql(source.dataType) != type_to_sql(target.dataType):
            value = cast_exprs[target.name] = cast_value(
                value, source.dataType, target.dataType
            )
            error_checks.append(
                fault(
                    column(target.name).isNotNull() & value.isNull(),
                    "does_not_fit",
                    target.name,
                )
            )
        if column_def.max_length is not None:
            error_checks.append(
                fault(F.length(value) > column_def.max_length, "too_long", target.name)
            )
    flagged_df = flag_errors(renamed_df, *error_checks)
    return flagged_df.withColumns(cast_exprs) if cast_exprs else flagged_df


def with_generated_columns(df: DataFrame, definition: TableDef) -> DataFrame:
    """Compute the generated columns of a conformed DataFrame, overwriting any supplied values."""
    generated_exprs = {
        c.name: F.expr(c.generated) for c in definition.columns if c.generated
    }
    return (
        conform_to_schema(df.withColumns(generated_exprs), definition)
        if generated_exprs
        else df
    )


def fill_missing_columns(df: DataFrame, definition: TableDef) -> DataFrame:
    """Add any table columns missing from the DataFrame, matching by name.

    Omitted columns get their defaults, while explicit nulls are preserved. Generated columns are computed last, after
    the other columns have been cast to the table's types.
    """
    input_columns = data_columns(df)
    base_definition = TableDef(
        tuple(
            column_def for column_def in definition.columns if not column_def.generated
        )
    )
    if invalid_columns := set(input_columns) - set(base_definition.names):
        raise InvalidRequest(
            f"unknown or generated columns cannot be supplied: {', '.join(sorted(invalid_columns))}"
        )

    metadata_columns = [name for name in df.columns if name in RESERVED_COLUMNS]
    default_exprs = {
        c.name: F.expr(c.default or "NULL").cast(c.type)
        for c in base_definition.columns
        if c.name not in input_columns
    }
    conformed_df = conform_to_schema(
        df.withColumns(default_exprs).select(
            *columns(base_definition.names), *metadata_columns
        ),
        base_definition,
    )
    generated_exprs = {
        c.name: F.expr(c.generated) for c in definition.columns if c.generated
    }
    return conformed_df.withColumns(generated_exprs).select(
        *columns(definition.names), *metadata_columns
    )
