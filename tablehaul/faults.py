"""Flag invalid rows so they are not loaded.

Parsing, conversion and validation never drop rows or raise. They record each row's first error in `ERROR_COLUMN`.
The load then either fails or quarantines the invalid rows, all in a single pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import ERROR_COLUMN, RAW_COLUMN, RESERVED_COLUMNS
from tablehaul.functions.columns import columns


def fault(condition: Column, reason: Column | str, detail: str | None = None) -> Column:
    """Return an error struct where ``condition`` is true, else null. ``detail`` names the affected column or rule."""
    return F.when(
        condition,
        F.struct(
            F.lit(reason).alias("reason"), F.lit(detail).cast("string").alias("detail")
        ),
    )


def flag_errors(df: DataFrame, *errors: Column) -> DataFrame:
    existing_errors = [ERROR_COLUMN] if ERROR_COLUMN in df.columns else []
    return (
        df.withColumn(ERROR_COLUMN, F.coalesce(*existing_errors, *errors))
        if errors
        else df
    )


def is_valid_row(df: DataFrame) -> Column:
    return F.col(ERROR_COLUMN).isNull() if ERROR_COLUMN in df.columns else F.lit(True)


def data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in RESERVED_COLUMNS]


def preserve_raw_record(df: DataFrame) -> DataFrame:
    """Copy each row's current values into `RAW_COLUMN` for the error table, unless that column already exists."""
    return (
        df
        if RAW_COLUMN in df.columns
        else df.withColumn(RAW_COLUMN, F.struct(*columns(data_columns(df))))
    )


def require_valid_rows(df: DataFrame) -> DataFrame:
    """Fail the job on the first invalid row. Intended for readers without an error table."""
    if ERROR_COLUMN not in df.columns:
        return df
    message = F.concat_ws(
        " ", F.lit("faulty row:"), f"{ERROR_COLUMN}.reason", f"{ERROR_COLUMN}.detail"
    )
    # Use a generator: the optimizer would prune an unused column or push a filter down into the parsing step.
    assertion = F.explode(
        F.array(
            F.when(F.col(ERROR_COLUMN).isNotNull(), F.raise_error(message)).otherwise(
                True
            )
        )
    )
    return df.withColumn(ERROR_COLUMN, assertion).drop(ERROR_COLUMN, RAW_COLUMN)
