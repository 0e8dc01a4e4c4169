"""Database intervals represented as ``struct<months:int, days:int, micros:bigint>``.

Spark's native interval types cannot combine months and days. Values are not normalized across the three fields,
because the number of days in a month and hours in a day can vary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablehaul.functions.columns import evaluate_once, groups

_MICROS_PER_SECOND = 1_000_000

# Expects a trailing space on the input, so each optional component can include its own separator.
_INTERVAL = (
    r"(?:([+-]?\d{1,6}) years? )?"
    r"(?:([+-]?\d{1,6}) mons? )?"
    r"(?:([+-]?\d{1,6}) days? )?"
    r"(?:([+-]?)(\d{1,6}):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))? )?"
)


def interval_to_text(interval: Column) -> Column:
    """Format an interval as text, e.g. ``14 mons -1 days -120:00:00.500000``. Null fields are treated as zero."""
    months, days, micros = (
        F.coalesce(interval[name], F.lit(0)) for name in ("months", "days", "micros")
    )

    def count_whole_units(seconds_per_unit: int) -> Column:
        return F.abs(
            F.call_function("div", micros, F.lit(seconds_per_unit * _MICROS_PER_SECOND))
        )

    sign = F.when(micros < 0, "-").otherwise("")
    time_parts = (
        count_whole_units(3600),
        count_whole_units(60) % 60,
        count_whole_units(1) % 60,
        F.abs(micros % _MICROS_PER_SECOND),
    )
    text = F.format_string(
        "%d mons %d days %s%02d:%02d:%02d.%06d", months, days, sign, *time_parts
    )
    return F.when(interval.isNotNull(), text)


def interval_from_text(text: Column) -> Column:
    """Parse text like ``1 year -2 days +03:00:00``, or return null if invalid. Signs apply per component."""

    def build_interval(parts: Column) -> Column:
        years, months, days, hours, minutes, seconds = (
            F.when(parts[i] == "", 0).otherwise(parts[i].cast("int"))
            for i in (0, 1, 2, 4, 5, 6)
        )
        total_seconds = hours.cast("bigint") * 3600 + minutes * 60 + seconds
        micros = total_seconds * _MICROS_PER_SECOND + F.rpad(parts[7], 6, "0").cast(
            "int"
        )
        signed_micros = micros * F.when(parts[3] == "-", -1).otherwise(1)
        interval = F.struct(
            (years * 12 + months).alias("months"),
            days.alias("days"),
            signed_micros.alias("micros"),
        )
        return F.when(parts.isNotNull(), interval)

    return evaluate_once(
        groups(F.concat(text, F.lit(" ")), _INTERVAL, 8), build_interval
    )
