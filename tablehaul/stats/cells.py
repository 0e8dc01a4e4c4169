"""Unpivot a table to one row per cell, so that many columns can share one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import any_of, column, stack_rows
from tablehaul.functions.text import to_text


class Cells:
    """An unpivoted DataFrame with the source column index in ``_column`` and one value column (slot) per data type.

    Each value is stored in the slot for its type, and the other slots are null. This preserves native ordering and
    equality; values are only converted to text for reporting.
    """

    def __init__(self, rows: DataFrame, names: Sequence[str]):
        self.names = list(names)
        types = {name: rows.schema[name].dataType for name in names}
        self.slots = {
            f"_slot_{index}": dtype
            for index, dtype in enumerate(dict.fromkeys(types.values()))
        }

        def build_slot_columns(name: str) -> list[Column]:
            return [
                column(name) if dtype == types[name] else F.lit(None)
                for dtype in self.slots.values()
            ]

        cells = (
            [F.lit(index), *build_slot_columns(name)]
            for index, name in enumerate(names)
        )
        self.rows = rows.select(stack_rows(cells, "_column", *self.slots))

    def name(self) -> Column:
        return F.lit(self.names)[F.col("_column")].alias("col_name")

    def text(self) -> Column:
        return F.coalesce(
            *(to_text(F.col(slot), dtype) for slot, dtype in self.slots.items())
        )

    def value_counts(self, with_nulls: bool = False) -> DataFrame:
        """Return each column's distinct values with their ``row_count``, partially aggregated before the shuffle."""
        df = (
            self.rows
            if with_nulls
            else self.rows.filter(any_of(map(F.isnotnull, self.slots)))
        )
        return df.groupBy("_column", *self.slots).agg(F.count("*").alias("row_count"))
