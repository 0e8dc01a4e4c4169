"""Partition a SQL table into splits with roughly equal row counts for parallel JDBC reads."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from tablehaul.sources.jdbc import ROW_COUNT_SQL, Database, identifier

SPLITTABLE_TYPES = (IntegralType, DecimalType, DateType)

# Number of value ranges counted by a single histogram query.
_HISTOGRAM_BUCKETS = 32


def build_split_predicates(
    database: Database, table: str, keys: Sequence[StructField], num_splits: int
) -> list[str]:
    """Build predicates that cover every row exactly once, each matching at most ``1 / num_splits`` of the table.

    The database computes a histogram of the first key. Oversized ranges are split recursively, and a skewed value,
    including null, is split on the next key. Only rows with equal values for all keys always share a split.
    """
    row_count = database.count(table) if keys and num_splits > 1 else 0
    splits = _Splitter(database, table, -(-row_count // num_splits)).split(
        [], row_count, keys
    )
    return [" AND ".join(conditions) or "1 = 1" for conditions in splits]


@dataclass(frozen=True)
class _Splitter:
    database: Database
    table: str
    quota: int

    def split(
        self, conditions: list[str], row_count: int, keys: Sequence[StructField]
    ) -> list[list[str]]:
        if row_count <= self.quota or not keys:
            return [conditions]
        key_col = identifier(keys[0].name)
        is_date = isinstance(keys[0].dataType, DateType)
        non_null_conditions = [*conditions, f"{key_col} IS NOT NULL"]
        low, high, non_null_count = self._ask(
            non_null_conditions, f"MIN({key_col})", f"MAX({key_col})", ROW_COUNT_SQL
        )
        non_null_count = int(non_null_count or 0)
        if 0 < non_null_count < row_count:
            null_splits = self.split(
                [*conditions, f"{key_col} IS NULL"],
                row_count - non_null_count,
                keys[1:],
            )
            return null_splits + self.split(non_null_conditions, non_null_count, keys)
        bounds = _bounds_between(low, high, is_date) if non_null_count else []
        if not bounds:
            return self.split(conditions, row_count, keys[1:])

        count_exprs = (
            f"SUM(CAST(CASE WHEN {key_col} < {bound} THEN 1 ELSE 0 END AS BIGINT))"
            for bound in bounds
        )
        cumulative_counts = [
            (None, 0),
            *zip(
                bounds,
                map(int, self._ask(non_null_conditions, *count_exprs)),
                strict=True,
            ),
            (None, row_count),
        ]
        split_points = cumulative_counts[:1]
        for candidate, (_, rows_before_next) in pairwise(cumulative_counts[1:]):
            if (
                split_points[-1][1] < candidate[1] < rows_before_next
                and rows_before_next - split_points[-1][1] > self.quota
            ):
                split_points.append(candidate)

        splits = []
        for (start, start_offset), (end, end_offset) in pairwise(
            [*split_points, cumulative_counts[-1]]
        ):
            # The first split also covers any concurrently inserted rows with a null key.
            upper_condition = (
                [
                    (
                        f"{key_col} < {end}"
                        if start
                        else f"({key_col} < {end} OR {key_col} IS NULL)"
                    )
                ]
                if end
                else []
            )
            range_conditions = [
                *conditions,
                *([f"{key_col} >= {start}"] if start else []),
                *upper_condition,
            ]
            splits += self.split(
                range_conditions,
                end_offset - start_offset,
                keys if end_offset - start_offset < row_count else keys[1:],
            )
        return splits

    def _ask(self, conditions: list[str], *aggregates: str) -> tuple:
        query = f"SELECT {', '.join(aggregates)} FROM {self.table} WHERE {' AND '.join(conditions)}"
        return self.database.ask(query)[0]


def _bounds_between(low: str, high: str, is_date: bool) -> list[str]:
    """Return evenly spaced integers or dates in the range ``(low, high]`` as SQL literals."""
    try:
        first, last = (
            (
                dt.date.fromisoformat(text).toordinal()
                if is_date
                else math.floor(Decimal(text))
            )
            for text in (low, high)
        )
    except (ValueError, ArithmeticError):
        # Some databases allow infinite dates and numbers, and an infinite range cannot be divided evenly.
        return []
    points = sorted(
        {
            last - (last - first) * step // _HISTOGRAM_BUCKETS
            for step in range(_HISTOGRAM_BUCKETS)
        }
        - {first}
    )
    return [
        f"{{d '{dt.date.fromordinal(point)}'}}" if is_date else str(point)
        for point in points
    ]
