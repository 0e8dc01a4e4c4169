"""Generate gapless sequence values across a table, resuming from saved sequence state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import SequenceState
from tablehaul.errors import LoadFailed
from tablehaul.operators.conform import fill_missing_columns
from tablehaul.operators.load import APPEND, LoadResult, load
from tablehaul.scale.ordering import number_rows
from tablehaul.scale.scratch import temporary_steps
from tablehaul.sources.table import Table


def allocate_values(
    sequence: SequenceState, count: int, position: Column
) -> tuple[Column, SequenceState]:
    """Allocate the next ``count`` values. Return the value at each zero-based ``position`` and the updated state."""
    step = sequence.increment
    restart, bound = (
        (sequence.min_value, sequence.max_value)
        if step > 0
        else (sequence.max_value, sequence.min_value)
    )
    first = sequence.last_value + step if sequence.is_called else sequence.last_value
    remaining = (bound - first) // step + 1
    cycle_length = (bound - restart) // step + 1

    def to_numeric_literal(number: int) -> Column:
        """Build a bigint literal, or a decimal if large: intermediates can overflow 64 bits even when results fit."""
        return (
            F.lit(number).cast("bigint")
            if abs(number) < 2**62
            else F.lit(str(number)).cast("decimal(20,0)")
        )

    if abs(step) * count >= 2**62:
        position = position.cast("decimal(17,0)")
    value = to_numeric_literal(first) + position * to_numeric_literal(step)
    last = first + (count - 1) * step
    if count > remaining:
        if not sequence.cycle:
            raise LoadFailed(
                f"{count} values are needed, but the sequence reaches its bound {bound} after {remaining}"
            )
        wrapped_value = to_numeric_literal(restart) + (
            position - to_numeric_literal(remaining)
        ) % to_numeric_literal(cycle_length) * to_numeric_literal(step)
        value = F.when(position < remaining, value).otherwise(wrapped_value)
        last = restart + (count - 1 - remaining) % cycle_length * step
    return value.cast("bigint"), (
        replace(sequence, last_value=last, is_called=True) if count else sequence
    )


def assign_sequences(
    rows: DataFrame,
    sequences: Mapping[str, SequenceState],
    order: Sequence[Column | str],
) -> tuple[DataFrame, dict[str, SequenceState]]:
    """Add a column for each sequence in the given row order. Return the DataFrame and the updated sequence states."""
    numbered_df, count = number_rows(rows, order, "_number")
    allocations = {
        name: allocate_values(sequence, count, F.col("_number") - 1)
        for name, sequence in sequences.items()
    }
    result_df = numbered_df.withColumns(
        {name: value for name, (value, _) in allocations.items()}
    ).drop("_number")
    return result_df, {name: state for name, (_, state) in allocations.items()}


@temporary_steps()
def load_numbered(
    table: Table, rows: DataFrame, order: Sequence[Column | str]
) -> LoadResult:
    """Append rows by column name, populating the sequence columns. Rows and sequence states commit atomically."""
    manifest = table.manifest()
    numbered_df, updated_states = assign_sequences(rows, manifest.sequences, order)
    return load(
        table,
        fill_missing_columns(numbered_df, table.definition),
        APPEND,
        manifest=replace(manifest, sequences=updated_states),
    )


def skip_values(table: Table, column_name: str, count: int) -> None:
    """Advance a column's sequence by ``count`` values without assigning them to rows."""
    manifest = table.manifest()
    _, updated_state = allocate_values(manifest.sequences[column_name], count, F.lit(0))
    table.commit(
        replace(manifest, sequences=manifest.sequences | {column_name: updated_state})
    )


def merge_sequence_states(
    target: SequenceState | None, source: SequenceState
) -> SequenceState:
    """Return the state to resume from after the target table receives rows numbered by the source sequence."""
    if (
        target is None
        or target.cycle
        or source.cycle
        or (target.increment > 0) != (source.increment > 0)
    ):
        return source
    return max(
        source,
        target,
        key=lambda state: (state.last_value * source.increment, state.is_called),
    )
