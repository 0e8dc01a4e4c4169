"""Apply row-level security policies as export filters. They do not control access to the stored files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import TableDef
from tablehaul.faults import fault, flag_errors, preserve_raw_record
from tablehaul.functions.columns import all_of, any_of, sql_string_literal
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.load import APPEND, LoadResult, load
from tablehaul.sources.table import Table


def is_permitted(
    definition: TableDef, role: str, command: str, new_row: bool = False
) -> Column:
    """Return a non-null predicate for whether a role may run a command on a row or, with ``new_row``, write that row.

    At least one of the role's permissive policies and all of its restrictive ones must pass. The default is to deny.
    """
    conditions = {False: [], True: []}
    for policy in definition.policies:
        condition = (
            policy.check or policy.using
            if new_row or command == "insert"
            else policy.using
        )
        if (
            condition
            and policy.command in (command, "all")
            and (not policy.roles or role in policy.roles)
        ):
            conditions[policy.restrictive].append(
                F.expr(condition.replace("{role}", sql_string_literal(role)))
            )
    return F.coalesce(
        any_of(conditions[False]) & all_of(conditions[True]), F.lit(False)
    )


def export_as(
    role: str, rows: DataFrame, source: TableDef, destination: Table, mode: str = APPEND
) -> LoadResult:
    """Load the rows that a role may read, quarantining those it may not insert in the destination's error table."""
    readable_df = conform_to_schema(
        preserve_raw_record(rows.filter(is_permitted(source, role, "select"))),
        destination.definition,
    )
    flagged_df = flag_errors(
        readable_df,
        fault(~is_permitted(destination.definition, role, "insert"), "policy", role),
    )
    return load(destination, flagged_df, mode, quarantine=True)
