"""Row-level constraints: not-null, enum and check."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import TableDef
from tablehaul.faults import fault, flag_errors
from tablehaul.functions.columns import any_of, column


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``broken`` is true for violating rows. As in SQL, a null result passes."""

    name: str
    kind: str
    broken: Column
    enforced: bool = True


def row_rules(definition: TableDef) -> list[RowRule]:
    """Return a table's rules in the order in which a load applies them."""
    column_defs = definition.columns
    return [
        *(
            RowRule(f"{name}_not_null", "not_null", column(name).isNull())
            for name in definition.required
        ),
        *(
            RowRule(f"{c.name}_enum", "enum", ~column(c.name).isin(*c.labels))
            for c in column_defs
            if c.labels
        ),
        *(
            RowRule(check.name, "check", ~F.expr(check.condition), check.enforced)
            for check in definition.checks
        ),
    ]


def flag_rule_violations(rows: DataFrame, definition: TableDef) -> DataFrame:
    return flag_errors(
        rows,
        *(
            fault(rule.broken, rule.kind, rule.name)
            for rule in row_rules(definition)
            if rule.enforced
        ),
    )


def find_rule_violations(rows: DataFrame, definition: TableDef) -> DataFrame:
    """Return each row once per violated rule, with ``rule_name`` and ``enforced``. Uses one scan and no shuffle."""
    rules = row_rules(definition)
    violations = F.array(
        *(
            F.when(rule.broken, F.struct(F.lit(rule.name), F.lit(rule.enforced)))
            for rule in rules
        )
    )
    typed_violations = violations.cast(
        "array<struct<rule_name:string,enforced:boolean>>"
    )
    invalid_df = rows.filter(any_of(rule.broken for rule in rules))
    return invalid_df.select("*", F.inline(typed_violations)).filter(
        F.col("rule_name").isNotNull()
    )
