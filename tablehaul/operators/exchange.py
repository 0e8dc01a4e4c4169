"""Exchange or attach an unpartitioned table as a leaf partition. Only metadata changes; no rows are rewritten."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN, UNPARTITIONED_LEAF, TableDef
from tablehaul.errors import InvalidRequest, NotFound
from tablehaul.faults import is_valid_row
from tablehaul.functions.columns import all_of, column
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.rules import flag_rule_violations
from tablehaul.partitioning import Partition
from tablehaul.sources.table import Table, commit_atomically

OVERLAP, MISPLACED, IN_DEFAULT, BROKEN_RULE = REFUSALS = (
    "overlap",
    "misplaced",
    "in_default",
    "broken_rule",
)


class Exchange(NamedTuple):
    """The result of exchanging or attaching a partition.

    ``misplaced_rows`` counts rows that belong to another leaf, or is None if the rows were not validated.
    ``refusal`` is the first applicable rejection reason in `REFUSALS`.
    """

    exchanged: bool
    misplaced_rows: int | None
    refusal: str | None = None


def exchange_leaf(
    table: Table, leaf: str, staging_table: Table, validate: bool = True
) -> Exchange:
    """Atomically swap the contents of a leaf partition and a staging table.

    With ``validate``, nothing changes if any staged row is outside the partition bounds or would be rejected by a
    normal load of the table.
    """
    if table.definition.tree is None or leaf not in table.leaves():
        raise NotFound(f"{table.name} has no leaf {leaf}")
    _require_compatible_tables(table, staging_table)

    manifest = table.manifest()
    staging_manifest = staging_table.manifest()
    incoming_parts = [
        replace(part, leaf=leaf, attached=True) for part in staging_manifest.parts
    ]
    result = (
        _validate_leaf_rows(
            table.read_parts(incoming_parts, [LEAF_COLUMN]), manifest.definition, leaf
        )
        if validate
        else Exchange(True, None)
    )
    if result.exchanged:
        outgoing_parts = [
            replace(part, leaf=UNPARTITIONED_LEAF, attached=True)
            for part in manifest.parts
            if part.leaf == leaf
        ]
        commit_atomically(
            [
                (
                    staging_table,
                    staging_manifest.with_parts(outgoing_parts, {UNPARTITIONED_LEAF}),
                ),
                (table, manifest.with_parts(incoming_parts, {leaf})),
            ]
        )
    return result


def attach_leaf(
    table: Table, leaf: Partition, staging_table: Table, parent: str | None = None
) -> Exchange:
    """Atomically add a leaf partition, at the top level or under ``parent``, and move the staging table's rows into it.

    Nothing changes if the leaf overlaps a sibling, if a staged row is outside the partition bounds or violates a table
    constraint, or if a row in a default partition would belong in the new leaf.
    """
    tree = table.definition.tree
    if tree is None or leaf.children:
        raise InvalidRequest(
            "only a leaf can be attached, and only to a partition tree"
        )
    _require_compatible_tables(table, staging_table)

    manifest = table.manifest()
    staging_manifest = staging_table.manifest()
    definition = replace(
        manifest.definition, partitioning=tree.with_partition(leaf, parent)
    )
    if table.spark.sql(
        f"SELECT {tree.overlap_sql(leaf, parent, definition.types)}"
    ).first()[0]:
        return Exchange(False, None, OVERLAP)
    subtree_leaves = set(tree.leaves(parent) if parent else tree.leaves())
    default_leaves = {
        node.name
        for partition in tree.nodes()
        if partition.is_default
        for node in partition.walk()
    } & subtree_leaves
    incoming_parts = [
        replace(part, leaf=leaf.name, attached=True) for part in staging_manifest.parts
    ]
    candidate_df = table.read_parts(
        [
            *incoming_parts,
            *(part for part in manifest.parts if part.leaf in default_leaves),
        ],
        [LEAF_COLUMN],
    )
    result = _validate_leaf_rows(candidate_df, definition, leaf.name)
    if result.exchanged:
        updated_manifest = manifest.with_definition(definition).with_parts(
            incoming_parts
        )
        commit_atomically(
            [
                (staging_table, staging_manifest.with_parts([], {UNPARTITIONED_LEAF})),
                (table, updated_manifest),
            ]
        )
    return result


def _validate_leaf_rows(df: DataFrame, definition: TableDef, leaf: str) -> Exchange:
    """Check in one scan that incoming rows are valid for the leaf and that no other rows in ``df`` belong in it."""
    is_incoming = F.col(LEAF_COLUMN) == leaf
    belongs_to_leaf = definition.leaf().eqNullSafe(leaf)
    flagged_df = flag_rule_violations(conform_to_schema(df, definition), definition)
    generated_columns = (c for c in definition.columns if c.generated)
    generated_values_match = all_of(
        column(c.name).eqNullSafe(F.expr(c.generated).try_cast(c.type))
        for c in generated_columns
    )
    violation_conditions = (
        is_incoming & ~belongs_to_leaf,
        ~is_incoming & belongs_to_leaf,
        is_incoming & ~(is_valid_row(flagged_df) & generated_values_match),
    )
    counts = dict(
        zip(
            REFUSALS[1:],
            flagged_df.agg(*map(F.count_if, violation_conditions)).first(),
            strict=True,
        )
    )
    rejection_reason = next((reason for reason, count in counts.items() if count), None)
    return Exchange(
        rejection_reason is None,
        counts[MISPLACED] + counts[IN_DEFAULT],
        rejection_reason,
    )


def _require_compatible_tables(table: Table, staging_table: Table) -> None:
    if (
        staging_table.definition.kind != "table"
        or staging_table.definition.schema != table.definition.schema
    ):
        raise InvalidRequest(
            f"{staging_table.name} is not a plain table with the columns of {table.name}"
        )
    if staging_table.definition.distribution != table.definition.distribution:
        raise InvalidRequest(
            f"{staging_table.name} is not distributed like {table.name}"
        )
