"""Detect primary, unique and foreign key violations, and enforce key constraints on load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablehaul.definitions import RAW_COLUMN, ForeignKey, UniqueKey
from tablehaul.errors import InvalidRequest
from tablehaul.faults import fault, flag_errors, is_valid_row, preserve_raw_record
from tablehaul.functions.columns import all_of, column, columns, first_matching_label
from tablehaul.functions.digests import delimited_line
from tablehaul.functions.text import texts_of
from tablehaul.operators.conform import conform_to_schema
from tablehaul.operators.load import APPEND, LoadResult, load
from tablehaul.operators.rules import flag_rule_violations
from tablehaul.scale.graphs import nearest_origin
from tablehaul.scale.scratch import materialize, temporary_steps
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import union_all
from tablehaul.sources.table import Table


def _all_not_null(names: Sequence[str]) -> Column:
    return all_of(column(name).isNotNull() for name in names)


def find_key_violations(rows: DataFrame, key: UniqueKey) -> DataFrame:
    """Return one row per violating key with ``key_text``, ``problem`` (null_key or duplicate) and ``row_count``."""
    keys_df = rows.select(*columns(key.columns))
    candidates_df = (
        keys_df if key.primary else keys_df.filter(_all_not_null(key.columns))
    )
    violation_type = first_matching_label(
        {"null_key": ~_all_not_null(key.columns), "duplicate": F.count("*") > 1}
    )
    return (
        candidates_df.groupBy(*columns(key.columns))
        .agg(violation_type.alias("problem"), F.count("*").alias("row_count"))
        .filter(F.col("problem").isNotNull())
        .select(
            F.lit(key.name).alias("constraint_name"),
            delimited_line(texts_of(keys_df.schema), "|", "\\N").alias("key_text"),
            "problem",
            "row_count",
        )
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: ForeignKey
) -> DataFrame:
    """Return child keys with no parent row, and their ``child_rows`` counts. Only distinct keys are joined."""
    child_keys_df = (
        child_df.filter(_all_not_null(key.columns))
        .groupBy(*columns(key.columns))
        .agg(F.count("*").alias("child_rows"))
    )
    parent_keys_df = (
        parent_df.select(*columns(key.parent_columns)).toDF(*key.columns).distinct()
    )
    return child_keys_df.join(parent_keys_df, list(key.columns), "left_anti")


class KeyViolations(NamedTuple):
    """The number of rows that violate at least one key constraint, and the names of the violated constraints."""

    rows: int
    names: list[str]


@temporary_steps()
def broken_keys(table: Table, rows: DataFrame, staying: DataFrame) -> KeyViolations:
    """Check incoming rows for key violations, given the retained rows in ``staying``. Only key columns are read.

    Every incoming row with a duplicated unique key is a violation. Parent tables are read from the table's warehouse.
    """
    definition = table.definition
    keys = [*definition.unique_keys, *definition.foreign_keys]
    flagged_df = rows.select(*columns({name for key in keys for name in key.columns}))
    for index, key in enumerate(keys):
        if isinstance(key, ForeignKey):
            parent_df = (
                rows.union(staying)
                if key.parent == str(table.name)
                else table.warehouse.table(key.parent).scan()
            )
            invalid_keys_df = find_orphan_keys(rows, parent_df, key)
        else:
            is_violation = F.when(
                _all_not_null(key.columns), F.col("_rows") > 1
            ).otherwise(key.primary)
            grouped = rows.union(staying).groupBy(*columns(key.columns))
            invalid_keys_df = grouped.agg(F.count("*").alias("_rows")).filter(
                is_violation
            )
        flags_df = invalid_keys_df.select(
            *columns(key.columns), F.lit(True).alias(f"_breaks_{index}")
        )
        flagged_df = lookup_join(flagged_df, flags_df, key.columns, nulls_match=True)
    flag_columns = [f"_breaks_{index}" for index in range(len(keys))]
    total, *counts = flagged_df.agg(
        F.count(F.coalesce(*flag_columns)), *map(F.count, flag_columns)
    ).first()
    return KeyViolations(
        total, [key.name for key, count in zip(keys, counts, strict=True) if count]
    )


@temporary_steps()
def load_constrained(
    table: Table,
    rows: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
    prefer: Sequence[str] = (),
) -> LoadResult:
    """Append rows that satisfy all of the table's constraints and quarantine the rest in its error table.

    Row-level rules are checked first, then foreign keys, then unique keys. Deduplication keeps the first row ordered
    by the ``prefer`` columns. A self-referencing foreign key is checked last, against the remaining rows.
    Parent tables are looked up by name in ``parents``, falling back to the table's warehouse.
    """
    definition = table.definition
    manifest = table.manifest()
    existing_df = table.read_parts(manifest.parts) if manifest.parts else None
    rows_read = rows.count()
    if rows.dtypes != [
        (field.name, field.dataType.simpleString()) for field in definition.schema
    ]:
        rows = preserve_raw_record(rows)
    rows = flag_rule_violations(conform_to_schema(rows, definition), definition)

    self_references = [
        key for key in definition.foreign_keys if key.parent == str(table.name)
    ]
    if len(self_references) > 1:
        raise InvalidRequest(f"{table.name} has more than one foreign key to itself")
    for key in definition.foreign_keys:
        if key not in self_references:
            parent_df = (parents or {}).get(key.parent)
            rows = _flag_orphans(
                rows,
                (
                    table.warehouse.table(key.parent).scan()
                    if parent_df is None
                    else parent_df
                ),
                key,
            )
    for key in definition.unique_keys:
        rows = _flag_duplicates(rows, existing_df, key, prefer)
    for key in self_references:
        rows = _flag_orphan_subtrees(rows, existing_df, key)
    return load(
        table, rows, APPEND, quarantine=True, rows_read=rows_read, manifest=manifest
    )


def _flag_orphans(rows: DataFrame, parent_df: DataFrame, key: ForeignKey) -> DataFrame:
    orphan_keys_df = find_orphan_keys(rows, parent_df, key).withColumnRenamed(
        "child_rows", "_orphans"
    )
    joined_df = lookup_join(rows, orphan_keys_df, key.columns)
    return flag_errors(
        joined_df, fault(F.col("_orphans").isNotNull(), "foreign_key", key.name)
    ).drop("_orphans")


def _flag_duplicates(
    rows: DataFrame,
    existing_df: DataFrame | None,
    key: UniqueKey,
    prefer: Sequence[str],
) -> DataFrame:
    """Flag duplicates. Only keys are shuffled to find them, and only conflicting rows are materialized and ranked."""
    key_columns = columns(key.columns)
    keys_df = rows.filter(is_valid_row(rows)).select(
        *key_columns, F.lit(False).alias("_held")
    )
    if existing_df is not None:
        keys_df = keys_df.union(existing_df.select(*key_columns, F.lit(True)))
    duplicate_keys_df = materialize(
        keys_df.filter(_all_not_null(key.columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("_claims"), F.bool_or("_held").alias("_taken"))
        .filter(F.col("_claims") > 1)
        .drop("_claims")
    )
    joined_df = lookup_join(rows, duplicate_keys_df, key.columns)
    has_conflict = is_valid_row(rows) & F.isnotnull("_taken")

    # Materialized IDs distinguish identical rows and stay stable across task retries.
    conflicts_df = materialize(
        joined_df.filter(has_conflict).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    preferred_df = conflicts_df.groupBy(*key_columns).agg(
        F.min(F.struct(*columns(prefer), "_row"))["_row"].alias("_winner")
    )
    is_duplicate = F.col("_taken") | (F.col("_row") != F.col("_winner"))
    ranked_df = flag_errors(
        lookup_join(conflicts_df, preferred_df, key.columns),
        fault(is_duplicate, "duplicate", key.name),
    )
    return union_all([joined_df.filter(~has_conflict), ranked_df]).drop(
        "_taken", "_row", "_winner"
    )


def _flag_orphan_subtrees(
    rows: DataFrame, existing_df: DataFrame | None, key: ForeignKey
) -> DataFrame:
    """Flag orphans and their descendants, recording the missing ancestor's ID and hop count for the error table."""
    if len(key.columns) != 1 or not isinstance(
        rows.schema[key.columns[0]].dataType, IntegralType
    ):
        raise InvalidRequest(
            f"{key.name}: a foreign key to the same table must be a single integer column"
        )
    (parent_id_column,), (id_column,) = key.columns, key.parent_columns
    valid_df = rows.filter(is_valid_row(rows))
    known_ids_df = valid_df.select(column(id_column))
    if existing_df is not None:
        known_ids_df = known_ids_df.union(existing_df.select(column(id_column)))

    edges_df = valid_df.select(
        column(id_column).alias("node"), column(parent_id_column).alias("target")
    ).dropna()
    missing_parents_df = find_orphan_keys(valid_df, known_ids_df, key).select(
        column(parent_id_column).alias("node"),
        F.lit(1).alias("distance"),
        column(parent_id_column).alias("origin"),
    )
    invalid_parents_df = nearest_origin(edges_df, missing_parents_df).toDF(
        parent_id_column, "_hops", "_missing"
    )
    joined_df = lookup_join(
        preserve_raw_record(rows), invalid_parents_df, [parent_id_column]
    )
    annotated_record = (
        F.col(RAW_COLUMN)
        .withField("missing_id", F.col("_missing"))
        .withField("hops", F.col("_hops").cast("int"))
    )
    flagged_df = flag_errors(
        joined_df, fault(F.col("_missing").isNotNull(), "foreign_key", key.name)
    )
    return flagged_df.withColumn(RAW_COLUMN, annotated_record).drop("_hops", "_missing")
