import itertools

import pytest
from pyspark.sql import functions as F

from tablehaul import (
    Check,
    ForeignKey,
    LoadFailed,
    Policy,
    SequenceState,
    TableDef,
    UniqueKey,
)
from tablehaul.operators.keys import (
    find_key_violations,
    load_constrained,
    find_orphan_keys,
)
from tablehaul.operators.policies import is_permitted
from tablehaul.operators.rules import find_rule_violations
from tablehaul.operators.sequences import allocate_values, load_numbered
from tablehaul.sources.frames import create_local_df
from tests.support import (
    assert_same_rows,
    collect_sorted_values,
    create_range_table,
    make_range_df,
)


def test_check_constraint_passes_when_it_evaluates_to_null(spark):
    df = create_local_df(spark, [(42, "x"), (None, None), (1, "a")], "a int, b string")
    definition = TableDef.of(
        df.schema, checks=(Check("not_42", "a != 42", enforced=False),)
    )
    expected = [
        (42, "x", "not_42", False),
        (42, "x", "b_enum", True),
        (None, None, "b_not_null", True),
    ]
    assert_same_rows(
        find_rule_violations(
            df, definition.with_column("b", not_null=True, labels=("a",))
        ),
        expected,
    )
    assert find_rule_violations(df, TableDef.of(df.schema)).count() == 0


def test_nulls_violate_primary_keys_but_not_unique_or_foreign_keys(spark):
    df = create_local_df(
        spark, [(1, "a"), (1, "a"), (1, "A"), (1, None), (1, None)], "a int, b string"
    )
    assert_same_rows(
        find_key_violations(df, UniqueKey("u", ("a", "b"))),
        [("u", "1|a", "duplicate", 2)],
    )
    pk_violations_df = find_key_violations(df, UniqueKey("p", ("a", "b"), primary=True))
    assert_same_rows(
        pk_violations_df, [("p", "1|a", "duplicate", 2), ("p", "1|\\N", "null_key", 2)]
    )
    parent_df = create_local_df(spark, [("A", 1), ("A", 1)], "x string, y bigint")
    assert_same_rows(
        find_orphan_keys(df, parent_df, ForeignKey("f", ("a", "b"), "p", ("y", "x"))),
        [(1, "a", 2)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_constrained_load_validates_keys_against_existing_rows(
    spark, warehouse, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    create_range_table(warehouse, "d.s.teams", 1, 2)
    schema = "id int, boss int, team int, day int"
    keys = ForeignKey("team", ("team",), "d.s.teams", ("i",)), ForeignKey(
        "boss", ("boss",), "d.s.staff", ("id",)
    )
    definition = TableDef.of(
        schema, unique_keys=(UniqueKey("pk", ("id",), primary=True),), foreign_keys=keys
    )
    table = warehouse.create_table("d.s.staff", definition)
    load_constrained(table, create_local_df(spark, [(1, None, 1, 5)], schema))

    loaded = [(2, 1, None, 1), (6, 7, 1, 1), (7, 6, 1, 1)]
    rejected = [
        ((1, None, 2, 0), "pk", None),
        ((2, 1, None, 1), "pk", None),
        ((2, 1, 2, 3), "pk", None),
        ((2, 1, 9, 0), "team", None),
        ((None, 1, 1, 1), "id_not_null", None),
        ((3, 1, 9, 1), "team", None),
        ((4, 3, 1, 1), "boss", 1),
        ((5, 4, 1, 1), "boss", 2),
    ]
    load_constrained(
        table,
        create_local_df(spark, [row for row, *_ in rejected] + loaded, schema),
        prefer=["day"],
    )
    assert_same_rows(table.scan(), [(1, None, 1, 5), *loaded])
    assert_same_rows(
        table.errors().select(F.struct("id", "boss", "team", "day"), "detail", "hops"),
        rejected,
    )


def test_policies_require_one_permissive_and_all_restrictive_conditions(spark):
    policies = (
        Policy("admin", "all", "true", roles=("admin",)),
        Policy("small", "select", "i < 3"),
        Policy("own", "update", using="i = 1", check="i = 2", roles=("user",)),
        Policy("odd", "select", "i % 2 = 1", roles=("user",), restrictive=True),
    )
    definition = TableDef.of("i int", policies=policies)
    df = create_local_df(spark, zip([1, 2, 3, None]), "i int")

    def permitted(*args, **kwargs):
        return [
            row.i
            for row in df.filter(is_permitted(definition, *args, **kwargs)).collect()
        ]

    assert permitted("admin", "insert") == [1, 2, 3, None]
    assert (
        permitted("guest", "select"),
        permitted("user", "select"),
        permitted("user", "delete"),
    ) == ([1, 2], [1], [])
    assert (permitted("user", "update"), permitted("user", "update", new_row=True)) == (
        [1],
        [2],
    )


def iter_sequence_values(sequence):
    value = sequence.last_value
    is_called = sequence.is_called
    while True:
        value = value + sequence.increment * is_called
        is_called = True
        if not sequence.min_value <= value <= sequence.max_value:
            value = sequence.min_value if sequence.increment > 0 else sequence.max_value
        yield value


@pytest.mark.parametrize(
    "sequence",
    [
        SequenceState(100, False, 5, 20, 1000),
        SequenceState(9, True, 4, 2, 12, cycle=True),
        SequenceState(3, False, -2, -4, 5, cycle=True),
        SequenceState(2**63 - 1, True, 1, -(2**63), cycle=True),
        SequenceState(0, True, 2**61, -(2**63), cycle=True),
    ],
)
def test_bulk_allocation_matches_sequential_allocation(spark, sequence):
    expected = list(itertools.islice(iter_sequence_values(sequence), 20))
    value_col, next_state = allocate_values(sequence, 20, F.col("id"))
    assert [row[0] for row in spark.range(20).select(value_col).collect()] == expected
    assert (next_state.last_value, next_state.is_called) == (expected[-1], True)
    assert allocate_values(sequence, 0, F.col("id"))[1] == sequence


def test_sequence_continues_across_loads_until_exhausted(spark, warehouse):
    sequences = {"id": SequenceState(100, False, 5, 20, 120)}
    table = warehouse.create_table("d.s.t", TableDef.of("id int, i int"), sequences)
    for _ in range(2):
        load_numbered(table, make_range_df(spark, 1, 2), [F.desc("i")])
    assert_same_rows(table.scan(), [(100, 2), (105, 1), (110, 2), (115, 1)])
    with pytest.raises(LoadFailed, match="bound 120"):
        load_numbered(table, make_range_df(spark, 1, 2), ["i"])
    assert (
        collect_sorted_values(table)[-1]
        == warehouse.table("d.s.t").sequences()["id"].last_value
        == 115
    )
