import datetime as dt

import pytest

from tablehaul import (
    Check,
    ColumnDef,
    Distribution,
    ForeignKey,
    InvalidRequest,
    Months,
    NotFound,
    Partition,
    PartitionByValue,
    PartitionTree,
    Policy,
    SequenceState,
    TableDef,
    TableName,
    UniqueKey,
    Warehouse,
    stepped,
)
from tablehaul.sources.frames import create_local_df
from tests.support import make_range_partitions, make_range_df


@pytest.mark.parametrize(
    "parts", [("a", "b", "c"), ("A b", "c.d", 'e"f'), (".", '"', "é\t")]
)
def test_table_names_round_trip_through_strings(parts):
    assert TableName.parse(str(TableName(*parts))) == parts


@pytest.mark.parametrize("text", ["", "a", "a.b", "a..c", "a.b.c.d", 'a.b."c'])
def test_malformed_table_names_are_rejected(text):
    with pytest.raises(InvalidRequest):
        TableName.parse(text)


@pytest.mark.parametrize(
    "build",
    [
        lambda: TableDef((ColumnDef("a", "int"), ColumnDef("A", "int"))),
        lambda: TableDef((ColumnDef("_leaf", "int"),)),
        lambda: TableDef((ColumnDef("a", "int"),), cluster_by=("b",)),
        lambda: Distribution(("a",), replicated=True),
        lambda: PartitionTree(("a",), (Partition("p", "1"), Partition("p"))),
        lambda: SequenceState(increment=0),
        lambda: stepped(1, 5, 0),
    ],
)
def test_invalid_definitions_are_rejected(build):
    with pytest.raises(InvalidRequest):
        build()


@pytest.mark.parametrize(
    "partitioning",
    [make_range_partitions(2).with_external("p2"), PartitionByValue("i % 3")],
)
def test_definition_persists_after_reopening_warehouse(spark, warehouse, partitioning):
    definition = TableDef(
        (
            ColumnDef("i", "int", not_null=True, comment="buyer's"),
            ColumnDef("s", "string", default="'a'", labels=("a",)),
        ),
        partitioning=partitioning,
        distribution=Distribution(("i",), 4),
        checks=(Check("positive", "i > 0", enforced=False),),
        unique_keys=(UniqueKey("pk", ("i",), primary=True),),
        foreign_keys=(ForeignKey("fk", ("i",), "d.s.p", ("i",)),),
        policies=(Policy("own", "select", "true", roles=("teller",)),),
        inherits=(TableName("d", "s", "p"),),
        storage=("compresstype=zstd",),
    )
    name = TableName("My db", "a.b", "T/1*")
    warehouse.create_table(name, definition)
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.table_names() == [name]
    assert reopened.table(name).definition == definition
    with pytest.raises(NotFound):
        reopened.table(name._replace(table="t/1*"))


def test_stepped_ranges_are_anchored_at_start_and_clamped_to_end():
    ranges = stepped(dt.date(2024, 1, 31), dt.date(2024, 4, 15), Months(1))
    assert [(partition.start, partition.end) for partition in ranges] == [
        ("2024-01-31", "2024-02-29"),
        ("2024-02-29", "2024-03-31"),
        ("2024-03-31", "2024-04-15"),
    ]


def test_nested_partitions_route_unmatched_rows_to_defaults(spark):
    tree = PartitionTree.nested(
        {"year": stepped(2015, 2017, 1, "other"), "month": stepped(6, 8, 1, "other")}
    )
    assert (len(tree.partitions), len(tree.leaves())) == (3, 9)
    expected = {
        (2015, 6): "2015/6",
        (2016, 8): "2016/other",
        (2017, 7): "other/7",
        (None, None): "other/other",
    }
    df = create_local_df(spark, expected, "year int, month int")
    routed_df = df.select("*", TableDef.of(df.schema, partitioning=tree).leaf())
    assert {row[:2]: row[2] for row in routed_df.collect()} == expected


def test_list_partition_values_require_exact_match(spark):
    special_value = "it's \\ ${x}"
    tree = PartitionTree(
        ("a b",), (Partition("listed", values=("usa", special_value)),)
    )
    expected = {
        "usa": "listed",
        special_value: "listed",
        "USA": None,
        "usa ": None,
        None: None,
    }
    df = create_local_df(spark, zip(expected), "`a b` string")
    assert (
        dict(df.select("*", TableDef.of(df.schema, partitioning=tree).leaf()).collect())
        == expected
    )


def test_binary_search_routes_rows_across_many_range_partitions(spark):
    leaf_col = TableDef.of("i int", partitioning=make_range_partitions(300)).leaf()
    df = make_range_df(spark, -3, 15_003).union(
        create_local_df(spark, [(None,)], "i int")
    )
    leaf_by_value = dict(df.select("i", leaf_col).collect())
    assert leaf_by_value == {
        i: f"p{(i + 49) // 50}" if i and 1 <= i <= 15_000 else None
        for i in leaf_by_value
    }
