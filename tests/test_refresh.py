"""Tests for restartable loads, partition sync, partition exchange and merges."""

import pytest
from pyspark.sql import functions as F

from tablehaul import (
    Check,
    Distribution,
    InvalidRequest,
    LoadFailed,
    Partition,
    PartitionTree,
    TableDef,
    load,
)
from tablehaul.operators import restart, sync
from tablehaul.operators.exchange import attach_leaf, exchange_leaf
from tablehaul.operators.merge import LAST_MERGE, merge_latest
from tablehaul.operators.restart import RestartableLoad
from tablehaul.operators.staging import stage
from tablehaul.operators.sync import sync_leaves
from tablehaul.sources.frames import create_local_df
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_range_partitions,
    collect_sorted_values,
    create_range_table,
    make_range_df,
    get_executed_plan,
    inclusive_range,
)

NAME = "d.s.t"


def interrupted_load(spark, warehouse):
    table = create_range_table(
        warehouse, NAME, 1, 1, partitioning=make_range_partitions(4)
    )
    initial_load = RestartableLoad(table, "night")
    initial_load.commit(initial_load.prepare(make_range_df(spark, 1, 150)), ["p1"])
    assert collect_sorted_values(table) == [1, *inclusive_range(1, 50)]
    return table, RestartableLoad(warehouse.table(NAME), "night")


def test_restart_reuses_staged_files(spark, warehouse):
    table, restarted_load = interrupted_load(spark, warehouse)
    files_before = list_data_files(table)
    assert restarted_load.run(make_range_df(spark, 1, 150)).rows_loaded == 100
    assert restarted_load.run(make_range_df(spark, 1, 150)).outcomes == ()
    assert collect_sorted_values(table) == [1, *inclusive_range(1, 150)]
    assert restarted_load.progress().committed == {"p1": 1, "p2": 2, "p3": 2}
    assert (list_data_files(table), warehouse.unused_folders()) == (files_before, [])


def test_restart_rewrites_incomplete_staged_data(spark, warehouse):
    table, restarted_load = interrupted_load(spark, warehouse)
    next(
        path for path in list_data_files(table) if path.parent.name == "_leaf=p3"
    ).unlink()
    restarted_load.run(make_range_df(spark, 1, 150)).or_raise()
    assert collect_sorted_values(table) == [1, *inclusive_range(1, 150)]


def test_rejected_partition_stays_pending_until_rows_are_valid(spark, warehouse):
    table = create_range_table(
        warehouse,
        NAME,
        partitioning=make_range_partitions(2),
        checks=(Check("not_7", "i != 7"),),
    )
    restartable_load = RestartableLoad(table, "night")
    df = make_range_df(spark, 1, 100)
    assert [outcome.leaf for outcome in restartable_load.run(df).failures] == ["p1"]
    assert not restartable_load.progress().finished
    restartable_load.run(df.filter("i != 7")).or_raise()
    assert restartable_load.progress().finished and collect_sorted_values(
        table
    ) == inclusive_range(1, 6) + inclusive_range(8, 100)


def test_sync_rewrites_only_changed_partitions(spark, warehouse):
    table = create_range_table(
        warehouse, NAME, 1, 150, partitioning=make_range_partitions(5)
    )
    files_before = table.scan(leaves=["p1"]).inputFiles()
    expected_values = [*inclusive_range(1, 100), 60, 60, 151]
    source_df = create_local_df(spark, zip(expected_values), "i bigint")
    assert sync_leaves(table, source_df) == [
        ("p1", "unchanged", 0),
        ("p2", "replaced", 52),
        ("p3", "cleared", 0),
        ("p4", "added", 1),
        ("p5", "unchanged", 0),
    ]
    assert (
        collect_sorted_values(table) == sorted(expected_values)
        and table.scan(leaves=["p1"]).inputFiles() == files_before
    )
    assert {change.action for change in sync_leaves(table, source_df)} == {"unchanged"}

    load(table, make_range_df(spark, 1, 1))
    assert [
        change.leaf
        for change in sync_leaves(table, source_df)
        if change.action != "unchanged"
    ] == ["p1"]
    with pytest.raises(LoadFailed, match="no_partition"):
        sync_leaves(table, make_range_df(spark, 250, 251))
    assert collect_sorted_values(table) == sorted(expected_values)


@pytest.mark.parametrize("distribution", [Distribution(), Distribution(("i",), 2)])
def test_exchange_swaps_partition_without_rewriting_files(warehouse, distribution):
    table = create_range_table(
        warehouse,
        NAME,
        49,
        52,
        partitioning=make_range_partitions(2),
        distribution=distribution,
    )
    staging_table = create_range_table(
        warehouse, "d.s.staged", 1, 2, distribution=distribution
    )
    files_before = list_data_files(table) + list_data_files(staging_table)
    assert exchange_leaf(table, "p2", staging_table) == (False, 2, "misplaced")
    assert exchange_leaf(table, "p1", staging_table) == (True, 0, None)
    assert (collect_sorted_values(table), collect_sorted_values(staging_table)) == (
        [1, 2, 51, 52],
        [49, 50],
    )
    assert exchange_leaf(table, "p2", staging_table, validate=False) == (
        True,
        None,
        None,
    )
    assert (
        collect_sorted_values(table, leaves=["p2"]),
        collect_sorted_values(staging_table),
    ) == ([49, 50], [51, 52])
    assert list_data_files(table) + list_data_files(staging_table) == files_before
    if distribution.shards:
        assert sorted(
            collect_sorted_values(table, shard=0)
            + collect_sorted_values(table, shard=1)
        ) == collect_sorted_values(table)


def test_interrupted_exchange_leaves_both_tables_unchanged(
    spark, warehouse, monkeypatch
):
    table = create_range_table(
        warehouse, NAME, 49, 52, partitioning=make_range_partitions(2)
    )
    staging_table = create_range_table(warehouse, "d.s.staged", 1, 2)

    def fail_commit(manifest):
        raise OSError("connection lost")

    monkeypatch.setattr(table, "commit", fail_commit)
    with pytest.raises(OSError):
        exchange_leaf(table, "p1", staging_table)
    load(staging_table, make_range_df(spark, 3, 3))
    assert (
        collect_sorted_values(table),
        collect_sorted_values(warehouse.table(staging_table.name)),
    ) == (inclusive_range(49, 52), [1, 2, 3])


def test_attach_validates_partition_bounds_and_row_placement(warehouse):
    table = create_range_table(
        warehouse,
        NAME,
        50,
        51,
        partitioning=make_range_partitions(1).with_partition(Partition("rest")),
    )
    staging_table = create_range_table(warehouse, "d.s.staged", 60, 62)
    assert attach_leaf(table, Partition("p2", "51", "100"), staging_table) == (
        False,
        1,
        "in_default",
    )
    assert attach_leaf(table, Partition("p2", "62", "100"), staging_table) == (
        False,
        2,
        "misplaced",
    )
    assert attach_leaf(table, Partition("p2", "50", "100"), staging_table) == (
        False,
        None,
        "overlap",
    )
    assert attach_leaf(table, Partition("p2", values=("60", "007")), staging_table) == (
        False,
        None,
        "overlap",
    )
    assert attach_leaf(table, Partition("p2", "52", "100"), staging_table) == (
        True,
        0,
        None,
    )
    assert table.leaves() == warehouse.table(NAME).leaves() == ["p1", "rest", "p2"]
    assert (
        collect_sorted_values(table, leaves=["p2"]),
        collect_sorted_values(staging_table),
        warehouse.unused_folders(),
    ) == ([60, 61, 62], [], [])


def test_exchange_requires_matching_schema(warehouse):
    table = create_range_table(warehouse, NAME, partitioning=make_range_partitions(1))
    with pytest.raises(InvalidRequest):
        exchange_leaf(
            table, "p1", warehouse.create_table("d.s.wide", TableDef.of("i bigint"))
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_upserts_latest_distinct_rows_per_key(
    spark, warehouse, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    schema = "id int, version int, note string"
    table = warehouse.create_table(
        NAME, TableDef.of(schema, checks=(Check("short", "length(note) < 5"),))
    )
    load(
        table,
        create_local_df(
            spark,
            [(1, 9, "old"), (2, 1, "kept"), (2, 1, "kept"), (None, 1, "old")],
            schema,
        ),
    )
    incoming_rows = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 2, "b"),
        (1, 2, None),
        (3, None, "c"),
        (None, 5, "d"),
    ]
    expected_rows = [
        (1, 2, "b"),
        (1, 2, None),
        (3, None, "c"),
        (None, 5, "d"),
        (2, 1, "kept"),
        (2, 1, "kept"),
    ]

    counts = merge_latest(
        table, create_local_df(spark, incoming_rows, schema), ["id"], "version"
    )
    assert (
        counts
        == table.manifest().progress[LAST_MERGE]
        == {"inserted": 1, "replaced": 3, "kept": 2}
    )
    with pytest.raises(LoadFailed):
        merge_latest(
            table,
            create_local_df(spark, [(2, 3, "too long")], schema),
            ["id"],
            "version",
        )
    assert_same_rows(table.scan(), expected_rows)


def test_merge_rewrites_only_directories_with_matching_keys(spark, warehouse):
    definition = TableDef.of(
        "i int, version int, action string", partitioning=make_range_partitions(4)
    )
    table = warehouse.create_table(NAME, definition)
    for parity in (0, 1):
        load(
            table,
            make_range_df(spark, 1, 199)
            .filter(f"i % 2 = {parity}")
            .selectExpr("i", "1", "NULL"),
        )

    def upsert_key(key):
        parts_before = set(table.manifest().parts)
        counts = merge_latest(
            table,
            create_local_df(spark, [(key, 2)], "i int, version int"),
            ["i"],
            "version",
            "action",
        )
        return counts, [
            part.leaf for part in parts_before - set(table.manifest().parts)
        ]

    assert upsert_key(60) == ({"inserted": 0, "replaced": 1, "kept": 198}, ["p2"])
    assert upsert_key(200) == ({"inserted": 1, "replaced": 0, "kept": 199}, ["p2"])
    assert collect_sorted_values(table) == inclusive_range(1, 200)
    assert_same_rows(
        table.scan().filter("version = 2 OR action != 'kept'"),
        [(60, 2, "kept"), (200, 2, "inserted")],
    )


def test_validated_exchange_enforces_table_constraints(warehouse):
    table = create_range_table(
        warehouse,
        NAME,
        1,
        2,
        partitioning=make_range_partitions(1),
        checks=(Check("no_sevens", "i % 10 != 7"),),
    )
    table_to_exchange = create_range_table(warehouse, "d.s.a", 5, 9)
    table_to_attach = create_range_table(warehouse, "d.s.b", 57, 57)
    assert exchange_leaf(table, "p1", table_to_exchange) == (False, 0, "broken_rule")
    assert attach_leaf(table, Partition("p2", "51", "100"), table_to_attach) == (
        False,
        0,
        "broken_rule",
    )
    assert (
        collect_sorted_values(table),
        collect_sorted_values(table_to_exchange),
        table.leaves(),
    ) == ([1, 2], inclusive_range(5, 9), ["p1"])


def test_interrupted_write_is_recorded_and_reported(spark, warehouse, monkeypatch):
    table = create_range_table(warehouse, NAME, partitioning=make_range_partitions(2))

    def stage_then_fail(*args, **kwargs):
        stage(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(restart, "stage", stage_then_fail)
        RestartableLoad(table, "night").run(make_range_df(spark, 1, 100))
    restarted_load = RestartableLoad(warehouse.table(NAME), "night")
    restarted_load.run(make_range_df(spark, 1, 100)).or_raise()
    [abandoned_dir] = restarted_load.progress().abandoned
    assert warehouse.unused_folders() == [
        f"{abandoned_dir}/_leaf=p1",
        f"{abandoned_dir}/_leaf=p2",
    ]
    assert (collect_sorted_values(table), restarted_load.progress().committed) == (
        inclusive_range(1, 100),
        {"p1": 2, "p2": 2},
    )


def test_sync_pushes_down_predicates_for_changed_partitions(warehouse, monkeypatch):
    table = create_range_table(
        warehouse, NAME, 1, 149, partitioning=make_range_partitions(3)
    )
    plans = []

    def stage_spy(destination, df, **kwargs):
        plans.append(get_executed_plan(df))
        return stage(destination, df, **kwargs)

    monkeypatch.setattr(sync, "stage", stage_spy)
    sync_leaves(table, create_range_table(warehouse, "d.s.source", 1, 150).scan())
    assert "GreaterThanOrEqual(i,101), LessThan(i,151)" in plans[
        0
    ] and collect_sorted_values(table) == inclusive_range(1, 150)


def test_partition_predicate_matches_exactly_its_assigned_rows(spark):
    default_partition = Partition("rest")
    levels = {
        "i": [*make_range_partitions(2).partitions, default_partition],
        "j": [Partition("one", values=("1",)), default_partition],
    }
    definition = TableDef.of("i int, j int", partitioning=PartitionTree.nested(levels))
    df = create_local_df(
        spark,
        [(i, j) for i in (None, 0, 1, 50, 51, 101) for j in (None, 1, 2)],
        definition.schema,
    )
    leaves = definition.tree.leaves()
    match_exprs = [
        F.when(F.expr(definition.tree.bounds_sql([leaf], definition.types)), leaf)
        for leaf in leaves
    ]
    for leaf, matched_leaves in df.select(
        definition.leaf(), F.array_compact(F.array(match_exprs))
    ).collect():
        assert matched_leaves == [leaf]
