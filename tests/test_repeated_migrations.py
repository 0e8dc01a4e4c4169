"""Tests for repeated migrations of a changing source: keys, sequences, stale partitions, change markers and audits."""

from tablehaul import (
    Check,
    Distribution,
    Everything,
    ForeignKey,
    SequenceState,
    Table,
    TableDef,
    Tables,
    Transfer,
    UniqueKey,
    audit_database,
    copy_table,
    load,
    migrate,
    migrate_changes,
)
from tablehaul.operators.relations import create_view, refresh_view
from tablehaul.operators.sequences import load_numbered, skip_values
from tablehaul.operators.staging import stage
from tablehaul.plans.export import export_catalog
from tablehaul.plans.selection import listed_copy
from tablehaul.sources.frames import create_local_df
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_range_partitions,
    collect_sorted_values,
    local_path,
    create_range_table,
    make_range_df,
    inclusive_range,
)

PRIMARY_KEYS = (UniqueKey("id", ("i",), primary=True),)


def summarize_outcomes(run):
    return {
        outcome.source.table: (outcome.reason or outcome.status, outcome.bad_rows)
        for outcome in run.outcomes
    }


def test_sequence_state_migrates_with_data_and_never_decreases(
    spark, source, warehouse
):
    table = source.create_table(
        "d.s.t", TableDef.of("id bigint, i int"), {"id": SequenceState()}
    )
    migrate(source, warehouse, Everything(), content="definitions")
    load_numbered(table, make_range_df(spark, 1, 10), ["i"])
    skip_values(table, "id", 2)
    migrate(source, warehouse, Everything(), "truncate")
    load_numbered(warehouse.table("d.s.t"), make_range_df(spark, 1, 3), ["i"])
    assert collect_sorted_values(warehouse.table("d.s.t")) == inclusive_range(
        1, 10
    ) + inclusive_range(13, 15)
    migrate(source, warehouse, Everything(), "append")
    assert warehouse.table("d.s.t").sequences()["id"].last_value == 15


def test_key_violation_fails_only_affected_table(source, warehouse):
    foreign_keys = (ForeignKey("has_parent", ("i",), "d.s.parent", ("i",)),)
    create_range_table(source, "d.s.parent", 1, 5, unique_keys=PRIMARY_KEYS)
    create_range_table(source, "d.s.child", 2, 5, foreign_keys=foreign_keys)
    create_range_table(source, "d.s.orphans", 1, 70, foreign_keys=foreign_keys)
    success_outcome = ("succeeded", 0)
    orphans_outcome = ("broken_key", 65)
    for mode, parent_outcome in (
        ("append", success_outcome),
        ("append", ("broken_key", 5)),
        ("truncate", success_outcome),
    ):
        run = migrate(source, warehouse, Everything(), mode, jobs=1)
        assert summarize_outcomes(run) == {
            "parent": parent_outcome,
            "child": success_outcome,
            "orphans": orphans_outcome,
        }
        assert (
            collect_sorted_values(warehouse.table("d.s.parent")),
            list_data_files(warehouse.table("d.s.orphans")),
        ) == (inclusive_range(1, 5), [])
    assert (
        local_path(run.folder) / "errors.tsv"
    ).read_text() == "d.s.orphans\t65 rows break has_parent\n"
    assert migrate(
        source, warehouse, Everything(), "append", transfer=Transfer(check_keys=False)
    ).ok


def test_truncate_reports_remaining_stale_partitions(source, warehouse):
    create_range_table(source, "d.s.t", 1, 10)
    dest_table = create_range_table(
        warehouse, "d.s.t", 41, 100, partitioning=make_range_partitions(3)
    )
    run = migrate(source, warehouse, Everything(), "truncate")
    assert summarize_outcomes(run) == {
        "t": ("succeeded", 0),
        "t:p2": ("old_rows_kept", 0),
    }
    assert collect_sorted_values(dest_table) == inclusive_range(
        1, 10
    ) + inclusive_range(51, 100)


def test_single_stream_route_scans_in_parallel_and_can_be_disabled(
    spark, source, warehouse
):
    partition_ids_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "spark_partition_id()"
    )
    source_table = create_range_table(
        source, "d.s.t", distribution=Distribution(replicated=True)
    )
    assert (
        stage(source_table, partition_ids_df, single_file=True)
        .rows()
        .distinct()
        .count()
        == 4
        and len(list_data_files(source_table)) == 1
    )
    load(source_table, partition_ids_df)
    dest_table = create_range_table(warehouse, "d.s.t")
    transfer = Transfer(compression_type="gzip", single_stream=False)
    [outcome] = copy_table(
        source_table, dest_table, "append", transfer=transfer
    ).outcomes
    assert outcome.route == "parallel" and all(
        ".gz." in path.name for path in list_data_files(dest_table)
    )


def test_incremental_migration_copies_only_changed_tables_and_partitions(
    spark, source, warehouse
):
    partitioned_table = create_range_table(
        source, "d.s.tree", 1, 150, partitioning=make_range_partitions(4)
    )
    altered_table, _, _ = (
        create_range_table(source, f"d.s.{name}", 1, 3)
        for name in ("widened", "same", "dropped")
    )
    migrate(source, warehouse, Everything(), "truncate")
    files_before = warehouse.table("d.s.tree").scan(
        leaves=["p1"]
    ).inputFiles(), list_data_files(warehouse.table("d.s.same"))

    load(
        partitioned_table,
        make_range_df(spark, 60, 60),
        "truncate",
        leaves=["p2", "p3"],
        skip_empty=False,
    )
    altered_table.add_column("note", "string")
    source.drop_table("d.s.dropped")
    create_range_table(source, "d.s.new", 1, 2)
    plan_df, run = migrate_changes(source, warehouse)
    expected_changes = {
        "tree:p2": "rows",
        "tree:p3": "rows",
        "widened": "definition",
        "new": "new",
        "dropped": "dropped",
    }
    assert (
        dict(
            plan_df.filter("change_kind != 'unchanged'")
            .select("rel_name", "change_kind")
            .collect()
        )
        == expected_changes
    )
    assert run.ok and summarize_outcomes(run).keys() == expected_changes.keys() - {
        "dropped"
    }

    dest_table = warehouse.table("d.s.tree")
    assert (
        dest_table.scan(leaves=["p1"]).inputFiles(),
        list_data_files(warehouse.table("d.s.same")),
    ) == files_before
    assert (
        collect_sorted_values(dest_table),
        collect_sorted_values(warehouse.table("d.s.dropped")),
    ) == ([*inclusive_range(1, 50), 60], inclusive_range(1, 3))
    assert_same_rows(warehouse.table("d.s.widened").scan(), altered_table.scan())
    assert migrate_changes(source, warehouse).run.outcomes == ()


def test_failed_definition_change_preserves_existing_table_and_is_replanned(
    source, warehouse
):
    table = create_range_table(
        source, "d.s.t", 1, 60, partitioning=make_range_partitions(2)
    )
    migrate(source, warehouse, Everything(), "truncate")
    table.add_checks(Check("small", "i < 55"))
    for _ in range(2):
        assert set(
            summarize_outcomes(migrate_changes(source, warehouse).run).values()
        ) == {("refused", 0)}
    assert (
        warehouse.table("d.s.t").definition.checks,
        collect_sorted_values(warehouse.table("d.s.t")),
    ) == ((), inclusive_range(1, 60))


def test_migration_uses_plan_from_include_and_exclude_lists(spark, source, warehouse):
    create_range_table(source, "d.s.tree", 1, 70, partitioning=make_range_partitions(2))
    include_df, exclude_df = (
        create_local_df(spark, [(line,)], "line string")
        for line in ("d.s.tree", "d.s.tree:p1")
    )
    plan_df = listed_copy(export_catalog(source).relations, include_df, exclude_df)
    migrate(
        source, warehouse, Tables.planned(plan_df.filter("action = 'copy'")), "append"
    )
    assert collect_sorted_values(warehouse.table("d.s.tree")) == inclusive_range(51, 70)


def test_audit_distinguishes_signed_zeros_and_includes_materialized_views(
    spark, source, warehouse
):
    for current_warehouse, zero in ((source, -0.0), (warehouse, 0.0)):
        load(
            current_warehouse.create_table("d.s.t", TableDef.of("x double")),
            create_local_df(spark, [(zero,), (1.0,)], "x double"),
        )
        view = create_view(
            current_warehouse,
            "d.s.stored",
            "SELECT * FROM {t}",
            {"t": "d.s.t"},
            materialized=True,
        )
    refresh_view(view)
    expected = [
        ("s", "stored", "rows_differ", 0, 2, 0, 2),
        ("s", "t", "rows_differ", 2, 2, 1, 1),
    ]
    assert_same_rows(audit_database(source, warehouse, "d"), expected)


def test_audit_rescans_only_mismatched_partitions(source, warehouse, monkeypatch):
    create_range_table(source, "d.s.t", 1, 150, partitioning=make_range_partitions(3))
    create_range_table(
        warehouse, "d.s.t", 1, 149, partitioning=make_range_partitions(3, prefix="q")
    )
    original_read_parts = Table.read_parts
    scanned_partitions = []

    def read_parts_spy(table, parts, *args):
        scanned_partitions.append([part.leaf for part in parts])
        return original_read_parts(table, parts, *args)

    monkeypatch.setattr(Table, "read_parts", read_parts_spy)
    assert_same_rows(
        audit_database(source, warehouse, "d"),
        [("s", "t", "rows_differ", 150, 149, 1, 0)],
    )
    assert scanned_partitions[2:] == [["p3"], ["q3"]]
