from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablehaul import (
    Check,
    ColumnDef,
    Distribution,
    InvalidRequest,
    LoadFailed,
    PartitionByValue,
    TableDef,
    TableName,
    WriteConflict,
    load,
)
from tablehaul.definitions import LEAF_COLUMN, SHARD_COLUMN, UNPARTITIONED_LEAF
from tablehaul.operators import layout
from tablehaul.operators.compaction import compact
from tablehaul.operators.conform import fill_missing_columns
from tablehaul.operators.load import publish
from tablehaul.operators.staging import stage
from tablehaul.sources.frames import create_local_df
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_range_partitions,
    collect_sorted_values,
    local_path,
    create_range_table,
    make_range_df,
    get_executed_plan,
    inclusive_range,
)

NAME = "d.s.t"


def test_append_keeps_existing_rows_and_truncate_replaces_them(spark, warehouse):
    table = create_range_table(warehouse, NAME, 101, 200)
    assert load(table, make_range_df(spark, 1, 100), "append").rows_loaded == 100
    assert collect_sorted_values(table) == inclusive_range(1, 200)
    snapshot_df = table.scan()
    load(table, make_range_df(spark, 1, 5), "truncate")
    assert collect_sorted_values(table) == inclusive_range(1, 5)
    assert snapshot_df.count() == 200
    assert len(warehouse.unused_folders()) == 2
    assert_same_rows(
        warehouse.ledger.entries().select("status", "rows_sent"),
        [("succeeded", n) for n in (100, 100, 5)],
    )


def test_empty_source_truncates_table_only_when_skip_empty_is_false(spark, warehouse):
    table = create_range_table(warehouse, NAME, 1, 3)
    empty_df = make_range_df(spark, 1, 0)
    assert [
        (o.status, o.reason) for o in load(table, empty_df, "truncate").outcomes
    ] == [("skipped", "empty")]
    assert collect_sorted_values(table) == inclusive_range(1, 3)
    load(table, empty_df, "truncate", skip_empty=False)
    assert collect_sorted_values(table) == []


def test_staged_rows_are_not_visible_until_published(spark, warehouse):
    table = create_range_table(warehouse, NAME, 1, 3)
    staged = stage(table, make_range_df(spark, 4, 6))
    assert collect_sorted_values(warehouse.table(NAME)) == inclusive_range(1, 3)
    publish(staged, "append")
    assert collect_sorted_values(warehouse.table(NAME)) == inclusive_range(1, 6)


@pytest.mark.parametrize(
    ("value", "options", "message"),
    [
        ("if(i = 90, raise_error('disk on fire'), i)", {}, "disk on fire"),
        ("i", {"sent": {UNPARTITIONED_LEAF: 101}}, "101 rows sent, but 100 loaded"),
        ("i", {"rows_read": 99}, "99 rows read"),
        ("i - 2", {}, "check positive"),
        ("i + 0.5", {}, "does_not_fit i"),
    ],
)
def test_failed_load_preserves_existing_rows_and_leaves_no_orphan_files(
    spark, warehouse, value, options, message
):
    table = create_range_table(
        warehouse, NAME, 1, 3, checks=(Check("positive", "i > 0"),)
    )
    files_before = list_data_files(table)
    with pytest.raises(Exception, match=message):
        load(
            table,
            make_range_df(spark, 1, 100).selectExpr(f"{value} AS i"),
            "truncate",
            **options,
        )
    assert (collect_sorted_values(table), list_data_files(table)) == (
        inclusive_range(1, 3),
        files_before,
    )
    assert (
        warehouse.ledger.entries()
        .filter("status = 'failed' AND error_text != ''")
        .count()
        == 1
    )


def test_load_is_atomic_across_partitions_unless_leaf_by_leaf(spark, warehouse):
    table = create_range_table(
        warehouse,
        NAME,
        149,
        152,
        partitioning=make_range_partitions(4),
        checks=(Check("not_7", "i != 7"),),
    )
    df = make_range_df(spark, 1, 140)
    sent_counts = {"p1": 50, "p2": 51, "p3": 40}
    with pytest.raises(LoadFailed):
        load(table, df, "truncate", sent=sent_counts)
    assert collect_sorted_values(table) == inclusive_range(149, 152)

    result = load(table, df, "truncate", sent=sent_counts, leaf_by_leaf=True)
    assert [outcome.reason for outcome in result.outcomes] == [
        "refused",
        "count_mismatch",
        None,
        "empty",
    ]
    assert collect_sorted_values(table) == inclusive_range(101, 140) + [151, 152]
    assert {path.parent.name for path in list_data_files(table)} == {
        "_leaf=p3",
        "_leaf=p4",
    }
    [failed_list_path] = local_path(warehouse.root).glob("runs/*/failed.txt")
    assert failed_list_path.read_text() == "d.s.t:p1\nd.s.t:p2\n"


def test_row_without_matching_partition_fails_load_or_is_quarantined(spark, warehouse):
    table = create_range_table(warehouse, NAME, partitioning=make_range_partitions(1))
    assert load(table, make_range_df(spark, 49, 52), leaf_by_leaf=True).failures
    assert collect_sorted_values(table) == []
    assert load(table, make_range_df(spark, 49, 52), quarantine=True).rows_rejected == 2
    assert collect_sorted_values(table) == [49, 50]
    assert_same_rows(
        table.errors(), [(51, "no_partition", None), (52, "no_partition", None)]
    )


def test_load_fails_on_rows_outside_target_partitions(spark, warehouse):
    table = create_range_table(warehouse, NAME, partitioning=make_range_partitions(2))
    with pytest.raises(LoadFailed, match="another leaf"):
        load(table, make_range_df(spark, 50, 51), leaves=["p1"])


def test_scan_prunes_partitions_and_shards(warehouse):
    table = create_range_table(
        warehouse,
        NAME,
        1,
        150,
        partitioning=make_range_partitions(3),
        distribution=Distribution(("i",), 2),
    )
    assert collect_sorted_values(table, leaves=["p2"]) == inclusive_range(51, 100)
    assert all("_leaf=p2" in path for path in table.scan(leaves=["p2"]).inputFiles())
    assert sorted(
        collect_sorted_values(table, shard=0) + collect_sorted_values(table, shard=1)
    ) == inclusive_range(1, 150)
    assert "PartitionFilters: [isnotnull(_shard" in get_executed_plan(
        table.scan(shard=1)
    )


def test_special_characters_round_trip_in_paths_and_column_names(spark, warehouse):
    values = ["007", "7", "a/b=c", "[x]*{y}?", "100%", "é ü", None, "_errors"]
    expected_leaves = [*values[:-2], "null", "__errors"]
    df = create_local_df(spark, zip(values, range(8)), "`a.b` string, `c``d e` int")
    definition = TableDef.of(df.schema, partitioning=PartitionByValue("`a.b`"))
    table = warehouse.create_table(TableName("my db", "_s", "t[1]%"), definition)
    load(table, df, quarantine=True)
    assert_same_rows(table.scan(LEAF_COLUMN), zip(expected_leaves, values, range(8)))


def test_write_conflict_leaves_table_unchanged(spark, warehouse):
    table = create_range_table(warehouse, NAME)
    stale_manifest = table.manifest()
    load(warehouse.table(NAME), make_range_df(spark, 1, 2))
    with pytest.raises(WriteConflict):
        load(table, make_range_df(spark, 3, 4), "truncate", manifest=stale_manifest)
    assert (collect_sorted_values(table), warehouse.unused_folders()) == ([1, 2], [])


def test_truncate_does_not_modify_attached_files(spark, warehouse, tmp_path):
    make_range_df(spark, 1, 3).write.parquet(str(tmp_path / "given"))
    table = warehouse.attach(NAME, str(tmp_path / "given"))
    load(table, make_range_df(spark, 7, 8), "truncate")
    assert collect_sorted_values(table) == [7, 8]
    assert spark.read.parquet(str(tmp_path / "given")).count() == 3


def test_storage_options_set_compression_codec(warehouse):
    table = create_range_table(
        warehouse, NAME, 1, 9, storage=("orientation=column", "compresstype=zlib")
    )
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_data_files(table)
    } == {"GZIP"}


def test_quarantined_rows_keep_original_values_and_report_invalid_column(
    spark, warehouse
):
    columns = (
        ColumnDef("n", "smallint"),
        ColumnDef("s", "string", max_length=2),
        ColumnDef("d", "decimal(2,1)"),
        ColumnDef("f", "float"),
    )
    table = warehouse.create_table(NAME, TableDef(columns))
    rows = [
        ("1", "😀é", -0.25, float("inf")),
        (" 1", "", 0, 0),
        ("1", "ab ", 0, 0),
        ("1", "", 9.95, 0),
        (None, None, None, 1e300),
    ]
    df = create_local_df(spark, rows, "f string, d string, s double, n double")
    load(table, df, quarantine=True)
    assert_same_rows(table.scan(), [(1, "😀é", Decimal("-0.3"), float("inf"))])
    assert_same_rows(
        table.errors().drop("reason"),
        [(*row, name) for row, name in zip(df.collect()[1:], "nsdf")],
    )
    with pytest.raises(InvalidRequest, match="3 columns"):
        load(table, df.drop("n"))


def test_varchar_length_is_enforced_and_conflicting_reason_column_is_prefixed(
    spark, warehouse
):
    table = warehouse.create_table(NAME, TableDef.of("reason varchar(2)"))
    load(
        table,
        create_local_df(spark, zip(["ab", "abc"]), "reason string"),
        quarantine=True,
    )
    assert collect_sorted_values(table) == ["ab"]
    assert_same_rows(
        table.errors().select("row_reason", "reason"), [("abc", "too_long")]
    )


def test_defaults_apply_only_to_missing_columns(spark):
    definition = TableDef(
        (
            ColumnDef("j", "int", generated="i * 2"),
            ColumnDef("i", "int", default="5"),
            ColumnDef("s", "string"),
        )
    )
    assert_same_rows(
        fill_missing_columns(create_local_df(spark, [("a",)], "s string"), definition),
        [(10, 5, "a")],
    )
    assert_same_rows(
        fill_missing_columns(create_local_df(spark, [(None,)], "i int"), definition),
        [(None, None, None)],
    )
    with pytest.raises(InvalidRequest):
        fill_missing_columns(create_local_df(spark, [(1,)], "j int"), definition)


def test_skewed_shard_is_split_across_write_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "task_count", lambda df: 8)
    df = spark.range(48_000, numPartitions=24).selectExpr("if(id % 2 = 0, 0, id) AS i")
    arranged_df, row_counts = layout.arrange_for_write(
        df, TableDef.of(df.schema, distribution=Distribution(("i",), 32)), False
    )
    partition_counts = [
        count
        for _, count in arranged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        row_counts.by_leaf
        == {UNPARTITIONED_LEAF: sum(partition_counts)}
        == {UNPARTITIONED_LEAF: 48_000}
    )
    assert max(partition_counts) < 1.3 * 48_000 / 8


def test_rows_already_in_partition_order_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(layout, "task_count", lambda df: 16)
    df = spark.range(32_000, numPartitions=16)
    arranged_df, _ = layout.arrange_for_write(
        df.withColumn(LEAF_COLUMN, F.expr("string(id div 1000)")),
        TableDef.of(df.schema),
        True,
    )
    assert "Exchange" not in get_executed_plan(arranged_df)


def test_preassigned_and_round_robin_shards_avoid_shuffle(spark):
    definition = TableDef.of(
        "i int",
        partitioning=make_range_partitions(1),
        distribution=Distribution(("i",), 4),
    )
    df = make_range_df(spark, 1, 9).withColumns(
        {LEAF_COLUMN: F.lit("p1"), SHARD_COLUMN: F.col("i") % 4}
    )
    assert "Exchange" not in get_executed_plan(
        layout.arrange_for_write(df, definition, False)[0]
    )
    round_robin_def = replace(definition, distribution=Distribution(shards=4))
    assert "Exchange" not in get_executed_plan(
        layout.arrange_for_write(df.drop(SHARD_COLUMN), round_robin_def, False)[0]
    )


def test_identical_rows_are_distributed_evenly_across_shards(spark, warehouse):
    table = create_range_table(warehouse, NAME, distribution=Distribution(shards=4))
    load(table, make_range_df(spark, 1, 1000).select(F.lit(1)))
    assert_same_rows(
        table.scan(SHARD_COLUMN).groupBy(SHARD_COLUMN).count(),
        [(shard, 250) for shard in range(4)],
    )


def test_tables_with_same_distribution_key_are_colocated(spark, warehouse):
    tables = [
        warehouse.create_table(
            f"d.s.{data_type}",
            TableDef.of(f"i {data_type}", distribution=Distribution(("i",), 4)),
        )
        for data_type in ("int", "bigint")
    ]
    for table in tables:
        load(table, make_range_df(spark, 1, 100))
    assert_same_rows(tables[0].scan(SHARD_COLUMN), tables[1].scan(SHARD_COLUMN))


def test_clustering_sorts_rows_within_each_partition(spark, warehouse):
    table = create_range_table(
        warehouse, NAME, partitioning=make_range_partitions(3), cluster_by=("i",)
    )
    load(table, make_range_df(spark, 1, 150).selectExpr("i * 77 % 150 + 1"))
    stored = [
        i
        for path in list_data_files(table)
        for i in pq.read_table(path, partitioning=None)["i"].to_pylist()
    ]
    assert stored == inclusive_range(1, 150)


def test_compaction_merges_appends_into_one_sorted_run(spark, warehouse):
    table = create_range_table(warehouse, NAME, 5, 9, cluster_by=("i",))
    load(table, make_range_df(spark, 1, 4))
    with pytest.raises(InvalidRequest):
        layout.read_with_file_positions(table)
    compact(table)
    assert [
        row.i for row in sorted(layout.read_with_file_positions(table).collect())
    ] == inclusive_range(1, 9)
    assert compact(table).rows_loaded == 0


def test_compaction_preserves_shard_assignments(spark, warehouse):
    table = create_range_table(warehouse, NAME, distribution=Distribution(shards=4))
    for start in (1, 101):
        load(
            table,
            make_range_df(spark, start, start + 99).withColumn(
                SHARD_COLUMN, F.expr("int(i / 7) % 4")
            ),
        )
    markers = table.manifest().markers()
    compact(table)
    assert (len(table.manifest().parts), table.manifest().markers()) == (1, markers)
    assert_same_rows(
        table.scan(SHARD_COLUMN), [(i // 7 % 4, i) for i in inclusive_range(1, 200)]
    )


def test_null_empty_string_and_null_string_map_to_distinct_partitions(spark, warehouse):
    table = warehouse.create_table(
        NAME, TableDef.of("k string, i int", partitioning=PartitionByValue("k"))
    )
    unchanged_rows = [(None, 1), ("", 2), ("_null", 3), ("_empty", 4), ("null\n", 5)]
    load(
        table, create_local_df(spark, [*unchanged_rows, ("null", 6)], "k string, i int")
    )
    load(table, create_local_df(spark, [("null", 7)], "k string, i int"), "truncate")
    assert len(table.leaves()) == 6
    assert_same_rows(table.scan(), [*unchanged_rows, ("null", 7)])


def test_generated_column_overrides_supplied_values(spark, warehouse):
    table = warehouse.create_table(
        NAME,
        TableDef.of("i int, twice smallint").with_column("twice", generated="i * 2"),
    )
    load(
        table,
        create_local_df(spark, [(1, 99), (30_000, 1)], "i int, twice int"),
        quarantine=True,
    )
    assert_same_rows(table.scan(), [(1, 2)])
    assert_same_rows(table.errors(), [(30_000, 1, "does_not_fit", "twice")])
