"""Test migrations into regular session catalog tables, reading the results with plain Spark SQL."""

import datetime as dt
import uuid

import pytest

from tablehaul import (
    CatalogWarehouse,
    Distribution,
    PartitionByColumns,
    SchemaName,
    Schemas,
    TableDef,
    migrate,
)
from tablehaul.operators.catalog_load import load_catalog_table
from tablehaul.sources.filesystem import FileSystem
from tablehaul.sources.frames import create_local_df
from tests.support import (
    assert_same_rows,
    create_range_table,
    make_range_df,
    get_executed_plan,
    inclusive_range,
)


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogWarehouse(spark, str(tmp_path / "the catalog"))


@pytest.fixture
def schema():
    return SchemaName("spark_catalog", f"s{uuid.uuid4().hex}")


def test_sql_reads_only_current_rows_without_duplicate_storage(
    spark, source, catalog, schema, tmp_path
):
    create_range_table(source, "d.s.t", 1, 100)
    for mode, copies in (
        ("truncate", 1),
        ("truncate", 1),
        ("append", 2),
        ("skip_existing", 2),
        ("truncate", 1),
    ):
        migrate(source, catalog, Schemas({"d.s": str(schema)}), mode).or_raise()
        assert_same_rows(
            spark.sql(f"SELECT * FROM {schema}.t"),
            zip(inclusive_range(1, 100) * copies),
        )
    assert (
        spark.read.parquet(f"{catalog.root}/data", recursiveFileLookup=True).count()
        == 400
    )


def test_load_overwrites_or_appends_per_partition(spark, catalog, schema):
    definition = TableDef.of(
        "i int, name string, day date", partitioning=PartitionByColumns(("name", "day"))
    )
    table = catalog.create_table(schema.child("t"), definition)
    day = dt.date(2024, 1, 2)
    keys = [
        ("a/b=c 100%", day),
        (None, None),
        ("it's", None),
        ("null", dt.date.min),
        ("007", None),
    ]

    def load(load_id, partition_keys, mode):
        rows = [(load_id, *key) for key in partition_keys]
        load_catalog_table(table, create_local_df(spark, rows, definition.schema), mode)
        return rows

    first = load(1, keys[:3], "truncate")
    second = load(2, keys[:2], "truncate")
    third = load(3, keys, "append")
    assert load(4, [], "truncate") == [] and table.definition == definition
    assert_same_rows(spark.table(f"{schema}.t"), first[2:] + second + third)


def test_failed_load_preserves_existing_rows(spark, catalog, schema, monkeypatch):
    table = catalog.create_table(schema.child("t"), TableDef.of("i tinyint"))
    load_catalog_table(table, make_range_df(spark, 1, 4), "append")
    with pytest.raises(Exception, match="does_not_fit"):
        load_catalog_table(table, make_range_df(spark, 100, 200), "truncate")
    original_move, calls = FileSystem.move, []

    def fail_second_move(fs, path, target):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("connection lost")
        original_move(fs, path, target)

    monkeypatch.setattr(FileSystem, "move", fail_second_move)
    with pytest.raises(OSError):
        load_catalog_table(table, make_range_df(spark, 5, 9), "append")
    assert_same_rows(spark.table(f"{schema}.t"), zip(inclusive_range(1, 4)))


def test_tables_with_same_distribution_key_join_without_shuffle(
    spark, source, catalog, schema
):
    for name in "ab":
        create_range_table(
            source, f"d.s.{name}", 1, 100, distribution=Distribution(("i",), 4)
        )
    assert (
        migrate(source, catalog, Schemas({"d.s": str(schema)}), "append")
        .or_raise()
        .omitted
        == ()
    )
    joined_df = spark.table(f"{schema}.a").join(
        spark.table(f"{schema}.b").hint("shuffle_hash"), "i"
    )
    assert (
        joined_df.count() == 100
        and "Exchange" not in get_executed_plan(joined_df)
        and len(catalog.tables(schema)) == 2
    )


def test_migrates_catalog_schema_to_warehouse(spark, catalog, schema, warehouse):
    definition = TableDef.of(
        "i int, odd int", partitioning=PartitionByColumns(("odd",))
    )
    df = make_range_df(spark, 1, 9).selectExpr("i", "nullif(i % 2, 0)")
    load_catalog_table(
        catalog.create_table(schema.child("t"), definition), df, "append"
    )
    spark.sql(f"CREATE VIEW {schema}.v AS SELECT i FROM {schema}.t")
    run = migrate(
        catalog, warehouse, Schemas({str(schema): "d.s"}), "append"
    ).or_raise()
    assert {outcome.source.table: outcome.reason for outcome in run.outcomes} == {
        "t": None,
        "v": "foreign_view",
    }
    assert len(warehouse.table("d.s.t").leaves()) == 2
    assert_same_rows(warehouse.table("d.s.t").scan(), df)


def test_tables_fail_on_name_case_collision_or_column_reordering(
    spark, source, catalog, schema
):
    create_range_table(source, "d.s.t", 1, 3)
    create_range_table(source, "d.s.T", 4, 6)
    source.create_table(
        "d.s.u",
        TableDef.of("year int, i int", partitioning=PartitionByColumns(("year",))),
    )
    run = migrate(source, catalog, Schemas({"d.s": str(schema)}), "append")
    assert {outcome.source.table for outcome in run.with_status("failed")} == {"T", "u"}
    assert_same_rows(spark.table(f"{schema}.t"), zip(inclusive_range(1, 3)))
