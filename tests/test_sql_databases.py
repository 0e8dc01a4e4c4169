"""Test JDBC copies using embedded in-memory databases, so no server is required."""

import os
import uuid

import pytest

from tablehaul import (
    Check,
    Database,
    Everything,
    LoadFailed,
    Schemas,
    SqlWarehouse,
    TableDef,
    UniqueKey,
    audit_database,
    load,
    migrate,
)
from tablehaul.cli import main
from tablehaul.operators.sql_load import copy_sql_table, load_sql_table
from tablehaul.sources.frames import create_local_df
from tablehaul.sources.sql_layout import SHARDED_POSTGRES, LayoutSource
from tablehaul.sources.sql_splits import build_split_predicates
from tests.support import assert_same_rows, local_path, make_range_df

ROWS = [(1, "a", 0), (20, None, 0), (300, "it's", 1), (4000, "", None)]


@pytest.fixture
def new_database(spark):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return lambda: Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex}", {"create": "true"}
    )


@pytest.fixture
def filled(new_database):
    database = new_database()
    database.execute(
        'CREATE TABLE "core"."t_1" ("id" INT PRIMARY KEY, "name" VARCHAR(8), "shard" INT)',
        'CREATE TABLE "core"."tx1" ("name" VARCHAR(3) NOT NULL)',
        """INSERT INTO "core"."t_1" VALUES (1, 'a', 0), (20, NULL, 0), (300, 'it''s', 1), (4000, '', NULL)""",
    )
    return database


@pytest.fixture
def stale(new_database):
    database = new_database()
    database.execute(
        "CREATE TABLE copy (n BIGINT, label CLOB, home INT)",
        "INSERT INTO copy VALUES (9, 'old', 9)",
    )
    return database


def inject_duplicate_row(monkeypatch, times):
    """Simulate a duplicate write from a task that commits, loses its executor and is retried."""
    original_append, row_counts = Database.append, []

    def append_with_duplicate(self, df, table):
        row_counts.append(df.count())
        original_append(
            self,
            df.union(df.filter("n = 300")) if len(row_counts) <= times else df,
            table,
        )

    monkeypatch.setattr(Database, "append", append_with_duplicate)
    return row_counts


def test_copy_retries_only_mismatched_shard(filled, stale, monkeypatch):
    row_counts = inject_duplicate_row(monkeypatch, times=1)
    assert (
        copy_sql_table(filled, '"core"."t_1"', stale, "copy", "truncate", "shard") == 4
    )
    assert row_counts == [4, 1]
    assert_same_rows(stale.read("copy"), ROWS)


def test_persistent_row_count_mismatch_preserves_existing_rows(
    spark, filled, stale, monkeypatch, tmp_path
):
    inject_duplicate_row(monkeypatch, times=99)
    with pytest.raises(LoadFailed):
        load_sql_table(stale, "copy", filled.read('"core"."t_1"'), "truncate")
    assert load_sql_table(stale, "copy", filled.read('"core"."tx1"'), "truncate") == 0
    assert_same_rows(stale.read("copy"), [(9, "old", 9)])
    assert len(SqlWarehouse(spark, str(tmp_path), {"d": stale}).tables("d.APP")) == 1


def test_failed_insert_rolls_back_truncate(spark, filled):
    df = create_local_df(
        spark, [(1, "far too long", 0)], "id int, name string, shard int"
    )
    with pytest.raises(Exception, match="truncation"):
        load_sql_table(filled, '"core"."t_1"', df, "truncate")
    assert_same_rows(filled.read('"core"."t_1"'), ROWS)


def test_rejects_date_in_gregorian_cutover_gap(spark, new_database):
    database = new_database()
    database.execute("CREATE TABLE days (d DATE)")
    valid_df = create_local_df(
        spark, zip(["0001-01-01", "1582-10-04", "1582-10-15", None]), "d string"
    )
    load_sql_table(database, "days", valid_df, "append")
    with pytest.raises(Exception, match="does_not_fit"):
        load_sql_table(
            database,
            "days",
            create_local_df(spark, [("1582-10-10",)], "d string"),
            "truncate",
        )
    assert_same_rows(database.read("days").selectExpr("string(d)"), valid_df)


def test_migrates_database_to_warehouse_with_constraints(
    spark, filled, warehouse, tmp_path
):
    source = SqlWarehouse(spark, str(tmp_path / "logs"), {"bank": filled})
    assert source.table("bank.core.t_1").scan().rdd.getNumPartitions() == len(ROWS)
    assert migrate(source, warehouse, Everything(), "truncate").ok
    table = warehouse.table("bank.core.t_1")
    assert_same_rows(table.scan(), ROWS)
    assert [(c.not_null, c.max_length) for c in table.definition.columns] == [
        (True, None),
        (False, 8),
        (False, None),
    ]
    assert table.definition.unique_keys[0].columns == ("id",)
    assert [
        row.status for row in audit_database(source, warehouse, "bank").collect()
    ] == ["match", "match"]


def test_migrates_warehouse_to_database_with_nested_values_as_text(
    spark, source, new_database, tmp_path
):
    df = create_local_df(
        spark, [(1, ["a b", None]), (2, None)], "id int, tags array<string>"
    )
    load(
        source.create_table(
            "d.old.t", TableDef.of(df.schema).with_column("id", not_null=True)
        ),
        df,
    )
    destination = SqlWarehouse(spark, str(tmp_path / "logs"), {"dw": new_database()})
    for mode, reason in (("append", None), ("skip_existing", "exists")):
        [outcome] = (
            migrate(source, destination, Schemas({"d.old": "dw.new"}), mode)
            .or_raise()
            .outcomes
        )
        assert outcome.reason == reason
    table = destination.table("dw.new.t")
    assert_same_rows(table.scan(), [(1, '{"a b",NULL}'), (2, None)])
    assert table.definition.columns[0].not_null


def test_cli_migrates_between_databases(filled, new_database, tmp_path):
    destination_db = new_database()
    folders = [str(tmp_path / "old"), str(tmp_path / "new")]
    jdbc_args = [
        "--source-jdbc",
        f"bank={filled.url}",
        "--destination-jdbc",
        f"bank={destination_db.url};create=true",
    ]
    assert (
        main(["migrate", *folders, "--everything", "--mode", "truncate", *jdbc_args])
        == 0
    )
    assert_same_rows(destination_db.read('"core"."t_1"'), ROWS)
    assert main(["audit", *folders, "bank", *jdbc_args]) == 0


def test_creates_keys_and_defaults_and_reports_unsupported_features(
    spark, source, new_database, tmp_path
):
    keys = (UniqueKey("id", ("id",), primary=True), UniqueKey("code", ("code",)))
    definition = TableDef.of(
        "id int, code varchar(5), n int",
        unique_keys=keys,
        checks=(Check("small", "n < 9"),),
    )
    definition = definition.with_column(
        "code", default="'x'", not_null=True
    ).with_column("n", default="1 + 1")
    source.create_table("d.s.t", definition)
    destination = SqlWarehouse(spark, str(tmp_path / "logs"), {"d": new_database()})
    run = migrate(source, destination, Everything(), "append").or_raise()

    created = destination.table("d.s.t").definition
    assert [(key.columns, key.primary) for key in created.unique_keys] == [
        (("id",), True),
        (("code",), False),
    ]
    assert [column.default for column in created.columns] == [None, "'x'", None]
    assert (
        local_path(run.folder) / "omitted.tsv"
    ).read_text() == "d.s.t\tdefault 1 + 1 of n\nd.s.t\tcheck small\n"


def test_reports_views_as_skipped_and_discovers_foreign_keys(
    spark, filled, warehouse, tmp_path
):
    filled.execute(
        'CREATE VIEW "core"."names" AS SELECT "name" FROM "core"."t_1"',
        'CREATE TABLE "core"."child" ("of" INT REFERENCES "core"."t_1" ("id"))',
    )
    source = SqlWarehouse(spark, str(tmp_path / "logs"), {"bank": filled})
    run = migrate(
        source, warehouse, Schemas({"bank.core": "dw.new"}), "append"
    ).or_raise()
    reasons = {outcome.source.table: outcome.reason for outcome in run.outcomes}
    assert reasons == {
        "names": "foreign_view",
        "t_1": None,
        "tx1": "empty",
        "child": "empty",
    }
    [key] = warehouse.table("dw.new.child").definition.foreign_keys
    assert (key.columns, key.parent, key.parent_columns) == (
        ("of",),
        "dw.new.t_1",
        ("id",),
    )


def test_catalog_metadata_separates_parent_rows_from_child_rows(
    spark, filled, tmp_path
):
    catalog_query = """VALUES
        ('core', 't_1', 'p', 'core', CAST(NULL AS VARCHAR(9)), -1, 'p', 2, 'id'),
        ('core', 't_1', 'p', 'core', CAST(NULL AS VARCHAR(9)), -1, 'p', 1, CAST('shard' AS VARCHAR(9))),
        ('core', 'tx1', 'r', 'core', 't_1', 7, 'r', 1, CAST(NULL AS VARCHAR(9))),
        ('core', 'kid', 'r', 'core', 'tx1', 0, 'p', 1, CAST(NULL AS VARCHAR(9)))"""
    layout = LayoutSource(catalog_query, SHARDED_POSTGRES.own_rows)
    source = SqlWarehouse(spark, str(tmp_path), {"bank": filled}, layout=layout)
    root = source.table("bank.core.t_1")
    parent = source.table("bank.core.tx1")
    assert (
        root.scan().count(),
        root.row_estimate(),
        root.definition.distribution.keys,
    ) == (0, None, ("shard", "id"))
    assert (parent.own_rows_sql(), parent.row_estimate()) == ('ONLY "core"."tx1"', 7)
    assert (
        parent.definition.inherits == (root.name,)
        and parent.definition.distribution.replicated
    )


def test_split_predicates_balance_outliers_nulls_and_hot_key(spark, new_database):
    database = new_database()
    df = make_range_df(spark, 1, 1200).selectExpr(
        "CASE WHEN i = 1 THEN -9000000000000000000 WHEN i % 3 = 0 THEN 7 WHEN i % 3 = 1 THEN i * i END AS k",
        "date'2024-01-01' + i % 300 AS day",
    )
    database.append(df, "skewed")
    predicates = build_split_predicates(database, "skewed", df.schema.fields, 8)
    sizes = [database.count(f"skewed WHERE {predicate}") for predicate in predicates]
    assert (sum(sizes), max(sizes) <= 150, len(sizes) < 24) == (1200, True, True)
    result_df = Database(spark, database.url, connections=3).read("skewed", predicates)
    assert result_df.rdd.getNumPartitions() == 3
    assert_same_rows(result_df, df)
