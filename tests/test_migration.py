import json

import pyarrow.parquet as pq
import pytest

from tablehaul import (
    Check,
    Databases,
    Distribution,
    Everything,
    External,
    InvalidRequest,
    NotFound,
    Partition,
    PartitionTree,
    Policy,
    Rewrite,
    Schemas,
    SequenceState,
    TableDef,
    TableName,
    TablePairs,
    Tables,
    Transfer,
    Warehouse,
    audit_database,
    copy_table,
    load,
    migrate,
    read_mapping,
    read_table_list,
)
from tablehaul.definitions import SHARD_COLUMN
from tablehaul.operators.relations import create_view, read_relation
from tablehaul.plans.history import run_outcomes, run_totals
from tablehaul.storage import ZSTD_STORAGE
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


def sizes(warehouse):
    return {
        str(table.name): read_relation(table, only=True).count()
        for table in warehouse.tables()
    }


def summarize_outcomes(run):
    return {
        outcome.leaf or outcome.source.table: outcome.reason or outcome.status
        for outcome in run.outcomes
    }


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    source = Warehouse(spark, str(tmp_path_factory.mktemp("shop")))
    create_range_table(source, "shop.core.a", 1, 100)
    create_range_table(source, "shop.core.b", 1, 200)
    create_range_table(
        source, "shop.parts.tree", 1, 150, partitioning=make_range_partitions(4)
    )
    create_range_table(source, "web.public.empty")
    for schema in ("template1.public", "shop.information_schema", "shop.pg_temp_3"):
        create_range_table(source, f"{schema}.hidden")
    return source


@pytest.mark.parametrize(
    ("scope", "exclude", "expected"),
    [
        (
            Everything(),
            [],
            {
                "shop.core.a": 100,
                "shop.core.b": 200,
                "shop.parts.tree": 150,
                "web.public.empty": 0,
            },
        ),
        (
            Databases(["web", "shop"], ["shop", "old"]),
            ["shop.parts.tree", "shop.core.b", "shop.core.A"],
            {"old.core.a": 100, "shop.public.empty": 0},
        ),
        (
            Schemas({"shop.core": "dw.facts"}),
            [],
            {"dw.facts.a": 100, "dw.facts.b": 200},
        ),
        (Schemas(["shop.parts"]), ["shop.parts.p2"], {"shop.parts.tree": 100}),
        (
            Tables(["shop.core.a", "shop.parts.p1", "shop.parts.p3"], "dw.s"),
            [],
            {"dw.s.a": 100, "dw.s.tree": 100},
        ),
        (
            Tables(["shop.core.a", "shop.core.nothing", "shop.pg_temp_3.hidden"]),
            ["shop.core.a"],
            {},
        ),
    ],
)
def test_scopes_select_tables_and_map_names(shop, warehouse, scope, exclude, expected):
    assert migrate(shop, warehouse, scope, "truncate", exclude=exclude).ok
    assert sizes(warehouse) == expected


@pytest.mark.parametrize(
    "attempt",
    [
        lambda *warehouses: migrate(*warehouses, Everything()),
        lambda _, destination: migrate(
            destination, destination, Everything(), "append"
        ),
        lambda *warehouses: migrate(*warehouses, Everything(), "replace"),
        lambda *warehouses: migrate(*warehouses, Everything(), "append", jobs=0),
        lambda *warehouses: migrate(
            *warehouses, Everything(), "append", exclude=["core.a"]
        ),
        lambda *warehouses: migrate(
            *warehouses,
            Everything(),
            "append",
            transfer=Transfer(compression_type="lzma"),
        ),
        lambda *warehouses: migrate(
            *warehouses, Databases(["shop", "web"], ["one"]), "append"
        ),
        lambda *warehouses: migrate(*warehouses, Databases(["shop", "none"]), "append"),
        lambda *warehouses: migrate(
            *warehouses, Schemas(["shop.core", "web.public"]), "append"
        ),
        lambda *warehouses: migrate(
            *warehouses, Schemas(["shop.core", "shop.none"]), "append"
        ),
        lambda *warehouses: migrate(
            *warehouses,
            TablePairs(["shop.core.a", "shop.core.b"], ["d.s.t", "d.s.t"]),
            "append",
        ),
        lambda *warehouses: migrate(
            *warehouses, TablePairs(["shop.core.a"], ["d.s.none"]), "append"
        ),
        lambda *warehouses: migrate(
            *warehouses, TablePairs(["shop.core.a"], ["d.s.root"]), "append"
        ),
        lambda *warehouses: migrate(
            *warehouses, TablePairs(["shop.parts.tree"], ["d.s.t"]), "append"
        ),
    ],
)
def test_invalid_request_is_rejected_without_side_effects(shop, warehouse, attempt):
    create_range_table(warehouse, "d.s.t")
    create_range_table(warehouse, "d.s.root", partitioning=make_range_partitions(1))
    paths_before = sorted(local_path(warehouse.root).rglob("*"))
    with pytest.raises((InvalidRequest, NotFound)):
        attempt(shop, warehouse)
    assert sorted(local_path(warehouse.root).rglob("*")) == paths_before


def test_parses_table_list_and_mapping_files(spark, tmp_path):
    def write_file(text):
        (tmp_path / "list").write_text(text)
        return str(tmp_path / "list")

    assert read_table_list(spark, write_file('a.b.c\r\n\n"x.y".b.c')) == [
        ("a", "b", "c"),
        ("x.y", "b", "c"),
    ]
    assert read_mapping(spark, write_file("fast, bulk\nbulk,deep\n")) == {
        "fast": "bulk",
        "bulk": "deep",
    }
    for text in ("fast", "a,b,c", "a,", "a,b\na,c"):
        with pytest.raises(InvalidRequest):
            read_mapping(spark, write_file(text))


def test_table_pairs_load_tables_and_partitions_into_mapped_destinations(
    shop, warehouse
):
    string_table = warehouse.create_table("d.s.texts", TableDef.of("label string"))
    partitioned_table = create_range_table(
        warehouse, "d.s.root", partitioning=make_range_partitions(3, "q")
    )
    pairs = TablePairs(
        ["shop.parts.p1", "shop.parts.p2", "shop.core.a"],
        [string_table.name, "d.s.q2", "d.s.q1"],
    )
    run = migrate(shop, warehouse, pairs, "truncate")
    assert summarize_outcomes(run) == {
        "p1": "succeeded",
        "p2": "succeeded",
        "a": "refused",
    }
    assert (
        collect_sorted_values(string_table),
        collect_sorted_values(partitioned_table),
    ) == (sorted(map(str, inclusive_range(1, 50))), inclusive_range(51, 100))


def test_migrates_definitions_and_data_in_separate_runs(shop, warehouse):
    for _ in range(2):
        run = migrate(shop, warehouse, Schemas(["shop.core"]), content="definitions")
        assert run.ok and not run.with_status("succeeded")
    assert sizes(warehouse) == {"shop.core.a": 0, "shop.core.b": 0}
    run = migrate(shop, warehouse, Everything(), "append", content="data")
    assert sizes(warehouse) == {"shop.core.a": 100, "shop.core.b": 200}
    assert (
        summarize_outcomes(run)["p1"],
        summarize_outcomes(run)["empty"],
        run.ok,
    ) == ("failed", "empty", False)


def test_retry_excluding_succeeded_tables_does_not_duplicate_rows(
    spark, shop, warehouse
):
    create_range_table(
        warehouse,
        "shop.parts.tree",
        partitioning=make_range_partitions(4),
        checks=(Check("not_60", "i != 60"),),
    )
    warehouse.create_table("shop.core.b", TableDef.of("i int, j int"))
    first_run = migrate(shop, warehouse, Databases(["shop"]), "append")
    report_dir = local_path(first_run.folder)
    assert json.loads((report_dir / "summary.json").read_text())["databases"] == {
        "shop": {"succeeded": 3, "skipped": 1, "failed": 2}
    }
    assert sorted((report_dir / "failed.txt").read_text().split()) == [
        "shop.core.b",
        "shop.parts.tree:p2",
    ]
    assert "not_60" in (report_dir / "errors.tsv").read_text()
    assert_same_rows(
        run_totals(run_outcomes(warehouse.ledger.entries())),
        [(first_run.stamp, "shop", 3, 1, 2, 1, 200)],
    )

    succeeded_tables = read_table_list(spark, first_run.list_path("succeeded"))
    retry_run = migrate(
        shop, warehouse, Databases(["shop"]), "append", exclude=succeeded_tables
    )
    assert summarize_outcomes(retry_run) == {
        "b": "failed",
        "p2": "refused",
        "p4": "empty",
    }
    assert sizes(warehouse) == {
        "shop.core.a": 100,
        "shop.core.b": 0,
        "shop.parts.tree": 100,
    }


def test_distinguishes_same_named_partitions_in_different_tables(
    spark, source, warehouse
):
    for name in ("d.s.first", "d.s.second"):
        create_range_table(source, name, 1, 60, partitioning=make_range_partitions(2))
    with pytest.raises(InvalidRequest, match="ambiguous"):
        migrate(source, warehouse, Everything(), "append", exclude=["d.s.p1"])
    succeeded_tables = read_table_list(
        spark,
        migrate(source, warehouse, Tables(["d.s.first:p1"]), "append").list_path(
            "succeeded"
        ),
    )
    migrate(source, warehouse, Everything(), "skip_existing", exclude=succeeded_tables)
    assert sizes(warehouse) == {"d.s.first": 50, "d.s.second": 60}


def test_skip_existing_uses_mapped_names_and_skips_entire_partitioned_tables(
    shop, warehouse
):
    create_range_table(warehouse, "dw.new.a", 1, 5)
    create_range_table(warehouse, "dw.core.b", 1, 7)
    create_range_table(
        warehouse, "dw.parts.tree", 1, 15, partitioning=make_range_partitions(3)
    )
    run = migrate(
        shop,
        warehouse,
        Schemas({"shop.core": "dw.new", "shop.parts": "dw.parts"}),
        "skip_existing",
    )
    assert sizes(warehouse) == {
        "dw.new.a": 5,
        "dw.new.b": 200,
        "dw.core.b": 7,
        "dw.parts.tree": 15,
    }
    assert run.summary()["skipped"] == {"exists": 1, "root_exists": 4}
    assert (
        "exists\tshop.core.a\tdw.new.a\n"
        in (local_path(run.folder) / "existing.tsv").read_text()
    )


def test_skip_existing_preserves_unattached_partition(shop, warehouse):
    create_range_table(warehouse, "shop.parts.p1", 1, 5)
    run = migrate(shop, warehouse, Schemas(["shop.parts"]), "skip_existing")
    assert summarize_outcomes(run)["p1"] == "half_built_leaf"
    assert sizes(warehouse) == {"shop.parts.p1": 5, "shop.parts.tree": 100}


def test_repartitions_rows_when_destination_partitioning_differs(shop, warehouse):
    table = create_range_table(
        warehouse, "shop.parts.tree", partitioning=make_range_partitions(3, "q")
    )
    run = migrate(shop, warehouse, Schemas(["shop.parts"]), "append")
    assert summarize_outcomes(run) == dict.fromkeys(
        ("p1", "p2", "p3", "p4"), "succeeded"
    )
    assert sum(outcome.rows_loaded for outcome in run.outcomes) == 150
    assert collect_sorted_values(table, leaves=["q3"]) == inclusive_range(101, 150)


def test_partial_truncate_requires_matching_destination_partitions(shop, warehouse):
    source_table = shop.table("shop.parts.tree")
    matching_table = create_range_table(
        warehouse, "d.s.uneven", 50, 51, partitioning=make_range_partitions(2)
    )
    copy_table(source_table, matching_table, "truncate", leaves=["p2"]).or_raise()
    assert collect_sorted_values(matching_table) == inclusive_range(50, 100)

    wider_partitioning = PartitionTree(("i",), (Partition("p2", "1", "101"),))
    for name, partitioning in (("plain", None), ("wider", wider_partitioning)):
        mismatched_table = create_range_table(
            warehouse, f"d.s.{name}", 50, 51, partitioning=partitioning
        )
        with pytest.raises(InvalidRequest, match="rows of others"):
            copy_table(source_table, mismatched_table, "truncate", leaves=["p2"])
        copy_table(source_table, mismatched_table, "append", leaves=["p2"]).or_raise()
        assert collect_sorted_values(mismatched_table) == [
            50,
            51,
            *inclusive_range(51, 100),
        ]


def test_interrupted_run_resumes_from_ledger(shop, warehouse):
    copy_table(
        shop.table("shop.core.b"),
        create_range_table(warehouse, "shop.core.b"),
        "append",
        run_stamp="20240101000000",
    )
    copy_table(
        shop.table("shop.core.a"),
        create_range_table(warehouse, "shop.core.a"),
        "append",
        run_stamp="20240102000000",
    )
    migrate(
        shop,
        warehouse,
        Schemas(["shop.core"]),
        "append",
        exclude=warehouse.ledger.succeeded_since("20240102000000"),
    )
    assert sizes(warehouse) == {"shop.core.a": 100, "shop.core.b": 400}


def test_ledger_write_failure_does_not_mark_committed_table_as_failed(shop, warehouse):
    warehouse.files.publish(
        warehouse.ledger.folder, "a file where the folder should be"
    )
    assert summarize_outcomes(
        migrate(shop, warehouse, Tables(["shop.core.a"]), "append")
    ) == {"a": "succeeded"}


def test_materialized_view_is_not_refreshed_when_upstream_table_fails(
    source, warehouse
):
    create_range_table(source, "d.s.t", 1, 3, partitioning=make_range_partitions(1))
    create_view(source, "d.s.v", "SELECT * FROM {rows}", {"rows": "d.s.t"})
    create_view(
        source,
        "d.s.m",
        "SELECT count(*) AS n FROM {rows}",
        {"rows": "d.s.v"},
        materialized=True,
    )
    create_range_table(warehouse, "d.s.t", checks=(Check("large", "i > 9"),))
    run = migrate(source, warehouse, Everything(), "append")
    assert summarize_outcomes(run) == {
        "p1": "refused",
        "v": "definition_only",
        "m": "failed",
    }
    assert collect_sorted_values(warehouse.table("d.s.m")) == []


def test_skips_data_for_external_partitions_and_tables(source, warehouse):
    create_range_table(
        source,
        "d.s.t",
        1,
        100,
        partitioning=make_range_partitions(2).with_external("p2"),
    )
    source.create_table(
        "d.s.feed", TableDef.of("i int", external=External("csv", ("/nowhere",)))
    )
    run = migrate(source, warehouse, Everything(), "truncate")
    assert summarize_outcomes(run) == {
        "p1": "succeeded",
        "p2": "external",
        "feed": "definition_only",
    }
    assert collect_sorted_values(warehouse.table("d.s.t")) == inclusive_range(1, 50)


@pytest.mark.parametrize(
    ("transfer", "replicated", "route", "codec"),
    [
        (Transfer(), False, "single", "UNCOMPRESSED"),
        (Transfer(1000, compression_type="gzip"), False, "single", "SNAPPY"),
        (Transfer(999, compression=True), True, "single", "SNAPPY"),
        (Transfer(999, compression=True), False, "parallel", "ZSTD"),
        (Transfer(999, compression_type="gzip"), False, "parallel", "GZIP"),
    ],
)
def test_row_count_determines_transfer_route_and_codec(
    source, warehouse, transfer, replicated, route, codec
):
    create_range_table(
        source, "d.s.t", 1, 1000, distribution=Distribution(replicated=replicated)
    )
    [outcome] = migrate(
        source, warehouse, Everything(), "truncate", transfer=transfer
    ).outcomes
    table = warehouse.table("d.s.t")
    assert (
        outcome.route,
        collect_sorted_values(table),
        table.definition.distribution.replicated,
    ) == (route, inclusive_range(1, 1000), replicated)
    codecs = [
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_data_files(table)
    ]
    assert codecs == [codec] * (1 if route == "single" else 2)


def test_copy_reshards_only_when_distribution_differs(source, warehouse):
    source_table = create_range_table(
        source, "d.s.t", 1, 1000, distribution=Distribution(shards=4)
    )
    for num_shards in (2, 4, 6):
        dest_table = create_range_table(
            warehouse,
            f"d.s.t{num_shards}",
            distribution=Distribution(shards=num_shards),
        )
        copy_table(source_table, dest_table, "truncate").or_raise()
        assert collect_sorted_values(dest_table) == inclusive_range(1, 1000)
        assert (
            dest_table.scan(SHARD_COLUMN).select(SHARD_COLUMN).distinct().count()
            == num_shards
        )
    assert_same_rows(
        warehouse.table("d.s.t4").scan(SHARD_COLUMN), source_table.scan(SHARD_COLUMN)
    )


def test_rewrites_definitions_during_migration(spark, source, tmp_path):
    storage = (
        "appendonly=true",
        "fillfactor=80",
        "compresstype=zlib",
        "blocksize=8192",
    )
    policies = (Policy("own", "select", "true", roles=("etl",)),)
    definition = TableDef.of(
        "i int", owner="etl", location="fast", storage=storage, policies=policies
    )
    load(
        source.create_table("d.s.t", definition, {"i": SequenceState(3, True)}),
        make_range_df(spark, 1, 3),
    )
    destination = Warehouse(
        spark, str(tmp_path / "new"), {"bulk": str(tmp_path / "disk")}
    )
    rewrite = Rewrite(
        {"etl": "loader", "loader": "nobody"},
        {"fast": "bulk", "bulk": "deep"},
        storage=ZSTD_STORAGE,
    )
    migrate(source, destination, Everything(), "truncate", rewrite=rewrite)

    table = Warehouse(spark, destination.root).table("d.s.t")
    assert (table.definition.owner, table.definition.policies[0].roles) == (
        "loader",
        ("loader",),
    )
    assert table.definition.storage == ("appendonly=true", "compresstype=zstd")
    assert table.sequences() == {"i": SequenceState(3, True)}
    assert collect_sorted_values(table) == [1, 2, 3] and list_data_files(
        table
    ) == sorted((tmp_path / "disk").rglob("*.parquet"))


def test_schema_mapping_updates_view_and_inheritance_references(source, warehouse):
    create_range_table(source, "d.old.parent", 1, 2)
    for name, parents in (
        ("left", ["parent"]),
        ("right", ["parent"]),
        ("both", ["left", "right"]),
    ):
        create_range_table(
            source,
            f"d.old.{name}",
            10,
            10,
            inherits=tuple(TableName("d", "old", p) for p in parents),
        )
    create_view(
        source, "d.old.v", "SELECT i FROM {rows} WHERE i > 1", {"rows": "d.old.parent"}
    )
    create_view(
        source,
        "d.old.m",
        "SELECT sum(i) AS total FROM {rows}",
        {"rows": "d.old.v"},
        materialized=True,
    )
    create_view(
        source,
        "d.old.a",
        "SELECT total + 1 AS more FROM {rows}",
        {"rows": "d.old.m"},
        materialized=True,
    )
    create_range_table(warehouse, "d.new.parent", 100, 100)
    assert migrate(source, warehouse, Schemas({"d.old": "d.new"}), "append").ok

    assert collect_sorted_values(warehouse.table("d.new.parent")) == [1, 2, 100]
    assert_same_rows(
        read_relation(warehouse.table("d.new.v")), zip([2, 10, 10, 10, 100])
    )
    assert list_data_files(warehouse.table("d.new.v")) == []
    assert collect_sorted_values(warehouse.table("d.new.a")) == [133]


def test_audit_reports_missing_and_extra_tables_and_rows(spark, shop, warehouse):
    migrate(
        shop,
        warehouse,
        Databases(["shop"], ["copy"]),
        "truncate",
        exclude=["shop.core.b", "shop.parts.p1"],
    )
    load(warehouse.table("copy.parts.tree"), make_range_df(spark, 51, 52))
    create_range_table(warehouse, "copy.core.new", 1, 1)
    expected = [
        ("core", "a", "match", 100, 100, 0, 0),
        ("core", "b", "missing", 200, None, None, None),
        ("core", "new", "extra", None, 1, None, None),
        ("parts", "tree", "rows_differ", 150, 102, 50, 2),
    ]
    assert_same_rows(audit_database(shop, warehouse, "shop", "copy"), expected)
