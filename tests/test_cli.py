import json

import pytest

from tablehaul.cli import JOBS, main
from tests.support import (
    collect_sorted_values,
    create_range_table,
    make_range_df,
    inclusive_range,
)


def test_attach_migrate_audit_and_report(spark, source, warehouse, tmp_path, capsys):
    make_range_df(spark, 1, 30).write.parquet(str(tmp_path / "given"))
    (tmp_path / "schemas").write_text("shop.core,dw.core\n")
    root_paths = [source.root, warehouse.root]

    assert main(["attach", source.root, "shop.core.t", str(tmp_path / "given")]) == 0
    assert main(["audit", *root_paths, "shop", "--as", "dw"]) == 1
    assert "missing" in capsys.readouterr().out
    assert (
        main(
            [
                "migrate",
                *root_paths,
                "--schema-map",
                str(tmp_path / "schemas"),
                "--mode",
                "append",
                "--compress",
            ]
        )
        == 0
    )
    lists_dir = json.loads(capsys.readouterr().out)["lists"]
    retry_args = [
        "--databases",
        "shop",
        "--as",
        "dw",
        "--mode",
        "append",
        "--exclude-list",
        f"{lists_dir}/succeeded.txt",
    ]
    assert main(["migrate", *root_paths, *retry_args]) == 0
    assert collect_sorted_values(warehouse.table("dw.core.t")) == inclusive_range(1, 30)

    assert main(["audit", *root_paths, "shop", "--as", "dw"]) == 0
    assert main(["sizes", warehouse.root, "--output", str(tmp_path / "sizes")]) == 0
    assert spark.read.parquet(str(tmp_path / "sizes")).first().row_count == 30
    assert main(["report", warehouse.root]) == 0
    assert "rows_loaded" in capsys.readouterr().out


def test_failed_table_migration_returns_nonzero_exit_code(source, warehouse):
    create_range_table(source, "d.s.t", 1, 3)
    assert (
        main(
            [
                "migrate",
                source.root,
                warehouse.root,
                "--everything",
                "--content",
                "data",
                "--mode",
                "append",
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "--everything",
        "--everything --into d.s --mode append",
        "--table-list no-such-file --mode append",
    ],
)
def test_invalid_request_prints_single_line_error(source, warehouse, capsys, arguments):
    assert main(["migrate", source.root, warehouse.root, *arguments.split()]) == 2
    assert capsys.readouterr().err.count("\n") == 1


def test_jobs_are_documented_and_can_be_listed_and_run(spark, sf_dir, capsys):
    assert all(job.__doc__ for job in JOBS.values())
    assert main(["jobs"]) == main(["run", "plan_changed_tables", sf_dir]) == 0
    assert "change_kind" in capsys.readouterr().out
    assert main(["run", "no_such_job", sf_dir]) == 2


def test_refresh_lists_and_copies_changed_tables(source, warehouse, capsys):
    create_range_table(source, "d.s.fresh", 1, 3)
    for is_listed in (True, False):
        assert main(["refresh", source.root, warehouse.root]) == 0
        assert ("fresh" in capsys.readouterr().out) == is_listed
    assert warehouse.table("d.s.fresh").scan().count() == 3


def test_table_migrated_to_catalog_can_be_queried_and_audited(spark, source, tmp_path):
    create_range_table(source, "d.from_cli.t", 1, 3)
    root_paths = [source.root, str(tmp_path / "lake")]
    scope_args = ["--databases", "d", "--as", "spark_catalog"]
    assert (
        main(
            [
                "migrate",
                *root_paths,
                *scope_args,
                "--mode",
                "truncate",
                "--destination-catalog",
            ]
        )
        == 0
    )
    assert spark.table("from_cli.t").count() == 3
    main(
        [
            "audit",
            *root_paths,
            "d",
            "--as",
            "spark_catalog",
            "--destination-catalog",
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "audit"))
        .filter("schema_name = 'from_cli'")
        .first()
        .status
        == "match"
    )
