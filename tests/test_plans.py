"""Tests for planning queries, using warehouse catalogs and ledgers as well as small synthetic logs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tablehaul import Everything, TableDef, migrate, read_table_list
from tablehaul.operators.relations import create_view
from tablehaul.plans import catalog, dependencies, forecast, history, selection, tables
from tablehaul.plans.export import export_catalog
from tablehaul.sources.frames import create_local_df
from tablehaul.storage import ZSTD_STORAGE, parse_options
from tests.support import assert_same_rows, make_range_partitions, create_range_table


def test_plans_match_migration_results(source, warehouse):
    create_range_table(source, "d.s.tree", 1, 70, partitioning=make_range_partitions(2))
    create_range_table(source, "d.s.plain", 1, 5)
    create_view(source, "d.s.report", "SELECT * FROM {rows}", {"rows": "d.s.plain"})
    warehouse.create_table("d.s.plain", TableDef.of("n int, j int"))
    source_catalog = export_catalog(source)
    dest_catalog = export_catalog(warehouse, first_id=1000)

    def select_with_rel_name(df, *columns):
        return df.join(
            source_catalog.relations.select("rel_id", "rel_name"), "rel_id"
        ).select("rel_name", *columns)

    assert_same_rows(
        select_with_rel_name(
            catalog.tree_sizes(source_catalog.relations), "leaf_count", "row_estimate"
        ),
        [("tree", 2, 70)],
    )
    drift_df = tables.schema_drift(
        source_catalog.relations,
        dest_catalog.relations,
        source_catalog.columns.union(dest_catalog.columns),
    )
    assert_same_rows(
        select_with_rel_name(drift_df, "problem"),
        [("plain", "name_differs"), ("plain", "extra")],
    )
    decisions_df = selection.skip_existing(
        source_catalog.relations, dest_catalog.relations, {}
    )
    assert_same_rows(
        select_with_rel_name(decisions_df.filter("moves_rows")),
        [("tree:p1",), ("tree:p2",)],
    )

    assert not migrate(source, warehouse, Everything(), "append").ok
    log_df = warehouse.ledger.entries()
    assert_same_rows(
        select_with_rel_name(
            history.find_pending_tables(source_catalog.relations, log_df), "failures"
        ),
        [("plain", 1)],
    )
    assert_same_rows(
        select_with_rel_name(
            dependencies.failure_impact(
                source_catalog.relations, source_catalog.depends, log_df
            ),
            "hops",
        ),
        [("report", 1)],
    )


def test_column_types_counts_only_data_table_columns(spark):
    relations_df = create_local_df(
        spark,
        [
            (1, "d", "s", "table"),
            (2, "d", "s", "leaf"),
            (3, "d", "s", "view"),
            (4, "template0", "s", "table"),
        ],
        "rel_id int, db_name string, schema_name string, kind string",
    )
    column_rows = [
        (1, "character(8)", False),
        (1, "-", True),
        (1, "json", False),
        *((n, "json", False) for n in range(1, 6)),
    ]
    columns_df = create_local_df(
        spark, column_rows, "rel_id int, type_name string, is_dropped boolean"
    )
    expected = [
        ("character(8)", "string", 8, False, 1, 1),
        ("json", "string", None, True, 3, 2),
    ]
    assert_same_rows(tables.column_types(relations_df, columns_df), expected)


def test_storage_rules_match_between_python_and_spark(spark):
    rng = random.Random(3)
    options = [
        "appendonly=true",
        " appendonly=false",
        "fillfactor=70 ",
        "blocksize=8192",
        "compresstype=zlib",
        "x=1",
        "",
    ]
    option_strings = {
        ",".join(rng.choices(options, k=rng.randint(0, 4))) for _ in range(200)
    }
    rewritten_df = create_local_df(spark, zip(option_strings), "t string").select(
        "t", ZSTD_STORAGE.apply_to_text(F.col("t"))
    )
    assert_same_rows(
        rewritten_df,
        [
            (text, ", ".join(ZSTD_STORAGE.apply(parse_options(text))) or None)
            for text in option_strings
        ],
    )


def test_writes_skip_and_result_lists_in_parseable_format(spark, tmp_path):
    skips = [
        ("A", "exists"),
        ("B.1", "exists"),
        ("A", "root_exists"),
        ("C", "exists"),
        ("C", "half_built_leaf"),
    ]
    log_df = create_local_df(
        spark,
        [
            (n, "r", "d", "s", name, name.lower(), "skipped", reason, 0)
            for n, (name, reason) in enumerate(skips)
        ][::-1],
        "entry_id int, run_stamp string, db_name string, schema_name string, rel_name string, dest_name string, "
        "status string, reason string, rows_loaded int",
    )
    history.write_skip_lists(history.skip_list(log_df), str(tmp_path))
    skip_list_text = "".join(
        path.read_text() for path in sorted(tmp_path.glob("lists/run_stamp=r/part-*"))
    )
    assert (
        skip_list_text
        == "root_exists\td.s.A\ta\nexists\td.s.B.1\tb.1\nhalf_built_leaf\td.s.C\tc\n"
    )

    history.write_result_lists(history.run_outcomes(log_df), str(tmp_path / "results"))
    list_paths = tmp_path.glob("results/run_stamp=r/status=skipped/part-*")
    assert sorted(
        name.table for path in list_paths for name in read_table_list(spark, str(path))
    ) == ["A", "B.1", "C"]


def test_copy_time_model_is_robust_to_outliers_and_invalid_values(spark):
    rng = random.Random(5)
    seconds_per_row = {"single": 2e-5, "shard": 1e-6}
    timings = [
        ("single", 10, seconds) for seconds in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    for _ in range(1500):
        route, row_count = rng.choice(list(seconds_per_row)), int(
            10 ** rng.uniform(1, 8)
        )
        slowdown_factor = 50 if rng.random() < 0.05 else 1
        timings.append(
            (
                route,
                row_count,
                (0.5 + seconds_per_row[route] * row_count)
                * slowdown_factor
                * rng.lognormvariate(0, 0.1),
            )
        )
    schema = (
        "entry_id int, status string, route string, rows_sent bigint, elapsed_s double"
    )
    models = forecast.fit_copy_times(
        create_local_df(
            spark, [(n, "succeeded", *t) for n, t in enumerate(timings)], schema
        )
    )

    prediction_inputs = [
        (route, row_count)
        for route in (*seconds_per_row, "new", None)
        for row_count in (0, 10**5, 10**10, None, -1)
    ]
    copies_df = create_local_df(
        spark, prediction_inputs, "route string, rows_sent bigint"
    )
    for route, row_count, seconds in forecast.predict_copy_times(
        copies_df, models
    ).collect():
        assert 0 < seconds < math.inf
        if route in seconds_per_row and row_count not in (None, -1):
            assert seconds == pytest.approx(
                0.5 + seconds_per_row[route] * row_count, rel=0.1
            )


def test_lineage_traverses_all_ancestors_unless_depth_is_limited(spark):
    chain = [(n, n - 1 if n else None) for n in range(41)]
    cycle = [(100 + n, 100 + (n + 1) % 5) for n in range(5)]
    relations_df = create_local_df(
        spark, chain + cycle, "rel_id bigint, parent_id bigint"
    )
    for max_steps, expected_depth in ((None, 40), (16, 16)):
        ancestor_counts_df = (
            catalog.lineage(relations_df, max_steps)
            .filter("parent_id IN (39, 100)")
            .groupBy("parent_id")
            .count()
        )
        assert_same_rows(ancestor_counts_df, [(39, expected_depth), (100, 5)])
