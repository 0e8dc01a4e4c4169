"""Test the large-input code paths of the distributed primitives against brute-force reference results."""

import random
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablehaul import InvalidRequest
from tablehaul.scale import graphs, ordering
from tablehaul.scale.scratch import (
    materialize,
    materialize_result,
    shared_folder,
    temporary_steps,
    set_local_scratch_folder,
)
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import create_local_df
from tablehaul.stats.order import compute_histogram
from tests.support import (
    assert_same_rows,
    local_path,
    get_executed_plan,
    list_scratch_tables,
)


def max_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(24_000, numPartitions=16).selectExpr(
        "id", "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS int) AS k"
    )


@pytest.fixture
def large_input(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ordering, "task_count", lambda df: 8)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_remove_only_their_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps():
        files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        local_path(path).exists() for path in files
    )


def test_materialize_result_keeps_only_final_table_until_scope_exits(spark):
    tables_before = list_scratch_tables(spark)
    with temporary_steps():
        result_df = materialize_result(lambda: materialize(materialize(spark.range(3))))
        assert (
            result_df.count() == 3
            and len(list_scratch_tables(spark) - tables_before) == 1
        )
    assert list_scratch_tables(spark) == tables_before


def test_longest_path_cleans_up_intermediate_tables(spark):
    tables_before = list_scratch_tables(spark)
    edges_df = spark.range(4).selectExpr("id + 1 AS node", "id AS target")
    assert_same_rows(
        graphs.longest_path(edges_df, spark.range(5).toDF("node")),
        [(n, n) for n in range(5)],
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_executed_plan(
        lookup_join(
            skewed, create_local_df(spark, [(7, "hot")], "k int, v string"), ["k"]
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", False)],
)
def test_large_lookup_mitigates_skew_and_matches_regular_join(
    spark, skewed, large_input, how, nulls_match
):
    lookup_df = spark.range(0, 24_000, 7).selectExpr("nullif(id, 0) AS k", "-id AS v")
    joined_df = lookup_join(skewed, lookup_df, ["k"], how, nulls_match)
    join_condition = (
        skewed.k.eqNullSafe(lookup_df.k) if nulls_match else skewed.k == lookup_df.k
    )
    assert_same_rows(
        joined_df, skewed.join(lookup_df, join_condition, how).drop(lookup_df.k)
    )
    assert (
        "Broadcast" not in get_executed_plan(joined_df)
        and max_partition_fraction(joined_df) < 0.3
    )


def test_number_rows_is_gapless_and_splits_hot_key_across_partitions(
    skewed, large_input
):
    assert max_partition_fraction(ordering.sort_into_partitions(skewed, ["k"])) < 0.2
    numbered_df, count = ordering.number_rows(skewed, [F.desc_nulls_last("k")], "n")
    rows = sorted(numbered_df.collect(), key=lambda row: row.n)
    assert [row.n for row in rows] == list(range(1, count + 1)) and len(
        {row.id for row in rows}
    ) == 24_000
    assert [row.k or 0 for row in rows] == sorted(
        (row.k or 0 for row in rows), reverse=True
    )


def test_number_rows_by_group_matches_row_number_window(skewed, large_input):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY id DESC)"
    )
    assert_same_rows(
        ordering.number_rows_by_group(skewed, ["k"], [F.desc("id")], "n"), expected_df
    )


def test_histogram_computes_bounds_across_partitions(skewed, large_input):
    df = skewed.selectExpr(
        "k",
        "CAST(id AS string) AS s",
        "if(id = 5, 1.5, NULL) AS one",
        "CAST(NULL AS date) AS none",
    )
    expected = []
    for name, values in zip(df.columns, zip(*df.collect())):
        ordered = sorted(value for value in values if value is not None)
        expected += [
            (name, n, str(ordered[n * (len(ordered) - 1) // 3]))
            for n in range(4)
            if ordered
        ]
    assert_same_rows(compute_histogram(df, df.columns, buckets=3), expected)


def generate_random_edges(seed, num_nodes=120):
    rng = random.Random(seed)
    dag_edges = [
        (node, rng.randrange(node))
        for node in range(1, num_nodes)
        for _ in range(rng.choice([0, 1, 1, 3]))
    ]
    return dag_edges + [
        (target, node) for node, target in rng.sample(dag_edges[40:], 3)
    ]


def make_edges_df(spark, edges):
    return create_local_df(spark, edges, "node bigint, target bigint")


@pytest.mark.parametrize("seed", [1, 2])
def test_longest_path_matches_topological_levels(spark, seed):
    edges, dependencies, levels = generate_random_edges(seed), defaultdict(set), {}
    for node, target in edges:
        dependencies[node].add(target)
    for level in range(120):
        levels |= {
            node: level
            for node in range(120)
            if node not in levels and dependencies[node] <= levels.keys()
        }
    assert 0 < len(levels) < 120
    result_df = graphs.longest_path(
        make_edges_df(spark, edges), spark.range(120).toDF("node")
    )
    assert_same_rows(result_df, [(node, levels.get(node)) for node in range(120)])


@pytest.mark.parametrize(("seed", "broadcast_limit"), [(3, "10m"), (4, "-1")])
def test_nearest_origin_matches_bellman_ford(spark, configure, seed, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    edges = generate_random_edges(seed)
    start_nodes = [(2, 0, 2**63 - 1), (5, 0, -(2**63)), (9, 1, -1), (30, 0, 0)]
    nearest = {node: (distance, origin) for node, distance, origin in start_nodes}
    for _ in range(120):
        for node, target in edges:
            if target in nearest:
                nearest[node] = min(
                    (nearest[target][0] + 1, nearest[target][1]),
                    nearest.get(node, (999, 0)),
                )
    result_df = graphs.nearest_origin(
        make_edges_df(spark, edges),
        create_local_df(spark, start_nodes, "node bigint, distance int, origin bigint"),
    )
    assert_same_rows(
        result_df,
        [(node, *distance_and_origin) for node, distance_and_origin in nearest.items()],
    )


def test_longest_path_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    iterations = []
    original = graphs.materialize_and_test
    monkeypatch.setattr(
        graphs,
        "materialize_and_test",
        lambda *args: iterations.append(1) or original(*args),
    )
    nodes_df = spark.range(1000).toDF("node")
    result_df = graphs.longest_path(
        nodes_df.filter("node > 0").selectExpr("node", "node - 1 AS target"), nodes_df
    )
    assert_same_rows(result_df, [(node, node) for node in range(1000)])
    assert len(iterations) <= 13


def test_local_scratch_folder_is_not_used_on_cluster(monkeypatch):
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    monkeypatch.setattr("tablehaul.scale.scratch._one_machine_folders", [])
    with pytest.raises(InvalidRequest):
        shared_folder(make_fake_session("local[2]"))
    set_local_scratch_folder("/scratch")
    assert shared_folder(make_fake_session("local[2]")) == "/scratch"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(InvalidRequest):
            shared_folder(make_fake_session(master))
