import random

import pytest
from pyspark.sql import functions as F

from tablehaul.llm import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
    similar_pairs,
)
from tablehaul.llm.support.components import connected_components
from tablehaul.sources.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, list_scratch_tables


def generate_near_duplicates(seed):
    """Generate texts by repeated random edits, so many pairs are near the threshold and groups are linked transitively."""
    rng = random.Random(seed)
    texts = [
        words(rng.choice([3, 6, 12, 40, 90]), seed * 100 + i, 40) for i in range(15)
    ]
    for _ in range(220):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text[pos : pos + rng.randint(0, 3)] = words(
                rng.randint(0, 3), rng.random(), 40
            )
        texts.append(text)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


TEXTS = [
    *generate_near_duplicates(1),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "Ab\tCd",
    "ab cd ",
    "É",
    "é",
    "a a a a",
    "a a a a a",
]


@pytest.mark.parametrize(
    ("similarity", "tile_holders"),
    [
        (Similarity(), near_duplicates.TILE_HOLDERS),
        (Similarity(words=2, percent=50, orders=4), 2),
    ],
    ids=str,
)
def test_groups_and_pairs_match_brute_force(
    spark, monkeypatch, similarity, tile_holders
):
    monkeypatch.setattr(near_duplicates, "TILE_HOLDERS", tile_holders)
    shingles = [brute_force.build_shingles(text, similarity.words) for text in TEXTS]
    edges = brute_force.find_similar_pairs(shingles, similarity.percent)
    components = brute_force.find_connected_components(range(len(shingles)), edges)
    groups_df = near_duplicate_groups(
        documents(spark, TEXTS), similarity, block_bytes=20_000
    )
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id") == {
        n: (len(shingles[n]), components[n]) for n in components
    }

    def is_expected_pair(high_id, low_id):
        return shingles.index(shingles[low_id]) == low_id and shingles.index(
            shingles[high_id]
        ) in (high_id, low_id)

    expected = [
        (*pair, jaccard) for pair, jaccard in edges.items() if is_expected_pair(*pair)
    ]
    assert_same_rows(
        similar_pairs(documents(spark, TEXTS), similarity, block_bytes=20_000), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    first, second = words(104, 1), words(104, 2)
    texts = [" ".join(text) for text in (first, first[:79], second, second[:78])]
    tables_before = list_scratch_tables(spark)
    assert collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts)), "component_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 3}
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_skewed_token_join_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    postings_df = spark.range(3000).selectExpr(
        "id AS doc_id", "id DIV 3000 AS token", "id > 0 AS outsider"
    )
    joined_df = near_duplicates._join_postings_by_tile(
        postings_df.withColumn("holders", F.lit(3000))
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2999 * 3000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_large_near_duplicate_group_forms_one_component(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    base = words(120, 3)
    variants = [
        " ".join([*base[: n % 120], f"edit{n}", *base[n % 120 + 1 :]])
        for n in range(3000)
    ]
    groups_df = near_duplicate_groups(documents(spark, [*variants, prose(120, 4)]))
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 3000), (3000, 1)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(50, 5), prose(50, 6)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
        (4, other_text),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "component_id", "place"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, docs.filter("NOT doc_id <=> 7").distinct())
    assert drop_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(2)
    nodes = rng.sample(range(-1000, 1000), 500)
    chain = zip(nodes[:150], nodes[1:151], strict=True)
    star = ((nodes[200], node) for node in nodes[200:350])
    edges = [*chain, *star, *(rng.choices(nodes[350:], k=2) for _ in range(70))]
    components_df = connected_components(
        create_local_df(spark, edges, "node bigint, target bigint"), links_per_task
    )
    expected = brute_force.find_connected_components(nodes, edges)
    assert_same_rows(
        components_df,
        [(node, min_node) for node, min_node in expected.items() if node != min_node],
    )
