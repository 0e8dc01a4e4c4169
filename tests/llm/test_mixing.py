import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from tablehaul import InvalidRequest
from tablehaul.llm import Level, mix_sources
from tablehaul.llm.mixing import allocate_budget
from tablehaul.sources.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
LEVELS = [Level("lang", {"en": 3, "de": 1, "xx": 0}), Level("source")]


def corpus(spark):
    rng = random.Random(1)
    leaves = [("en", "big")] * 8 + [
        ("en", "small"),
        ("de", "big"),
        ("de", None),
        (None, "big"),
        ("xx", "big"),
    ]
    rows = [
        (doc_id, "word " * rng.randint(1, 60), *rng.choice(leaves))
        for doc_id in range(900)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_unused_budget_is_reallocated_to_siblings_before_ancestors():
    capacities = {
        ("en", "a"): 999,
        ("en", "b"): 999,
        ("de", "a"): 999,
        ("xx", "a"): 999,
    }
    assert allocate_budget(400, capacities, LEVELS) == {
        ("en", "a"): 150,
        ("en", "b"): 150,
        ("de", "a"): 100,
    }
    one_capped = capacities | {("en", "a"): 20}
    assert allocate_budget(400, one_capped, LEVELS) == {
        ("en", "a"): 20,
        ("en", "b"): 280,
        ("de", "a"): 100,
    }
    both_capped = one_capped | {("en", "b"): 80}
    assert allocate_budget(400, both_capped, LEVELS) == {
        ("en", "a"): 20,
        ("en", "b"): 80,
        ("de", "a"): 300,
    }
    assert sum(allocate_budget(10**6, both_capped, LEVELS).values()) == 1099
    assert sum(allocate_budget(401, capacities, LEVELS).values()) == 401


def test_weight_can_be_scoped_to_one_parent():
    levels = [Level("lang"), Level("source", {("de", "a"): 4})]
    capacities = {(lang, source): 999 for lang in ("en", "de") for source in "ab"}
    assert allocate_budget(200, capacities, levels) == {
        ("en", "a"): 50,
        ("en", "b"): 50,
        ("de", "a"): 80,
        ("de", "b"): 20,
    }


def test_each_leaf_selects_longest_prefix_within_budget(spark):
    def get_leaf_path(row):
        return row.lang, row.source

    all_rows = mix_sources(corpus(spark), LEVELS, budget=10**9, max_epochs=3).collect()
    capacities = Counter()
    for row in all_rows:
        capacities[get_leaf_path(row)] += row.n_tokens
    budgets, expected = allocate_budget(20_000, capacities, LEVELS), []
    for path, rows in groupby(
        sorted(
            all_rows,
            key=lambda row: (repr(get_leaf_path(row)), row.epoch, row.epoch_rank),
        ),
        get_leaf_path,
    ):
        rows = list(rows)
        cumulative_tokens = accumulate(row.n_tokens for row in rows)
        expected += [
            row
            for row, total in zip(rows, cumulative_tokens, strict=True)
            if total <= budgets[path]
        ]

    assert 19_700 < sum(row.n_tokens for row in expected) <= 20_000 and {
        row.epoch for row in expected
    } > {0}
    assert_same_rows(
        mix_sources(corpus(spark).repartition(7), LEVELS, 20_000, 3, slice_rows=16),
        expected,
    )


def test_different_seeds_sample_different_documents(spark):
    first_ids, second_ids = (
        {
            row.doc_id
            for row in mix_sources(corpus(spark), LEVELS, 3000, seed=s).collect()
        }
        for s in (1, 2)
    )
    assert len(first_ids & second_ids) < len(first_ids) / 2


def test_handles_edge_case_rows_and_rejects_negative_weights(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (None, "a b", None, None),
        *[(3, "a " * 50_000, "en", "a")] * 2,
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "path", "leaf", "EPOCH"
    )
    sampled_df = mix_sources(docs, LEVELS, max_epochs=1).select(
        "doc_id", "path", "epoch", "n_tokens"
    )
    assert_same_rows(
        sampled_df,
        [(None, "mine", 0, 2), (3, "mine", 0, 50_000), (3, "mine", 0, 50_000)],
    )
    assert mix_sources(docs, LEVELS, budget=60_000, max_epochs=1).select(
        "doc_id"
    ).collect() == [(None,)]
    assert mix_sources(docs.limit(0), LEVELS).collect() == []
    with pytest.raises(InvalidRequest):
        mix_sources(docs, [Level("lang", {"en": -1})])
