"""Tests for deduplicating repeated word passages and byte sequences."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablehaul.llm import remove_repeated_bytes, remove_repeated_passages
from tablehaul.llm.suffix_sorting import sort_suffixes
from tablehaul.llm.support.tallies import KeyAggregator
from tablehaul.sources.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    documents,
    prose,
    generate_overlapping_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def assert_passages_removed(spark, texts, window):
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window, 8000),
        "text",
        "n_words",
        "n_removed",
    )
    for doc_id, expected_words in enumerate(
        brute_force.words_not_said_before(texts, window)
    ):
        text, n_words, n_removed = actual[doc_id]
        assert (brute_force.words_of(text), n_words - n_removed) == (
            expected_words,
            len(expected_words),
        )
        assert n_words == len(brute_force.words_of(texts[doc_id]))
        assert n_removed or text == texts[doc_id]


def assert_bytes_removed(spark, texts, min_length, hot_anchor_threshold):
    result_df = remove_repeated_bytes(
        documents(spark, texts), min_length, hot_anchor_threshold, block_bytes=8000
    )
    rows = sorted(result_df.collect())
    for row, text, spans in zip(
        rows,
        texts,
        brute_force.find_repeated_byte_spans(texts, min_length),
        strict=True,
    ):
        data = (text or "").encode()
        segments = brute_force.get_segments_outside_spans(data, spans)
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            spans,
            b"".join(segments),
        )
        assert (row.n_bytes, row.n_removed) == (
            len(data),
            len(data) - len(row.kept_bytes),
        )
        assert row.text == (
            text and "".join(segment.decode(errors="ignore") for segment in segments)
        )


@pytest.mark.parametrize("window", [2, 7, 20])
def test_passage_removal_matches_brute_force(spark, window):
    assert_passages_removed(
        spark,
        [*generate_overlapping_texts(window), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        window,
    )


@pytest.mark.parametrize(
    ("length", "crowded_anchor"), [(8, 4096), (29, 3), (200, 4096), (200, 2)]
)
def test_byte_removal_matches_brute_force(spark, length, crowded_anchor):
    assert_bytes_removed(
        spark,
        [*generate_overlapping_texts(length), *EDGE_CASE_TEXTS],
        length,
        crowded_anchor,
    )


def test_minimum_repeat_length_is_inclusive(spark):
    passage = prose(20, 1)
    assert_passages_removed(
        spark,
        [f"x {passage} y", f"z {passage}", passage.rpartition(" ")[0], passage],
        20,
    )
    text = prose(100, 2)
    assert_bytes_removed(
        spark,
        [f"<{text[:200]}>", f"[{text[:200]}]", f"({text[300:499]})", text[300:499]],
        200,
        4096,
    )


def test_aggregation_key_collisions_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(KeyAggregator, "_keys", lambda self, hashes: hashes % 257)
    assert_passages_removed(spark, generate_overlapping_texts(3), 9)
    assert_bytes_removed(spark, generate_overlapping_texts(4), 40, 4096)


def test_finds_repeat_at_end_of_long_text(spark):
    suffix = prose(60, 5)
    texts = [suffix, f"{prose(150_000, 6)} {suffix}"]
    assert collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "n_removed"
    ) == {0: 0, 1: 60}
    assert set(
        collect_by_doc_id(
            remove_repeated_bytes(documents(spark, texts)), "n_removed"
        ).values()
    ) == {len(suffix)}


def test_duplicate_ids_are_separate_documents_and_null_ids_sort_last(spark):
    text = prose(60, 7)
    docs = create_local_df(
        spark, [(None, text), (5, text), (5, text), (-1, None)], SCHEMA
    )
    assert_same_rows(
        remove_repeated_passages(docs).select(docs.columns),
        [(None, ""), (5, text), (5, ""), (-1, None)],
    )
    assert_same_rows(
        remove_repeated_bytes(docs).select(docs.columns),
        [(None, ""), (5, ""), (5, ""), (-1, None)],
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_preserves_other_columns_and_handles_empty_input(spark, remove):
    docs = with_conflicting_columns(documents(spark, ["one", None]), "N_REMOVED")
    other_columns = [f"`{name}`" for name in docs.columns if name != "N_REMOVED"]
    assert_same_rows(
        remove(docs).select(*other_columns, "n_removed"),
        docs.selectExpr(*other_columns, "0"),
    )
    assert remove(docs.limit(0)).collect() == []


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_input_is_scanned_once(spark, tmp_path, remove):
    documents(spark, generate_overlapping_texts(8)).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert (
        get_executed_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(8, 60),
    st.sampled_from([b"a", b"ab", b"\x00\x80\xff", bytes(range(256))]),
)
def test_suffixes_are_sorted_within_their_groups(seed, depth, alphabet):
    rng = random.Random(seed)
    pattern = bytes(rng.choices(alphabet, k=rng.randint(1, 70)))
    data = b"".join(
        pattern + bytes(rng.choices(alphabet, k=rng.randint(0, 2))) for _ in range(60)
    )
    count = len(data) - depth + 1
    split = rng.randint(0, count)
    order, tied = sort_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(count),
        np.array([0, split, count]),
        depth,
    )
    for group_start, group_end in ((0, split), (split, count)):
        prefixes = [
            data[start : start + depth] for start in order[group_start:group_end]
        ]
        assert sorted(order[group_start:group_end]) == list(
            range(group_start, group_end)
        ) and prefixes == sorted(prefixes)
        assert list(tied[group_start:group_end]) == [
            a == b for a, b in zip(prefixes, [None, *prefixes], strict=False)
        ]
