from unittest.mock import ANY

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablehaul.llm import contamination_report, drop_contaminated, find_leaks
from tablehaul.llm.decontamination import smith_waterman
from tablehaul.sources.frames import create_local_df
from tests.llm.brute_force import local_alignment_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
FIRST = words(40, "first")
SECOND = words(60, "second")


def benchmark(spark):
    rows = [
        (1, " ".join(FIRST)),
        (1, " ".join(FIRST)),
        (2, " ".join(SECOND)),
        (3, None),
        (4, "a"),
        (5, "a a a a"),
    ]
    return create_local_df(spark, rows, BENCHMARK_SCHEMA)


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_smith_waterman_matches_brute_force(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


def test_detects_verbatim_edited_and_partial_copies(spark):
    edited = [
        "other" if position % 5 == 4 else word for position, word in enumerate(FIRST)
    ]
    copies = {
        0: FIRST,
        1: [f"“{word.upper()}”,\n" for word in FIRST],
        2: edited,
        3: [*FIRST[:10], "so", "to", "say", *FIRST[10:25], *FIRST[28:]],
        4: SECOND[20:35],
        5: SECOND[20:27],
        6: FIRST[::-1],
    }
    texts = [
        " ".join([*words(240, doc_id), *copy, *words(50, -doc_id - 1)])
        for doc_id, copy in copies.items()
    ]
    leaks_df = find_leaks(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), benchmark(spark)
    )
    assert collect_by_doc_id(
        leaks_df, "item_id", "score", "start_word", "end_word"
    ) == {
        0: (1, 80, 240, 280),
        1: (1, 80, 240, 280),
        2: (1, local_alignment_score(FIRST, edited), 240, 279),
        3: (1, 68, 240, 280),
        4: (2, 30, 240, 255),
        len(texts) + EDGE_CASE_TEXTS.index("a " * 3000): (5, 8, ANY, ANY),
    }


def test_detects_widely_leaked_item_in_every_contaminated_document(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        " ".join([*words(30, doc_id), *(FIRST if doc_id % 3 == 0 else [])])
        for doc_id in range(600)
    ]
    texts.append(" ".join([*SECOND, *words(200_000, "long"), *FIRST]))
    report_df = contamination_report(documents(spark, texts), benchmark(spark))
    expected = {
        doc_id: (doc_id % 3 == 0, int(doc_id % 3 == 0)) for doc_id in range(600)
    } | {600: (True, 2)}
    assert collect_by_doc_id(report_df, "contaminated", "n_items") == expected


def test_detects_edited_and_partial_copies_of_widely_leaked_item(spark):
    # These edits are synthetic test data.
    edited = [
        [
            "other" if position % 4 == offset else word
            for position, word in enumerate(FIRST)
        ]
        for offset in range(4)
    ]
    copies = [*edited, *(FIRST[start : start + 13] for start in range(28))]
    background_docs = [
        [*words(10, i), *(FIRST if i % 3 == 0 else [])] for i in range(600)
    ]
    leaks_df = find_leaks(
        documents(spark, map(" ".join, [*copies, *background_docs])), benchmark(spark)
    )
    expected = {
        doc_id: local_alignment_score(FIRST, copy) for doc_id, copy in enumerate(copies)
    }
    assert collect_by_doc_id(leaks_df, "score") == expected | {
        len(copies) + i: 80 for i in range(0, 600, 3)
    }


def test_detects_every_window_of_item_with_common_words(spark):
    long_item = words(50, "long", vocabulary=100)
    short_item = words(16, "short", vocabulary=100)
    windows = [
        *(long_item[start : start + 13] for start in range(38)),
        *(short_item[start : start + 8] for start in range(9)),
    ]
    docs_df = documents(
        spark, map(" ".join, [*windows, words(20_000, "clean", vocabulary=100)])
    )
    leaks_df = find_leaks(
        docs_df,
        create_local_df(
            spark,
            [(1, " ".join(long_item)), (2, " ".join(short_item))],
            BENCHMARK_SCHEMA,
        ),
    )
    assert collect_by_doc_id(leaks_df, "item_id", "score") == {
        doc_id: (1, 26) if doc_id < 38 else (2, 16) for doc_id in range(47)
    }


def test_short_item_with_common_words_requires_exact_match(spark):
    short_items = {size: words(size, size, vocabulary=100) for size in range(3, 8)}
    common_words = [f"w{i}" for i in range(100)] * 200
    docs_df = documents(
        spark,
        map(
            " ".join,
            [
                *short_items.values(),
                *(item[:-1] for item in short_items.values()),
                common_words,
            ],
        ),
    )
    leaks_df = find_leaks(
        docs_df,
        create_local_df(
            spark,
            [(size, " ".join(item)) for size, item in short_items.items()],
            BENCHMARK_SCHEMA,
        ),
    )
    assert collect_by_doc_id(leaks_df, "item_id", "similarity") == {
        doc_id: (size, 1.0) for doc_id, size in enumerate(short_items)
    }


def test_preserves_clean_rows(spark):
    leaked_text = " ".join(FIRST)
    clean_text = prose(400, 1)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, clean_text),
        (2, clean_text),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "item_id", "score"
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark(spark)), docs_df.filter("doc_id > 1")
    )
    assert_same_rows(
        drop_contaminated(docs_df, create_local_df(spark, [], BENCHMARK_SCHEMA)),
        docs_df,
    )
    assert contamination_report(docs_df.limit(0), benchmark(spark)).collect() == []


def test_preserves_clean_row_sharing_id_with_contaminated_row(spark):
    leaked_text = " ".join(FIRST)
    clean_text = prose(400, 1)
    docs_df = create_local_df(
        spark,
        [
            (1, leaked_text),
            (1, clean_text),
            (None, leaked_text),
            (None, clean_text),
            (None, None),
        ],
        SCHEMA,
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark(spark)),
        [(1, clean_text), (None, clean_text), (None, None)],
    )


def test_duplicate_items_do_not_inflate_seed_frequency(spark):
    partial_copies = [
        " ".join([*words(30, start), *SECOND[start : start + 15]])
        for start in range(0, 60, 15)
    ]
    docs_df = documents(spark, [*partial_copies, prose(20_000, "clean")])
    benchmark_df = create_local_df(
        spark,
        [(item_id, " ".join(SECOND)) for item_id in range(3000)],
        BENCHMARK_SCHEMA,
    )
    expected = dict.fromkeys(range(4), (3000, 2999, 0.25)) | {4: (0, None, 0.0)}
    assert (
        collect_by_doc_id(
            contamination_report(docs_df, benchmark_df),
            "n_items",
            "item_id",
            "similarity",
        )
        == expected
    )
    assert find_leaks(docs_df, benchmark_df).count() == 4 * 3000


def test_fully_aligns_long_item_in_mixed_length_benchmark(spark):
    long_item = words(6000, "long item")
    texts = [
        [*words(30_000, 1), *long_item, *words(500, 2), *FIRST],
        [*words(700, 3), *SECOND],
        words(900, 4),
    ]
    benchmark_df = benchmark(spark).union(
        create_local_df(spark, [(6, " ".join(long_item))], BENCHMARK_SCHEMA)
    )
    leaks_df = find_leaks(documents(spark, map(" ".join, texts)), benchmark_df)
    expected = [
        (0, 6, 12_000, 1.0, 30_000, 36_000),
        (0, 1, 80, 1.0, 36_500, 36_540),
        (1, 2, 120, 1.0, 700, 760),
    ]
    assert_same_rows(leaks_df, expected)
