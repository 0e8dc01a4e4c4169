import pytest
from pyspark.sql import functions as F

from tablehaul.llm.sketches import (
    Sketcher,
    fingerprint_to_hex,
    compare_texts,
    containment,
    containment_in,
    merge_sketches,
    resemblance,
    with_fingerprints,
)
from tablehaul.sources.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def compare_sketches(spark, metric, first_text, second_text, sketcher=Sketcher()):
    pair_df = create_local_df(
        spark, [(first_text, second_text)], "first string, second string"
    )
    return pair_df.select(
        metric(sketcher.sketch(F.col("first")), sketcher.sketch(F.col("second")))
    ).first()[0]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    texts = [prose(2000, 1), prose(7, 2), *EDGE_CASE_TEXTS]
    sketches = {
        f"by_{scale}": Sketcher(scale=scale).sketch(F.col("text")) for scale in (1, 8)
    }
    for row in documents(spark, texts).withColumns(sketches).collect():
        assert len(row.by_1) == len(brute_force.build_shingles(row.text))
        assert row.by_8 == [value for value in row.by_1 if value < 2**60]


def test_estimates_are_accurate_for_very_different_text_lengths(spark):
    short_text = prose(600, 3)
    long_text = prose(60_000, 4)
    assert (
        compare_sketches(
            spark, containment, short_text, f"{long_text} {short_text.upper()}"
        )
        == 1
    )
    assert compare_sketches(
        spark, containment, f"{short_text} {prose(600, 5)}", f"{long_text} {short_text}"
    ) == pytest.approx(0.5, abs=0.1)
    assert compare_sketches(
        spark, resemblance, short_text, f"{long_text} {short_text}"
    ) == pytest.approx(0.01, abs=0.005)
    assert (
        compare_sketches(
            spark, resemblance, "a b c d e f", "b c d e f g", Sketcher(scale=1)
        )
        == 1 / 3
    )
    assert (
        compare_sketches(spark, resemblance, None, "")
        == compare_sketches(spark, containment, None, short_text)
        == 0
    )


def test_compare_texts_scores_similarity_between_versions(spark):
    old_text = prose(900, 6)
    appended_text = prose(300, 7)
    rows = [
        (1, f"{old_text} {appended_text}", old_text),
        (2, "short", "Short"),
        (3, "short", "other"),
        (4, None, ""),
    ]
    scores = collect_by_doc_id(
        compare_texts(
            create_local_df(spark, rows, "doc_id int, text string, old string"), "old"
        ),
        "near_old",
    )
    assert scores == {1: pytest.approx(0.75, abs=0.1), 2: 1, 3: 0, 4: 1}


def test_merged_sketches_measure_corpus_containment(spark):
    texts = [prose(400, seed) for seed in range(4)]
    corpus_df = with_fingerprints(documents(spark, [*texts[:3], texts[0], None]))
    merged_df = merge_sketches(corpus_df)
    hashes = {
        value
        for sketch in collect_by_doc_id(corpus_df, "fingerprint").values()
        for value in sketch
        if value >= 0
    }
    assert sorted(row.hash for row in merged_df.collect()) == sorted(hashes)
    query_df = with_fingerprints(
        documents(spark, [texts[1], f"{texts[2]} {texts[3]}", texts[3], None])
    )
    assert collect_by_doc_id(containment_in(query_df, merged_df), "containment") == {
        0: 1,
        1: pytest.approx(0.5, abs=0.15),
        2: 0,
        3: 0,
    }


def test_fingerprints_match_only_for_equivalent_texts(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "Fingerprint"
    )
    result_df = with_fingerprints(docs)
    hex_by_id = collect_by_doc_id(
        result_df.select(
            "doc_id", fingerprint_to_hex(F.col("fingerprint")).alias("printed")
        ),
        "printed",
    )
    assert all(
        hex_by_id[doc_id] == hex_by_id[doc_id + len(EDGE_CASE_TEXTS)]
        for doc_id in range(len(EDGE_CASE_TEXTS))
    )
    assert (
        hex_by_id[0] == hex_by_id[1] == hex_by_id[2]
        and len(set(hex_by_id.values())) == len(EDGE_CASE_TEXTS) - 2
    )
    assert (
        "Python" not in get_executed_plan(result_df)
        and with_fingerprints(docs.limit(0)).collect() == []
    )
