"""Tests for quality scoring on synthetic texts, with deliberately corrupted low-quality examples."""

import itertools
import random

import numpy as np
import pytest

from tablehaul.llm import drop_poor_quality, learn_quality, score_quality
from tablehaul.llm.chain_crf import ChainCrf
from tablehaul.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def line(seed, good=True):
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 9), k=rng.randint(8, 40))
    words = ["".join(rng.choices("aeioulnrst", k=length)) for length in lengths]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice(
        [
            " > ".join(words),
            "?!! ".join(words).upper(),
            " ".join(words[:2] * len(words)),
        ]
    )


def text(seed, good):
    body = [line(f"{seed} {i}", good) for i in range(2 + seed % 5)]
    return "\n".join(["Welcome to the page.", *body] if seed % 2 else body)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)),
        (None, 0),
        (1, None),
        (999, 0),
        (200, 1),
    ]
    docs = documents(
        spark, [*(text(doc_id, doc_id % 4 > 0) for doc_id in range(200)), None]
    )
    return learn_quality(
        with_conflicting_columns(docs, "quality"),
        create_local_df(spark, labels, LABEL_SCHEMA),
        sample_size=150,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(np.zeros(1), rng.normal(size=(2, 2)))
    emissions = rng.normal(size=9)
    offsets = np.array([0, 1, 1, 6, 9])
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, end in itertools.pairwise(offsets):
        labellings = np.array(list(itertools.product((0, 1), repeat=end - start)), int)
        scores = labellings @ emissions[start:end] + crf.transitions[
            labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        probabilities = np.exp(scores) / np.exp(scores).sum()
        marginals += list(probabilities @ labellings)
        np.add.at(
            transition_counts,
            (labellings[:, :-1], labellings[:, 1:]),
            probabilities[:, None],
        )
    assert np.allclose(crf.marginals(emissions, offsets), marginals)
    assert np.allclose(crf.expectations(emissions, offsets)[1], transition_counts)


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark, [text(1000 + doc_id, doc_id % 3 > 0) for doc_id in range(120)]
    )
    scores = collect_by_doc_id(score_quality(docs, model), "score")
    assert (
        sum((score >= 0.5) == (doc_id % 3 > 0) for doc_id, score in scores.items())
        >= 118
    )


def test_detects_low_quality_from_word_features_alone(spark):
    def make_keyword_text(doc_id):
        return text(doc_id, True).replace(
            " ", " casino bonus " if doc_id % 2 else " garden party ", 2 + doc_id % 3
        )

    docs = documents(
        spark, [make_keyword_text(doc_id).partition("\n")[0] for doc_id in range(400)]
    )
    model = learn_quality(
        docs,
        create_local_df(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)], LABEL_SCHEMA
        ),
    )
    scores = collect_by_doc_id(
        score_quality(docs.filter("doc_id >= 300"), model), "score"
    )
    assert (
        sum((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores.items())
        >= 95
    )


def test_document_score_is_byte_weighted_mean_of_line_scores(spark, model):
    lines = [
        *(line(seed) for seed in range(6)),
        *(line(seed, good=False) for seed in range(6)),
    ]
    [row] = score_quality(documents(spark, ["\n\n".join(lines)]), model).collect()
    assert min(row.line_scores[:4]) > 0.5 > max(row.line_scores[-4:])
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines))), abs=1e-6
    )


def test_handles_edge_case_rows(spark, model):
    mostly_low_quality = "\n".join([text(1, True), *[line(2, good=False)] * 20_000])
    docs = with_conflicting_columns(
        documents(spark, [text(3, True), mostly_low_quality, *EDGE_CASE_TEXTS]), "score"
    )
    scores = collect_by_doc_id(score_quality(docs, model), "score")
    assert (
        scores[1] < 0.1
        and scores[2] == scores[3] == scores[4] == 0
        and all(0 <= s <= 1 for s in scores.values())
    )
    duplicated_df = docs.union(docs).filter("doc_id < 5")
    assert_same_rows(
        drop_poor_quality(duplicated_df, model), duplicated_df.filter("doc_id = 0")
    )
    assert score_quality(docs.limit(0), model).collect() == []


def test_lines_score_one_half_without_training_labels(spark):
    docs = documents(spark, ["Some words.", None])
    assert collect_by_doc_id(
        score_quality(
            docs, learn_quality(docs, create_local_df(spark, [], LABEL_SCHEMA))
        ),
        "score",
    ) == {0: 0.5, 1: 0}
