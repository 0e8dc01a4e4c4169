import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablehaul.llm import Encoder, identify_languages, learn_languages
from tablehaul.llm.support.arrays import mix64
from tablehaul.sources.frames import create_local_df
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns

# Syllables for synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "ka to ri mu",
    "bb": "ak ot ir um",
    "cc": "да не го ли",
    "dd": "漢 字 文 語",
}


def generate_sentence(language, word_count, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2))
        for _ in range(word_count)
    )


def training_examples(spark):
    rows = [
        (language, generate_sentence(language, 40, seed))
        for language in SYLLABLES
        for seed in range(10)
    ]
    return create_local_df(
        spark,
        [*rows, (None, "unlabelled"), ("aa", None), ("zz", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(training_examples(spark))


def test_profile_equals_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(char, position):
        hashes = mix64(np.uint64(ord(char) << 32) | np.arange(4, dtype=np.uint64))
        return np.roll(
            1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int), 64 * position
        )

    normalized_text = " ab ab ab é "
    trigram_counts = Counter(
        normalized_text[start : start + 3] for start in range(len(normalized_text) - 2)
    )
    expected = sum(
        n.bit_length() * encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
        for (a, b, c), n in trigram_counts.items()
    )
    profiles = Encoder(dimensions=256).bundles(
        pa.array(["other", "Ab, ab 12 AB\né!", None])
    )
    assert (profiles[1] == expected).all() and not profiles[2].any()


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [language for language in SYLLABLES for _ in range(25)]
    docs_df = documents(
        spark,
        [
            generate_sentence(language, 6, 100 + seed).upper()
            for seed, language in enumerate(labels)
        ],
    )
    assert model.languages == tuple(SYLLABLES)
    assert collect_by_doc_id(identify_languages(docs_df, model), "lang_pred") == dict(
        enumerate(labels)
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert (
        learn_languages(training_examples(spark).repartition(5)).prototypes
        == model.prototypes
    ).all()


def test_handles_edge_case_texts(spark, model):
    long_text = f"{generate_sentence('aa', 3, 1)}{' 1' * 1_200_000} {generate_sentence('cc', 500_000, 2)}"
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "12 ?! 😀", "́", "x", long_text]), "SCORE"
    )
    predictions = collect_by_doc_id(
        identify_languages(docs_df.union(docs_df), model), "lang_pred", "score"
    )
    assert [predictions[doc_id] for doc_id in range(4)] == [("und", 0.0)] * 4
    assert (
        predictions[4][0] in SYLLABLES
        and 0 <= predictions[4][1] <= 1
        and predictions[5][0] == "cc"
    )
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_predicts_undetermined_when_training_set_is_empty(spark):
    predictions_df = identify_languages(
        documents(spark, ["word"]), learn_languages(training_examples(spark).limit(0))
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == {0: ("und", 0.0)}
