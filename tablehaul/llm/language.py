"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1 values. An n-gram binds its letters: each vector is rotated by the letter's
position, and the results are multiplied. A text's profile bundles its n-grams by summing them, a language's prototype
bundles its texts, and a text is assigned the language whose prototype has the highest cosine similarity to its profile.

Letter vectors are derived from the code point and a seed, so no vocabulary is needed and any script is supported.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.llm.support.arrays import spans_to_mask, mix64, sizes_to_offsets
from tablehaul.llm.support.steps import sanitize_utf8, with_text_columns
from tablehaul.llm.support.texts import SPACE, iter_chunks
from tablehaul.scale.sizing import repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Chunk sizes that bound task memory: the texts and letters counted, and the n-gram vectors held, at a time.
_TEXTS, _LETTERS, _GRAMS = 256, 1 << 21, 2048


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles of n-grams of length ``letters``. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    letters: int = 3
    seed: int = 0

    def bundles(
        self, texts: pa.Array, membership: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one profile per text, or one summed profile per row of the group-by-text ``membership`` matrix.

        Each n-gram is weighted by the bit length of its count, so that a heavily repeated word does not dominate the
        profile. A text with no letters maps to the zero vector.
        """
        profiles = np.zeros(
            (len(texts if membership is None else membership), self.dimensions)
        )
        symbols, text_ids = _normalize_to_symbols(texts, self.letters)
        for start in range(0, len(symbols), _LETTERS):
            chunk = slice(start, start + _LETTERS + self.letters - 1)
            for ngrams, counts in _count_ngrams(
                symbols[chunk], text_ids[chunk], self.letters, len(texts)
            ):
                weights = np.frexp(counts.astype(np.float32))[1].astype(np.float32)
                profiles += (
                    weights if membership is None else membership @ weights
                ) @ self._bound(ngrams)
        return profiles

    def _bound(self, ngrams: np.ndarray) -> np.ndarray:
        """Bind letter vectors into n-gram vectors. Each sign is stored as one bit, so multiplication is XOR."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64)
        bits = np.zeros((len(ngrams), len(lanes)), np.uint64)
        for position, letters in enumerate(ngrams.T.astype(np.uint64)):
            bits ^= np.roll(
                mix64(letters[:, None] << 32 | lanes, self.seed), position, axis=1
            )
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Language names in ascending order, each with a unit-length prototype vector."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        profiles = np.concatenate(
            [self.encoder.bundles(chunk) for chunk in iter_chunks(texts, rows=_TEXTS)]
        )
        norms = np.linalg.norm(profiles, axis=1)
        valid_indices = np.flatnonzero(norms * len(self.languages) > 0)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(valid_indices):
            similarities = (
                profiles[valid_indices] @ self.prototypes.T / norms[valid_indices, None]
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[valid_indices] = similarities.max(axis=1).clip(0, 1).round(9)
        return {"lang_pred": predictions, "score": scores}


def learn_languages(examples: DataFrame, encoder: Encoder = Encoder()) -> LanguageModel:
    """Train one prototype per ``lang`` from every ``text`` with that label. Duplicate rows count each time.

    Rows with a null language or no letters are ignored. Each task pre-aggregates its texts, so only one vector per
    language and task is shuffled. Raises `InvalidRequest` if there are more than `MAX_LANGUAGES` languages.
    """
    if encoder.dimensions % 64 or not 0 < encoder.letters <= encoder.dimensions // 64:
        raise InvalidRequest(
            "the dimensions must be a multiple of 64, with at least 64 for each letter of an n-gram"
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            offset = 0
            for texts in iter_chunks(batch["text"], rows=_TEXTS):
                labels = batch["lang"][offset : offset + len(texts)].dictionary_encode()
                offset = offset + len(texts)
                membership = (
                    np.arange(len(labels.dictionary))[:, None]
                    == labels.indices.to_numpy()
                )
                vectors = encoder.bundles(texts, membership.astype(np.float32)).astype(
                    np.int64
                )
                for lang, vector in zip(
                    labels.dictionary.to_pylist(), vectors, strict=True
                ):
                    sums[lang] = sums.get(lang, 0) + vector
        for lang, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [lang] * len(vector),
                    "axis": np.arange(len(vector)),
                    "value": vector,
                }
            )

    labeled_df = examples.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    partial_df = repartition_small_input(labeled_df.toDF("lang", "text")).mapInArrow(
        compute_partial_sums, "lang string, axis bigint, value bigint"
    )
    max_rows = MAX_LANGUAGES * encoder.dimensions
    sums = (
        partial_df.groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(sums) > max_rows:
        raise InvalidRequest(f"more than {MAX_LANGUAGES} languages")

    sums = sums.sort_by([("lang", "ascending"), ("axis", "ascending")])
    vectors = sums["value"].to_numpy().reshape(-1, encoder.dimensions).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    valid_indices = np.flatnonzero(norms)
    languages = tuple(sums["lang"].take(valid_indices * encoder.dimensions).to_pylist())
    return LanguageModel(
        encoder, languages, vectors[valid_indices] / norms[valid_indices, None]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its cosine similarity ``score``, based only on each row's full ``text``.

    The result is ``und`` with a score of zero if the text is null or has no letters, or if the model has no languages.
    Ties go to the alphabetically first language.
    """
    return with_text_columns(docs, model.predict, "lang_pred string, score double")


def _normalize_to_symbols(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase letters and marks of all texts, with one space around words, and each symbol's text index.

    A text with no letters produces no symbols; any other text produces at least ``min_length``.
    """
    padding = max(min_length - 2, 1)
    padded = [
        f" {text or ''}{' ' * padding}" for text in pc.utf8_lower(texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    offsets = sizes_to_offsets([len(text) for text in padded])
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(distinct_code_points[-1] + 1, np.uint8)
    categories[distinct_code_points] = [
        {"L": 2, "M": 1}.get(unicodedata.category(chr(code_point))[0], 0)
        for code_point in distinct_code_points
    ]
    categories = categories.take(code_points)

    in_word = categories > 0
    keep_mask = (
        in_word
        | np.roll(in_word, 1)
        | spans_to_mask(offsets[1:] - padding + 1, offsets[1:], len(code_points))
    )
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.maximum.reduceat(categories, offsets[:-1]) == 2, np.diff(offsets)
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64),
    )
    return np.where(in_word, code_points, SPACE)[keep_mask], text_ids


def _count_ngrams(
    symbols: np.ndarray, text_ids: np.ndarray, ngram_size: int, num_texts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams in chunks, as their symbols and their counts per text."""
    num_windows = max(len(symbols) - ngram_size + 1, 0)
    codes = symbols[:num_windows].astype(np.int64)
    for position in range(1, ngram_size):
        codes *= 0x10FFFF + 2
        codes += symbols[position : position + num_windows]
    starts = np.flatnonzero(
        text_ids[:num_windows]
        == text_ids[ngram_size - 1 : ngram_size - 1 + num_windows]
    )
    encoded = pa.array(codes[starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    start_by_ngram = np.empty(num_distinct, np.int64)
    start_by_ngram[ngram_ids] = starts
    flat_indices = ngram_ids.astype(np.int64) * num_texts + text_ids[starts]
    for first_id in range(0, num_distinct, 8 * _GRAMS):
        ngrams = symbols[
            start_by_ngram[first_id : first_id + 8 * _GRAMS, None]
            + np.arange(ngram_size)
        ]
        chunk_indices = (
            flat_indices[(ngram_ids >= first_id) & (ngram_ids < first_id + len(ngrams))]
            - first_id * num_texts
        )
        counts = np.bincount(chunk_indices, minlength=len(ngrams) * num_texts).reshape(
            -1, num_texts
        )
        for offset in range(0, len(ngrams), _GRAMS):
            yield ngrams[offset : offset + _GRAMS], counts[offset : offset + _GRAMS].T
