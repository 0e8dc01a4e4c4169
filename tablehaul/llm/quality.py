"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

A document's score is the expected fraction of its bytes in good lines. Training labels are per document. Every line of
a good document is labeled good. In a bad document, only the longest lines, which make up most of its bytes, are labeled
bad. The rest may be harmless headings or footers, so they are left unlabeled for the model to infer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.chain_crf import (
    NUM_HASH_BUCKETS,
    UNKNOWN,
    ChainCrf,
    Features,
    fit_crf,
)
from tablehaul.llm.line_features import NUM_DENSE_FEATURES, Lines
from tablehaul.llm.support.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    owners,
)
from tablehaul.llm.support.steps import apply_text_udf, sanitize_utf8, with_text_columns
from tablehaul.llm.support.texts import iter_chunks
from tablehaul.scale.sizing import repartition_small_input

SAMPLE_SIZE = 5000

# Training documents are split into sequences of at most this many lines and at most twice `NUM_HASH_BUCKETS` words.
CHAIN_LINES = 32

_LOW_QUALITY_FRACTION = 0.6
_LINE_BATCH_SIZE = 1 << 16
_SEQUENCE_SCHEMA = "key bigint, line bigint, labels array<tinyint>, dense array<float>, slots array<short>, sizes array<bigint>"
_SCORE_SCHEMA = "score double, line_scores array<float>"


@dataclass(frozen=True)
class QualityModel:
    crf: ChainCrf

    def score(self, texts: pa.Array) -> dict:
        lines = Lines.of(texts)
        batches = (
            lines.features(start, _LINE_BATCH_SIZE)
            for start in range(0, len(lines.sizes) + 1, _LINE_BATCH_SIZE)
        )
        emissions = np.concatenate(
            [features.times(self.crf.weights) for features in batches]
        )
        good_probs = self.crf.marginals(emissions, lines.offsets)
        doc_indices = owners(lines.offsets)
        good_bytes, total_bytes = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (good_probs * lines.sizes, lines.sizes)
        )
        scores = (good_bytes / np.maximum(total_bytes, 1)).round(9)
        return {
            "score": scores,
            "line_scores": to_list_array(lines.offsets, good_probs.astype(np.float32)),
        }


def learn_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> QualityModel:
    """Fit the model to the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a seeded sample of at most ``sample_size`` documents and at most that many of their sequences, so no
    more than ``sample_size`` times `CHAIN_LINES` lines are collected to the driver. Null ids and labels are ignored,
    and an id with conflicting labels is treated as bad. With no training examples, the model scores every line 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sample = valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        sample_size
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.select(
        F.xxhash64("doc_id", "text").alias("key"),
        "quality",
        sanitize_utf8().alias("text"),
    )

    sequences = examples.mapInArrow(
        _build_training_sequences, _SEQUENCE_SCHEMA
    ).orderBy(F.xxhash64(F.lit(seed), "key", "line"))
    return _fit_model(sequences.limit(sample_size).toArrow())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``line_scores``, the probability that each non-blank line is good.

    Both depend only on the full ``text`` and overwrite columns of the same name. Null or blank text scores zero.
    """
    return with_text_columns(docs, model.score, _SCORE_SCHEMA)


def drop_poor_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``threshold``, leaving their columns unchanged."""
    return repartition_small_input(docs).filter(
        apply_text_udf(model.score, _SCORE_SCHEMA)["score"] >= threshold
    )


def _fit_model(sequences: pa.Table) -> QualityModel:
    labels, dense, hash_buckets, sizes = (
        pc.list_flatten(values).to_numpy() for values in sequences.columns[2:]
    )
    features = Features(
        dense.reshape(-1, NUM_DENSE_FEATURES).astype(float),
        hash_buckets.astype(np.int64),
        sizes,
    )
    return QualityModel(
        fit_crf(
            features,
            labels,
            sizes_to_offsets(pc.list_value_length(sequences["labels"]).to_numpy()),
        )
    )


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            rows = batch.slice(row_offset, len(texts))
            lines = Lines.of(texts)
            row_offset = row_offset + len(texts)
            doc_indices = owners(lines.offsets)
            line_indices = np.arange(len(lines.sizes))
            line_in_doc = line_indices - lines.offsets[doc_indices]
            words_before = (
                lines.slot_offsets[:-1] - lines.slot_offsets[lines.offsets[doc_indices]]
            )
            starts = np.flatnonzero(
                (line_in_doc % CHAIN_LINES == 0)
                | run_start_mask(words_before // NUM_HASH_BUCKETS)
            )
            offsets = np.append(starts, len(line_indices))
            features = lines.features(0, len(line_indices))
            yield pa.record_batch(
                {
                    "key": rows["key"].take(doc_indices[starts]),
                    "line": line_in_doc[starts],
                    "labels": to_list_array(
                        offsets, _line_labels(lines, rows["quality"].to_pylist())
                    ),
                    "dense": to_list_array(
                        offsets * NUM_DENSE_FEATURES, features.dense.ravel()
                    ),
                    "slots": to_list_array(lines.slot_offsets[offsets], features.slots),
                    "sizes": to_list_array(offsets, features.sizes),
                }
            )


def _line_labels(lines: Lines, doc_labels: list[int]) -> np.ndarray:
    labels = np.ones(len(lines.sizes), np.int8)
    for doc_label, (start, end) in zip(
        doc_labels, pairwise(lines.offsets), strict=True
    ):
        if doc_label == 0:
            longest_first = start + np.argsort(-lines.sizes[start:end], kind="stable")
            cum_bytes = sizes_to_offsets(lines.sizes[longest_first])
            labels[longest_first] = np.where(
                cum_bytes[:-1] < _LOW_QUALITY_FRACTION * cum_bytes[-1], 0, UNKNOWN
            )
    return labels
