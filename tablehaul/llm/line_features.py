"""Per-line features for the quality classifier: hashed words, plus shape and repetition of a line and its neighbours."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablehaul.llm.chain_crf import NUM_HASH_BUCKETS, Features
from tablehaul.llm.support.arrays import run_start_mask, rolling_reduce, owners
from tablehaul.llm.support.texts import LINE_FEED, Texts, Words

# Character classes by byte value. Unlisted ASCII bytes are symbols, and non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:'\"()-",
    "!",
    string.whitespace,
)
_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SPACE, _SYMBOL = range(8)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_SMALL] * 128,
    np.uint8,
)

_NUM_LINE_FEATURES = 22
NUM_DENSE_FEATURES = 3 * _NUM_LINE_FEATURES


@dataclass(frozen=True)
class Lines:
    """Features of the non-blank lines in a batch of documents.

    ``own`` holds each line's dense features, ``sizes`` its length in bytes, and ``offsets`` each document's line range.
    ``slots`` holds the distinct hash buckets of each line's words, and ``slot_offsets`` each line's range in ``slots``.
    """

    own: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    slot_offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Lines:
        texts = Texts.of(column)
        words = texts.words()
        line_break_offsets = np.searchsorted(
            words.starts, np.flatnonzero(texts.data == LINE_FEED)
        )
        line_offsets = np.append(0, line_break_offsets)
        line_offsets = line_offsets[run_start_mask(line_offsets)]
        doc_offsets = np.searchsorted(line_offsets, words.offsets)
        keys = np.sort(
            owners(line_offsets) * NUM_HASH_BUCKETS
            + words.hashes.view(np.int64) % NUM_HASH_BUCKETS
        )
        keys = keys[run_start_mask(keys)]
        word_sets = (keys % NUM_HASH_BUCKETS).astype(np.int16), np.searchsorted(
            keys, np.arange(len(line_offsets)) * NUM_HASH_BUCKETS
        )
        if len(line_offsets) == 1:
            return Lines(
                np.empty((0, _NUM_LINE_FEATURES), np.float32),
                np.empty(0, np.int64),
                doc_offsets,
                *word_sets,
            )

        line_sizes = words.ends[line_offsets[1:] - 1] - words.starts[line_offsets[:-1]]
        doc_idx = owners(doc_offsets)
        features = [
            np.ones(len(line_sizes)),
            line_sizes / np.bincount(doc_idx, line_sizes)[doc_idx],
            *_compute_shape_features(texts, words, line_offsets, line_sizes),
            *_compute_repetition_features(words, line_offsets, doc_idx),
        ]
        return Lines(
            np.column_stack(features).astype(np.float32),
            line_sizes,
            doc_offsets,
            *word_sets,
        )

    def features(self, start: int, count: int) -> Features:
        """Return hashed words and dense features for a range of lines.

        Each line's dense features include those of the previous and next line in the same document.
        """
        line_idx = np.arange(start, min(start + count, len(self.sizes)))
        slot_offsets = self.slot_offsets[start : start + count + 1]
        doc_idx = np.searchsorted(self.offsets, line_idx, "right") - 1
        prev_features = (
            self.own[line_idx - 1] * (line_idx > self.offsets[doc_idx])[:, None]
        )
        next_features = (
            self.own.take(line_idx + 1, axis=0, mode="clip")
            * (line_idx + 1 < self.offsets[doc_idx + 1])[:, None]
        )
        slots = self.slots[slot_offsets[0] : slot_offsets[-1]]
        return Features(
            np.hstack([self.own[line_idx], prev_features, next_features]),
            slots,
            np.diff(slot_offsets),
        )


def _compute_shape_features(
    texts: Texts, words: Words, line_offsets: np.ndarray, line_sizes: np.ndarray
) -> list[np.ndarray]:
    char_classes = _CHAR_CLASS_BY_BYTE.take(texts.data)
    line_starts = line_offsets[:-1]
    word_counts = np.diff(line_offsets)
    word_lengths = words.ends - words.starts
    start_classes = char_classes[words.starts]
    end_classes = char_classes[words.ends - 1]

    def mean_over_bytes(mask: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(mask, words.starts[line_starts], dtype=np.int32)
            / line_sizes
        )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_starts, dtype=np.int64) / word_counts

    return [
        np.log1p(word_counts) / 5,
        1 / word_counts,
        np.log1p(mean_over_words(word_lengths)) / 2,
        mean_over_words(word_lengths <= 3),
        mean_over_words(start_classes == _CAPITAL),
        mean_over_words(start_classes == _SYMBOL),
        mean_over_words(end_classes == _SYMBOL),
        mean_over_words(end_classes == _EXCLAMATION),
        *(
            mean_over_bytes(char_classes == class_id)
            for class_id in (_CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL)
        ),
        mean_over_bytes(texts.data > 127),
        start_classes[line_starts] == _CAPITAL,
        end_classes[line_offsets[1:] - 1] == _STOP,
    ]


def _compute_repetition_features(
    words: Words, line_offsets: np.ndarray, doc_idx: np.ndarray
) -> list[np.ndarray]:
    line_idx = owners(line_offsets)
    word_counts = np.diff(line_offsets)

    def count_duplicates(
        hashes: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        keys = np.sort(group_ids.astype(np.uint64) << 32 | hashes >> 32)
        return np.bincount(
            (keys[~run_start_mask(keys)] >> 32).astype(np.int64), minlength=num_groups
        )

    adjacent_repeat_lines = line_idx[
        ~run_start_mask(words.hashes) & ~run_start_mask(line_idx)
    ]
    trigram_starts = np.flatnonzero(line_idx[2:] == line_idx[:-2])
    trigrams = rolling_reduce(words.hashes, 3)[trigram_starts]
    trigram_lines = line_idx[trigram_starts]
    doc_word_counts = np.diff(words.offsets)
    return [
        np.bincount(adjacent_repeat_lines, minlength=len(word_counts))
        / (word_counts + 2),
        count_duplicates(words.hashes, line_idx, len(word_counts)) / (word_counts + 2),
        count_duplicates(trigrams, trigram_lines, len(word_counts)) / word_counts,
        count_duplicates(trigrams, doc_idx[trigram_lines], len(doc_word_counts))[
            doc_idx
        ]
        / doc_word_counts[doc_idx],
    ]
