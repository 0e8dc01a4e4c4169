"""Passage deduplication using a compacted De Bruijn graph of the corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so each document is a walk. A node is
a junction unless all walks through it share one incoming and one outgoing edge. Joining the junctions back to the
walks splits them into maximal non-branching paths (unitigs) without iterating. Each edge belongs to exactly one such
path, and a walk that traverses the edge traverses the whole path. A window therefore has an earlier occurrence if and
only if its path does, so a passage of any length needs just one comparison.

Rolling hashes only determine where walks are split. Paths are compared by the SHA-256 of their words in the source.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.llm.support.anchors import AnchorRuns, find_anchor_runs
from tablehaul.llm.support.arrays import (
    spans_to_mask,
    sizes_to_offsets,
    rolling_reduce,
    owners,
    pair_hashes,
    spans_to_positions,
    mask_to_spans,
)
from tablehaul.llm.support.blocks import BLOCK_BYTES, Block, Blocks
from tablehaul.llm.support.tallies import KeyAggregator
from tablehaul.llm.support.texts import SPACE, Texts, Words


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by position in the document. Returns ``docs`` with the deduplicated ``text``, plus ``n_words`` and ``n_removed``,
    which overwrite columns of the same name. Removing a word also removes its trailing whitespace.

    Null text stays null and counts as zero words. Text shorter than the window is unchanged. Each row is a separate
    document, so one of two duplicate rows has its text removed. Null ids sort last, and ties on id are broken
    deterministically.
    """
    if window < 2:
        raise InvalidRequest("a window has at least two words")
    blocks = Blocks(docs, block_bytes)
    graph = _GraphPasses(
        window, KeyAggregator.of_repeats(blocks), KeyAggregator.of_disagreements(blocks)
    )
    repeated_anchors = graph.anchor_counts.notes(blocks, graph.anchors)
    junctions = graph.node_contexts.notes(blocks, graph.node_visits, repeated_anchors)
    id_type = docs.select("doc_id").dtypes[0][1]
    paths = blocks.apply(
        graph.paths,
        f"digest binary, doc_id {id_type}, block int, start int, end int",
        junctions,
    )
    earliest = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "block", "start", "end")
    ).alias("source")
    first_occurrences = (
        paths.groupBy("digest")
        .agg(earliest)
        .select("source.block", "source.start", "source.end")
    )
    return blocks.rewrite(
        graph.without_later_walks, "n_words bigint, n_removed bigint", first_occurrences
    )


@dataclass(frozen=True)
class _GraphPasses:
    """Per-block passes. Edges and nodes are identified by the index of their first word in the block."""

    window: int
    anchor_counts: KeyAggregator
    node_contexts: KeyAggregator

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        _, hashes = self._anchored_nodes(block.texts.words())
        return hashes, np.ones(len(hashes), np.int64)

    def node_visits(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each potentially repeated node and a hash of its previous and next words."""
        words = block.texts.words()
        runs, hashes = self._anchored_nodes(words)
        is_candidate = self.anchor_counts.totals(block.notes, hashes) > 0
        nodes = spans_to_positions(runs.starts[is_candidate], runs.ends[is_candidate])
        is_edge = words.window_mask(self.window)
        prev_hashes = np.where(is_edge[nodes - 1], words.hashes[nodes - 1], 0)
        next_hashes = np.where(
            is_edge[nodes], words.hashes.take(nodes + self.window - 1, mode="clip"), 0
        )
        return rolling_reduce(words.hashes, self.window - 1)[nodes], pair_hashes(
            prev_hashes, next_hashes
        ).view(np.int64)

    def paths(self, block: Block) -> dict:
        """Split walks at junctions and return each path's edge span and the digest of its words."""
        words = block.texts.words()
        edges = np.flatnonzero(words.window_mask(self.window))
        source_hashes = rolling_reduce(words.hashes, self.window - 1)[edges]
        starts_at_junction = self.node_contexts.totals(block.notes, source_hashes) != 0
        path_offsets = np.flatnonzero(
            starts_at_junction | (np.diff(edges, prepend=-2) > 1)
        )
        starts = edges[path_offsets]
        ends = starts + np.diff(path_offsets, append=len(edges))
        return {
            "digest": _hash_word_spans(
                block.texts, words, starts, ends + self.window - 1
            ),
            "doc_id": block.rows["doc_id"].take(
                np.searchsorted(words.offsets, starts, "right") - 1
            ),
            "block": np.full(len(starts), block.number),
            "start": starts,
            "end": ends,
        }

    def without_later_walks(self, block: Block) -> dict:
        texts, words = block.texts, block.texts.words()
        num_words = len(words.hashes)
        doc_indices = owners(words.offsets)
        is_first = spans_to_mask(block.noted("start"), block.noted("end"), num_words)
        starts, ends = mask_to_spans(words.window_mask(self.window) & ~is_first)
        ends = ends + self.window - 1
        byte_ends = np.minimum(
            np.append(words.starts, len(texts.data))[ends],
            texts.ends[doc_indices[starts]],
        )
        return {
            "text": block.texts_without(
                spans_to_mask(words.starts[starts], byte_ends, len(texts.data))
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": np.bincount(
                doc_indices[spans_to_mask(starts, ends, num_words)],
                minlength=len(texts.starts),
            ),
        }

    def _anchored_nodes(self, words: Words) -> tuple[AnchorRuns, np.ndarray]:
        anchor_words = max(1, 2 * self.window // 5)
        hashes = rolling_reduce(words.hashes, anchor_words)
        runs = find_anchor_runs(
            hashes, words.window_mask(self.window - 1), self.window - anchor_words
        )
        return runs, hashes[runs.anchors]


def _hash_word_spans(
    texts: Texts, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the SHA-256 of each word span, with whitespace normalized to a single space after each word."""
    data = texts.data.copy()
    keep_mask = texts.word_mask()
    data[words.ends], keep_mask[words.ends] = SPACE, True
    normalized = memoryview(data[keep_mask])
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist(), strict=True)
    return pa.array(
        [hashlib.sha256(normalized[start:end]).digest() for start, end in spans],
        pa.binary(),
    )
