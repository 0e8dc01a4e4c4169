"""Exact substring deduplication at the byte level, using a bucketed suffix array.

Suffixes are bucketed by the anchor (minimizer) of their first ``length`` bytes, so suffixes that share that prefix land
in the same bucket and are adjacent after sorting. A suffix with a unique anchor cannot have a match and is never
shuffled. The rest are shuffled as text fragments, each covering consecutive suffixes with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.llm.suffix_sorting import sort_suffixes
from tablehaul.llm.support.anchors import AnchorRuns, find_anchor_runs
from tablehaul.llm.support.arrays import (
    run_start_mask,
    to_list_array,
    spans_to_mask,
    merge_spans,
    sizes_to_offsets,
    spans_to_positions,
    mask_to_spans,
)
from tablehaul.llm.support.blocks import BLOCK_BYTES, Block, Blocks
from tablehaul.llm.support.tallies import KeyAggregator
from tablehaul.llm.support.texts import LANE_BYTES, Texts, to_byte_buffer, lane_view

# To avoid skew, suffixes whose anchor occurs more often than this are bucketed individually by their prefix hash.
HOT_ANCHOR_THRESHOLD = 4096

# Approximate corpus bytes per bucket, before suffixes with unique anchors are filtered out.
_BUCKET_BYTES = 700_000

_RESULT_SCHEMA = "kept_bytes binary, n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, even within one document.

    All occurrences are removed, including the first. Returns ``docs`` with these columns added or overwritten:
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans as byte offsets), ``kept_bytes``, and ``text`` (the
    characters with all their bytes intact). ``crowded_anchor`` and ``block_bytes`` only affect partitioning.

    Null text stays null and counts as zero bytes. Text shorter than ``length`` is unchanged. Each row is a separate
    document regardless of ``doc_id``, so two duplicate rows both have their text removed.
    """
    if length < LANE_BYTES:
        raise InvalidRequest(f"repeats have at least {LANE_BYTES} bytes")
    blocks = Blocks(docs, block_bytes)
    passes = _SuffixPasses(length, crowded_anchor, KeyAggregator.of_repeats(blocks))
    repeated_anchors = passes.anchor_counts.notes(blocks, passes.anchors)
    schema = "key bigint, piece binary, crowded boolean, block int, start bigint"
    fragments = _deduplicate_pieces(
        blocks.apply(passes.pieces, schema, repeated_anchors).withColumn(
            "copies", F.lit(1)
        )
    )
    rebalanced = fragments.filter("NOT crowded").unionByName(
        _deduplicate_pieces(
            _build_singleton_suffixes(fragments.filter("crowded"), length)
        )
    )
    num_buckets = max(blocks.count, blocks.size // _BUCKET_BYTES)
    bucketed = rebalanced.withColumn("bucket", F.pmod("key", num_buckets)).groupBy(
        "bucket"
    )
    unmatched = bucketed.applyInArrow(
        lambda rows: passes.unmatched(rows), "block int, start bigint, end bigint"
    )
    # Unmatched spans and anchor counts share one side input and are distinguished by which columns are null.
    side_input = unmatched.unionByName(repeated_anchors, allowMissingColumns=True)
    return blocks.rewrite(passes.without_repeats, _RESULT_SCHEMA, side_input)


def _deduplicate_pieces(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments so that each is sorted once. The location only matters for fragments that occur once."""
    location_aggs = [F.min(name).alias(name) for name in ("crowded", "block", "start")]
    return fragments.groupBy("key", "piece").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _build_singleton_suffixes(fragments: DataFrame, length: int) -> DataFrame:
    prefix = F.substring("piece", F.col("skipped") + 1, length)
    exploded = fragments.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), F.length("piece") - length))
    )
    return exploded.withColumns(
        {
            "key": F.xxhash64(prefix),
            "piece": prefix,
            "start": F.col("start") + F.col("skipped"),
        }
    )


@dataclass(frozen=True)
class _SuffixPasses:
    """Per-block and per-bucket passes. A suffix is identified by its block and its starting byte offset."""

    length: int
    crowded_anchor: int
    anchor_counts: KeyAggregator

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        _, hashes = self._anchored(block.texts)
        return hashes, np.ones(len(hashes), np.int64)

    def pieces(self, block: Block) -> dict:
        runs, hashes = self._anchored(block.texts)
        # Periodic text selects the same anchor repeatedly. Merge these runs into fragments of bounded size.
        is_start = run_start_mask(hashes) | (runs.starts != np.roll(runs.ends, 1))
        is_start |= run_start_mask(
            (runs.starts - np.maximum.accumulate(np.where(is_start, runs.starts, 0)))
            // self.length
        )
        starts = runs.starts[is_start]
        ends = runs.ends[np.roll(is_start, -1)]
        hashes = hashes[is_start]
        counts = self.anchor_counts.totals(block.notes, hashes)
        is_candidate = counts > 0
        data = block.texts.data.tobytes()
        spans = zip(
            starts[is_candidate].tolist(),
            (ends[is_candidate] + self.length - 1).tolist(),
            strict=True,
        )
        return {
            "key": hashes[is_candidate].view(np.int64),
            "piece": pa.array([data[start:end] for start, end in spans], pa.binary()),
            "crowded": counts[is_candidate] > self.crowded_anchor,
            "block": np.full(is_candidate.sum(), block.number),
            "start": starts[is_candidate],
        }

    def unmatched(self, fragments: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and return the spans of those with no matching neighbour or duplicate fragment."""
        fragments = fragments.sort_by("key")
        data, offsets = to_byte_buffer(fragments["piece"])
        run_starts = offsets[:-1]
        run_ends = offsets[1:] - self.length + 1
        group_offsets = sizes_to_offsets(run_ends - run_starts)[
            np.append(run_start_mask(fragments["key"].to_numpy()), True)
        ]
        order, tied = sort_suffixes(
            data, spans_to_positions(run_starts, run_ends), group_offsets, self.length
        )

        occurs_once = fragments["copies"].to_numpy() == 1
        is_unique = spans_to_mask(
            run_starts[occurs_once], run_ends[occurs_once], len(data)
        )
        is_unique[order[tied | np.roll(tied, -1)]] = False
        starts, ends = mask_to_spans(is_unique)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = fragments["start"].to_numpy()[row_indices] - offsets[row_indices]
        return pa.table(
            {
                "block": fragments["block"].take(row_indices),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    def without_repeats(self, block: Block) -> dict:
        texts, size = block.texts, len(block.texts.data)
        unmatched = block.notes.select(["start", "end"]).drop_null()
        runs, hashes = self._anchored(texts)
        is_candidate = (
            self.anchor_counts.totals(
                block.notes.drop_columns(["start", "end"]).drop_null(), hashes
            )
            > 0
        )
        is_repeated = spans_to_mask(
            runs.starts[is_candidate], runs.ends[is_candidate], size
        )
        is_repeated &= ~spans_to_mask(
            unmatched["start"].to_numpy(), unmatched["end"].to_numpy(), size
        )
        starts, ends = mask_to_spans(is_repeated)
        starts, ends = merge_spans(starts, ends + self.length - 1)

        doc_indices = np.searchsorted(texts.starts, starts, "right") - 1
        doc_starts = texts.starts[doc_indices]
        num_docs = len(texts.starts)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return {
            "text": block.texts_without(
                spans_to_mask(
                    *_align_to_utf8_boundaries(texts.data, starts, ends), size
                )
            ),
            "kept_bytes": texts.without(spans_to_mask(starts, ends, size)),
            "n_bytes": texts.ends - texts.starts,
            "n_removed": np.bincount(doc_indices, ends - starts, num_docs).astype(
                np.int64
            ),
            "removed_spans": to_list_array(
                sizes_to_offsets(np.bincount(doc_indices, minlength=num_docs)), spans
            ),
        }

    def _anchored(self, texts: Texts) -> tuple[AnchorRuns, np.ndarray]:
        anchor_bytes = LANE_BYTES * max(1, self.length // (3 * LANE_BYTES))
        is_window = spans_to_mask(
            texts.starts, texts.ends - self.length + 1, len(texts.data)
        )
        runs = find_anchor_runs(
            lane_view(texts.data), is_window, self.length - anchor_bytes + 1
        )
        return runs, texts.hashes(runs.anchors, runs.anchors + anchor_bytes)


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, crossing up to three continuation bytes on each side."""
    for _ in range(3):
        starts = np.maximum(starts - (data[starts] >> 6 == 2), 0)
        ends = ends + (data[ends] >> 6 == 2)
    return starts, ends
