"""Detect verbatim and edited copies of benchmark items in training text using rare n-gram seeds and local alignment.

The corpus is scanned twice and never shuffled. The first pass counts word frequencies, excluding words that may be
copied from an item, to estimate how unlikely each benchmark n-gram is to occur by chance. Rare n-grams become seeds, as
does the rarest in each window of an item. The second pass uses a Bloom filter to extract passages that may contain a
seed. Passages are joined to items on their seeds, and each candidate pair is scored with Smith-Waterman alignment.
Items with identical words are deduplicated before seeding, and each is aligned only against the words within its own
maximum alignment span of a seed.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablehaul.llm.support.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    rolling_reduce,
    spans_to_positions,
)
from tablehaul.llm.support.steps import (
    checkpoint,
    checkpoint_result,
    sanitize_utf8,
    with_struct_fields,
    with_text_columns,
)
from tablehaul.llm.support.texts import Texts, Words, iter_chunks
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.scale.skew import lookup_join

# Per-word alignment scores: match reward, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# An alignment with a positive score spans at most this multiple of its item's word count.
_MAX_SPAN_FACTOR = 1 + MATCH // GAP

# These bound all data collected to the driver: word-count hash buckets and 64-bit Bloom filter cells.
_WORD_COUNTERS, _FILTER_CELLS = 1 << 18, 1 << 22

_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_PASSAGE_WORDS = 256
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting seeds and classifying alignments as leaks.

    A seed is an item n-gram of ``seed_words`` words with a surprisal of at least ``seed_bits``, based on corpus word
    frequencies and the number of distinct items containing it. Copies of an item do not lower its surprisal.

    Regardless of surprisal, an item with at least ``seed_words`` words is also seeded with its ``least_seeds`` rarest
    n-grams, up to that many non-overlapping n-grams, and the rarest n-gram in every window long enough to be a leak.
    Verbatim leaks are therefore always detected, and edited leaks are detected if any seed remains intact.

    An alignment is a leak if its score reaches both the fraction ``share`` of a verbatim copy's score and the score of
    ``least_words`` matching words, or if it reaches the score of ``sure_words`` matching words. Items shorter than
    ``least_words`` must match verbatim.
    """

    seed_words: int = 3
    seed_bits: float = 28.0
    least_seeds: int = 3
    share: float = 0.5
    least_words: int = 8
    sure_words: int = 13

    def least_score(self, item_length: Column) -> Column:
        required_words = F.greatest(
            self.share * item_length, F.least(item_length, F.lit(self.least_words))
        )
        return MATCH * F.least(required_words, F.lit(self.sure_words))


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best alignment for each (``doc_id``, ``item_id``) pair where the document leaks the item's ``text``.

    Each row has the ``score``, the ``similarity`` (the score as a fraction of a verbatim copy's), and the document's
    word span from ``start_word`` (inclusive) to ``end_word`` (exclusive). Null texts and texts shorter than a seed
    never match. Rows with the same ID, including null, are treated as one. Other columns are ignored.
    """
    items = _assign_item_numbers(items)
    leaks = _find_best_matches(docs, items, rule).join(
        items.select("item_no", "item_id").distinct(), "item_no"
    )
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(F.max("leak").alias("leak"))
        .select("doc_id", "item_id", "leak.*")
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, a ``contaminated`` flag and the leaked item count ``n_items``.

    ``item_id`` and ``similarity`` describe the best match, with ties broken by the highest ID; they are null and zero
    for clean documents. Items with the same ID and words count once, and documents with the same ID share results.
    """
    items = _assign_item_numbers(items)
    grouped_ids = items.select("item_no", "item_id").distinct().groupBy("item_no")
    item_counts = grouped_ids.agg(
        F.count("*").alias("copies"), F.max("item_id").alias("item_id")
    )
    leaks = lookup_join(
        _find_best_matches(docs, items, rule), item_counts, ["item_no"], "inner"
    )
    best_match = F.max(F.struct("leak.similarity", "item_id")).alias("closest")
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking")).agg(
        F.sum("copies").alias("n"), best_match
    )
    joined = docs.select("doc_id").join(
        leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking")), "left"
    )
    return joined.select(
        "doc_id",
        F.isnotnull("n").alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "closest.item_id",
        F.coalesce("closest.similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose own ``text`` leaks an item, leaving the rest unchanged. IDs may be null or duplicated."""
    join_key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text"))
    leaks = _find_best_matches(
        docs.select(join_key.alias("doc_id"), "text"), _assign_item_numbers(items), rule
    )
    return docs.join(leaks, join_key == leaks["doc_id"], "left_anti")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in the passage.

    Each cell packs its score into the high bits and its alignment start into the low bits. The gap penalty is linear,
    so a cumulative maximum computes a whole row at once, and only one row is kept in memory.
    """
    score_scale = 1 << 32
    col_indices = np.arange(len(passage) + 1)
    gap_costs = GAP * score_scale * col_indices
    row = col_indices
    best = col_indices.copy()
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, -MISMATCH * score_scale
        )
        row = np.maximum(row - GAP * score_scale, col_indices)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // score_scale))
    return *divmod(int(best[end]), score_scale), end


def _assign_item_numbers(items: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its word hashes as ``item`` and an ``item_no`` shared by items with equal words."""
    items = with_text_columns(
        items.select("item_id", "text"), _hash_item_words, "item array<bigint>"
    )
    return checkpoint(
        items.select("item_id", "item", F.xxhash64("item").alias("item_no"))
    )


def _find_best_matches(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the highest-scoring ``leak`` for each (``doc_id``, ``item_no``) pair."""

    def compute_best_alignments() -> DataFrame:
        sanitized_docs = repartition_small_input(
            docs.select("doc_id", sanitize_utf8().alias("text"))
        )
        candidates = _find_candidate_pairs(
            sanitized_docs, checkpoint(items.select("item_no", "item").distinct()), rule
        )
        align_udf = F.arrow_udf(
            _align_batch, "score bigint, start bigint, end bigint"
        ).asNondeterministic()
        aligned = with_struct_fields(candidates, align_udf("item", "passage"))
        leak = F.struct(
            "score",
            (F.col("score") / (MATCH * F.size("item"))).alias("similarity"),
            (F.col("first_word") + F.col("start")).alias("start_word"),
            (F.col("first_word") + F.col("end")).alias("end_word"),
        )
        leaks = aligned.filter(F.col("score") >= rule.least_score(F.size("item")))
        return leaks.groupBy("doc_id", "item_no").agg(F.max(leak).alias("leak"))

    return checkpoint_result(docs.sparkSession, compute_best_alignments)


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Pair each ``item`` with a ``passage`` per cluster of seed hits, trimmed to the span an alignment could cover."""
    seeds = checkpoint(
        _select_seeds(
            items, _compute_word_surprisal(docs, items, rule.seed_words), rule
        )
    )
    margin = _MAX_SPAN_FACTOR * (items.agg(F.max(F.size("item"))).first()[0] or 0)
    passages = _extract_candidate_passages(
        docs, _build_bloom_filter(seeds), rule.seed_words, margin
    )
    passages = checkpoint(
        passages.withColumn("passage_no", F.monotonically_increasing_id())
    )

    hits = lookup_join(
        passages.select("passage_no", F.inline("seeds")), seeds, ["seed"], "inner"
    )
    cluster = F.expr(f"place DIV greatest(reach, {_PASSAGE_WORDS})").alias("cluster")
    spans = hits.groupBy("passage_no", "item_no", cluster).agg(
        F.greatest(F.min(F.col("place") - F.col("reach")), F.lit(0)).alias("skipped"),
        F.max(F.col("place") + F.col("reach")).alias("until"),
    )
    trimmed_passages = spans.join(passages.drop("seeds"), "passage_no").select(
        "doc_id",
        "item_no",
        (F.col("first_word") + F.col("skipped")).alias("first_word"),
        F.slice(
            "passage", F.col("skipped") + 1, F.col("until") - F.col("skipped")
        ).alias("passage"),
    )
    return lookup_join(trimmed_passages, items, ["item_no"], "inner")


def _align_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
    pairs = zip(items, passages, strict=True)
    alignments = [
        smith_waterman(item.values.to_numpy(), passage.values.to_numpy())
        for item, passage in pairs
    ]
    return pa.array(
        alignments,
        pa.struct([(name, pa.int64()) for name in ("score", "start", "end")]),
    )


def _tokenize(column: pa.Array) -> Words:
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = _IS_WORD_BYTE.take(texts.data)
    # Non-ASCII delimiters: the symbols U+0080 to U+00BF and the punctuation ranges starting at U+2000 and U+3000.
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_positions = np.flatnonzero(data | 1 == 0xE3)
    punct_starts = lead_positions[data[lead_positions + 1] == 0x80]
    word_mask[spans_to_positions(symbol_starts, symbol_starts + 2)] = word_mask[
        spans_to_positions(punct_starts, punct_starts + 3)
    ] = False
    return texts.words(word_mask)


def _hash_item_words(column: pa.Array) -> dict:
    words = _tokenize(column)
    return {"item": to_list_array(words.offsets, words.hashes.view(np.int64))}


def _compute_word_surprisal(
    docs: DataFrame, items: DataFrame, ngram_size: int
) -> np.ndarray:
    """Compute the corpus surprisal, in bits, of each word hash bucket used by the items.

    Words inside an item n-gram count only toward the total; otherwise, frequently leaked items would lose seeds.
    """
    bloom_filter = _build_bloom_filter(
        checkpoint(
            _score_ngrams(
                items, np.zeros(_WORD_COUNTERS, np.float16), ngram_size
            ).select("seed")
        )
    )
    buckets = (
        items.select(F.explode("item").alias("word"))
        .select(F.pmod("word", _WORD_COUNTERS))
        .distinct()
    )
    used_buckets = buckets.toArrow().column(0).to_numpy()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_COUNTERS, np.int64)
        total = 0
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                words = _tokenize(texts)
                _, hits = _probe_bloom_filter(words, bloom_filter, ngram_size)
                unmatched_hashes = np.delete(
                    words.hashes, spans_to_positions(hits, hits + ngram_size)
                )
                counts += np.bincount(
                    unmatched_hashes.view(np.int64) % _WORD_COUNTERS,
                    minlength=_WORD_COUNTERS,
                )
                total += len(words.hashes)
        yield pa.record_batch(
            {
                "counter": np.append(used_buckets, -1),
                "words": np.append(counts[used_buckets], total),
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "counter bigint, words bigint"
    )
    bucket_totals = (
        partial_counts.groupBy("counter").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.ones(_WORD_COUNTERS + 1)
    counts[bucket_totals["counter"].to_numpy()] += bucket_totals["words"].to_numpy()
    return np.log2((counts[-1] + len(used_buckets)) / counts[:-1]).astype(np.float16)


def _score_ngrams(
    items: DataFrame, surprisal: np.ndarray, ngram_size: int
) -> DataFrame:
    """Return every item n-gram as a candidate ``seed``, with its position (``place``) and surprisal (``bits``)."""

    def generate_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["item"].flatten().to_numpy()
            sizes = batch["item"].value_lengths().to_numpy()
            offsets = sizes_to_offsets(sizes)
            ngram_counts = np.maximum(sizes - ngram_size + 1, 0)
            starts = spans_to_positions(offsets[:-1], offsets[:-1] + ngram_counts)
            yield pa.record_batch(
                {
                    "item_no": np.repeat(batch["item_no"].to_numpy(), ngram_counts),
                    "size": np.repeat(sizes, ngram_counts),
                    "place": starts - np.repeat(offsets[:-1], ngram_counts),
                    "seed": rolling_reduce(words.view(np.uint64), ngram_size)[
                        starts
                    ].view(np.int64),
                    "bits": surprisal[
                        words[starts[:, None] + np.arange(ngram_size)] % _WORD_COUNTERS
                    ].sum(1, dtype=float),
                }
            )

    schema = "item_no bigint, size int, place bigint, seed bigint, bits double"
    return items.select("item_no", "item").mapInArrow(generate_ngrams, schema)


def _select_seeds(items: DataFrame, surprisal: np.ndarray, rule: LeakRule) -> DataFrame:
    ngram_size = rule.seed_words
    position = F.col("place")
    item_length = F.col("size")
    ngrams = _score_ngrams(items, surprisal, ngram_size)
    item_counts = ngrams.groupBy("seed").agg(
        F.count_distinct("item_no").alias("holders")
    )
    ngrams = lookup_join(ngrams, item_counts, ["seed"], "inner").withColumn(
        "bits", F.col("bits") - F.log2("holders")
    )

    item_window = Window.partitionBy("item_no")
    rarest = F.max_by("seed", F.struct("bits", "seed"))
    rank = F.dense_rank().over(item_window.orderBy(F.desc("bits"), "seed"))
    rare_seed = F.when(
        (F.col("bits") >= rule.seed_bits) | (rank <= rule.least_seeds), F.col("seed")
    )

    window_size = max(min(rule.least_words, rule.sure_words), ngram_size)
    window_seed = F.when(
        position + window_size <= item_length,
        rarest.over(
            item_window.orderBy("place").rowsBetween(0, window_size - ngram_size)
        ),
    )

    # Seeds in different parts of an item do not overlap, so a single edit invalidates at most one of them.
    num_parts = F.least(
        F.floor(item_length / ngram_size), F.lit(max(rule.least_seeds, 1))
    )
    first_part, last_part = (
        F.floor(word_index * num_parts / item_length)
        for word_index in (position, position + ngram_size - 1)
    )
    ngrams = ngrams.withColumn("part", F.when(first_part == last_part, first_part))
    part_seed = F.when(
        F.isnotnull("part"), rarest.over(Window.partitionBy("item_no", "part"))
    )

    selected = ngrams.withColumn(
        "seeds", F.array_compact(F.array(rare_seed, window_seed, part_seed))
    )
    return selected.select(
        F.explode("seeds").alias("seed"),
        "item_no",
        (_MAX_SPAN_FACTOR * item_length).alias("reach"),
    ).distinct()


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter where each seed sets four bits in one cell. Saturation only adds false positives."""
    bloom_filter = np.zeros(
        min(1 << (4 * seeds.count()).bit_length(), _FILTER_CELLS), np.int64
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    populated_cells = (
        seeds.groupBy(F.pmod("seed", len(bloom_filter)).alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bloom_filter[populated_cells["cell"].to_numpy()] = populated_cells[
        "bits"
    ].to_numpy()
    return bloom_filter


def _probe_bloom_filter(
    words: Words, bloom_filter: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and the positions of those that pass the Bloom filter."""
    ngrams = rolling_reduce(words.hashes, ngram_size).view(np.int64)
    cells = bloom_filter[ngrams & len(bloom_filter) - 1]
    hits = np.flatnonzero((cells != 0) & words.window_mask(ngram_size)[: len(ngrams)])
    for shift in _BLOOM_FILTER_SHIFTS:
        hits = hits[cells[hits] >> (ngrams[hits] >> shift & 63) & 1 == 1]
    return ngrams, hits


def _extract_candidate_passages(
    docs: DataFrame, bloom_filter: np.ndarray, ngram_size: int, margin: int
) -> DataFrame:
    """Extract each document window in which a seed may start, with ``margin`` words of context on either side.

    Windows are at least as long as the margin, so a word appears in at most three passages regardless of item length.
    """
    window_size = max(_PASSAGE_WORDS, margin)

    def extract_from_chunk(doc_ids: pa.Array, words: Words) -> pa.RecordBatch:
        ngrams, hits = _probe_bloom_filter(words, bloom_filter, ngram_size)
        doc_indices = np.searchsorted(words.offsets, hits, "right") - 1
        window_starts = hits - (hits - words.offsets[doc_indices]) % window_size
        first_hits = np.flatnonzero(run_start_mask(window_starts))
        doc_indices = doc_indices[first_hits]
        window_starts = window_starts[first_hits]
        starts = np.maximum(window_starts - margin, words.offsets[doc_indices])
        ends = np.minimum(
            window_starts + window_size + margin, words.offsets[doc_indices + 1]
        )
        offsets = np.append(first_hits, len(hits))
        positions = (hits - np.repeat(starts, np.diff(offsets))).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "first_word": starts - words.offsets[doc_indices],
                "passage": to_list_array(
                    sizes_to_offsets(ends - starts),
                    words.hashes[spans_to_positions(starts, ends)].view(np.int64),
                ),
                "seeds": to_list_array(
                    offsets,
                    pa.StructArray.from_arrays(
                        [ngrams[hits], positions], ["seed", "place"]
                    ),
                ),
            }
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"]):
                yield extract_from_chunk(batch.column(0)[row_offset:], _tokenize(texts))
                row_offset += len(texts)

    passage_ddl = "first_word bigint, passage array<bigint>, seeds array<struct<seed: bigint, place: int>>"
    return docs.mapInArrow(
        extract_passages, StructType([docs.schema[0], *StructType.fromDDL(passage_ddl)])
    )
