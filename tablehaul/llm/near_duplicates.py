"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, two similar sets must share a token in their prefixes. The first ordering is by
document frequency, and its prefixes generate the candidate pairs. The others are seeded permutations. A candidate is
verified only if its prefixes overlap under every ordering (Rong et al., "Efficient and scalable processing of string
similarity join", 2013).

Shingles unique to one document are counted but never stored, so documents with no potential match are pruned before
the join. Identical sets are deduplicated. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.functions.columns import all_of
from tablehaul.llm.support.arrays import (
    run_start_mask,
    to_list_array,
    mix64,
    sizes_to_offsets,
    rolling_reduce,
)
from tablehaul.llm.support.blocks import BLOCK_BYTES, Block, Blocks
from tablehaul.llm.support.components import connected_components
from tablehaul.llm.support.steps import checkpoint, checkpoint_result
from tablehaul.llm.support.tallies import KeyAggregator
from tablehaul.llm.support.texts import Texts
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import union_all

# Target postings per tile when self-joining on a prefix token. The tile count is capped at the shuffle partition count.
TILE_HOLDERS = 256


@dataclass(frozen=True)
class Similarity:
    """Similarity settings. Two documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text forms a
    single shingle, and null or blank text has none and never matches. ``orders`` is the number of global orderings
    used for filtering and does not affect the result.
    """

    words: int = 5
    percent: int = 75
    orders: int = 3


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each set is first compared with a representative set for each of its prefix tokens, which connects a cluster of near
    duplicates in linear time. All candidate pairs that are still unconnected are then verified, so no match is missed.

    Ids must be integers. Rows with the same id are treated as connected. Rows with a null id never match and get a
    null component. Other columns are ignored.
    """
    return checkpoint_result(
        docs.sparkSession,
        lambda: _find_duplicate_groups(_SetIndex(docs, similarity, block_bytes)),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``doc_id``, a smaller ``other_id`` and their ``jaccard`` similarity.

    Documents with identical sets are represented by the smallest id, and each of the others gets one row pointing to
    it. A group of n near duplicates produces O(n^2) pairs, so prefer `near_duplicate_groups` if you only need groups.
    Rows with a null id are ignored.
    """
    index = _SetIndex(docs, similarity, block_bytes)
    empty_components_df = docs.sparkSession.range(0).select(
        F.col("id").alias("node"), F.col("id").alias("component")
    )
    edges_df = index.verified(index.candidates_across(empty_components_df)).unionByName(
        index.copies()
    )
    return edges_df.select(
        F.col("node").alias("doc_id"), F.col("target").alias("other_id"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group. All rows with a null id are kept."""
    duplicate_ids_df = (
        near_duplicate_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    # The join and the window reuse this shuffle, regardless of the join strategy Spark picks.
    canonical_df = (
        rows_df.filter(F.isnotnull("doc_id"))
        .repartition("doc_id")
        .join(duplicate_ids_df, "doc_id", "left_anti")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated_df = (
        canonical_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return deduplicated_df.union(docs.filter(F.isnull("doc_id")))


class _SetIndex:
    """Checkpointed shingle signatures for all ``documents``, and for the distinct ``sets`` that may have a match."""

    def __init__(self, docs: DataFrame, similarity: Similarity, block_bytes: int):
        if (
            similarity.words < 1
            or similarity.orders < 1
            or not 0 < similarity.percent <= 100
        ):
            raise InvalidRequest(
                f"{similarity} needs at least one word, one order and one percent, and at most 100"
            )
        self._percent = similarity.percent
        blocks = Blocks(
            docs.select(F.col("doc_id").cast("bigint"), "text"), block_bytes
        )
        processor = _ShingleProcessor(similarity, KeyAggregator.of_repeats(blocks))
        self._other_prefixes = processor.other_prefixes
        frequencies = processor.frequencies.notes(blocks, processor.of_each_document)
        self.documents = checkpoint(
            blocks.apply(processor.described, processor.schema, frequencies)
        )
        self._linkable = self.documents.filter(
            F.isnotnull("digest") & F.isnotnull("doc_id")
        )
        signature_aggs = (
            F.first(name).alias(name)
            for name in self.documents.drop("digest", "doc_id").columns
        )
        self.sets = checkpoint(
            self._linkable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *signature_aggs
            )
        )

    def copies(self) -> DataFrame:
        """Return an edge from each duplicate document to the smallest id with an identical shingle set."""
        members_df = self._linkable.select("digest", F.col("doc_id").alias("node"))
        edges_df = lookup_join(
            members_df,
            self.sets.select("digest", F.col("doc_id").alias("target")),
            ["digest"],
            "inner",
        )
        return edges_df.filter("node != target").select(
            "node", "target", F.lit(1.0).alias("jaccard")
        )

    def hub_candidates(self) -> DataFrame:
        """Pair each set with the hub of each of its prefix tokens.

        A token's hub is the set in its posting list whose prefix has the highest mean log document frequency.
        """
        postings_df = self._postings(self.sets, "commonness")
        hub_aggs = [
            F.max_by(name, "commonness").alias(f"other_{name}")
            for name in ("doc_id", "size", "reach")
        ]
        hubs_df = (
            postings_df.groupBy("token")
            .agg(*hub_aggs, F.count("*").alias("holders"))
            .filter("holders > 1")
            .drop("holders")
        )
        return _find_candidate_pairs(
            lookup_join(postings_df.drop("commonness"), hubs_df, ["token"], "inner")
        )

    def candidates_across(self, components_df: DataFrame) -> DataFrame:
        """Return candidate pairs of sets that share a prefix token and belong to different components.

        Pairs within a token's largest component are never generated, which avoids having to filter them out.
        """
        labelled_df = self.sets.join(
            components_df, F.col("doc_id") == F.col("node"), "left"
        )
        postings_df = self._postings(
            labelled_df, F.coalesce("component", "doc_id").alias("component")
        )
        size_bound_aggs = [
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
        ]
        membership_aggs = [
            F.sum("members").alias("holders"),
            F.max_by("component", "members").alias("largest"),
        ]
        token_stats_df = (
            postings_df.withColumnsRenamed(
                {"size": "least_size", "reach": "most_reach"}
            )
            .groupBy("token", "component")
            .agg(F.count("*").alias("members"), *size_bound_aggs)
            .groupBy("token")
            .agg(F.count("*").alias("components"), *membership_aggs, *size_bound_aggs)
            .filter("components > 1")
        )
        eligible_df = lookup_join(
            postings_df, token_stats_df, ["token"], "inner"
        ).filter("reach >= least_size AND size <= most_reach")
        is_outside_largest = (F.col("component") != F.col("largest")).alias("outsider")
        pairs_df = _join_postings_by_tile(
            checkpoint(
                eligible_df.select(*postings_df.columns, "holders", is_outside_largest)
            )
        )
        return _find_candidate_pairs(
            pairs_df.filter("NOT other_outsider OR component < other_component")
        )

    def verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidates that pass the remaining prefix filters and the exact Jaccard check."""
        signature = F.struct("size", "shared", *self._other_prefixes)
        pairs_df = candidates_df.join(
            self.sets.select(F.col("doc_id").alias("node"), signature.alias("a")),
            "node",
        )
        pairs_df = pairs_df.join(
            self.sets.select(F.col("doc_id").alias("target"), signature.alias("b")),
            "target",
        )
        all_prefixes_overlap = all_of(
            F.arrays_overlap(f"a.{name}", f"b.{name}") for name in self._other_prefixes
        )
        intersection_size = F.when(
            all_prefixes_overlap,
            F.size(F.array_intersect("a.shared", "b.shared")).cast("bigint"),
        )
        union_size = F.col("a.size") + F.col("b.size") - intersection_size
        similar_df = pairs_df.filter(
            100 * intersection_size >= self._percent * union_size
        )
        return similar_df.select(
            "node", "target", (intersection_size / union_size).alias("jaccard")
        )

    def _postings(self, sets_df: DataFrame, extra_col: Column | str) -> DataFrame:
        """Build an inverted index with one row per set and prefix token.

        ``reach`` is the positional filter bound: the maximum size of a matching set that shares no earlier token.
        """
        postings_df = sets_df.select(
            "doc_id",
            "size",
            "n_shared",
            extra_col,
            F.posexplode("prefix").alias("place", "token"),
        )
        max_match_size = F.expr(
            f"(n_shared - place) * {100 + self._percent} DIV {self._percent} - size"
        )
        return postings_df.withColumn("reach", max_match_size).drop("n_shared", "place")


def _find_duplicate_groups(index: _SetIndex) -> DataFrame:
    hub_edges_df = checkpoint(
        index.verified(index.hub_candidates()).select("node", "target")
    )
    initial_components_df = connected_components(hub_edges_df)
    edge_dfs = [
        initial_components_df.withColumnRenamed("component", "target"),
        index.verified(index.candidates_across(initial_components_df)),
        index.copies(),
    ]
    components_df = connected_components(
        checkpoint(union_all(edge_dfs).select("node", "target"))
    )
    labelled_df = index.documents.join(
        components_df, F.col("doc_id") == F.col("node"), "left"
    )
    return labelled_df.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def _join_postings_by_tile(postings_df: DataFrame) -> DataFrame:
    """Pair each ``outsider`` posting with all postings for the same token, using a salted join.

    Postings are hashed into tiles, and ``outsider`` rows are replicated to every tile of their token.
    """
    num_partitions = int(
        postings_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tiles = F.least(F.ceil(F.col("holders") / TILE_HOLDERS), F.lit(num_partitions))
    replicated_df = postings_df.filter("outsider").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_df = postings_df.withColumn("tile", F.pmod(F.xxhash64("doc_id"), num_tiles))
    salted_df = salted_df.withColumnsRenamed(
        {name: f"other_{name}" for name in postings_df.columns if name != "token"}
    )
    # A few postings can fan out into many pairs, so don't let Spark choose the partition count from the input size.
    return replicated_df.repartition(num_partitions, "token", "tile").join(
        salted_df, ["token", "tile"]
    )


def _find_candidate_pairs(pairs_df: DataFrame) -> DataFrame:
    candidates_df = pairs_df.filter(
        "doc_id != other_doc_id AND size <= other_reach AND other_size <= reach"
    )
    id_cols = "doc_id", "other_doc_id"
    return candidates_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("target")
    ).distinct()


@dataclass(frozen=True)
class _ShingleProcessor:
    """Processes a block in two passes: count document frequencies, then sort each document's shingles by frequency."""

    similarity: Similarity
    frequencies: KeyAggregator

    @property
    def other_prefixes(self) -> list[str]:
        return [f"prefix_{order}" for order in range(1, self.similarity.orders)]

    @property
    def schema(self) -> str:
        scalar_fields = "doc_id bigint, size bigint, n_shared bigint, digest binary, commonness double"
        prefix_fields = (f"{name} array<int>" for name in self.other_prefixes)
        return ", ".join(
            [
                scalar_fields,
                "shared array<bigint>",
                "prefix array<bigint>",
                *prefix_fields,
            ]
        )

    def of_each_document(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate(self._sets(block.texts))
        return hashes, np.ones(len(hashes), np.int64)

    def described(self, block: Block) -> dict:
        """Return each document's set size, plus its join signature if its prefix contains a shared shingle."""
        shingle_sets = self._sets(block.texts)
        offsets = sizes_to_offsets([len(hashes) for hashes in shingle_sets])
        doc_freqs = np.split(
            self.frequencies.totals(block.notes, np.concatenate(shingle_sets)),
            offsets[1:-1],
        )
        digests, frequency_scores, *arrays = zip(
            *map(self._description, shingle_sets, doc_freqs), strict=True
        )
        array_cols = {
            name: to_list_array(
                sizes_to_offsets([len(part) for part in parts]), np.concatenate(parts)
            )
            for name, parts in zip(
                ["shared", "prefix", *self.other_prefixes], arrays, strict=True
            )
        }
        return array_cols | {
            "doc_id": block.rows["doc_id"],
            "size": np.diff(offsets),
            "n_shared": array_cols["shared"].value_lengths(),
            "digest": pa.array(digests, pa.binary()),
            "commonness": pa.array(frequency_scores, pa.float64()),
        }

    def _description(self, hashes: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        min_overlap = -(-len(hashes) * self.similarity.percent // 100)
        num_singletons = len(hashes) - np.count_nonzero(doc_freqs)
        prefix_size = len(hashes) - min_overlap + 1
        if not len(hashes) or num_singletons >= prefix_size:
            return None, None, *[np.empty(0, np.int32)] * (self.similarity.orders + 1)
        frequency_order = np.argsort(doc_freqs, kind="stable")
        shared_hashes = hashes[frequency_order[num_singletons:]].view(np.int64)
        other_prefixes = []
        for seed in range(1, self.similarity.orders):
            prefix_idx = np.argpartition(mix64(hashes, seed), prefix_size - 1)[
                :prefix_size
            ]
            # 32-bit hashes are enough for filtering: collisions can cause false positives but never false negatives.
            other_prefixes.append(
                hashes[prefix_idx[doc_freqs[prefix_idx] > 0]].astype(np.int32)
            )
        digest = hashlib.sha256(hashes).digest()
        tie_break = int.from_bytes(digest[:4]) / 2**44
        frequency_score = (
            np.log1p(doc_freqs[frequency_order[:prefix_size]]).mean() + tie_break
        )
        return (
            digest,
            frequency_score,
            shared_hashes,
            shared_hashes[: prefix_size - num_singletons],
            *other_prefixes,
        )

    def _sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        is_uppercase = texts.data - np.uint8(ord("A")) < 26
        words = replace(texts, data=texts.data + is_uppercase * np.uint8(32)).words()
        shingle_size = self.similarity.words
        shingles = rolling_reduce(words.hashes, shingle_size)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= shingle_size:
                hashes = np.sort(shingles[start : end - shingle_size + 1])
                shingle_sets.append(hashes[run_start_mask(hashes)])
            else:
                shingle_sets.append(
                    mix64(
                        rolling_reduce(words.hashes[start:end], end - start),
                        end - start,
                    )
                )
        return shingle_sets
