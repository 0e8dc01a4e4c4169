"""Mixing sources to target weights, with a budget of tokens that flows down a tree such as domain, language, source.

A node hands its budget to its children by their weights. What a child cannot fill goes to its siblings, and only what
none of them can fill goes to the parent's siblings. Each leaf then spends its budget on whole epochs of its documents
and on a prefix of one more, each epoch in a seeded order of its own.

Texts are never shuffled. Only the totals of the leaves are collected, and a large leaf is summed in slices.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.functions.columns import column
from tablehaul.llm.support.steps import WORD_PATTERN, checkpoint
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.sources.frames import collect_at_most, create_local_df

# The table of leaves is broadcast, so a tree with more of them is refused.
MAX_LEAVES = 100_000

# The documents of a leaf are ordered in slices of about this many.
ROWS_PER_BUCKET = 512

Path = tuple[str | None, ...]

_MAX_BUCKETS = 1 << 16
_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class Level:
    """One level of the tree: a column, and the weights of its values among siblings.

    A key is a value as text, or a whole path from the root for a weight that holds under one parent only. Values that
    are not listed, null among them, weigh ``others``.
    """

    column: str
    weights: Mapping[str | Path | None, float] = field(default_factory=dict)
    others: float = 1.0

    def weight(self, path: Path) -> Fraction:
        return Fraction(
            str(self.weights.get(path, self.weights.get(path[-1], self.others)))
        )


def allocate_budget(
    budget: int, capacities: Mapping[Path, int], levels: Sequence[Level], depth: int = 0
) -> dict[Path, int]:
    """Share a budget among leaves that can each take so many tokens. It is spent in full unless all are full."""
    if depth == len(levels):
        return {path: min(budget, capacity) for path, capacity in capacities.items()}
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        if all(level.weight(path[: place + 1]) for place, level in enumerate(levels)):
            children[path[: depth + 1]][path] = capacity
    weights = {child: levels[depth].weight(child) for child in children}
    room = {child: sum(leaves.values()) for child, leaves in children.items()}

    # Those who run short first are served first, so their shortage raises the shares of all who follow.
    allotted, weight_left = {}, sum(weights.values())
    for child in sorted(
        children, key=lambda child: (room[child] / weights[child], repr(child))
    ):
        share = min(room[child], round(budget * weights[child] / weight_left))
        allotted |= allocate_budget(share, children[child], levels, depth + 1)
        budget, weight_left = budget - share, weight_left - weights[child]
    return allotted


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
    slice_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Choose up to ``budget`` tokens, by default as many as ``docs`` has, using no document over ``max_epochs`` times.

    ``tokens`` counts a document's tokens, by default as the words of its ``text``. Returns one row for each use of a
    document, with ``epoch`` (from 0), ``n_tokens`` and ``epoch_rank``, a number by which to sort the epoch. These
    replace columns of the same names. A leaf takes the longest prefix that fits its budget, so it never exceeds it.

    Documents without tokens are never chosen. Rows with the same ``doc_id`` and text have the same rank, and are chosen
    or left out together. The choice depends on the rows and the seed, not on how the rows are partitioned.
    """
    if not levels or max_epochs < 1 or (budget or 0) < 0:
        raise InvalidRequest(
            "a mixture needs at least one level and one epoch, and no negative budget"
        )
    if any(
        weight < 0
        for level in levels
        for weight in (level.others, *level.weights.values())
    ):
        raise InvalidRequest("weights cannot be negative")
    described = repartition_small_input(docs).select(
        F.array(*(column(level.column).cast("string") for level in levels)).alias(
            "path"
        ),
        (F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens)
        .cast("bigint")
        .alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity"),
        F.struct("*").alias("row"),
    )
    sizes = checkpoint(described.drop("row")).filter("n_tokens > 0")
    totals = sizes.groupBy("path").agg(F.sum("n_tokens"), F.count("*"))
    totals = {
        tuple(path): (size, rows)
        for path, size, rows in collect_at_most(totals, MAX_LEAVES, "leaves")
    }
    budget = sum(size for size, _ in totals.values()) if budget is None else budget
    allotted = allocate_budget(
        budget, {path: size * max_epochs for path, (size, _) in totals.items()}, levels
    )

    plan = [
        (
            leaf,
            list(path),
            *divmod(share, totals[path][0]),
            min(1 + totals[path][1] // slice_rows, _MAX_BUCKETS),
        )
        for leaf, (path, share) in enumerate(allotted.items())
    ]
    leaves = create_local_df(
        docs.sparkSession,
        plan,
        "leaf int, path array<string>, epochs int, rest bigint, slices int",
    )
    leaves = leaves.join(F.broadcast(_find_cutoff_ranks(sizes, leaves)), "leaf", "left")

    in_prefix = F.coalesce(
        _shuffle_rank(F.col("epochs")) < F.col("left_out"), F.lit(False)
    )
    uses = F.when(
        F.col("n_tokens") > 0, F.col("epochs") + in_prefix.cast("int")
    ).otherwise(0)
    used = described.join(F.broadcast(leaves), "path").select(
        "row",
        "identity",
        F.posexplode(F.array_repeat("n_tokens", uses)).alias("epoch", "n_tokens"),
    )
    added = {
        "epoch": F.col("epoch"),
        "n_tokens": F.col("n_tokens"),
        "epoch_rank": _shuffle_rank(F.col("epoch")),
    }
    kept = {
        name: F.col("row")[name] for name in docs.columns if name.lower() not in added
    }
    return used.select(*(value.alias(name) for name, value in (kept | added).items()))


def _shuffle_rank(epoch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("identity", epoch), 1)


def _find_cutoff_ranks(sizes: DataFrame, leaves: DataFrame) -> DataFrame:
    """For each leaf, the least rank that no longer fits into its last epoch.

    Sums over slices of the ranks find the slice in which the budget ends, and only that slice is sorted.
    """
    ranked = sizes.join(F.broadcast(leaves.filter("rest > 0")), "path").withColumn(
        "rank", _shuffle_rank(F.col("epochs"))
    )
    ranked = ranked.withColumn("slice", F.expr(f"rank DIV ({_MAX_RANK} DIV slices)"))
    slices = ranked.groupBy("leaf", "rest", "slice").agg(
        F.sum("n_tokens").alias("size")
    )
    before = F.sum("size").over(Window.partitionBy("leaf").orderBy("slice")) - F.col(
        "size"
    )
    last_slices = slices.withColumn("room", F.col("rest") - before).filter(
        "room >= 0 AND room < size"
    )

    last = ranked.join(
        F.broadcast(last_slices.select("leaf", "slice", "room")), ["leaf", "slice"]
    )
    ranks = last.groupBy("leaf", "room", "rank").agg(F.sum("n_tokens").alias("size"))
    spent = ranks.withColumn(
        "spent", F.sum("size").over(Window.partitionBy("leaf").orderBy("rank"))
    )
    return (
        spent.filter("spent > room")
        .groupBy("leaf")
        .agg(F.min("rank").alias("left_out"))
    )
