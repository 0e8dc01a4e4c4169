"""Shortest and longest path distances in dependency graphs of any size and depth.

Both algorithms solve one equation per node: its distance is the minimum (or maximum) of its initial value and, for each
outgoing edge, the target's distance plus the edge weight. Each iteration substitutes the targets' equations into those
that reference them. Pointer jumping skips targets with a single outgoing edge, so a chain of n edges takes about
log2(n) iterations. The edge count never grows, and a node leaves the active set once it has no incident edges.

Each iteration is materialized in the shared checkpoint directory to keep query plans small and survive executor loss.
Its rows are the equations' terms: a ``node``, a ``length`` and a ``target``, which is null if the term is the node's
best value so far. Intermediate results are deleted once the solution is materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import stack_rows
from tablehaul.scale.scratch import materialize_and_test, materialize_result
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import union_all

# Pointer jumping in a cycle doubles an edge's length on every iteration, so lengths are capped at this many hops.
# Real distances are far below the cap.
_INFINITE_DISTANCE = 2**60

_TERM_COLUMNS = ["node", "target", "length"]


def nearest_origin(edges_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` and its ``origin`` for each ``node`` that can reach a seed node.

    ``edges_df`` has ``node`` and ``target``; ``seeds_df`` has ``node``, ``distance`` and a 64-bit ``origin``. Ties are
    broken by the smallest origin, and cycles do not affect the result.
    """
    # The edge weight exceeds the difference between any two origins, so one packed value sorts by (distance, origin).
    edge_weight = F.lit(Decimal(2**64))
    origin_offset = F.lit(Decimal(2**63))
    values = seeds_df.select(
        "node",
        (F.col("distance") * edge_weight + origin_offset + F.col("origin")).alias(
            "length"
        ),
    )
    is_value = F.isnull("target")
    length = F.col("length")
    solved_df = _solve(
        edges_df,
        values,
        edge_weight,
        F.min,
        keep_going=is_value & ~length.eqNullSafe(F.col("length_before")),
    )
    distance = F.call_function("div", length, edge_weight)
    origin = (length % edge_weight - origin_offset).cast("bigint")
    return solved_df.filter(is_value & length.isNotNull()).select(
        "node", distance.alias("distance"), origin.alias("origin")
    )


def longest_path(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return the edge count of the longest path from each ``node`` as ``distance``, or null if it reaches a cycle."""
    values = nodes_df.select("node", F.lit(0).alias("length"))
    edge_weight = F.lit(1).cast("bigint")
    # As long as an acyclic path remains, at least one edge ends at a sink (a node with no outgoing edges).
    solved_df = _solve(
        edges_df, values, edge_weight, F.max, keep_going=F.col("reached_an_end")
    )
    return solved_df.groupBy("node").agg(
        F.when(F.count("target") == 0, F.max("length")).alias("distance")
    )


def _solve(
    edges_df: DataFrame,
    values: DataFrame,
    edge_weight: Column,
    agg_func: Callable[[Column], Column],
    keep_going: Column,
) -> DataFrame:
    def iterate_until_converged() -> DataFrame:
        initial_df = union_all(
            [
                edges_df.select("node", "target")
                .distinct()
                .withColumn("length", edge_weight),
                values,
            ]
        )
        terms_df, should_continue = materialize_and_test(
            initial_df, F.isnotnull("target")
        )
        substitute = _build_substitution_step(edge_weight, agg_func)
        converged_dfs = []
        while should_continue:
            result_df, should_continue = materialize_and_test(
                substitute(terms_df), keep_going
            )
            converged_dfs.append(
                result_df.filter(~F.col("in_use")).select(_TERM_COLUMNS)
            )
            terms_df = result_df.filter("in_use").select(_TERM_COLUMNS)
        return union_all([terms_df, *converged_dfs])

    return materialize_result(iterate_until_converged)


def _build_substitution_step(
    edge_weight: Column, agg_func: Callable[[Column], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one iteration. Column expressions are built once and reused across iterations."""
    is_edge = F.isnotnull("target")
    length = F.col("length")
    null = F.lit(None)
    equation_aggs = [
        agg_func(F.when(~is_edge, length)).alias("value"),
        F.count("target").alias("links"),
        F.max("target").alias("next_target"),
        F.max(F.when(is_edge, length)).alias("next_length"),
    ]

    def add_to_length(col_name: str) -> Column:
        return F.when(
            F.isnotnull(col_name),
            F.least(length + F.col(col_name), edge_weight * _INFINITE_DISTANCE),
        )

    node = F.col("node").cast("bigint")
    target_is_sink = F.col("links") == 0
    can_jump = F.col("links") == 1
    target = (
        F.when(can_jump, F.col("next_target")).otherwise(F.col("target")).cast("bigint")
    )
    # Each edge propagates the target's value to its node. Unless the target is a sink, the edge is retained and both
    # of its endpoints stay active.
    emitted_terms = [
        [node, null, add_to_length("value"), target_is_sink],
        [
            F.when(~target_is_sink, node),
            target,
            F.when(can_jump, add_to_length("next_length")).otherwise(length),
            target_is_sink,
        ],
        [F.when(~target_is_sink, target), null, null, target_is_sink],
    ]
    merge_aggs = [
        agg_func(length).alias("length"),
        agg_func(F.when(F.isnull("ends"), length)).alias("length_before"),
        F.bool_or("ends").alias("reached_an_end"),
        (F.count_if(~F.col("ends")) > 0).alias("in_use"),
    ]

    def substitute(terms_df: DataFrame) -> DataFrame:
        equations_df = terms_df.groupBy(F.col("node").alias("target")).agg(
            *equation_aggs
        )
        joined_df = lookup_join(
            terms_df.filter(is_edge), equations_df, ["target"], "inner"
        )
        new_terms_df = joined_df.select(
            stack_rows(emitted_terms, *_TERM_COLUMNS, "ends")
        ).filter(F.isnotnull("node"))
        return (
            union_all([new_terms_df, terms_df.filter(~is_edge)])
            .groupBy("node", "target")
            .agg(*merge_aggs)
        )

    return substitute
