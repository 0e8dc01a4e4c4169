"""Approximate partition-level and table-level statistics, computed in a single scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.definitions import LEAF_COLUMN, TableDef
from tablehaul.functions.columns import column, stack_rows
from tablehaul.functions.digests import row_hash
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import create_local_df

ROOT = "root"

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def estimate_distinct_by_partition(
    df: DataFrame, definition: TableDef, col_names: Sequence[str]
) -> DataFrame:
    """Compute ``non_null`` and approximate distinct counts per column for each non-empty partition, up to `ROOT`.

    Builds one HyperLogLog sketch per leaf partition and column. Parent levels merge the sketches without rescanning.
    """

    def summarize_column(name: str) -> Column:
        # Hash the values first because HyperLogLog sketches ignore empty strings.
        value_hash = F.when(column(name).isNotNull(), row_hash([df.schema[name]]))
        sketch = F.hll_sketch_agg(value_hash, _SKETCH_BITS)
        return F.struct(
            F.lit(name).alias("col_name"),
            F.count(column(name)).alias("non_null"),
            sketch.alias("sketch"),
        )

    rollup_nodes = defaultdict(lambda: [ROOT])
    for node in definition.tree.nodes():
        for descendant in node.walk():
            rollup_nodes[descendant.name].append(node.name)
    hierarchy_df = create_local_df(
        df.sparkSession,
        rollup_nodes.items(),
        f"{LEAF_COLUMN} string, nodes array<string>",
    )
    leaf_stats_df = df.groupBy(definition.leaf().alias(LEAF_COLUMN)).agg(
        F.array(*map(summarize_column, col_names)).alias("columns")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        lookup_join(leaf_stats_df, hierarchy_df, [LEAF_COLUMN], "inner")
        .select(F.explode("nodes").alias("node_name"), "columns")
        .select("node_name", F.inline("columns"))
        .groupBy("node_name", "col_name")
        .agg(F.sum("non_null").alias("non_null"), estimate.alias("distinct_estimate"))
    )


def estimate_quantiles_by_partition(
    df: DataFrame,
    definition: TableDef,
    col_name: str,
    parts: int = 10,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the quantiles that split a column into ``parts`` equal buckets, per leaf partition and for `ROOT`.

    Each ``bound`` is a value from the data with a rank error of at most ``value_count / accuracy``. Only the quantile
    summaries are shuffled.
    """
    node_values = stack_rows(
        [[node, column(col_name)] for node in (definition.leaf(), F.lit(ROOT))],
        "node_name",
        "value",
    )
    bounds = F.percentile_approx(
        "value", [part / parts for part in range(1, parts)], accuracy
    )
    return (
        df.filter(column(col_name).isNotNull())
        .select(node_values)
        .groupBy("node_name")
        .agg(F.count("*").alias("value_count"), bounds.alias("bounds"))
        .select(
            "node_name", "value_count", F.posexplode("bounds").alias("place", "bound")
        )
        .select(
            "node_name", (F.col("place") + 1).alias("bound_no"), "value_count", "bound"
        )
    )
