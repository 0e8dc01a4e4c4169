"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import columns
from tablehaul.scale.scratch import materialize
from tablehaul.scale.sizing import fits_broadcast

# Keys with at least this fraction of the rows are salted across several tasks. There are at most 200 such keys.
HOT_KEY_FRACTION = 0.005


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key. ``how`` is inner, left, left_semi or left_anti.

    If ``lookup_df`` is within the session's broadcast threshold, it is broadcast to avoid shuffling ``df``. Otherwise
    this falls back to a shuffle join with the hot keys salted.
    """
    key_aliases = [f"_key_{index}" for index in range(len(join_keys))]
    lookup_df = lookup_df.withColumnsRenamed(
        dict(zip(join_keys, key_aliases, strict=True))
    )
    if not fits_broadcast(lookup_df):
        # Size estimates for filters, joins and aggregates are far too high. Materialize to get the actual size.
        lookup_df = materialize(lookup_df)

    left_keys = columns(join_keys)
    right_keys = columns(key_aliases)
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), conditions, how).drop(*key_aliases)
    df, lookup_df = _salt_hot_keys(df, left_keys, lookup_df, right_keys)
    return df.join(
        lookup_df, [*conditions, F.col("_salt") == F.col("_copy")], how
    ).drop(*key_aliases, "_salt", "_copy")


def _salt_hot_keys(
    df: DataFrame,
    left_keys: list[Column],
    lookup_df: DataFrame,
    right_keys: list[Column],
) -> tuple[DataFrame, DataFrame]:
    """Detect hot keys, including null, in a single pass and salt them.

    Rows with a hot key are salted by input partition ID. Only lookup rows with a hot key are replicated.
    """
    common_types = [
        field.dataType
        for field in df.select(*left_keys).union(lookup_df.select(*right_keys)).schema
    ]

    def hash_key(key_cols: list[Column]) -> Column:
        return F.xxhash64(
            *(
                col.cast(data_type)
                for col, data_type in zip(key_cols, common_types, strict=True)
            )
        )

    hot_key_hashes = (
        df.select(hash_key(left_keys).alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(
        hash_key(left_keys).isin(hot_key_hashes), F.spark_partition_id() % num_salts
    ).otherwise(0)
    salt_values = F.sequence(
        F.lit(0),
        F.when(hash_key(right_keys).isin(hot_key_hashes), num_salts - 1).otherwise(0),
    )
    return df.withColumn("_salt", salt), lookup_df.withColumn(
        "_copy", F.explode(salt_values)
    )
