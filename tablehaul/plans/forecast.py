"""Predict table copy durations from previous runs.

Duration is modeled per route as a fixed setup time plus a per-row time. The linear regression is fitted to the medians
of size buckets rather than to individual entries, making it robust to outliers such as stalled copies. It minimizes
relative error, so a second on a small table weighs as much as an hour on a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.scale.scratch import materialize
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.ledger import SUCCEEDED

# Fallback prediction when there is no usable run history.
DEFAULT_SECONDS = 1.0
_LEAST_SECONDS, _MOST_SECONDS = 1e-6, 1e12


def _known_row_count() -> Column:
    return F.when(F.col("rows_sent") >= 0, F.col("rows_sent").cast("double"))


def _clamp_seconds(seconds: Column) -> Column:
    return F.least(F.greatest(seconds, F.lit(_LEAST_SECONDS)), F.lit(_MOST_SECONDS))


def fit_copy_times(log_df: DataFrame) -> DataFrame:
    """Fit one ``model`` per route, plus a ``pooled`` model across all routes.

    Each model has ``setup_s``, ``per_row_s`` and ``typical_s``, the fallback for tables of unknown size.
    """
    seconds = F.col("elapsed_s")
    valid_df = log_df.filter(
        (F.col("status") == SUCCEEDED) & (seconds > 0) & (seconds < float("inf"))
    )
    entries_df = valid_df.select(
        "entry_id", "route", "rows_sent", "elapsed_s"
    ).distinct()
    model_keys = F.stack(
        F.lit(2), "route", F.lit(False), F.lit(None), F.lit(True)
    ).alias("route", "pooled")

    # Rounding the logarithms to two decimals (about 1%) keeps cardinality low, so exact medians need little memory.
    log_size = F.round(F.log1p(_known_row_count()), 2)
    log_seconds = F.round(F.ln(_clamp_seconds(seconds)), 2)
    log_scaled_df = entries_df.select(
        model_keys, log_size.alias("x"), log_seconds.alias("y")
    )
    buckets_df = log_scaled_df.groupBy("route", "pooled", F.floor(F.col("x") * 2)).agg(
        F.count("*").alias("entries"),
        F.expm1(F.median("x")).alias("size"),
        F.exp(F.median("y")).alias("seconds"),
    )

    size, median = F.col("size"), F.col("seconds")
    weight = F.when(size.isNotNull(), F.col("entries") / (median * median))

    def wmean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = F.try_divide(
        wmean(size * median) - wmean(size) * wmean(median),
        wmean(size * size) - wmean(size) ** 2,
    )
    seconds_per_row = F.when(
        F.count(size) > 1, F.greatest(slope, F.lit(0.0))
    ).otherwise(0.0)
    setup_seconds = F.greatest(
        wmean(median) - seconds_per_row * wmean(size), F.lit(0.0)
    )
    model = F.struct(
        F.when(F.count(size) > 0, setup_seconds).alias("setup_s"),
        seconds_per_row.alias("per_row_s"),
        F.percentile(median, 0.5, F.col("entries")).alias("typical_s"),
    )
    return materialize(buckets_df.groupBy("route", "pooled").agg(model.alias("model")))


def predict_copy_times(copies_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``predicted_s`` based on ``route`` and ``rows_sent``. Unknown routes fall back to the pooled model."""
    route_models_df = models_df.filter(~F.col("pooled")).select("route", "model")
    pooled_model = models_df.filter("pooled").select("model").scalar()
    joined_df = lookup_join(copies_df, route_models_df, ["route"]).withColumn(
        "model", F.coalesce("model", pooled_model)
    )
    linear_prediction = (
        F.col("model.setup_s") + F.col("model.per_row_s") * _known_row_count()
    )
    seconds = F.coalesce(linear_prediction, "model.typical_s", F.lit(DEFAULT_SECONDS))
    return joined_df.withColumn("predicted_s", _clamp_seconds(seconds)).drop("model")
