"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.columns import column
from tablehaul.jobs.inputs import read_input
from tablehaul.llm import (
    drop_contaminated,
    drop_near_duplicates,
    drop_poor_quality,
    remove_repeated_bytes,
)
from tablehaul.llm.jobs import build_mixture, train_quality_model
from tablehaul.llm.support.steps import WORD_PATTERN, freeing_shuffles
from tablehaul.scale.scratch import (
    scratch_folder,
    temporary_steps,
    set_local_scratch_folder,
)
from tablehaul.session import build_session

# Stages write intermediate data to spark.checkpoint.dir. This is only a fallback for local runs where it is unset.
_TEMP_DIR = tempfile.TemporaryDirectory(prefix="corpus-", ignore_cleanup_errors=True)
set_local_scratch_folder(_TEMP_DIR.name)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier, including those with null or blank text."""
    return drop_poor_quality(
        docs, train_quality_model(docs, read_input(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and recompute ``n_chars``.

    Documents that lose all their words are dropped. Unaffected documents are kept as is, even if their text is null.
    """
    metadata_cols = {name: column(name) for name in docs.columns if name != "text"}
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", F.struct(*metadata_cols.values()).alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    output_cols = {name: F.col("row")[name] for name in metadata_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in metadata_cols:
        output_cols["n_chars"] = F.when(is_unchanged, output_cols["n_chars"]).otherwise(
            F.length("text")
        )
    return deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)).select(
        *(output_cols[name].alias(name) for name in docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document occurrence in the mixture, with its ``domain``, ``epoch`` and position in the epoch."""
    return build_mixture(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_input(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with temporary_steps(), freeing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mixture")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
