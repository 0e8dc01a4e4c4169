"""Predefined jobs over a directory containing the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.columns import map_lookup
from tablehaul.jobs.inputs import read_input
from tablehaul.llm.decontamination import contamination_report
from tablehaul.llm.html_extraction import extract_main_text
from tablehaul.llm.language import identify_languages, learn_languages
from tablehaul.llm.licenses import scan_licenses
from tablehaul.llm.mixing import Level, mix_sources
from tablehaul.llm.near_duplicates import near_duplicate_groups
from tablehaul.llm.quality import QualityModel, learn_quality, score_quality
from tablehaul.llm.repeated_bytes import remove_repeated_bytes
from tablehaul.llm.repeated_passages import remove_repeated_passages

# The training mixture. Unlisted sources default to the web domain, and sources within a language are weighted equally.
DOMAINS = {
    f"src{number}": "books" if number < 15 else "science" for number in range(10, 20)
}
MIXTURE = (
    Level("domain", {"web": 0.5, "books": 0.3, "science": 0.2}),
    Level("lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, others=0.02),
    Level("source"),
)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out of training to measure accuracy."""
    docs = read_input(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = learn_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(read_input(spark, sf_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def passages_said_before(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash each document's remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_input(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bytes_said_twice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all copies of repeated substrings of 200 or more bytes, and hash each document's remaining bytes."""
    deduplicated_df = remove_repeated_bytes(
        read_input(spark, sf_dir, "documents").select("doc_id", "text")
    )
    num_spans = F.size("removed_spans").cast("bigint")
    digest = F.sha2("kept_bytes", 256)
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_input(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains an exact or edited copy of a benchmark item."""
    return contamination_report(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark")
    )


def training_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the documents in each epoch of a mixture weighted by `MIXTURE`, with the same word count as the corpus."""
    mixture_df = build_mixture(
        read_input(spark, sf_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    return mixture_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "epoch_rank"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. One third of the labels are held out of training to measure accuracy."""
    docs = read_input(spark, sf_dir, "documents")
    scored_df = score_quality(
        docs, train_quality_model(docs, read_input(spark, sf_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        (_assign_fold(3) == 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the licenses declared in each document and identify the most restrictive one."""
    licenses_df = scan_licenses(read_input(spark, sf_dir, "documents"))
    return licenses_df.withColumn("licenses", F.array_join("licenses", " AND "))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return learn_quality(docs, labels.filter(_assign_fold(3) != 1))


def build_mixture(docs: DataFrame) -> DataFrame:
    domain = F.coalesce(
        map_lookup(F.col("source").cast("string"), DOMAINS), F.lit("web")
    )
    return mix_sources(docs.withColumn("domain", domain), MIXTURE)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
