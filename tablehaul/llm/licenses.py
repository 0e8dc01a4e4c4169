"""Hash-based licence detection: texts are normalized, hashed, and joined to the digests of known licences.

Normalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment markers, list
numbering, copyright lines and spelling variants. Any other change in wording changes the digest, so a sentence that
only mentions or negates a licence does not match. Matching is implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.columns import evaluate_once, replace_all
from tablehaul.llm.license_texts import CATEGORIES, iter_license_texts
from tablehaul.llm.support.steps import checkpoint
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.scale.skew import lookup_join
from tablehaul.sources.frames import create_local_df

# Maps spelling variants to a canonical form. Applied after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_NORMALIZED_RIGHTS_RESERVED = "allrightsreserved"
_NOT_WORD = r"[^\p{L}\p{N}\n©(]"
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[])|©|\(c\)\h*+\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)]"
_INLINE_LIST_NUMBER = rf"[.:;](?<!\bv\.)\h++{_LIST_NUMBER}(?!\S)"
_MINOR_ZERO = r"\.0\b"
_VERSION_WORD = r"v(?:ersion)?(?=\d)"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with ``license_id``, ``category`` and ``text`` columns."""
    return create_local_df(
        spark, iter_license_texts(), "license_id string, category string, text string"
    )


def read_licenses(
    spark: SparkSession, folder: str, category: str | None = None
) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, using file names as licence ids.

    Union the result with `known_licenses` to extend the built-in catalogue.
    """
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    files_df = spark.read.text(folder, wholetext=True)
    return files_df.select(
        license_id,
        F.lit(category).cast("string").alias("category"),
        F.col("value").alias("text"),
    )


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row for each document, paragraph or line that fully matches a catalogue entry.

    Paragraphs are separated by blank lines, so a source file's header comment is one paragraph. Each row has the
    ``doc_id``, the starting ``line_no`` (1-based, or 0 for the whole document), the ``license_id`` and its
    ``category``. Null and blank texts on either side never match. A text listed under two licences produces two rows.
    """
    return _matches(docs, catalogue).select(
        "doc_id", "line_no", "license_id", "category"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each input row's ``doc_id`` with the sorted ``licenses`` that `find_licenses` detects for that id.

    When a whole document or paragraph matches, matches nested inside it are ignored. ``license_id`` and ``category``
    describe the most restrictive licence, and are null if nothing matches. Categories missing from `CATEGORIES` rank
    as the most restrictive. Rows with the same id, including null, share the same result.
    """
    category_rank = F.nullif(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    )
    is_doc_match = F.col("line_no") == 0
    strictest = F.max(
        F.struct(
            is_doc_match,
            F.coalesce(category_rank, F.lit(len(CATEGORIES) + 1)),
            "license_id",
            "category",
        )
    )
    doc_license_ids = F.collect_set(F.when(is_doc_match, F.col("license_id")))
    license_ids = F.when(F.bool_or(is_doc_match), doc_license_ids).otherwise(
        F.collect_set("license_id")
    )
    matches_by_doc = _drop_subsumed_line_matches(_matches(docs, catalogue)).groupBy(
        F.col("doc_id").alias("found_in")
    )
    matches_by_doc = matches_by_doc.agg(
        F.sort_array(license_ids).alias("licenses"), strictest.alias("strictest")
    )
    joined_df = docs.select("doc_id").join(
        matches_by_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    )
    licenses = F.coalesce("licenses", F.array()).alias("licenses")
    return joined_df.select(
        "doc_id", "strictest.license_id", "strictest.category", licenses
    )


def _matches(docs: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    normalized_text = evaluate_once(
        F.flatten(_split_paragraphs(F.col("text"))), _join_lines
    )
    lookup_df = catalogue.select(
        evaluate_once(normalized_text, _digest).alias("digest"),
        "license_id",
        "category",
    )
    lookup_df = checkpoint(lookup_df.distinct()).filter(F.isnotnull("digest"))
    lines_df = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id",
        F.posexplode(
            evaluate_once(_split_paragraphs(F.col("text")), _build_match_digests)
        ).alias("line_no", "units"),
    )
    digests = F.posexplode("units.digests").alias("extent", "digest")
    return lookup_join(
        lines_df.select("doc_id", "line_no", "units.paragraph", digests),
        lookup_df,
        ["digest"],
        "inner",
    )


def _drop_subsumed_line_matches(matches_df: DataFrame) -> DataFrame:
    """Drop line-level matches within paragraphs that match in full."""
    match = F.struct("extent", "license_id", "category")
    paragraphs_df = matches_df.groupBy("doc_id", "paragraph").agg(
        F.min("line_no").alias("line_no"),
        F.max("extent").alias("largest"),
        F.collect_set(match).alias("matches"),
    )
    widest_matches = F.filter("matches", lambda m: m["extent"] == F.col("largest"))
    return paragraphs_df.select("doc_id", "line_no", F.inline(widest_matches))


def _build_match_digests(paragraphs: Column) -> Column:
    """Build an array of digest entries: one for the whole document, followed by one per line.

    The entry for the first line of a multi-line paragraph also includes the paragraph's digest.
    """

    def build_entry(paragraph: Column, *digests: Column) -> Column:
        return F.struct(
            paragraph.alias("paragraph"), F.array(*digests).alias("digests")
        )

    def build_line_entries(lines: Column, paragraph_idx: Column) -> Column:
        is_multiline = (
            F.size(
                F.array_remove(F.array_remove(lines, ""), _NORMALIZED_RIGHTS_RESERVED)
            )
            > 1
        )
        paragraph_digest = F.when(
            is_multiline, evaluate_once(_join_lines(lines), _digest)
        )
        return F.transform(
            lines,
            lambda line, i: build_entry(
                paragraph_idx, _digest(line), F.when(i == 0, paragraph_digest)
            ),
        )

    doc_entry = build_entry(
        F.lit(-1),
        evaluate_once(evaluate_once(F.flatten(paragraphs), _join_lines), _digest),
    )
    return F.array_prepend(
        F.flatten(F.transform(paragraphs, build_line_entries)), doc_entry
    )


def _join_lines(lines: Column) -> Column:
    """Concatenate normalized lines, dropping "all rights reserved" unless it is the only content.

    Alongside a licence, the phrase is just part of the copyright notice.
    """
    content = F.array_join(F.array_remove(lines, _NORMALIZED_RIGHTS_RESERVED), "")
    return F.coalesce(F.nullif(content, F.lit("")), F.array_max(lines))


def _digest(unit: Column) -> Column:
    """Normalize spelling variants and return the MD5 digest, or null for empty text.

    Spelling is normalized after lines are joined because phrases such as "version 2" can span a line break.
    """
    normalized_text = F.regexp_replace(
        replace_all(unit, EQUIVALENT_SPELLINGS), _VERSION_WORD, ""
    )
    return F.when(unit != "", F.unhex(F.md5(normalized_text)))


def _split_paragraphs(text: Column) -> Column:
    """Split text into paragraphs of normalized lines. A blank separator line belongs to the preceding paragraph."""
    cleaned_text = replace_all(F.lower(text), {"\r\n": "\n", "\r": "\n", "&": "and"})
    return F.transform(F.split(cleaned_text, r"(?md)^\h*+\n"), _normalize_lines)


def _normalize_lines(paragraph: Column) -> Column:
    cleaned_text = F.regexp_replace(
        paragraph, rf"(?md)^{_NOT_WORD}*+(?:{_COPYRIGHT}|{_LIST_NUMBER}(?=\h))", ""
    )
    return F.split(
        F.regexp_replace(
            cleaned_text,
            rf"{_INLINE_LIST_NUMBER}|{_MINOR_ZERO}|[^\p{{L}}\p{{N}}\n]",
            "",
        ),
        "\n",
    )
