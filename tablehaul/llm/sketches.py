"""Document fingerprints based on FracMinHash sketches: all shingle hashes below a fixed fraction of the hash range.

Unlike a fixed-size sketch, this one grows with the text and samples the same shingles in every text. The union of two
sketches is therefore the sketch of the union, and a short text can be detected within a very long one (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Uses only Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.errors import InvalidRequest
from tablehaul.functions.columns import evaluate_once, column, columns
from tablehaul.llm.support.steps import WORD_PATTERN, with_struct_fields
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.scale.skew import lookup_join

_HASH_BITS = 63


@dataclass(frozen=True)
class Sketcher:
    """Samples about one in ``scale`` distinct shingles of ``words`` words, ignoring case and whitespace."""

    words: int = 5
    scale: int = 8

    def __post_init__(self):
        if self.words < 1 or self.scale < 1:
            raise InvalidRequest(
                "a sketch needs at least one word per shingle and a scale of at least one"
            )

    def sketch(self, text: Column) -> Column:
        """Return the sampled shingle hashes in ascending order.

        Text shorter than a shingle counts as a single shingle. Null or blank text yields an empty sketch.
        """
        max_hash = 2**_HASH_BITS // self.scale - 1

        def sample_hashes(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.words + 1, F.lit(1))
            )
            hashes = F.transform(
                starts, lambda first: _hash(F.slice(words, first, self.words))
            )
            sampled = F.filter(hashes, lambda value: value <= max_hash)
            return F.when(
                F.size(words) > 0, F.sort_array(F.array_distinct(sampled))
            ).otherwise(F.array())

        return evaluate_once(_word_hashes(text), sample_hashes)

    def fingerprint(self, text: Column) -> Column:
        """Return the sketch or, if it is empty, a single negative hash of all words to distinguish short texts."""
        fallback = F.array(F.bitwise_not(_hash(_word_hashes(text))))
        return evaluate_once(
            self.sketch(text),
            lambda sketch: F.when(F.size(sketch) > 0, sketch).otherwise(fallback),
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def resemblance(first: Column, second: Column) -> Column:
    """Estimate Jaccard similarity from two sketches or fingerprints. Returns zero if both are empty."""
    total_size = F.size(first) + F.size(second)
    return evaluate_once(
        F.size(F.array_intersect(first, second)),
        lambda overlap: _safe_ratio(overlap, total_size - overlap),
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that are also in ``whole``. Returns zero for an empty sketch."""
    return _safe_ratio(F.size(F.array_intersect(part, whole)), F.size(part))


def with_fingerprints(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add ``fingerprint`` and ``estimated_shingles`` for each ``text``, overwriting columns of the same name.

    Identical texts get identical fingerprints, and null is treated as empty. All rows are kept, including duplicates.
    """

    def build_struct(fingerprint: Column) -> Column:
        estimate = F.when(
            fingerprint[0] >= 0, F.size(fingerprint).cast("bigint") * sketcher.scale
        ).otherwise(0)
        return F.struct(
            fingerprint.alias("fingerprint"), estimate.alias("estimated_shingles")
        )

    return with_struct_fields(
        repartition_small_input(docs),
        evaluate_once(sketcher.fingerprint(F.col("text")), build_struct),
    )


def compare_texts(
    docs: DataFrame, *other_cols: str, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Compare ``text`` with other text columns in the same row, such as an earlier crawl of the same page.

    Adds ``fingerprint`` and, for each other column ``x``, ``x_fingerprint`` and the Jaccard similarity ``near_x``,
    overwriting columns of the same name. Null is treated as empty, and identical texts have a similarity of one.
    """
    sources = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in other_cols
    }
    sketched = repartition_small_input(docs).withColumns(
        {
            name: sketcher.fingerprint(column(text_col))
            for name, text_col in sources.items()
        }
    )
    return sketched.withColumns(
        {
            f"near_{name}": resemblance(
                F.col("fingerprint"), column(f"{name}_fingerprint")
            )
            for name in other_cols
        }
    )


def merge_sketches(fingerprinted: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the sketches in each group. Returns one row per ``hash`` because the sketch grows with the group."""
    hashes = fingerprinted.select(
        *columns(group_cols), F.explode("fingerprint").alias("hash")
    )
    return hashes.filter("hash >= 0").distinct()


def containment_in(fingerprinted: DataFrame, merged_sketch: DataFrame) -> DataFrame:
    """Estimate ``containment`` for each ``doc_id``: the fraction of its shingles that are in the merged sketch."""
    hashes = fingerprinted.select("doc_id", F.explode("fingerprint").alias("hash"))
    joined = lookup_join(
        hashes,
        merged_sketch.select("hash").distinct().withColumn("found", F.lit(True)),
        ["hash"],
    )
    return joined.groupBy("doc_id").agg(
        _safe_ratio(F.count("found"), F.count("*")).alias("containment")
    )


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash(words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(words), 64 - _HASH_BITS)


def _safe_ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))
