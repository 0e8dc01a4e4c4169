"""Extract the main text of web pages using a wrapper inferred for each host from all of its pages.

Wrapper induction does not shuffle pages: each task aligns the pages it reads, and each host's partial wrappers are then
merged in two stages, so that a skewed host is spread across tasks.

A wrapper stores only structure and totals. A second pass aligns each page with it, Spark counts the texts in each slot,
and each page is extracted using the counts of its own texts. No task has to hold all of a host's texts in memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.functions.columns import column
from tablehaul.llm.html_article import SiteTemplate, extract_article_text
from tablehaul.llm.html_tokens import tokenize_html
from tablehaul.llm.html_wrappers import (
    Term,
    build_page_expression,
    from_json,
    generalize,
    to_json,
    trim,
    strip_texts,
)
from tablehaul.llm.support.steps import checkpoint, checkpoint_result, sanitize_utf8
from tablehaul.scale.sizing import repartition_small_input
from tablehaul.scale.skew import lookup_join

_WRAPPER_SCHEMA = "host string, wrapper string"
_TEXT_KEY = ["host", "slot", "checksum"]

# Maximum number of host wrappers a task keeps in memory, and the number of alignments between trims of a wrapper.
_OPEN_HOSTS, _TRIM_EVERY = 256, 64
_NUM_SALT_BUCKETS = 32


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a wrapper for each ``host`` from ``url`` and ``html``. Save the result to reuse it on later crawls.

    One row per host holds its ``wrapper`` and its slot ``tallies`` as JSON. Each remaining row records how many
    ``times`` the text with a given ``checksum`` occurs in a ``slot``, if more than once; slot 0 represents whole pages.
    Pages without a host or without HTML are ignored.
    """

    def build_wrappers() -> DataFrame:
        wrappers_df = _learn_host_wrappers(pages)
        sites_df, recurring_df = _aggregate_text_counts(
            wrappers_df, _extract_slot_texts(pages, wrappers_df)
        )
        return sites_df.unionByName(recurring_df, allowMissingColumns=True)

    return checkpoint_result(pages.sparkSession, build_wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace the ``text`` column with each page's article, one block per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Menus, headers, footers,
    sidebars, notices, ads, forms, scripts and comments are removed. By default, ``wrappers`` are inferred from
    ``pages``. A page whose ``url`` is null or has no known host is extracted without a wrapper. Null ``html``, or HTML
    without an article, produces empty text. All rows are preserved, including duplicates.
    """
    stats_df = checkpoint_result(
        pages.sparkSession, lambda: _build_site_and_page_counts(pages, wrappers)
    )
    sites_df = stats_df.filter("page IS NULL").select("host", "wrapper", "tallies")
    counts_df = stats_df.filter("page IS NOT NULL").select("page", "counts")
    other_cols = [
        name for name in pages.columns if name.lower() not in ("html", "text")
    ]
    input_df = repartition_small_input(pages).select(
        _extract_host().alias("host"),
        "html",
        F.struct(*map(column, other_cols)).alias("others"),
    )
    joined_df = lookup_join(
        lookup_join(input_df.withColumn("page", _page_key()), counts_df, ["page"]),
        sites_df,
        ["host"],
    )
    output_cols = [
        (F.col("others")[name] if name in other_cols else F.col("html")).alias(name)
        for name in pages.columns
        if name.lower() != "text"
    ]
    article = F.arrow_udf(_extract_articles_batch, "string")(
        sanitize_utf8("html"), "wrapper", "tallies", "counts"
    )
    return joined_df.select(*output_cols, article.alias("text"))


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(F.regexp_extract(F.col("url").cast("string"), host_pattern, 1))


def _page_key() -> Column:
    return F.unhex(F.sha2(F.concat_ws("/", "host", sanitize_utf8("html")), 256)).substr(
        1, 16
    )


def _with_host(pages: DataFrame) -> DataFrame:
    valid_df = pages.select(
        _extract_host().alias("host"), sanitize_utf8("html").alias("html")
    ).filter("host != '' AND html != ''")
    return repartition_small_input(valid_df)


def _build_site_and_page_counts(
    pages: DataFrame, wrappers: DataFrame | None
) -> DataFrame:
    """Return one row per host with a wrapper, and one row of ``counts`` per ``page`` with recurring texts."""
    if wrappers is None:
        wrappers_df = _learn_host_wrappers(pages)
        texts_df = _extract_slot_texts(pages, wrappers_df)
        sites_df, recurring_df = _aggregate_text_counts(wrappers_df, texts_df)
    else:
        sites_df = wrappers.filter("wrapper IS NOT NULL").select(
            "host", "wrapper", "tallies"
        )
        texts_df = _extract_slot_texts(pages, sites_df)
        recurring_df = wrappers.filter("wrapper IS NULL").select(*_TEXT_KEY, "times")
    by_page = lookup_join(
        texts_df.drop("times"), recurring_df, _TEXT_KEY, "inner"
    ).groupBy("page")
    counts_df = by_page.agg(
        F.to_json(F.collect_set(F.array("place", "times"))).alias("counts")
    )
    return sites_df.unionByName(counts_df, allowMissingColumns=True)


def _learn_host_wrappers(pages: DataFrame) -> DataFrame:
    """Learn one ``wrapper`` per ``host``, checkpointed so that slot numbers are consistent across later steps."""
    partial_df = _with_host(pages).mapInArrow(_learn_partial_wrappers, _WRAPPER_SCHEMA)
    return checkpoint(
        _merge_partial_wrappers(
            _merge_partial_wrappers(partial_df, _NUM_SALT_BUCKETS), 1
        )
    )


def _extract_slot_texts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Count the ``times`` each ``checksum`` occurs per ``page`` and ``slot``; ``place`` indexes the page's texts."""
    joined_df = lookup_join(
        _with_host(pages), wrappers.select("host", "wrapper"), ["host"], "inner"
    )
    extract_udf = F.arrow_udf(
        _extract_slot_texts_batch,
        "array<struct<slot: int, checksum: bigint, times: bigint>>",
    )
    extracted_df = checkpoint(
        joined_df.select(
            "host",
            _page_key().alias("page"),
            extract_udf("html", "wrapper").alias("texts"),
        )
    )
    texts_df = extracted_df.select(
        "host", "page", F.posexplode("texts").alias("place", "text")
    )
    return texts_df.select("host", "page", "place", "text.*")


def _aggregate_text_counts(
    wrappers_df: DataFrame, texts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the wrappers with their ``tallies``, and the counts of recurring texts.

    A slot's tally has one entry per distinct count, so it grows only with the square root of the slot's use count.
    """
    counts_df = checkpoint(
        texts_df.groupBy(*_TEXT_KEY).agg(F.sum("times").alias("times"))
    )
    tallies_json = F.to_json(
        F.sort_array(F.collect_list(F.array("slot", "times", "count")))
    )
    tallies_df = (
        counts_df.groupBy("host", "slot", "times")
        .count()
        .groupBy("host")
        .agg(tallies_json.alias("tallies"))
    )
    return checkpoint(wrappers_df.join(tallies_df, "host")), counts_df.filter(
        "times > 1"
    )


def _learn_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_wrappers() -> Iterator[tuple[str, Term]]:
        wrappers = {}
        for host, page in _iter_host_values(batches, "html"):
            wrappers[host] = _merge_and_trim(
                wrappers.pop(host, None),
                strip_texts(build_page_expression(tokenize_html(page))),
            )
            if len(wrappers) > _OPEN_HOSTS:
                lru_host = next(iter(wrappers))
                yield lru_host, wrappers.pop(lru_host)
        yield from wrappers.items()

    return _to_record_batches(iter_wrappers())


def _merge_partial_wrappers(partial_df: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Merge partial wrappers into at most ``num_salt_buckets`` wrappers per host."""

    def merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Term]]:
        for host, rows in groupby(
            _iter_host_values(batches, "wrapper"), key=lambda row: row[0]
        ):
            yield host, reduce(
                _merge_and_trim, (from_json(wrapper_json) for _, wrapper_json in rows)
            )

    salted_df = partial_df.withColumn(
        "salt", F.spark_partition_id() % num_salt_buckets
    ).repartition("host", "salt")
    return salted_df.sortWithinPartitions("host", "wrapper").mapInArrow(
        lambda batches: _to_record_batches(merge_by_host(batches)), _WRAPPER_SCHEMA
    )


def _merge_and_trim(wrapper: Term | None, more: Term) -> Term:
    if wrapper is None:
        return more
    prev_trim_count = wrapper.uses // _TRIM_EVERY
    generalize(wrapper, more)
    return trim(wrapper) if wrapper.uses // _TRIM_EVERY > prev_trim_count else wrapper


def _iter_host_values(
    batches: Iterator[pa.RecordBatch], col_name: str
) -> Iterator[tuple[str, str]]:
    for batch in batches:
        yield from (
            (host.as_py(), value.as_py())
            for host, value in zip(batch["host"], batch[col_name], strict=True)
        )


def _to_record_batches(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    for rows in batched(
        ({"host": host, "wrapper": to_json(wrapper)} for host, wrapper in wrappers),
        _OPEN_HOSTS,
    ):
        yield pa.RecordBatch.from_pylist(list(rows))


def _extract_slot_texts_batch(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    get_template = lru_cache(_OPEN_HOSTS)(
        lambda wrapper: SiteTemplate(from_json(wrapper))
    )
    pairs = zip(pages, wrappers, strict=True)
    texts = (
        get_template(wrapper.as_py()).texts_of(
            build_page_expression(tokenize_html(page.as_py()))
        )
        for page, wrapper in pairs
    )
    return pa.array(
        texts,
        pa.list_(
            pa.struct({"slot": pa.int32(), "checksum": pa.int64(), "times": pa.int64()})
        ),
    )


def _extract_articles_batch(
    pages: pa.Array, wrappers: pa.Array, tallies: pa.Array, counts: pa.Array
) -> pa.Array:
    get_template = lru_cache(_OPEN_HOSTS)(
        lambda wrapper, tallies_json: wrapper
        and SiteTemplate(from_json(wrapper), json.loads(tallies_json))
    )

    def extract_article(
        page: str | None,
        wrapper: str | None,
        tallies_json: str | None,
        counts_json: str | None,
    ) -> str:
        return extract_article_text(
            page or "",
            get_template(wrapper, tallies_json),
            json.loads(counts_json or "[]"),
        )

    rows = zip(pages, wrappers, tallies, counts, strict=True)
    return pa.array(
        (extract_article(*(value.as_py() for value in row)) for row in rows),
        pa.string(),
    )
