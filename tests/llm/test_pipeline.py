"""Tests for the built-in jobs and the corpus pipeline, run against the sample tables."""

import hashlib
import html
import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablehaul.jobs.inputs import read_input
from tablehaul.llm import jobs, jobs_sql
from tablehaul.llm.support.steps import checkpoint
from tablehaul.sources.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, query


def test_repeated_passages_job_matches_sql(spark, sf_dir):
    assert_matches_sql(
        jobs.passages_said_before(spark, sf_dir), sf_dir, jobs_sql.PASSAGES_SAID_BEFORE
    )


def test_near_duplicate_documents(spark, sf_dir):
    assert_matches_sql(
        jobs.near_duplicate_documents(spark, sf_dir),
        sf_dir,
        jobs_sql.NEAR_DUPLICATE_DOCUMENTS,
    )


def test_repeated_bytes_job_matches_brute_force(spark, sf_dir):
    texts = dict(query(sf_dir, "SELECT doc_id, coalesce(text, '') FROM documents"))
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(),
        brute_force.find_repeated_byte_spans(texts.values(), 200),
        strict=True,
    ):
        data = text.encode()
        kept_bytes = b"".join(brute_force.get_segments_outside_spans(data, spans))
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(jobs.bytes_said_twice(spark, sf_dir), expected)


def test_page_articles(spark, sf_dir):
    expected = []
    for page_id, url, page in query(
        sf_dir, "SELECT page_id, url, coalesce(html, '') FROM pages"
    ):
        segments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(segment).split())
            for segment in segments
            if segment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_articles(spark, sf_dir), expected)


@pytest.mark.parametrize(
    ("job", "table", "is_right"),
    [
        (jobs.document_languages, "documents", "lang_pred = lang"),
        (jobs.document_quality, "labels", "predicted = quality"),
    ],
)
def test_accuracy_on_held_out_documents(spark, sf_dir, job, table, is_right):
    held_out_df = (
        job(spark, sf_dir)
        .filter("held_out")
        .join(read_input(spark, sf_dir, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.95


def test_benchmark_contamination(spark, sf_dir):
    def normalize_text_sql(table):
        return rf"regexp_replace(lower({table}.text), '[^\pL\pN]+', ' ', 'g')"

    join_condition = f"contains({normalize_text_sql('documents')}, trim({normalize_text_sql('benchmark')}))"
    expected_sql = (
        f"SELECT DISTINCT doc_id FROM documents JOIN benchmark ON {join_condition}"
    )
    contaminated_df = (
        jobs.benchmark_contamination(spark, sf_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_same_rows(contaminated_df, query(sf_dir, expected_sql))


def test_document_licenses(spark, sf_dir):
    notice_pattern = r"(?m)^(All rights reserved|(This work is l|L)icensed under .*|Released under .*)\.$"
    licensed_df = (
        jobs.document_licenses(spark, sf_dir)
        .filter(F.isnotnull("license_id"))
        .select("doc_id")
    )
    assert_same_rows(
        licensed_df,
        query(
            sf_dir,
            f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{notice_pattern}')",
        ),
    )


def test_training_mixture(spark, sf_dir):
    token_counts = dict(
        jobs.training_mixture(spark, sf_dir).groupBy("domain").sum("n_tokens").collect()
    )
    proportions = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert proportions == pytest.approx(jobs.MIXTURE[0].weights, abs=0.03)


def test_each_stage_removes_its_injected_defects(spark, sf_dir):
    sample_df = read_input(spark, sf_dir, "documents")
    high_quality_sql = "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND length(text) > 3000"
    # Swapping two letters preserves the quality of the sample texts while avoiding overlap with the sample.
    letter_swap = str.maketrans("en", "ne")
    a, b, c, d, e = (
        text.translate(letter_swap)
        for (text,) in query(sf_dir, f"{high_quality_sql} ORDER BY md5(text)")[:5]
    )
    [(benchmark_text,)] = query(sf_dir, "SELECT max(text) FROM benchmark")
    passage = " ".join(e.split()[20:90])
    injected_texts = {
        -1: "BUY!! NOW!! " * 90,
        -2: a.replace(" ", " indeed ", 1),
        -3: a,
        -4: f"{b}\n{passage}",
        -5: f"{passage}\n{c}",
        -6: f"{d}\n{benchmark_text.replace(' ', '  ')}",
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = sample_df.union(create_local_df(spark, rows, sample_df.schema))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, sf_dir))
        assert docs.dtypes == sample_df.dtypes
        stage_outputs.append(
            collect_by_doc_id(docs.filter("doc_id < 0"), "text", "n_chars")
        )
    assert [set(injected_texts) - set(output) for output in stage_outputs] == [
        {-1},
        {-1, -2},
        {-1, -2},
        {-1, -2, -6},
    ]
    assert stage_outputs[-1] == {
        -3: (a, len(a)),
        -4: (f"{b}\n", len(b) + 1),
        -5: (f"\n{c}", len(c) + 1),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sf_dir, name, stage):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = create_local_df(spark, rows, read_input(spark, sf_dir, "documents").schema)
    docs = with_conflicting_columns(docs, "score", "n_removed", "kept_bytes")
    result_df = stage(spark, docs, sf_dir)
    assert result_df.columns[: len(docs.columns)] == docs.columns and {
        row.n_removed for row in result_df.collect()
    } <= {"mine"}
    assert stage(spark, docs.limit(0), sf_dir).collect() == []


def test_pipeline_runs_when_executors_cannot_import_library(sf_dir, tmp_path):
    script = f"""
import sys
from pyspark.sql import SparkSession

settings = {{"spark.ui.enabled": "false", "spark.checkpoint.dir": {str(tmp_path)!r}, "spark.sql.shuffle.partitions": 4}}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline

assert corpus_pipeline.run(spark, {sf_dir!r}).count() > 0
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
