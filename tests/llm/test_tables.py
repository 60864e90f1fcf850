"""Operators and pipeline stages on whole small tables with nulls, repeated rows and clashing columns, and on empty ones."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import decontamination, language, license_scan, line_quality, main_text, near_copies, packing, token_counts, url_filter, warc
from orderloom.session import scratch_path

CLASHING = ["node", "verdict", "found", "number", "p", "s", "part", "key", "root", "place"]


def vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_odd_rows(table, key):
    """The table with more columns, some rows twice, and rows that are null but for their id."""
    table = table.withColumns({c: F.lit("x") for c in CLASHING if c not in table.columns})
    blank = table.limit(3).withColumns({c: F.lit(None).cast(table.schema[c].dataType) for c in table.columns if c != key})
    return table.union(table.where(F.col(key) % 10 == 0)).union(blank)


def operators(spark, root):
    documents, pages, benchmark, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "pages", "benchmark", "labels"))
    return {
        "main text": (pages, "page_id", main_text.extract_main_text),
        "near copies": (documents, "doc_id", near_copies.group_near_copies),
        "urls": (pages, "page_id", url_filter.judge_urls),
        "archives": (pages, "page_id", lambda t: warc.archive_pages(t, scratch_path(spark, "warc"))),
        "quality": (documents, "doc_id", lambda t: line_quality.assess_quality(t, labels)),
        "language": (documents, "doc_id", language.identify_languages),
        "licences": (documents, "doc_id", license_scan.scan_licenses),
        "benchmark": (documents, "doc_id", lambda t: decontamination.audit_contamination(t, benchmark)),
        "tokens": (documents, "doc_id", lambda t: token_counts.count_tokens(t, vocabulary("word_bpe_49k.json"))),
        "packing": (documents, "doc_id", lambda t: packing.pack_documents(t, vocabulary("byte_bpe_50k.tiktoken")).where("piece = 0")),
    }


@pytest.mark.parametrize("name", ["main text", "near copies", "urls", "archives", "quality", "language", "licences", "benchmark", "tokens", "packing"])
def test_every_row_is_answered(spark, sf0001, name):
    table, key, operator = operators(spark, sf0001)[name]
    odd = with_odd_rows(table, key).cache()
    assert Counter(r[0] for r in operator(odd).select(key).collect()) == Counter(r[0] for r in odd.select(key).collect())
    assert operator(table.limit(0)).count() == 0


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, sf0001, stage):
    vocabulary("byte_bpe_50k.tiktoken")
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    apply, last = corpus_pipeline.STAGES[stage][1], stage == 4
    odd = with_odd_rows(table, "doc_id").cache()
    kept = apply(spark, odd, sf0001)
    assert last or kept.columns == odd.columns
    assert 50 < kept.select("doc_id").distinct().count() <= 200
    assert apply(spark, table.limit(0), sf0001).count() == 0


def test_word_counts_equal_a_plain_version(spark, sf0001):
    documents, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    texts = dict(documents.select("doc_id", "text").collect())
    for r in line_quality.assess_quality(documents, labels).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_a_benchmark_in_several_blocks_gives_the_same_passages(spark, sf0001):
    documents, benchmark = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    odd, size = with_odd_rows(documents, "doc_id"), benchmark.agg(F.sum(F.octet_length("text"))).first()[0]
    whole, parts = (Counter((r["doc_id"], str(r["found"])) for r in decontamination.find_passages(odd, benchmark, "found", block_bytes=n)
                            .select("doc_id", "found").collect()) for n in (2 * size, size // 3))
    assert whole == parts and any("items=['" in found for _, found in whole)
