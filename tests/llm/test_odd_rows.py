"""Every operator gives a row for each document, whatever the rows are like, and none for an empty table."""

import os

import pytest

from tests.llm.made import documents, odd_documents
from tillroll.llm import (
    decontaminate,
    filter_audit,
    language_model,
    license_scan,
    line_dedup,
    line_frequency,
    merkle_manifest,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    source_mix,
    token_files,
)
from tillroll.session import scratch_path

ITEMS = [("q1", "the wind of the river and a lamp"), (None, "stone"), ("q2", None), ("q3", "")]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokens(spark, docs):
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer())
    return token_files.read_token_files(spark, path)


def first_pieces(spark, docs):
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer())).where("piece = 0")


def quality(spark, docs):
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(60)] + [(3, 0), (None, 1)], "doc_id long, quality int")
    return quality_classifier.score_documents(docs, labels)


OPERATORS = {
    "token files": tokens,
    "language model": lambda spark, docs: language_model.score_texts(docs, docs["doc_id"] % 5 != 1),
    "license scan": lambda spark, docs: license_scan.scan_licenses(docs),
    "near-duplicates": lambda spark, docs: near_duplicates.near_duplicates(docs),
    "quality classifier": quality,
    "personal data": lambda spark, docs: personal_data.find_personal_data(docs),
    "quality rules": lambda spark, docs: line_frequency.judge_documents(docs),
    "benchmark search": lambda spark, docs: decontaminate.find_passages(docs, spark.createDataFrame(ITEMS, "item_id string, text string")),
    "line removal": lambda spark, docs: line_dedup.drop_repeated_lines(docs),
    "manifest": lambda spark, docs: merkle_manifest.build_manifest(docs, docs.columns),
    "packing": first_pieces,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, name):
    docs = odd_documents(spark)
    assert OPERATORS[name](spark, docs).count() == docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, documents(spark).limit(0)).count() == 0


def test_source_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert source_mix.mix_sources(docs).count() == docs.select("doc_id", "source").distinct().count()
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_filter_audit_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    report = filter_audit.audit_filters(docs, labels)
    last = report.where("step = 5").groupBy("filter_order").agg({"kept": "sum"}).distinct().collect()
    assert len({kept for _, kept in last}) == 1
    first = report.where("step = 1 and filter_order = 'ABCDE'").selectExpr("sum(kept + removed)").first()[0]
    assert first == docs.count()
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
