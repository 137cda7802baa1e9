"""Entry points ``job(spark, data_dir)`` over ``documents`` and its sister tables.

Each applies one operator with its production settings to the whole table
and returns a digest of the result for every document; the operators
themselves return texts, spans or files.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place, length and checksum as read back."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, ends = np.asarray(lists.values).astype("<u4"), np.asarray(lists.offsets)
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return (
        token_files.read_token_files(spark, path)
        .select("doc_id", "start", "n_tokens", "tokens")
        .mapInArrow(checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    held_out = quality_classifier.held_out("doc_id", fold=1)
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    measures = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return scored.select("doc_id", held_out.alias("held_out"), *measures)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document, and the licenses they name."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    named = F.transform("phrases", lambda x: x["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["first_word"])).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform("blocks", lambda x: x["containment"])), F.lit(0.0)))
        .alias("score"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    plan = source_mix.mix_sources(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, learned from the labelled ones."""
    scored = quality_classifier.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    every = F.sort_array(F.concat("spans", "discovered"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(every).alias("spans"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = line_frequency.judge_documents(_table(spark, data_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, F.col("failed").alias("base_failed"), "kept", "lost_words")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, x: total + x["words"]).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents make redundant, and a digest of the rest."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def received_documents_check(docs: DataFrame, received_text: str) -> DataFrame:
    """The manifest of ``documents`` rows, and whether the texts in another column still belong to it."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    checked = merkle_manifest.verify_rows(docs, columns, {"text": received_text})
    digest = merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256")
    return checked.select("doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from every source, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    cut = packing.cut_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return packing.pack_pieces(cut.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
