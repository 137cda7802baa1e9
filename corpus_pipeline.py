"""From raw documents to a mixed, tokenized training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents that go
on, with their columns; the last returns the token stream.  ``run`` writes
every stage's result to the cluster's shared folder and reads it back, so
a lost executor never repeats an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, line_frequency, near_duplicates, source_mix, token_files
from tillroll.llm.jobs import tokenizer_file
from tillroll.llm.tables import land
from tillroll.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules and cut boilerplate lines from the others."""
    kept = line_frequency.clean_documents(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return source_mix.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return them as read back."""
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, tokenizer_file())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder; returns the token stream."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
