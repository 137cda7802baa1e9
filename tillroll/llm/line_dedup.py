"""Removal of lines that many documents repeat."""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast_if_small, land
from tillroll.llm.words import SPACE, text_bytes


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's trimmed lower-case form, or None if that is shorter than ``min_chars``."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keys): for each document that loses lines, the keys of those lines.

    A key that at least ``min_docs`` documents hold stays only in the
    document with the largest id.  Rows with a null id never are that
    document, unless all its rows have none.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0), [
                [k for k in {line_key(x, min_chars) for x in text.split(b"\n")} if k] for text in text_bytes(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(pa.binary()))], ["id", "keys"])

    id_type = docs.schema[id_col].dataType.simpleString()
    lines = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(keys, f"id {id_type}, keys array<binary>")
        .select("id", F.explode("keys").alias("key"))
    )
    shared = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)
    # Sent to the tasks where it is small, so that the holders of a very common line never meet in one.
    shared = broadcast_if_small(land(shared.select("key", "keeper"), "repeated-lines"))
    return (
        lines.join(shared, "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id")
        .agg(F.collect_set("key").alias("keys"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the lines that many documents repeat.

    Returns ``id_col``, ``text`` (the lines that stay, in their order),
    ``n_lines`` before dropping and ``n_dropped``.  Lines are compared by
    their trimmed form with A-Z in lower case; only forms of at least
    ``min_chars`` characters that occur in at least ``min_docs`` documents
    are dropped, and the document with the largest id keeps them.  A null
    or empty text is one empty line.  Rows that repeat an id count as
    documents of their own but keep or lose lines together.  Other columns
    are ignored.
    """

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, after = [], [], []
            for text, gone in zip(text_bytes(batch.column(1)), batch.column(2)):
                lines = text.split(b"\n")
                before.append(len(lines))
                if gone.is_valid:
                    drop = set(gone.as_py())
                    lines = [x for x in lines if line_key(x, min_chars) not in drop]
                after.append(len(lines))
                texts.append(b"\n".join(lines))
            dropped = [b - a for b, a in zip(before, after)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "text", "n_lines", "n_dropped"],
            )

    lost = repeated_lines(docs, min_chars, min_docs, id_col, text_col).withColumnRenamed("id", "lost_id")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        rows.join(lost, F.col("id").eqNullSafe(F.col("lost_id")), "left")
        .select("id", "text", "keys")
        .mapInArrow(rebuild, f"id {id_type}, text string, n_lines bigint, n_dropped bigint")
        .withColumnRenamed("id", id_col)
    )
