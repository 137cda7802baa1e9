"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics, transformed to be nearly normal.  A
normal distribution is fitted to each class, its covariance shrunk towards
the one that both classes share, and a document's score is the probability
of the good class given its statistics.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast_if_small, land
from tillroll.llm.words import text_bytes

_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = bytes(range(0x30, 0x3A))
_STOPS = b".,;:'"
_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in _STOPS)

STATISTICS = 11


def text_statistics(text: bytes) -> list[float]:
    """``STATISTICS`` transformed measures of a text, zeros for one without words."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    size, n = len(text), len(words)
    lines = text.split(b"\n")

    def share(count: float, of: int) -> float:
        return float(np.log(count / of + 0.003))

    def characters(kind: bytes) -> int:
        return size - len(text.translate(None, kind))

    return [
        float(np.log(n)),
        float(np.log(size / n)),
        float(np.log(len(set(words))) / np.log(n + 1)),
        share(sum(map(bytes.__eq__, words, words[1:])), n),
        share(characters(_CAPITALS), size),
        share(characters(_DIGITS), size),
        share(characters(_STOPS), size),
        share(characters(_SYMBOLS), size),
        float(np.log(len(lines) / n)),
        share(len(lines) - len(set(lines)), len(lines)),
        float(np.log(len(zlib.compress(text, 1)) / size)),
    ]


class Discriminant(NamedTuple):
    """Means and Cholesky factors of the two classes, and the log odds of class 1 before seeing a text."""

    means: np.ndarray
    factors: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        density = []
        for mean, factor in zip(self.means, self.factors):
            distance = np.linalg.solve(factor, (rows - mean).T)
            density.append(-0.5 * (distance**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
    """Fit from each class's row count, sums and sums of products.

    A class with no rows takes the mean of all rows; with no rows at all
    every score is one half.
    """
    total = max(1.0, counts.sum())
    overall = sums.sum(axis=0) / total
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], overall)
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    shared = scatter.sum(axis=0) / total + 1e-4 * np.eye(len(overall))
    own = [(1 - shrinkage) * s / n + shrinkage * shared if n > len(overall) else shared for s, n in zip(scatter, counts)]
    return Discriminant(means, np.linalg.cholesky(np.array(own)), float(np.log((counts[1] + 0.5) / (counts[0] + 0.5))))


def _moments(rows: DataFrame, classes: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row count, sums and sums of products of the statistics in each class, added up by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes, 1 + STATISTICS + STATISTICS**2))
        for batch in batches:
            labels, values = np.asarray(batch.column(0)), np.asarray(batch.column(1).flatten()).reshape(-1, STATISTICS)
            for k in range(classes):
                own = values[labels == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(classes), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["label", "total"])

    added = (
        rows.select(F.col("label").cast("int").alias("label"), "statistics")
        .mapInArrow(add, "label int, total array<double>")
        .select("label", F.posexplode("total").alias("place", "value"))
        .groupBy("label", "place")
        .agg(F.sum("value").alias("value"))
    )
    total = np.zeros((classes, 1 + STATISTICS + STATISTICS**2))
    for label, place, value in added.collect():  # one row for each class and moment
        total[label, place] = value
    return total[:, 0], total[:, 1 : 1 + STATISTICS], total[:, 1 + STATISTICS :].reshape(classes, STATISTICS, STATISTICS)


def held_out(id_col: str | Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document's id puts it in the fold that is not learned from."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    shrinkage: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document by what the labelled ones outside the held-out fold show.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; others are not
    used).  Returns a row for each document: ``id_col``, ``held_out`` and
    ``score``, the probability of label 1.  Only the text is looked at; null
    and empty texts have the statistics of a text without words.  A
    document with both labels counts for both, rows that repeat an id
    count as often as they occur, and other columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["id", "statistics"])

    id_type = docs.schema[id_col].dataType.simpleString()
    measured = land(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, f"id {id_type}, statistics array<double>"),
        "text-statistics",
    )
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("of_id"), F.col(label_col).alias("label")).distinct()
    known = broadcast_if_small(land(known.where(~held_out("of_id")), "quality-labels"))
    model = discriminant(*_moments(measured.join(known, F.col("id") == F.col("of_id"))), shrinkage)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(1).flatten()).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(values))], ["id", "score"])

    return measured.mapInArrow(score, f"id {id_type}, score double").select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "score")
