"""Counts of word sequences over a whole corpus, brought to the texts that hold them.

Texts are packed in chunks.  Each chunk asks for every sequence in it once,
as a sorted array of hashes cut into ranges; a task adds up one range from
all chunks and answers each with the totals.  However frequent a word or a
phrase is, it takes one place in each chunk's question, so no task gets
more than its share.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import blank_words, text_bytes

#: Bits of the hashes of two and three words; single words have all 64.
_PHRASE_BITS = np.uint64(48)
_WORDS_KEPT = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hash of each word as eight bytes, remembered after its first use."""

    def __missing__(self, word: bytes) -> bytes:
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value


_hashes = _Hashes()
_END = xxhash.xxh3_64_digest(b"")
END = np.frombuffer(_END, np.uint64)[0]


class Chunk(NamedTuple):
    """The tokens of some texts in a row: words and one end for each text."""

    sequences: list[np.ndarray]  # for each order, the hash of the sequence that ends at each token
    starts: np.ndarray  # first token of each text
    sizes: np.ndarray  # tokens of each text


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    value = (before ^ (before >> np.uint64(32))) * _MIX + word
    value = (value ^ (value >> np.uint64(29))) * _MIX
    return value ^ (value >> np.uint64(32))


def tokens(texts: list[bytes]) -> Chunk:
    """Hashes of all sequences in the texts; before its first word a text has only ends."""
    if len(_hashes) > _WORDS_KEPT:
        _hashes.clear()
    found = [b"".join(map(_hashes.__getitem__, blank_words(text))) + _END for text in texts]
    sizes = np.array([len(x) // 8 for x in found], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    word = np.frombuffer(b"".join(found), np.uint64)
    last = np.concatenate([[END], word[:-1]])
    second = np.concatenate([[END], last[:-1]])
    second[starts] = END
    pair = _joined(last, word)
    cut = np.uint64(64) - _PHRASE_BITS
    return Chunk([word, pair >> cut, _joined(_joined(second, last), word) >> cut], starts, sizes)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array; those of equal weight lie together, which suits sorted values."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_texts(docs: DataFrame, learned: Column, id_col: str, text_col: str, chunk_bytes: int = 6 << 20) -> DataFrame:
    """(chunk, ids, learned, sizes, data): the texts in compressed chunks of about ``chunk_bytes``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, flags, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0

        def chunk() -> pa.RecordBatch:
            columns = [[number], [pa.concat_arrays(ids).to_pylist()], [flags], [[len(x) for x in texts]], [zstandard.compress(b"".join(texts), 3)]]
            types = [pa.int64(), pa.list_(ids[0].type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["chunk", "ids", "learned", "sizes", "data"])

        for batch in batches:
            for i, text in enumerate(text_bytes(batch.column(2))):
                ids.append(batch.column(0).slice(i, 1))
                flags.append(batch.column(1)[i].as_py())
                texts.append(text)
                size += len(text)
                if size >= chunk_bytes:
                    yield chunk()
                    number, ids, flags, texts, size = number + 1, [], [], [], 0
        if texts:
            yield chunk()

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), learned.alias("learned"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, f"chunk bigint, ids array<{id_type}>, learned array<boolean>, sizes array<bigint>, data binary")


def unpacked(row: dict) -> tuple[Chunk, np.ndarray]:
    """A chunk's tokens, and whether the text of each is learned from."""
    data, ends = zstandard.decompress(row["data"]) if row["data"] else b"", np.cumsum(row["sizes"])
    chunk = tokens([data[end - size : end] for size, end in zip(row["sizes"], ends)])
    return chunk, np.repeat(np.array(row["learned"], dtype=bool), chunk.sizes)


def _ranges(found: np.ndarray, order: int, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of hashes ends in a sorted array."""
    bits = 64 if order == 0 else int(_PHRASE_BITS)
    return np.searchsorted(found, np.array([(k << bits) // ranges for k in range(1, ranges)], dtype=np.uint64)).tolist() + [len(found)]


def count_sequences(chunks: DataFrame, ranges: int) -> DataFrame:
    """(chunk, part, counts): how often the learned texts of the corpus hold each sequence of a chunk.

    ``part`` numbers the order and the range; ``corpus_counts`` puts them together.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk, learned = unpacked(row)
                parts, keys, counts = [], [], []
                for order, hashes in enumerate(chunk.sequences):
                    found, _ = np.unique(hashes, return_counts=True)  # sorts, which is faster here than without counts
                    known, times = np.unique(hashes[learned], return_counts=True)
                    own = np.zeros(len(found), dtype=np.uint32)
                    own[np.searchsorted(found, known)] = times
                    start = 0
                    for k, end in enumerate(_ranges(found, order, ranges)):
                        if end > start:
                            parts.append(order * ranges + k)
                            keys.append(_pack(found[start:end]))
                            counts.append(_pack(own[start:end]))
                        start = end
                columns = [pa.array([row["chunk"]] * len(parts), pa.int64()), pa.array(parts, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "part", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [_unpack(x, np.uint64) for x in table["keys"].to_pylist()]
        own = np.concatenate([_unpack(x, np.uint32) for x in table["counts"].to_pylist()])
        found, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, weights=own, minlength=len(found)).astype(np.uint64)
        ends = np.cumsum([len(x) for x in keys])
        answers = [_pack(totals[places[end - len(x) : end]]) for x, end in zip(keys, ends)]
        first = np.arange(len(keys)) == 0
        return pa.table(
            {
                "chunk": table["chunk"],
                "part": table["part"],
                "counts": pa.array(answers, pa.binary()),
                # Sums over the whole range, stated once.
                "distinct": pa.array(np.where(first, np.count_nonzero(totals), 0), pa.int64()),
                "total": pa.array(np.where(first, int(totals.sum()), 0), pa.int64()),
            }
        )

    asked = chunks.mapInArrow(ask, "chunk bigint, part int, keys binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk bigint, part int, counts binary, distinct bigint, total bigint")


def corpus_counts(chunk: Chunk, answers: list[tuple[int, bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order, the number of each token's sequence among the chunk's distinct ones, and these ones' counts."""
    totals = [_unpack(data, np.uint64).astype(np.int64) for _, data in sorted(answers)]
    totals, used, out = np.concatenate(totals), 0, []
    for hashes in chunk.sequences:
        found, places = np.unique(hashes, return_inverse=True)
        out.append((places, totals[used : used + len(found)]))
        used += len(found)
    return out


def plan_ranges(chunks: DataFrame, range_bytes: int = 24 << 20) -> int:
    """Number of hash ranges such that each task adds up the sequences of about ``range_bytes`` of text."""
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, x: total + x))).first()[0] or 0
    return max(1, -(-size // range_bytes))

