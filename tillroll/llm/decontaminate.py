"""Search for benchmark passages in training documents."""

import re
import uuid
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast_if_small, land
from tillroll.llm.words import terms, text_bytes

#: The same terms as ``words.terms``, to find their places in an original text with its capitals.
_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

_FOUND = pa.list_(pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
_automata: dict[str, ahocorasick.Automaton] = {}


def windows(text: bytes, size: int) -> set[bytes]:
    """Every run of ``size`` consecutive terms of a text, or all of them if there are fewer."""
    found = terms(text)
    return {b" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} - {b""}


def window_blocks(items: Iterable[tuple[str, bytes]], size: int, block: int) -> Iterator[dict[bytes, list[str]]]:
    """Windows of the items with the items that hold them, in blocks of about ``block`` windows."""
    found: dict[bytes, list[str]] = {}
    for item, text in items:
        for window in windows(text, size):
            found.setdefault(window, []).append(item)
        if len(found) >= block:
            yield found
            found = {}
    if found:
        yield found


def _automaton(name: str, shared: Broadcast) -> ahocorasick.Automaton:
    """The automaton over a broadcast block of windows, built once in each Python worker."""
    if name not in _automata:
        _automata.clear()
        machine = ahocorasick.Automaton()
        for window, items in shared.value.items():
            machine.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
        machine.make_automaton()
        _automata[name] = machine
    return _automata[name]


def _search(machine: ahocorasick.Automaton, found_terms: list[bytes]) -> list[dict]:
    """For each item, the merged runs of document words that its windows cover."""
    text = f" {b' '.join(found_terms).decode('latin-1')} "
    hits = [(end, length, items) for end, (length, items) in machine.iter(text)]
    if not hits:
        return []
    ends = np.cumsum([len(x) + 1 for x in found_terms])
    runs: dict[str, list[list[int]]] = {}
    for end, length, items in hits:
        last = int(np.searchsorted(ends, end))
        for item in items:
            of_item = runs.setdefault(item, [])
            if of_item and last - length + 1 <= of_item[-1][1] + 1:
                of_item[-1][1] = max(of_item[-1][1], last)
                of_item[-1][0] = min(of_item[-1][0], last - length + 1)
            else:
                of_item.append([last - length + 1, last])
    return [{"item": item, "first_word": a, "last_word": b} for item, of_item in runs.items() for a, b in of_item]


def _spans(text: bytes, found: list[dict]) -> list[dict]:
    """Hit stretches of the original text as code point offsets, end exclusive."""
    places = [m.span() for m in _TERM.finditer(text.decode())]
    merged: list[list[int]] = []
    for first, last in sorted((x["first_word"], x["last_word"]) for x in found):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [{"start": places[a][0], "end": places[b][1], "words": b - a + 1} for a, b in merged]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    block: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    Returns a row for each document: ``id_col``, ``n_words``, ``items`` (ids
    of the items found, as sorted distinct strings) and ``spans`` (stretches
    of the original text to cut or mask: ``start``, ``end`` in code points
    and ``words``).  An item with fewer words is one window; an item or a
    document without words matches nothing; items without an id are named
    "null".  Repeated rows are each searched.

    The items are the query set and all documents are searched: each text
    is scanned once by one Aho-Corasick automaton over all items.  Should
    the items hold more than about ``block`` windows, they are taken in
    blocks of that size, and the texts are searched for one block after the
    other.  So the driver and every task hold one automaton at a time,
    whatever the size of the benchmark.  A very long text is searched whole,
    in time in proportion to its length; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("null")), F.coalesce(F.col(item_text_col), F.lit("")))
    blocks = window_blocks(((r[0], r[1].encode()) for r in rows.toLocalIterator()), window, block)

    def search(batches: Iterator[pa.RecordBatch], of, last: bool) -> Iterator[pa.RecordBatch]:
        machine = _automaton(*of)
        for batch in batches:
            counts, results, spans = [], [], []
            for text, before in zip(text_bytes(batch.column(1)), batch.column(2)):
                found_terms = terms(text)
                found = (before.as_py() or []) + (_search(machine, found_terms) if len(machine) else [])
                counts.append(len(found_terms))
                results.append(found)
                if last:
                    spans.append(_spans(text, found) if found else [])
            if last:
                names = [sorted({x["item"] for x in found}) for found in results]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(counts, pa.int64()),
                        pa.array(names, pa.list_(pa.string())),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))),
                    ],
                    ["id", "n_words", "items", "spans"],
                )
            else:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(results, _FOUND)], ["id", "text", "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found_type = "array<struct<item:string,first_word:int,last_word:int>>"
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(found_type).alias("found"))
    current = next(blocks, {})
    for following in blocks:
        of = (uuid.uuid4().hex, spark.sparkContext.broadcast(current))
        out = land(out.mapInArrow(lambda batches, of=of: search(batches, of, False), f"id {id_type}, text string, found {found_type}"), "searched")
        of[1].destroy()
        current = following
    of = (uuid.uuid4().hex, spark.sparkContext.broadcast(current))
    out = out.mapInArrow(
        lambda batches: search(batches, of, True),
        f"id {id_type}, n_words bigint, items array<string>, spans array<struct<start:int,end:int,words:int>>",
    )
    return out.withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents, with their own columns, that repeat no passage of a benchmark item."""
    found = find_passages(docs, items, id_col=id_col, **options)
    hit = found.where(F.size("items") > 0).select(F.col(id_col).alias("hit_id")).distinct()
    hit = broadcast_if_small(land(hit, "contaminated"))
    return docs.select(F.struct("*").alias("row")).join(hit, F.col("row")[id_col].eqNullSafe(F.col("hit_id")), "left_anti").select("row.*")
