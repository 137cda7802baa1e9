"""Near-duplicate documents by an inverted join on MinHash signatures.

A document is the set of its five-word shingles; two documents are linked
if their sets have a Jaccard similarity of at least 0.75, and documents
that links connect form a component.

Documents with equal sets are one class from the start.  Each class is
posted under the coordinates of its signature.  A coordinate combines
``ROWS`` MinHash values, so linked sets agree in each with probability
0.75 ** ROWS or more, and in at least ``MATCHES`` of ``COORDINATES`` except
about once in a million pairs.  Classes that share a posting list are
candidates; their links are confirmed on the full sets.

A posting list may be long, so its pairs are never all written out.  Each
list first compares its classes with one leader, then with another; lists
whose classes are connected by then are done.  Only between components that
still share a list are all pairs compared, by their signatures and then by
their sets, inside the tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast_if_small, land
from tillroll.llm.words import blank_words, slices, text_bytes

SHINGLE = 5
ROWS, COORDINATES, MATCHES = 3, 48, 6
#: A sketch keeps one byte of each MinHash value; linked sets agree in fewer
#: than this many bytes about once in 100,000 pairs.
SKETCH_MATCHES = 84
#: Texts of posted classes that one task compares, in bytes, and the least number of tasks to spread them over.
PART_BYTES, MIN_PARTS = 32_000_000, 512

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, ROWS * COORDINATES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; with fewer than five words, of all words as one."""
    words = blank_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = _mixed(found + hashes[i : i + len(found)])
    return np.unique(found)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets have a Jaccard similarity of at least 0.75."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 75 * (len(a) + len(b) - both)


def signature(found: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The coordinates of a set, as 64-bit values that name coordinate and value, and its sketch."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        least = np.minimum(least, (short[i : i + 2048] * _FACTORS).min(axis=1))
    parts = least.astype(np.uint64).reshape(COORDINATES, ROWS)
    values = np.arange(COORDINATES, dtype=np.uint64)
    for i in range(ROWS):
        values = _mixed(values + (parts[:, i] << np.uint64(8)))
    return values, (least & np.uint32(0xFF)).astype(np.uint8).tobytes()


def _signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_key, places, sketch), one row for each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1000):
                sizes, keys, places, sketches = [], [], [], []
                for i, text in zip(part.column(0), text_bytes(part.column(1))):
                    found = shingle_set(text)
                    sizes.append(len(found))
                    # Documents without words are classes of their own.
                    keys.append(xxhash.xxh3_128_digest(found.tobytes() if len(found) else f"none {i.as_py()}".encode()))
                    values, sketch = signature(found) if len(found) else (np.empty(0, np.uint64), b"")
                    places.append(values.view(np.int64))
                    sketches.append(sketch)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in places])])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(places))),
                        pa.array(sketches, pa.binary()),
                    ],
                    ["id", "n_shingles", "set_key", "places", "sketch"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, f"id {id_type}, n_shingles bigint, set_key binary, places array<bigint>, sketch binary"
    )


def _postings(classes: DataFrame) -> DataFrame:
    """(place, coordinate, id, weight, listed): classes under each coordinate value that they share with others.

    Two sets that agree in ``MATCHES`` coordinates also do so without the
    ``MATCHES - 1`` most frequent values of each, which are left out: the
    longest lists fall away.  ``weight`` adds up the lengths of a class's lists,
    ``listed`` has a bit for each coordinate under which the class is posted.
    """
    entries = classes.select("id", F.posexplode("places").alias("coordinate", "place"))
    shared = entries.groupBy(F.col("place").alias("of_place")).count().where("count > 1")
    of_class = Window.partitionBy("id")
    return (
        entries.join(shared, F.col("place") == F.col("of_place"))
        .withColumn("from_longest", F.row_number().over(of_class.orderBy(F.desc("count"), F.desc("place"))))
        .withColumn("weight", F.sum("count").over(of_class))
        .where(F.col("from_longest") >= MATCHES)
        .withColumn("listed", F.bit_or(F.expr("shiftleft(1L, coordinate)")).over(of_class))
        .select("place", "coordinate", "id", "weight", "listed")
    )


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that links (a, b) connect with each linked id.

    Every round takes the smallest label among neighbours and then that
    label's own label, so distances shrink by more than half.
    """
    edges = land(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = land(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("near_id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("near_id")).select("id", "component", F.least("component", "near").alias("lower"))
        of_label = labels.select(F.col("id").alias("label_id"), F.col("component").alias("label"))
        after = land(
            lower.join(of_label, F.col("lower") == F.col("label_id")).select("id", F.col("component").alias("before"), F.least("lower", "label").alias("component")),
            "labels",
        )
        labels = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return labels


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b) whose full shingle sets are similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leader_set = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), text_bytes(batch.column(2)), text_bytes(batch.column(3))):
                if leader_set is None or a != leader:  # rows come sorted by a
                    leader, leader_set = a, shingle_set(text_a)
                keep.append(similar(leader_set, shingle_set(text_b)))
            yield pa.RecordBatch.from_arrays([x.filter(pa.array(keep, pa.bool_())) for x in batch.columns[:2]], ["a", "b"])

    id_type = pairs.schema["a"].dataType.simpleString()
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {id_type}, b {id_type}")


def _with_leader(postings: DataFrame, rank: str) -> DataFrame:
    """Pairs of each list's leader, the class with the greatest ``rank``, and its other classes."""
    leaders = postings.groupBy(F.col("place").alias("of_place")).agg(F.max(F.struct(F.expr(rank).alias("rank"), "id", "component")).alias("leader"))
    return (
        postings.join(leaders, F.col("place") == F.col("of_place"))
        .where(F.col("component") != F.col("leader.component"))
        .select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """(set_id, shingles): the packed shingle set of each text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1000):
                packed = [shingle_set(text).tobytes() for text in text_bytes(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["set_id", "shingles"])

    return texts.select("id", "text").mapInArrow(pack, f"set_id {texts.schema['id'].dataType.simpleString()}, shingles binary")


def _all_pairs(postings: DataFrame, classes: DataFrame, texts: DataFrame, block: int = 2000) -> DataFrame:
    """Links between classes from different components, from all lists.

    Lists are cut into blocks of about ``block`` classes, and tasks compare
    blocks two by two: sketches first, then the sets of those that agree.
    A pair that shares several lists is compared in the first of them
    alone, and a task leaves out links between components that its earlier
    links connect.  Short lists share a task, as many as fit in about
    ``PART_BYTES`` of texts.
    """
    id_type = postings.schema["id"].dataType.simpleString()
    postings = land(postings, "open-postings")
    sizes = postings.groupBy(F.col("place").alias("of_place")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    open_ids = postings.select(F.col("id").alias("open_id")).distinct()
    open_texts = texts.join(open_ids, F.col("id") == F.col("open_id"), "left_semi")
    sets = _shingle_sets(open_texts)
    # A set takes about as many bytes as its text, and goes along with each posting.
    sent = postings.join(open_texts.select(F.col("id").alias("text_id"), F.octet_length("text").alias("bytes")), F.col("id") == F.col("text_id"))
    parts = max(MIN_PARTS, (sent.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES)
    rows = (
        postings.join(sizes, F.col("place") == F.col("of_place"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("place", "coordinate", "listed", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(classes.select(F.col("id").alias("class_id"), "places", "sketch"), F.col("id") == F.col("class_id"))
        .join(sets, F.col("id") == F.col("set_id"))
        .withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts)))
        .select("part", "i", "j", "place", "coordinate", "listed", "id", "component", "places", "sketch", "shingles")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", kind="stable")
        ids, groups = rows["id"].to_numpy(), rows["component"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        places, coordinates = rows["place"].to_numpy(), rows["coordinate"].to_numpy()
        values = np.stack(rows["places"].to_numpy())
        listed = (rows["listed"].to_numpy()[:, None] >> np.arange(COORDINATES)) & 1 == 1
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        joined: dict = {}

        def component(of):
            while of in joined:
                of = joined[of]
            return of

        found = set()
        cuts = [0, *(np.flatnonzero(places[1:] != places[:-1]) + 1), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            for k in range(start, end - 1):
                agree = (sketches[k + 1 : end] == sketches[k]).sum(axis=1) >= SKETCH_MATCHES
                near = k + 1 + np.flatnonzero(agree & (groups[k + 1 : end] != groups[k]))
                same = (values[near] == values[k]) & listed[near] & listed[k]
                for x in near[same.argmax(axis=1) == coordinates[k]]:
                    a, b = component(groups[k]), component(groups[x])
                    if a != b and similar(sets[k], sets[x]):
                        joined[max(a, b)] = min(a, b)
                        found.add((min(ids[k], ids[x]), max(ids[k], ids[x])))
        return pd.DataFrame(list(found), columns=["a", "b"])

    return rows.groupBy("part", "i", "j").applyInPandas(compare, f"a {id_type}, b {id_type}").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Returns a row for each document: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id that links connect it with, its own
    included) and ``kept`` (whether it is that one document).  Words are
    separated by white space and compared with A-Z in lower case.  A text
    of fewer than five words is one shingle; a document without words is
    linked with nothing.  Rows that repeat an id and a text are kept or
    dropped together.  Rows without an id take part under the smallest id
    of their component; where that has no id at all, they are kept.
    """
    signed = land(_signatures(docs, id_col, text_col), "signatures")
    classes = land(
        signed.groupBy("set_key").agg(F.min("id").alias("id"), F.first("places").alias("places"), F.first("sketch").alias("sketch")), "classes"
    )
    postings = land(_postings(classes.where("id is not null")), "postings")
    active = broadcast_if_small(land(postings.select(F.col("id").alias("active_id")).distinct(), "candidates"))
    texts = land(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(active, F.col("id") == F.col("active_id")).select("id", "text"), "candidate-texts"
    )

    links, found = None, None
    for choose in (
        lambda rows: _with_leader(rows, "weight"),
        lambda rows: _with_leader(rows, "xxhash64(id, place)"),
        lambda rows: _all_pairs(rows, classes, texts),
    ):
        if found is None:
            lists = postings.withColumn("component", F.col("id"))
        else:
            labelled = postings.join(found.withColumnRenamed("id", "of_id"), F.col("id") == F.col("of_id"), "left").select(
                "place", "coordinate", "listed", "id", "weight", F.coalesce("component", "id").alias("component")
            )
            open_lists = labelled.groupBy(F.col("place").alias("open_place")).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            lists = labelled.join(open_lists, F.col("place") == F.col("open_place")).drop("open_place", "low", "high")
        confirmed = land(_confirmed(land(choose(lists), "pairs"), texts), "confirmed")
        if not confirmed.isEmpty():
            links = confirmed if links is None else links.union(confirmed)
            found = components(links)

    named = classes.select(F.col("set_key").alias("class_key"), F.col("id").alias("class_id"))
    if found is not None:
        named = named.join(found, F.col("class_id") == F.col("id"), "left").select("class_key", F.coalesce("component", "class_id").alias("class_id"))
    return (
        signed.join(named, F.col("set_key") == F.col("class_key"))
        .select(F.col("id").alias(id_col), "n_shingles", F.col("class_id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with their own columns, that are kept from each component."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped_id"))
    dropped = broadcast_if_small(land(dropped.distinct(), "dropped"))
    return docs.select(F.struct("*").alias("row")).join(dropped, F.col("row")[id_col].eqNullSafe(F.col("dropped_id")), "left_anti").select("row.*")
