"""Packs documents into training sequences of a fixed length, as few as possible.

Longer documents are cut into full pieces and a rest.  Packing is
hierarchical: pieces are sorted by length and dealt in turn to tasks, so
that each has its share of long and short ones, and packs them best-fit,
the longest first.  Nearly full sequences are then done.  The emptiest ones
become items of the next round, in which groups of tasks are packed
together, until one group remains.

Best-fit leaves each task at most one sequence that is half full or less,
and two others never fit together.  So a group of ``FAN_IN`` tasks can
save sequences only by moving those few into others, for which the
``FAN_IN`` emptiest of each task are enough.  A round therefore loses
nothing by sending on no more than these, and no task grows with the table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import land
from tillroll.llm.token_files import read_definition, shared_encoder
from tillroll.llm.words import slices

#: Tasks whose emptiest sequences are packed together in the next round.
FAN_IN = 16
#: Pieces that a task packs.
TASK_PIECES = 20_000


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every text and ``end_id``, in pieces of at most ``capacity``.

    ``tokenizer_file`` is a definition of the tokenizers library whose
    tokens do not span white space.  A null or empty text has only its end.

    Columns: ``id_col``; ``piece`` from 0; ``start`` (ids of the document
    before it); ``length``; ``tokens``, little-endian unsigned 32-bit ids.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in (part for whole in batches for part in slices(whole, 500)):
            rows, starts, pieces = [], [], []
            tokens, ends = encoder.encode(batch.column(1), end_id)
            for row, ids in enumerate(x.tobytes() for x in np.split(tokens, ends[:-1])):
                cuts = range(0, len(ids), width)
                rows += [row] * len(cuts)
                starts += cuts
                pieces += [ids[i : i + width] for i in cuts]
            start = np.array(starts, np.int64) // 4
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array((start // capacity).astype(np.int32)),
                pa.array(start),
                pa.array([len(x) // 4 for x in pieces], pa.int64()),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, piece int, start bigint, length bigint, tokens binary"
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put the longest item first, each into the fullest sequence that has room.

    Returns each item's sequence and offset, and how far every sequence is filled.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, filled = 0, []  # bit n of rooms: some sequence has room for exactly n
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(filled)
            filled.append(0)
        sequence[item], offset[item] = at, capacity - room
        room -= length
        filled[at] = capacity - room
        by_room[room].append(at)
        rooms |= 1 << room
    return sequence, offset, np.array(filled, np.int64)


def _emptiest(filled: np.ndarray) -> np.ndarray:
    """Marks the sequences that go on to the next round."""
    marked = np.zeros(len(filled), bool)
    marked[np.argsort(filled, kind="stable")[: FAN_IN + 1]] = True
    return marked


_PLACE = "sequence_id bigint, offset bigint, filled bigint, open boolean"


def _placed(rows: pa.Table, places: list[np.ndarray]) -> pa.Table:
    for name, values in zip(("sequence_id", "offset", "filled", "open"), places):
        rows = rows.append_column(name, pa.array(values))
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Every row with its ``sequence_id`` and its ``offset`` there.

    A sequence holds its pieces without gaps.  Lengths must be between 0
    and ``capacity``; a missing length counts as 0.  Other columns pass
    through, so leave token ids out until the places are known.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("bigint")
    fits = F.assert_true(length.between(0, capacity), f"a piece is longer than {capacity}")
    checked = pieces.select(F.struct(*kept).alias("row"), F.coalesce(fits.cast("bigint"), length).alias("length"))
    stored = land(checked.withColumn("number", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-stored.count() // TASK_PIECES))
    by_length = stored.repartitionByRange("length", "number").sortWithinPartitions("length", "number")
    dealt = by_length.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sequence, offset, filled = best_fit(rows["length"].to_numpy(), capacity)
        places = [sequence + (key[0].as_py() << 32), offset, filled[sequence], _emptiest(filled)[sequence]]
        return _placed(rows.select(["row", "group"]), places)

    schema = T.StructType([dealt.schema["row"], T.StructField("group", T.LongType()), *T.StructType.fromDDL(_PLACE)])
    packed = land(dealt.groupBy("group").applyInArrow(pack, schema), "packed-pieces")

    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Pack the sequences of several tasks; rows are those of the first round, wherever they stand by now."""
        ids, first, row = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        into, shift, filled = best_fit(rows["filled"].to_numpy()[first], capacity)
        host = np.zeros(len(filled), np.int64)
        host[into[shift == 0]] = ids[shift == 0]
        at = into[row]
        places = [host[at], rows["offset"].to_numpy() + shift[row], filled[at], _emptiest(filled)[at]]
        return _placed(rows.select(["origin", "group"]), places)

    moves = []
    rest = packed.where("open").groupBy("sequence_id", "group").agg(F.max("filled").alias("filled"))
    rest = rest.select(F.col("sequence_id").alias("origin"), "group", "sequence_id", F.lit(0).cast("bigint").alias("offset"), "filled")
    while groups > 1:
        merged = rest.withColumn("group", F.floor(F.col("group") / FAN_IN)).groupBy("group")
        merged = land(merged.applyInArrow(merge, f"origin bigint, group bigint, {_PLACE}"), "merged-sequences")
        groups = -(-groups // FAN_IN)
        moves.append(merged if groups == 1 else merged.where(~F.col("open")))
        rest = merged.where("open").drop("open")
    moved = spark.createDataFrame([], "origin bigint, into bigint, shift bigint")
    for step in moves:
        moved = moved.union(step.select("origin", "sequence_id", "offset"))
    return packed.join(moved, packed["sequence_id"] == moved["origin"], "left").select(
        "row.*",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that still have their ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["tokens"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("tokens"))
