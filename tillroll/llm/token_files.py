"""Token ids of documents as Parquet files for training, written in document order.

One row is one document: its id, its place in the token stream and its
ids as a list column.  The ids are dictionary encoded (delta encoded where
a dictionary would not pay), row groups have a set size and every page is
indexed, so a reader of some documents or of the metadata alone touches
only those pages and columns.
"""

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillroll.llm.words import slices

#: Words whose ids each Python worker remembers (about 200 bytes each).
WORDS_KEPT = 1_000_000


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space.

    Such a tokenizer lower-cases, keeps runs of letters whole and gives a
    text the ids of its words in turn, so each word is encoded once and
    remembered.  Texts with "<|" may hold the
    tokenizer's special tokens and are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Small letters a-z need no normalizing, which takes longer than their encoding.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        self.ids: dict[str, bytes] = {}
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        got = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in got]

    def _encode_letters(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Ids of words of letters only, encoded as one text: each ends with an end-of-word token."""
        ids = self._encode([" ".join(words)], tokenizer)[0]
        ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
        if len(ends) != len(words):
            return self._encode(words)
        return [ids[i:j] for i, j in zip([0, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        """Remember new words; the punctuation that follows letters is encoded apart from them."""
        cores, ended, rest = set(), [], set()
        for word in words:
            core = word.rstrip(punctuation)
            # Lower-casing may add marks, which join the punctuation after them.
            if core.lower().isalpha():
                cores.add(core)
                if len(core) < len(word):
                    ended.append((word, core, word[len(core) :]))
                    rest.add(ended[-1][2])
            else:
                rest.add(word)
        cores = cores.difference(self.ids)
        for tokenizer, some in ((self.plain, [x for x in cores if x.isascii()]), (self.tokenizer, [x for x in cores if not x.isascii()])):
            self.ids.update(zip(some, self._encode_letters(some, tokenizer)))
        rest = list(rest.difference(self.ids))
        self.ids.update(zip(rest, self._encode(rest)))
        self.ids.update((word, self.ids[core] + self.ids[end]) for word, core, end in ended)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.ids) > WORDS_KEPT:
            self.ids.clear()
        found = list(map(self.ids.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([words[i] for i in new])
        for i in new:
            found[i] = self.ids[words[i]]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, each text followed by ``end_id``, and where each text ends.

        A null text is empty.  Every different word is looked up once; the
        ids of a text are then put together by position.
        """
        texts = texts.fill_null("")
        whole = pc.match_substring(texts, "<|")
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(whole, "", texts)))
        found = words.flatten().dictionary_encode()
        parts = self._word_ids(found.dictionary.to_numpy(zero_copy_only=False).tolist())

        # What closes a text is one more part: the end, after all ids if the text is encoded whole.
        end = np.array([end_id], dtype="<u4").tobytes()
        closing = np.full(len(texts), len(parts))
        parts.append(end)
        closing[whole.to_numpy(zero_copy_only=False)] = len(parts) + np.arange(pc.sum(whole).as_py())
        parts += [ids + end for ids in self._encode(texts.filter(whole).to_pylist())]
        text_ends = np.cumsum(pc.list_value_length(words).to_numpy())
        order = np.insert(found.indices.to_numpy().astype(np.int64), text_ends, closing)

        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        counts = lengths[order]
        ends = np.cumsum(counts)
        shift = (np.cumsum(lengths) - lengths)[order] - (ends - counts)
        ids = np.frombuffer(b"".join(parts), dtype="<u4")[np.repeat(shift, counts) + np.arange(ends[-1])]
        return ids, ends[text_ends + np.arange(len(texts))]


_encoders: dict[int, WordEncoder] = {}


def read_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer's definition, about a megabyte, for every executor."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def shared_encoder(definition: Broadcast) -> WordEncoder:
    """This Python worker's encoder, which later tasks use again."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition.value)
    return _encoders[key]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``id_col``.

    ``tokenizer_file`` is a definition of the tokenizers library whose
    tokens do not span white space.  Each document ends with ``end_id``; a
    null or empty text has only that.  Rows without an id come first, rows
    that repeat an id follow each other.  Other columns are not written.

    Columns: ``id_col``; ``shard`` (files in ascending order); ``shard_start``
    (ids before the document in its shard); ``n_tokens``; ``tokens``.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = shared_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, 500)):
            ids, ends = encoder.encode(batch.column(1), end_id)
            counts = np.diff(ends, prepend=0)
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            values = pa.array(ids.view("<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ends), shard, dtype=np.int32)),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(offsets, values),
                ],
                ["id", "shard", "shard_start", "n_tokens", "tokens"],
            )
            start += int(ends[-1])

    id_type = docs.schema[id_col].dataType.simpleString()
    (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(encode, f"id {id_type}, shard int, shard_start bigint, n_tokens bigint, tokens array<int>")
        .withColumnRenamed("id", id_col)
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.writer.version", "v2")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids before each in the whole stream.

    Filters on the id and the choice of columns reach the files: reading
    starts and counts never reads the ids.
    """
    files = spark.read.parquet(path)
    # One row for each shard, so this window stays small.
    before = Window.orderBy("of_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        files.groupBy(F.col("shard").alias("of_shard"))
        .agg(F.sum("n_tokens").alias("in_shard"))
        .select("of_shard", F.coalesce(F.sum("in_shard").over(before), F.lit(0)).alias("shards_before"))
    )
    return (
        files.join(F.broadcast(starts), files["shard"] == starts["of_shard"])
        .withColumn("start", F.col("shards_before") + F.col("shard_start"))
        .drop("shard", "shard_start", "of_shard", "shards_before")
    )
