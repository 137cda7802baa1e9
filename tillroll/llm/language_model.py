"""Probability of texts under a language model that mixes contexts online.

A word is predicted by three counts over the corpus: how often it occurs,
how often it follows the word before it, and how often the two words
before it.  Two bits decide which of these predictions counts: whether the
word comes from what followed the two words, and if not, whether from what
followed the one.  Several predictors give the probability of each bit,
every one from its own hashed context (how well the contexts are known,
what they predicted lately, how well they did in this text so far).  Their
opinions are added as log odds with weights that a gate selects, and a last
table refines the sum.  Tables and weights learn online, token by token.

The bits' probabilities weigh the three predictions, so a text's
probability is a proper product over its tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ngram_counts import corpus_counts, count_sequences, packed_texts, plan_ranges, unpacked
from tillroll.llm.tables import land

#: Places of each predictor's table, predictors, gates, and steps of the refinement.
SLOTS, PREDICTORS, GATES, STEPS = 1024, 4, 4, 24
BITS = 2
_TABLE = BITS * PREDICTORS * SLOTS
_REFINE = BITS * GATES * STEPS
_WEIGHTS = BITS * GATES * PREDICTORS
#: Tokens after which tables and weights are brought up to date.
STRIDE = 8192


def _level(counts: np.ndarray) -> np.ndarray:
    """0 for none, then one more for each four-fold count, up to 7."""
    return np.minimum((np.frexp(counts.astype(np.float32))[1] + 1) // 2, 7)


def _odds(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -12, 12)))


def _contexts(levels: np.ndarray, known: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's table place and the gate, for both bits; all from what precedes a token.

    ``levels`` (2, n) tells how well known the two contexts are, ``known``
    (2, n) whether they had seen the token that came.
    """
    n = levels.shape[1]
    place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))

    def earlier(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(values)
        out[by:] = values[:-by] if by < n else values[:0]
        return np.where(place >= by, out, 0)

    slots, gates = np.empty((BITS, PREDICTORS, n), np.int64), np.empty((BITS, n), np.int64)
    both = levels[0] * 8 + levels[1]
    for bit in range(BITS):
        hits = known[bit].astype(np.int64)
        last, second, third = (earlier(hits, k) for k in (1, 2, 3))
        sofar = np.cumsum(hits) - hits
        sofar = sofar - np.repeat(sofar[starts], np.diff(np.append(starts, n)))
        share = np.minimum(8 * sofar // np.maximum(place, 1), 7)
        slots[bit] = [
            both,
            levels[bit] * 8 + last * 4 + second * 2 + third,
            (both * 16 + earlier(levels[0], 1) * 2 + last) * 40503 % SLOTS,
            (levels[bit] * 8 + share) * 8 + np.minimum(np.log2(place + 1).astype(np.int64) // 2, 7),
        ]
        gates[bit] = last * 2 + second
    return slots, gates


class ContextMixer:
    """Predicts the two bits of each token and learns from what came."""

    def __init__(self, state: np.ndarray | None = None):
        state = self.fresh() if state is None else state
        at = np.cumsum([_TABLE, _TABLE, _REFINE, _REFINE])
        parts = np.split(state.astype(np.float64), at)
        self.seen, self.ones = (x.reshape(BITS, PREDICTORS, SLOTS) for x in parts[:2])
        self.refine_seen, self.refine_ones = (x.reshape(BITS, GATES, STEPS) for x in parts[2:4])
        self.weights = parts[4].reshape(BITS, GATES, PREDICTORS)

    @staticmethod
    def fresh() -> np.ndarray:
        return np.concatenate([np.zeros(2 * _TABLE + 2 * _REFINE), np.full(_WEIGHTS, 1 / PREDICTORS)])

    def state(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.seen, self.ones, self.refine_seen, self.refine_ones, self.weights)])

    def _bit(self, bit: int, slots: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(probability, before refinement, opinions, refinement step)"""
        opinions = np.stack([_odds((self.ones[bit, i, s] + 0.02) / (self.seen[bit, i, s] + 0.4)) for i, s in enumerate(slots)])
        mixed = _probability((self.weights[bit][gate].T * opinions).sum(axis=0))
        step = np.clip((_odds(mixed) + 12).astype(np.int64), 0, STEPS - 1)
        seen, ones = self.refine_seen[bit, gate, step], self.refine_ones[bit, gate, step]
        return (mixed + (ones + 20 * mixed) / (seen + 20)) / 2, mixed, opinions, step

    def gains(self, ratios: np.ndarray, slots: np.ndarray, gates: np.ndarray, learn: bool = False) -> np.ndarray:
        """How much likelier the mix makes each token than its frequency alone.

        ``ratios`` (2, n) says the same of the two contexts' own predictions,
        zero where they do not know the token.
        """
        bits = [self._bit(bit, slots[bit], gates[bit]) for bit in range(BITS)]
        first, second = bits[0][0], bits[1][0]
        parts = np.stack([first * ratios[0], (1 - first) * second * ratios[1], (1 - first) * (1 - second)])
        total = parts.sum(axis=0)
        if learn:
            self._learn(bits, slots, gates, parts / total)
        return total

    def _learn(self, bits: list[tuple], slots: np.ndarray, gates: np.ndarray, came_from: np.ndarray) -> None:
        """Count each bit as one as far as its prediction explains the token, and correct the weights."""
        coded = [np.ones(came_from.shape[1]), 1 - came_from[0]]
        for bit, (_, mixed, opinions, step) in enumerate(bits):
            one, of, gate = came_from[bit], coded[bit], gates[bit]
            for i, s in enumerate(slots[bit]):
                self.seen[bit, i] += np.bincount(s, of, SLOTS)
                self.ones[bit, i] += np.bincount(s, one, SLOTS)
            where = gate * STEPS + step
            self.refine_seen[bit] += np.bincount(where, of, GATES * STEPS).reshape(GATES, STEPS)
            self.refine_ones[bit] += np.bincount(where, one, GATES * STEPS).reshape(GATES, STEPS)
            error, times = one - of * mixed, np.bincount(gate, of, GATES) + 50
            for i, opinion in enumerate(opinions):
                self.weights[bit, :, i] += 0.3 * np.bincount(gate, error * opinion, GATES) / times


def _predictions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ratios, table places and gates of all tokens in a batch, and the first token of each text."""
    data = batch.column(batch.schema.get_field_index("tokens")).to_pylist()
    parts = [np.frombuffer(x, np.float16).reshape(3, -1) for x in data]
    sizes = np.array([x.shape[1] for x in parts])
    ratios = np.concatenate([x[:2] for x in parts], axis=1).astype(np.float64)
    both = np.concatenate([x[2] for x in parts]).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    slots, gates = _contexts(np.stack([both // 8, both % 8]), ratios > -30, starts)
    return np.where(ratios > -30, np.exp2(ratios), 0.0), slots, gates, starts


def _fit(tokens: DataFrame) -> np.ndarray:
    """Learn online in every partition; tables are added up and weights averaged."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = ContextMixer(), 0
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                ratios, slots, gates, _ = _predictions(part)
                for i in range(0, ratios.shape[1], STRIDE):
                    mixer.gains(ratios[:, i : i + STRIDE], slots[:, :, i : i + STRIDE], gates[:, i : i + STRIDE], learn=True)
                n += ratios.shape[1]
        state = mixer.state()
        state[-_WEIGHTS:] *= n
        used = np.flatnonzero(state) if n else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, len(state)), pa.int32()), pa.array(np.append(state[used], n).astype(np.float64))], ["place", "value"])

    added = tokens.select("tokens").mapInArrow(learn, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    state = np.zeros(len(ContextMixer.fresh()) + 1)
    for place, value in added:  # at most one row for each place of the tables
        state[place] = value
    if not state[-1]:
        return ContextMixer.fresh()
    state[-1 - _WEIGHTS : -1] /= state[-1]
    return state[:-1]


def _token_predictions(chunk_row: dict, answers: list[tuple[int, bytes]], total: int, distinct: int) -> dict[str, list]:
    """Counts and scores of each text in a chunk, and its tokens' predictions as packed numbers."""
    chunk, learned = unpacked(chunk_row)
    text = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
    others = []
    for places, totals in corpus_counts(chunk, answers):
        count = totals[places]
        # A text that is learned from must not predict itself.
        other = np.where(learned & (count == 1), 0, count)
        own = np.flatnonzero(learned & (count > 1))
        _, back, times = np.unique(text[own] * len(totals) + places[own], return_inverse=True, return_counts=True)
        other[own] -= times[back]
        others.append(other)
        if len(others) == 1:
            log_base = np.log10((totals + 0.5) / (total + 0.5 * (distinct + 1)))[places]
            known = count > 0

    def before(values: np.ndarray, first: np.ndarray | int) -> np.ndarray:
        out = np.concatenate([[0], values[:-1]])
        out[chunk.starts] = first
        return out

    ends = others[0][chunk.starts + chunk.sizes - 1]  # texts, each of which begins after an end
    contexts = np.stack([before(others[1], 0), before(others[0], ends)])
    seen = np.stack([others[2], others[1]])
    good = (seen > 0) & (contexts > 0)
    ratios = np.full(seen.shape, -100.0)
    ratios[good] = np.log2(seen[good] / contexts[good])
    ratios = np.where(good, ratios - log_base * np.log2(10), ratios)
    packed = np.stack([*ratios, _level(contexts[0]) * 8 + _level(contexts[1])]).astype(np.float16)
    ends = (chunk.starts + chunk.sizes).tolist()
    return {
        "id": chunk_row["ids"],
        "learned": chunk_row["learned"],
        "n_bytes": chunk_row["sizes"],
        "n_tokens": chunk.sizes.tolist(),
        "n_known": np.add.reduceat(known.astype(np.int64), chunk.starts).tolist(),
        "base_score": np.add.reduceat(log_base, chunk.starts).tolist(),
        "tokens": [packed[:, a:b].tobytes() for a, b in zip(chunk.starts, ends)],
    }


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of each text under a model of the texts where ``learned`` holds.

    Tokens are the words between white space, with A-Z in lower case, and
    one end.  Returns a row for each document: ``id_col``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens that learned texts hold),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequencies alone), ``score`` (log10 probability by the mixed contexts)
    and ``bits_per_byte`` (the same as code length, null for empty texts).

    A text that is learned from is scored by what all the others show.  Null
    and empty texts are one end.  Where ``learned`` is null the text is not
    learned from.  Repeated rows are texts of their own, and other columns
    are ignored.  With nothing to learn from, scores rest on smoothing.
    """
    chunks = land(packed_texts(docs, F.coalesce(learned, F.lit(False)), id_col, text_col), "packed-texts")
    ranges = plan_ranges(chunks)
    answers = land(count_sequences(chunks, ranges), "sequence-counts")
    total, distinct = answers.where(F.col("part") < ranges).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, learned boolean, n_bytes bigint, n_tokens bigint, n_known bigint, base_score double, tokens binary"
    id_arrow = chunks.limit(0).toArrow().schema.field("ids").type.value_type
    types = pa.schema(
        [("id", id_arrow), ("learned", pa.bool_()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("tokens", pa.binary())]
    )

    def predict(texts: pa.Table, counts: pa.Table) -> pa.Table:
        found = list(zip(counts["part"].to_pylist(), counts["counts"].to_pylist()))
        return pa.Table.from_pydict(_token_predictions(texts.to_pylist()[0], found, total, distinct), types)

    predicted = land(chunks.groupBy("chunk").cogroup(answers.select("chunk", "part", "counts").groupBy("chunk")).applyInArrow(predict, schema), "token-predictions")
    state = _fit(predicted.where("learned"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = ContextMixer(state)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                ratios, slots, gates, starts = _predictions(part)
                gains = np.concatenate(
                    [np.log10(mixer.gains(ratios[:, i : i + STRIDE], slots[:, :, i : i + STRIDE], gates[:, i : i + STRIDE])) for i in range(0, ratios.shape[1], STRIDE)]
                )
                scores = np.asarray(part.column(5)) + np.add.reduceat(gains, starts)
                yield pa.RecordBatch.from_arrays([*part.columns[:6], pa.array(scores)], [*part.schema.names[:6], "score"])

    return predicted.mapInArrow(score, schema.replace("tokens binary", "score double")).select(
        F.col("id").alias(id_col),
        "learned",
        "n_tokens",
        "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
