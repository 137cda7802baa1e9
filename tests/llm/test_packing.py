"""Packed sequences: a round trip of the token ids, and how many sequences are needed."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made import documents, texts
from tillroll.llm import packing


def test_sequences_hold_every_token(spark):
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = [*texts(), "İ. İ, fin.", "İ."]
    packed = packing.pack_pieces(packing.cut_documents(documents(spark, found), definition, capacity=512), capacity=512)
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u4").tolist() for r in packing.packed_sequences(packed).collect()}
    read, tokenizer = defaultdict(list), Tokenizer.from_file(definition)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert (row.start, row.piece) == (len(read[row.doc_id]), len(read[row.doc_id]) // 512)
        read[row.doc_id] += sequences[row.sequence_id][row.offset : row.offset + row.length]
    assert dict(read) == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(found)}
    assert max(map(len, sequences.values())) <= 512
    assert sum(map(len, sequences.values())) == sum(map(len, read.values()))


@pytest.mark.parametrize("longest", [100, 60, 30])
def test_few_sequences_over_several_rounds(spark, monkeypatch, longest):
    """40 tasks need two rounds of merging, and cost at most half a sequence each against packing all at once."""
    monkeypatch.setattr(packing, "TASK_PIECES", 50)
    rng = random.Random(longest)
    rows = [(i, rng.randint(1, longest)) for i in range(2_000)]
    packed = packing.pack_pieces(spark.createDataFrame(rows, "id long, length int"), capacity=100).collect()
    assert sorted((r.id, r.length) for r in packed) == rows
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    _, _, together = packing.best_fit(np.array([length for _, length in rows]), 100)
    assert len(sequences) <= len(together) + 40 / 2


def test_too_long_a_piece_is_refused(spark):
    with pytest.raises(Exception, match="longer than 10"):
        packing.pack_pieces(spark.createDataFrame([(11,)], "length int"), capacity=10).collect()
