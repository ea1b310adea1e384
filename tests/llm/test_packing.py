"""Packing: every token once, gapless sequences, little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from brewledger.llm.packing import cut_lengths, pack_documents, size_classes
from brewledger.llm.tokens import WordwiseTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ROWS = "doc_id long, text string, sequence_id string"


def _ids(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_fill_their_share():
    for tokens in (1, 31, 700, 1025, 2047, 2048, 2049, 30_001):
        pieces = cut_lengths(tokens, 2048)
        assert sum(length for length, _ in pieces) == tokens
        assert all(k in size_classes(2048) and length <= 2048 // k for length, k in pieces)


def test_words_encode_like_whole_texts():
    texts = ["Don't stop, ÉTÉ! 3.14", " \n", None, "x" * 200 + " y", "a<|endoftext|>b", "é ́"]
    tokenizer = WordwiseTokenizer(TOKENIZER, most_remembered=3)
    for _ in range(2):
        packed = tokenizer.encode_batch(texts)
        assert [np.frombuffer(p, "<u4").tolist() + [1] for p in packed] == [_ids(t) for t in texts]


def test_round_trip(spark):
    texts = [None, "", "word", "same text here"] + [" ".join(f"w{i % 97}" for i in range(n)) for n in range(1, 900, 60)]
    rows = [(i, t, "input") for i, t in enumerate(texts)] + [(3, "same text here", "repeated row"), (None, "no id", "x")]
    packed = pack_documents(spark.createDataFrame(rows, ROWS), TOKENIZER, capacity=256).collect()
    sequences = defaultdict(list)
    found = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        copies = 2 if i == 3 else 1
        assert sorted(sum((ids for _, ids in sorted(found[i])), [])) == sorted(_ids(text) * copies)
        if copies == 1:
            assert sum((ids for _, ids in sorted(found[i])), []) == _ids(text)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(p.length for p in packed)
    assert tokens > 0.9 * 256 * (len(sequences) - 1)


@pytest.mark.parametrize("rows", [[]])
def test_no_documents(spark, rows):
    assert pack_documents(spark.createDataFrame(rows, ROWS), TOKENIZER).count() == 0
