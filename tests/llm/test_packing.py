import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wordloom.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


TEXTS = [None, "", " \n", "Don't STOP_it 42 éÉ × ½ İ ΑΣ", "<|endoftext|>x <|ENDOFTEXT|> y<|startoftext|>", "a\x1cb c d", "x̂ 中文 🎉!!",
         "word " * 5000, "Ab9_ " * 700, *(f"text number {i} " * i for i in range(1, 60))]


def test_pieces_hold_every_token_once(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(None, "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, definition, capacity=512).collect():
        assert r.length == len(r.tokens) // 4 > 0
        documents[r.doc_id].append((r.start, r.tokens, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(documents[i])
        assert np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist() == want
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) // 4 for p in pieces)])[:-1].tolist()
        assert {p[2] for p in pieces} == {len(want)}
    used = padding = 0
    for pieces in sequences.values():
        size = 0
        for offset, length in sorted(pieces):
            assert offset == size
            size += length
        assert size <= 512
        used, padding = used + size, padding + (512 - size if size & (size - 1) else 0)
    assert padding < 0.01 * used
    assert packing.pack(docs.limit(0), definition).count() == 0


def test_piece_lengths():
    for n in range(1, 5000):
        pieces = packing.piece_lengths(n, 2048)
        assert sum(pieces) == n and min(pieces) > 0 and len(pieces) <= n // 2048 + 5


def test_memory_does_not_grow_with_the_batch(definition):
    texts = ["some words of a longer text " * 400] * 1500  # 17 MB in one batch
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1500)), "text": texts})
    packing.WordTokenizer(definition)
    tracemalloc.start()
    tokens = sum(len(p[2]) for group in packing._sequences(packing.tokenized([batch], "doc_id", "text", definition, 1), 2048) for p in group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == 1500 * (6 * 400 + 1)
    assert peak < 100 << 20
