import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordloom.llm import alignment, bpe

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def by_brute_force(texts, tokenizers):
    """n_a, n_b and the groups of each text, with whole texts encoded at once."""
    a, b = tokenizers
    letter = {c: i for i, c in enumerate(bpe.byte_characters())}
    out = []
    for text in texts:
        if not text:
            out.append((0, 0, []))
            continue
        whole = (" " + text).encode()
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        words = [[bytes(letter[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if b"".join(words[0]) != whole or b"".join(words[1]) != whole:
            out.append((0, 0, []))
            continue
        ends = [np.cumsum([len(w) for w in x]).tolist() for x in words]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids[0][i:p], ids[1][j:q]))
            i, j = p, q
        out.append((len(ids[0]), len(ids[1]), groups))
    return out


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


TEXTS = [None, "", " ", "   ", "a", " a", "a ", "a  ", "  a  b   c", "a\n\nb \n c\t d", "it's Łódź, 東京 and 🙂🙂", "x<|endoftext|>y <s> </s> <unk> <0x41>",
         "under▁score", "no break    ", "\r\n", "Zürich " * 50, "1234567 89", "\x00 \x7f"]


def test_equals_whole_texts(spark, tokenizers):
    random.seed(5)
    parts = [" ", "  ", "\n", "the ", "token", "izer", " é", "ß", "12", "!?", " 漢字", "\t", "'ll", "　"]
    texts = TEXTS + ["".join(random.choice(parts) for _ in range(random.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    aligned = alignment.align(docs, bpe.byte_tokenizer(), alignment.piece_model())
    want = by_brute_force(texts, tokenizers)
    for r in aligned.collect():
        n_a, n_b, groups = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (n_a, n_b, len(groups), written(groups)), repr(texts[r.doc_id])

    links = [[(a[-1], b[-1]) for a, b in groups] for _, _, groups in want]
    count = Counter(x for doc in links for x in doc)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment.count_links(aligned.drop("groups")).collect()}
    assert got == {i: (len(doc), sum(count[x] == best[x[1]] for x in doc), sum(count[x] for x in doc)) for i, doc in enumerate(links)}


def test_pieces_of_equal_work():
    random.seed(6)
    for _ in range(200):
        a, b = (np.array(sorted(random.sample(range(90), random.randrange(60)))) for _ in range(2))
        i, j = alignment.diagonals(a, b, 7)
        assert (np.abs(np.diff(i + j)) <= 8).all() and i[-1] == len(a) and j[-1] == len(b)
        at, to = alignment.meetings(a, b, 7)
        assert a[at].tolist() == b[to].tolist() == sorted(set(a) & set(b))


def test_documents(spark, tiny, tokenizers):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    want = dict(zip(docs, by_brute_force(docs.values(), tokenizers)))
    rows = alignment.aligned_documents(spark, tiny).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n_a, n_b, groups = want[r.doc_id]
        digest = hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == (n_a, n_b, len(groups), digest)
