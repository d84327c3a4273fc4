import itertools
import math
import random
from collections import Counter

import numpy as np

from wordloom.llm import markov


def test_forward_and_counts_equal_all_paths():
    rng = np.random.default_rng(3)
    share = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(0.1, 1, size))
    model = markov.Model(np.arange(4, dtype=np.uint64), share(2), share(2, 2), share(2, 4).T.copy())
    sequences = [[0, 3, 1, 1], [2], [3, 0], [1, 2, 2]]
    total, start, moves, emits = [], np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for seq in sequences:
        paths = {}
        for path in itertools.product(range(2), repeat=len(seq)):
            p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
            paths[path] = p * math.prod(model.emit[s, k] for s, k in zip(seq, path))
        total.append(sum(paths.values()))
        for path, p in paths.items():
            start[path[0]] += p / total[-1]
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total[-1]
            for s, k in zip(seq, path):
                emits[s, k] += p / total[-1]
    symbols, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    steps = markov._Steps(symbols, lengths)
    assert np.allclose(steps.log10(steps.forward(model, model.emit[steps.index])[1]), np.log10(total))
    for got, want in zip(markov.expected_counts(model, symbols, lengths), (start, moves, emits)):
        assert np.allclose(got, want)


def test_scores(spark):
    random.seed(5)
    languages = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    rows = [(i, " ".join(random.choices(languages[i % 2], k=40))) for i in range(300)] + [(900, None), (901, ""), (902, "Unseen A1\tunseen  a1 x")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in markov.score(docs, "doc_id % 3 != 1", states=4, words=50).collect()}
    words = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 3 != 1 for w in ws)
    n = sum(counts.values())
    for i, ws in words.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in ws), rel_tol=1e-5)
    held_out = [r for i, r in got.items() if i % 3 == 1 and i < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 5 * len(held_out)
    assert markov.score(docs.limit(0), "true").count() == 0
