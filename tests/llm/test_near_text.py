import random

import numpy as np

from wordloom.llm import near_text


def groups_by_brute_force(rows, similarity=0.8, width=5):
    def runs(text):
        words, seen, out = (text or "").lower().split(), {}, []
        for i in range(max(len(words) - width + 1, bool(words))):
            run = tuple(words[i : i + width])
            seen[run] = seen.get(run, 0) + 1
            out.append((run, seen[run]))
        return out

    def longest_chain(places):
        best = []
        for i, x in enumerate(places):
            best.append(1 + max((best[j] for j in range(i) if places[j] < x), default=0))
        return max(best, default=0)

    def linked(a, b):
        words = len(a) + len(b) + 2 * (width - 1)
        need = similarity * words / (1 + similarity) - 1e-9
        shared = [(i, b.index(x)) for i, x in enumerate(a) if x in b]
        shared = [(i, j) for i, j in shared if abs(i - j) <= words - 2 * need]
        covered = [len({p + k for p in side for k in range(width)}) for side in zip(*shared)] or [0]
        return min(covered) >= need and longest_chain([j for _, j in shared]) >= similarity * len(shared)

    texts = {i: runs(t) for i, t in rows}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and texts[i] and texts[j] and set(texts[i]) & set(texts[j]) and linked(texts[i], texts[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return group


def test_equals_brute_force(spark):
    random.seed(2)
    rows = [(900, None), (901, ""), (902, "one two"), (903, "One  two"), (904, "ab " * 60), (905, "ab " * 58)]
    for base in range(12):
        words = [f"w{random.randrange(400)}" for _ in range(random.choice([8, 60, 150]))]
        for copy in range(7):
            own = list(words)
            for _ in range(random.randrange(1 + len(words) // 30)):
                own[random.randrange(len(own))] = "changed"
            if copy == 5:  # the halves change places: the same runs, in another order
                own = own[len(own) // 2 :] + own[: len(own) // 2]
            if copy == 6:
                own = ["new"] * (len(own) // 10) + own
            rows.append((base * 10 + copy, " ".join(own)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, group_id int")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_text.near_duplicates(docs).collect()}
    assert got == {i: (g, i == g) for i, g in groups_by_brute_force(rows).items()}


def test_split_groups(spark, monkeypatch):
    monkeypatch.setattr(near_text, "TILE", 3)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1 :])) for i in range(10, 30)]
    rows += [(100, " ".join(words)), (101, " ".join(words))]
    got = {r.group_id for r in near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {10}


def test_repeated_rows_nulls_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text + " 20")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in near_text.near_duplicates(docs).collect())
    assert got == [(0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_alignment_needs_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_text.aligned(a, np.delete(a, [3, 50]), 0.8, 5)
    assert not near_text.aligned(a, np.roll(a, 50), 0.8, 5)


def test_recall_of_changed_copies(spark):
    """Copies with one changed word in 20, none of them planted as a chain."""
    random.seed(3)
    rows = []
    for base in range(150):
        words = [f"w{random.randrange(5000)}" for _ in range(200)]
        rows.append((2 * base, " ".join(words)))
        for i in random.sample(range(200), 10):
            words[i] = f"new{i}"
        rows.append((2 * base + 1, " ".join(words)))
    got = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 2 = 1 and group_id = doc_id - 1")
    assert got.count() >= 0.95 * 150
