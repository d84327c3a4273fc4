import hashlib
import random

from wordloom.llm import substrings


def by_brute_force(rows, width):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        out[doc] = (len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def test_equals_brute_force(spark):
    random.seed(4)
    words = ["a", "b", "ç", "d.", "E", " f"]
    passage = [random.choice(words) for _ in range(40)]
    rows = [(7, None), (3, ""), (9, "  \n"), (None, " ".join(passage))]
    for i in range(10, 60):
        text = [random.choice(words) for _ in range(random.randrange(80))]
        a = random.randrange(35)
        text[5:5] = passage[a : a + random.randrange(12)]
        rows.append((i, random.choice([" ", "\n", "\t "]).join(text)))
    rows.append((5, "a " * 300))
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.text or "") for r in substrings.remove_repeats(docs, 5).collect()}
    assert got == by_brute_force(rows, 5)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "x " + text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, [tuple(s) for s in r.removed]) for r in substrings.remove_repeats(docs).collect())
    assert got == [(1, "", [(0, 30)]), (1, text, []), (2, "x", [(1, 31)])]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_documents(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (n, hashlib.sha256(t.encode()).hexdigest()) for d, (n, t) in by_brute_force(rows, 20).items()}
    got = {r.doc_id: (r.n_words, r.kept_sha256) for r in substrings.documents_without_repeats(spark, tiny).collect()}
    assert got == want
