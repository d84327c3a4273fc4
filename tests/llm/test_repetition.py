import random
import re

import numpy as np

from wordloom.llm import repetition

WORD = re.compile("[^\x20\x09-\x0D]+")


def by_brute_force(text, window=5, least=10):
    words = WORD.findall(text or "")

    def repeated(width):
        places = {}
        for i in range(len(words) - width + 1):
            places.setdefault(tuple(words[i : i + width]), []).append(i)
        return {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + width)}

    longest = 0
    while repeated(longest + 1):
        longest += 1
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated(window)), longest, repeated(least))


def test_equals_brute_force(spark):
    random.seed(2)
    texts = [None, "", " \n", "one", "a a", "a b\na b\n\na b \na\r\na", "é|ü é|ü", "x " * 70, "\n".join(["same line here"] * 9)]
    for size in (2, 3, 30):
        for _ in range(25):
            words = [random.choice("abcdefghijklmnopqrstuvwxyzäöü#*$%&|"[:size] + "é") for _ in range(random.randrange(120))]
            words[60:60] = words[5 : 5 + random.randrange(40)]
            texts.append("".join(w + random.choice([" ", "\n", "\t"]) for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)
    rows = repetition.judge_repetition(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        inside = {i for a, b in r.repeats for i in range(a, b)}
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat, inside)
        assert got == by_brute_force(texts[r.doc_id]), texts[r.doc_id]
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert r.base_failed == failed
        assert r.kept == (not failed and len(inside) <= 0.1 * r.n_words and r.longest_repeat <= 50)


def test_long_texts():
    # A passage of 3,000 words that stands twice among different ones, and one word repeated 100,000 times.
    words = np.arange(1, 50_000, dtype=np.uint64)
    words[40_000:43_000] = words[100:3_100]
    length = repetition.repeat_lengths(words)
    assert length.max() == 3_000 and length[100] == length[40_000] == 3_000
    assert np.flatnonzero(repetition.covered(length, 5)).tolist() == [*range(100, 3_100), *range(40_000, 43_000)]
    same = repetition.repeat_lengths(np.full(100_000, 7, np.uint64))
    assert same[0] == 99_999 and repetition.covered(same, 5).all()


def test_good_documents_stay(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = repetition.repetitive_documents(spark, folder).join(labels, "doc_id")
    good = judged.where("quality = 1 and toxic = 0 and n_words >= 10")
    assert good.where("kept").count() >= 0.97 * good.count()
    bad = judged.where("quality = 0")
    assert bad.where("not kept").count() > 0.5 * bad.count()


def test_empty_table(spark):
    assert repetition.judge_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
