import random

from wordloom.operators import segment
from wordloom.functions.text import bucket_of


def fmm(text, words, max_len):
    """Brute-force forward maximum matching over Han and ASCII runs."""
    import re

    out = []
    for run in re.findall(r"[一-鿿𠀀]+|[A-Za-z0-9]+", text):
        if re.match(r"[A-Za-z0-9]", run):
            out.append(run.lower())
            continue
        i = 0
        while i < len(run):
            for ln in range(min(max_len, len(run) - i), 0, -1):
                if ln == 1 or run[i:i + ln] in words:
                    out.append(run[i:i + ln])
                    i += ln
                    break
    return out


def test_dictionary_example(spark):
    d = segment.load_dictionary(spark.createDataFrame([("故事",), ("很好",), ("演员",), ("演员表 ",), ("ok",)], "word string"))
    texts = spark.createDataFrame([(1, "故事很好，演员表长3D"), (2, None), (3, "，，")], "line_id long, text string")
    rows = segment.segment_words(texts, d).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.pos, r.word) for r in rows] == [
        (1, 0, "故事"), (1, 1, "很好"), (1, 2, "演员表"), (1, 3, "长"), (1, 4, "3d"),
    ]


def test_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = "一二三四五六七八"
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(2, 5))) for _ in range(60)})
    texts = []
    for i in range(200):
        parts = [rng.choice([alphabet, "ab9", "，!"]) for _ in range(rng.randint(1, 6))]
        t = "".join("".join(rng.choice(p) for _ in range(rng.randint(1, 12))) for p in parts)
        texts.append((i, t))
    d = segment.load_dictionary(spark.createDataFrame([(w,) for w in words], "word string"))
    got = {}
    for r in segment.segment_words(spark.createDataFrame(texts, "line_id long, text string"), d).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    wset = set(words)
    for i, t in texts:
        expect = fmm(t, wset, 5)
        assert [w for _, w in sorted(got.get(i, []))] == expect, t


def test_hash_buckets(spark):
    df = spark.createDataFrame([("abcd",), ("hello",), ("电影",)], "w string")
    got = [r.b for r in df.select(bucket_of(df.w, 1 << 20).alias("b")).collect()]
    assert got == [58828, 165160, 149849]


def test_a_million_words(spark):
    """One method serves dictionaries of any size."""
    rng = random.Random(3)
    alphabet = "甲乙丙丁戊己庚辛壬癸𠀀"
    words = {"".join(rng.choices(alphabet, k=rng.randint(*((7, 9) if i % 8 else (2, 6))))) for i in range(1_300_000)}
    assert len(words) > 1_000_000
    d = segment.SegDictionary.of(sorted(words))
    texts = [(i, "".join(rng.choice(alphabet + "，x1") for _ in range(rng.randint(0, 60))), "kept") for i in range(300)] + [(999, None, "kept")]
    got = {}
    for r in segment.segment_words(spark.createDataFrame(texts, "line_id long, text string, tag string"), d, keep=("tag",)).collect():
        assert r.tag == "kept"
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    for i, text, _ in texts:
        assert sorted(got.get(i, [])) == list(enumerate(fmm(text or "", words, 9))), text


def test_no_dictionary_and_no_texts(spark):
    d = segment.load_dictionary(spark.createDataFrame([("abc",), (" ",)], "word string"))
    texts = spark.createDataFrame([(1, "长X"), (2, "")], "line_id long, text string")
    assert sorted(tuple(r) for r in segment.segment_words(texts, d).collect()) == [(1, 0, "长"), (1, 1, "x")]
    assert segment.segment_words(texts.limit(0), d).count() == 0
