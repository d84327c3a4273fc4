from collections import defaultdict

from wordloom.llm import chats


def by_brute_force(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn, role, text))
    first = lambda x: (x is not None, x if x is not None else 0)
    talks = {c: tuple((r, t) for _, r, t in sorted(ts, key=lambda x: (first(x[0]), (x[1] is not None, x[1] or ""), (x[2] is not None, x[2] or ""))))
             for c, ts in talks.items()}
    kept = {}
    inner = {t[:n] for t in talks.values() for n in range(1, len(t))}
    for c, t in sorted(talks.items()):
        if t not in inner and t not in kept.values():
            kept[c] = t
    return {c: (len(t), "".join(f"<|im_start|>{r or 'user'}\n{x or ''}<|im_end|>\n" for r, x in t)) for c, t in kept.items()}


def test_snapshots(spark, monkeypatch):
    monkeypatch.setattr(chats, "STRETCH", 3)
    # made-up chat turns
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "ok"), ("user", "bye"), ("assistant", ""), ("user", "x"), ("user", "y")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 8), (3, 5), (4, 8), (5, 1)) for t in range(n)]
    rows += [(6, t, *talk[t]) for t in range(3)] + [(6, 3, "user", "another end")]
    rows += [(7, t + 1, *talk[t]) for t in range(4)]  # numbered from 1
    rows += [(8, 0, "user", "hi"), (8, 0, "user", "hi"), (None, 0, "user", "hi"), (9, None, "user", "z"), (10, 1, "assistant", "hello"), (11, 0, "user", "")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, position int")
    got = {r.conv_id: (r.n_turns, r.text) for r in chats.render(df).collect()}
    assert got == by_brute_force(rows)
    assert set(got) == {2, 6, 8, 9, 10, 11}
    assert chats.render(df.limit(0)).count() == 0


def test_conversations(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert {r.conv_id: (r.n_turns, r.text) for r in chats.rendered_conversations(spark, tiny).collect()} == by_brute_force(rows)
