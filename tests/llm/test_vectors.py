import numpy as np

from wordloom.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def made(n, seed):
    """Made-up vectors with groups of near copies, exact copies and odd rows."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 24)).astype(np.float32)
    for i in range(0, n // 2, 5):
        x[i + 1 : i + 4] = x[i] + rng.standard_normal((3, 24)).astype(np.float32) * rng.choice([0.05, 0.3, 0.4])
    x[n // 2] = x[n // 2 + 1]
    rows = [(i * 5, v.tolist(), int(rng.integers(3)) if i > n // 2 else i // 5 % 3, 0) for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], []]
    return rows + [(100_000 + 50 * i, v, 1, 0) for i, v in enumerate(odd)] + [(7, x[0].tolist(), None, 0)]


def cosines(rows):
    sound = [(i, np.array(v, float), lab) for i, v, lab, _ in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v, _ in sound])
    return np.array([i for i, _, _ in sound]), x @ x.T, [lab for _, _, lab in sound]


def test_nearest_recall_and_scores(spark):
    rows = made(1500, 1)
    ids, c, _ = cosines(rows)
    got = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0", block=400).collect()
    np.fill_diagonal(c, -9)
    place = {i: n for n, i in enumerate(ids)}
    queries = [i for i in ids if i % 50 == 0]
    assert {r.query_id for r in got} == set(queries) and len(got) == 5 * len(queries)
    assert all(abs(c[place[r.query_id], place[r.id]] - r.score) < 1e-9 for r in got)
    want = {(q, i) for q in queries for i in ids[np.lexsort((ids, -c[place[q]].round(12)))[:5]]}
    assert len(want & {(r.query_id, r.id) for r in got}) > 0.95 * len(want)
    for q in queries:
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and own == sorted(own, key=lambda r: (-r.score, r.id))


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, 0), (50, [1.0, 1.0], 1, 0), (3, None, 1, 0)], SCHEMA)
    got = sorted((r.query_id, r["rank"], r.id) for r in neighbours.nearest(df, "vec_id % 50 = 0").collect())
    assert got == [(0, 1, 50), (50, 1, 0)]
    assert neighbours.nearest(df.limit(0), "true").count() == 0
    assert near_vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_equal_brute_force(spark):
    rows = made(900, 2)
    ids, c, labels = cosines(rows)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    link = (c >= 0.93) & same
    np.fill_diagonal(link, False)
    component = np.array(ids)
    for _ in range(50):
        component = np.minimum(component, np.where(link, component[None, :], 10**9).min(axis=1))
    want = {int(i): (int(n), int(g), i == g) for i, n, g in zip(ids, link.sum(axis=1), component)}
    want |= {i: (0, i, True) for i, *_ in rows if i not in want}
    assert sum(n > 0 for n, _, _ in want.values()) > 100
    df = spark.createDataFrame(rows, SCHEMA)
    for tile in (2048, 64):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(df, tile=tile).collect()}
        assert got == want


def test_repeated_ids(spark):
    rows = [(i, [1.0, i / 10], 1, 0) for i in range(8)] + [(4, [1.0, 0.4], 1, 0)] * 3 + [(5, [-1.0, 0.0], 1, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["rank"], r.id) for r in neighbours.nearest(df, "vec_id = 0").collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 6)]  # of the two vectors of 5, the one that points away is smaller
    links = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(df).collect()}
    assert len(links) == 8 and links[5] == 0
