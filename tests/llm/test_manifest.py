import hashlib

import pytest
from pyspark.sql import functions as F

from wordloom.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the digests beside its path."""
    paths, at, beside = [], list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 3
            beside[leaf] += [n for j, n in enumerate(nodes[start : start + 3], start) if j != i]
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], beside


def by_brute_force(rows):
    """(leaf, subroot, root, digests beside the path) of each row, sorted."""
    sources = {}
    for row in rows:
        leaf = digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, above = tree([below[s][0] for s in names])
    return sorted((leaf, below[s][0], root, "".join(own + upper))
                  for s, upper in zip(names, above) for (*_, leaf), own in zip(sorted(sources[s]), below[s][1]))


def found(df):
    beside = F.array_join(F.transform("proof", lambda x: F.concat(x["before"], x["after"])), "")
    return sorted(tuple(r) for r in df.select("leaf", "subroot", "root", beside).collect())


@pytest.mark.parametrize("levels", [1, 8])
def test_equals_brute_force(spark, levels):
    rows = [(i, "big", f"text {i}\n") for i in range(100, 241)] + [(i, f"s{i % 4}", "") for i in range(30)]
    rows += [(5, None, "x"), (None, None, None), (7, "é", "ü"), (7, "é", "ü"), (7, "é", "u"), (8, "", "a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, leaf int").repartition(5)
    made = manifest.merkle_manifest(docs, ["doc_id", "source", "text"], levels=levels)
    assert found(made) == by_brute_force(rows)
    assert made.where(manifest.folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_changed_row_is_found(spark):
    docs = spark.createDataFrame([(i, "a", f"t{i}") for i in range(20)], "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))
    docs = docs.withColumn("now", manifest.row_digest(["doc_id", "source", changed]))
    made = manifest.merkle_manifest(docs, ["doc_id", "source", "text"], keep=["now"], levels=1)
    wrong = made.where(manifest.folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, source string, text string")
    assert found(manifest.merkle_manifest(docs, ["doc_id", "source", "text"])) == by_brute_force([(1, "a", "b")])
    assert manifest.merkle_manifest(docs.limit(0), ["doc_id", "source", "text"]).count() == 0
