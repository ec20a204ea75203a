import random

import numpy as np

from tidings.llm.near_duplicates import dart_signatures, near_duplicate_groups


def _sets(text, gram=5):
    w = (text or "").lower().split()
    return {tuple(w[i:i + gram]) for i in range(max(1, len(w) - gram + 1))} if w else set()


def _expected(docs, similarity=0.8):
    sets = {i: _sets(t) for i, t in docs if i is not None}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


def _invented():
    """Made-up texts: chains of edits, exact copies, short texts, shared passages and odd rows."""
    rng = random.Random(5)
    say = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    docs, passage = [], say(60)
    for group in range(12):
        body = say(rng.choice([30, 120, 400]))
        for _ in range(rng.choice([1, 2, 9])):
            docs.append(" ".join(body))
            body = list(body)
            body[rng.randrange(len(body))] = "edited"
    docs += [" ".join(say(70) + passage) for _ in range(10)] + ["one two", "one two", "one", "er " * 90, "er " * 40, "", None, " . "]
    rng.shuffle(docs)
    return list(enumerate(docs)) + [(None, docs[0])]


def test_groups_match_brute_force(spark):
    docs = _invented()
    df = spark.createDataFrame(docs + docs[:2], "doc_id long, text string").selectExpr("*", "1 as doc", "2 as component_id")
    rows = near_duplicate_groups(df).collect()
    assert len(rows) == len(docs) + 2
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == _expected(docs)
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_large_group_of_loosely_similar_copies(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(250):
        body = list(base)
        for k in rng.sample(range(120), 2):
            body[k] = f"edit{i}"
        docs.append((i, " ".join(body)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(df).collect()} == _expected(docs)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**44, 300).astype(np.uint64)
    a, b = rng.integers(0, 5, 300), rng.integers(0, 5, 300)
    sign = lambda w: dart_signatures(np.zeros((w > 0).sum(), np.int64), elements[w > 0], w[w > 0], 1, 4096)[0]
    same = (sign(a) == sign(b)).mean()
    assert abs(same - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04
