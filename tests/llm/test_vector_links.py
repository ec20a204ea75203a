import numpy as np

from tidings.llm.vector_links import linked_vectors

SHAPE = "vec_id long, embedding array<float>, label int"


def _expected(rows, cosine=0.98):
    sound = [(i, np.array(v, float), k) for i, v, k in rows
             if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: v / np.linalg.norm(v) for i, v, _ in sound}
    label = {i: k for i, _, k in sound}
    near = {i: {j for j in unit if j != i and (label[i], len(unit[i])) == (label[j], len(unit[j])) and unit[i] @ unit[j] >= cosine} for i in unit}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, ())), min(seen))
    return out


def _vectors():
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.choice([1, 1, 2, 30])):
            rows.append((centre + rng.normal(size=16) * 0.12).astype(np.float32).tolist())
    rows += [rows[0]] * 40
    labels = [int(x) for x in rng.integers(0, 2, len(rows))]
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 0), ([float("nan")] * 16, 0),
           ([float("inf")] + [1.0] * 15, 0), (rows[0], None), ([1.0, 2.0], 1)]
    pairs = list(zip(rows, labels)) + odd
    order = rng.permutation(len(pairs))
    return [(int(i), *pair) for i, pair in zip(order, pairs)]


def test_links_match_brute_force(spark):
    rows = _vectors()
    df = spark.createDataFrame(rows, SHAPE).selectExpr("*", "1 as first", "2 as n_links")
    want = _expected(rows)
    exact = linked_vectors(df, margin=0.2, block=16).collect()
    assert len(exact) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in exact} == want
    assert {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(df).collect()} == want


def test_links_across_lists_count_for_both_vectors(spark):
    rng = np.random.default_rng(4)
    group = np.eye(16)[0] + np.pad(rng.uniform(-0.4, 0.4, size=(700, 2)), ((0, 0), (1, 13)))
    vectors = np.concatenate([group, rng.normal(size=(300, 16))]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for cosine in (0.98, 0.95):
        want = (unit @ unit.T >= cosine).sum(axis=1) - 1
        rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
        found = linked_vectors(spark.createDataFrame(rows, SHAPE), cosine=cosine, block=128).collect()
        assert {r.vec_id: r.n_links for r in found} == dict(enumerate(want.tolist()))


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(i, v[:5] if v and i % 3 == 0 else v, k) for i, v, k in _vectors()]
    rows += [(len(rows) + i, [1.0, 2.0, 2.0], 1) for i in range(2)]
    want = _expected(rows)
    for fit_rows in (20_000, 3):
        found = linked_vectors(spark.createDataFrame(rows, SHAPE), fit_rows=fit_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SHAPE)).count() == 0
