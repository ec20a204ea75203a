from collections import defaultdict

import pytest

from tidings.llm.source_mix import mix_sources, source_targets


def _shared_out(sizes, weights, share, most):
    """Targets by resharing what sources can't give, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), dict.fromkeys(names, 0.0), set(names)
    while open_ and left > 1e-9:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if target[s] + unit * weight[s] >= most * sizes[s]}
        for s in open_:
            more = min(unit * weight[s], most * sizes[s] - target[s])
            target[s] += more
            left -= more
        open_ -= full
        if not full:
            break
    return target


@pytest.mark.parametrize("share", [0.0, 0.3, 1.5, 1.99, 2.0, 3.0])
def test_targets_share_out_what_sources_cannot_give(spark, share):
    sizes = {"a": 1000, "b": 90, "B": 0, "é": 400, "z": 7, None: 5000, "日": 31}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), share).collect()}
    assert got == pytest.approx(_shared_out(sizes, (5, 2, 1), share, 2))


def _documents(spark):
    """Made-up documents of very different lengths; one source holds half of them."""
    rows = [(i, ["hot", "b", "c", None][max(0, i % 6 - 2)], "w\t\n" * (1 + i * 37 % 97)) for i in range(3000)]
    rows += [(3000, "b", None), (3001, "b", " \n"), (3002, "empty", ""), (3003, "c", "x " * 2000), (None, "c", "a b"), (7, "b", "a"), (7, "b", "a")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_taken_words_come_near_the_targets(spark):
    documents = _documents(spark).selectExpr("*", "1 as size", "2 as target", "3 as doc")
    rows = mix_sources(documents).collect()
    assert len(rows) == 3007
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(documents.repartition(5)).collect()))
    taken, target, longest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, words in taken.items():
        assert abs(words - target[source]) <= longest[source] / 2
    assert target["empty"] == 0 and {r.size for r in rows if r.doc_id in (3000, 3001, 3002)} == {0}


def test_longer_documents_are_likelier_drawn(spark):
    documents = spark.range(20000).selectExpr("id as doc_id", "'s' as source", "repeat('w ', if(id % 2 = 0, 5, 50)) as text")
    share = lambda **how: {r["size"]: r["share"] for r in mix_sources(documents, share=0.5, **how).groupBy("size")
                           .agg({"taken": "avg"}).selectExpr("size", "`avg(taken)` / size as share").collect()}
    assert share(prefer_long=False) == pytest.approx({5: 0.5, 50: 0.5}, abs=0.03)
    leaning = share()
    assert leaning[5] == pytest.approx(0.25, abs=0.03) and 0.5 < leaning[50] < 0.56


def test_empty_table(spark):
    assert mix_sources(_documents(spark).limit(0)).count() == 0
