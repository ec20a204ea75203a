import random
import re

import numpy as np

from tidings.llm.periodic_runs import collapse_runs, longest_runs, runs_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(words, copies=4, least=6):
    """All runs by walking each period's stretches of equal words."""
    found, n = {}, len(words)
    for period in range(1, n // copies + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, copies * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _invented(rng, n):
    """Made-up words, often with nested repeats."""
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        if n:
            start = rng.randrange(n)
            end, period = rng.randrange(start, n + 1), 1 + rng.randrange(max(1, (n - start) // 4))
            for i in range(start, end):
                words[i] = words[start + (i - start) % period]
    return words


def test_finds_all_runs():
    rng = random.Random(5)
    for n in [*range(60)] * 5 + [300] * 40 + [2500] * 4:
        words = _invented(rng, n)
        values = np.array([w + 1 for w in words] + [10**9], np.uint64)
        assert [tuple(r) for r in runs_of(values, n // 4).tolist()] == _expected(words)


def test_collapses_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "Ja\x00 " * 7, "a b " * 400000] + [
        rng.choice([" ", "\n", " \t"]).join(f"é{w}" for w in _invented(rng, rng.randrange(80))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(None, texts[9]), (4, texts[9]), (4, texts[9])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as kept", "3 as doc")
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = _expected(words) if i != 4 or len(words) < 1000 else [(0, 800000, 2)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_longest_run(spark):
    df = spark.createDataFrame([(1, "x x x x x x a b a b a b a b a b"), (2, "a b c"), (3, "p p p p p p q q q q q q")],
                               "doc_id long, text string")
    rows = {r.doc_id: r[1:6] for r in longest_runs(df).collect()}
    assert rows == {1: (2, 6, 10, 2, 5000), 2: (0, None, None, None, None), 3: (2, 0, 6, 1, 6000)}
    assert longest_runs(df.limit(0)).count() == 0
