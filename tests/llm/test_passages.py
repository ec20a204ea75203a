import random
import re

from tidings.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(docs, window):
    first = {}
    for i, text in docs:
        w = WORD.findall(text or "")
        for p in range(len(w) - window + 1):
            if i is not None:
                key = tuple(w[p:p + window])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, text in docs:
        w = WORD.findall(text or "")
        gone = {p + k for p in range(len(w) - window + 1) for k in range(window)
                if i is not None and first[tuple(w[p:p + window])] < i}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def _invented():
    """Made-up texts with shared passages of many lengths, copies, repeated words and odd rows."""
    rng = random.Random(7)
    say = lambda n: [rng.choice(["É", "x y", "a\0", "Z."]) + str(rng.randrange(400)) for _ in range(n)]
    passages = [say(n) for n in (9, 10, 11, 30, 80)] + [["er"] * 25]
    docs = [None, "", " \n ", "er " * 60, "short one"]
    for _ in range(50):
        body = say(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            body += rng.choice(passages) + say(rng.randrange(12))
        docs.append(rng.choice([" ", "\n", " \t"]).join(body))
    docs += docs[-5:]
    rng.shuffle(docs)
    return list(enumerate(docs)) + [(None, docs[3]), (7, docs[7])]


def test_matches_brute_force(spark):
    docs = _invented()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as doc", "2 as node", "3 as kept")
    got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.text)
           for r in remove_repeated_passages(df, window=10, gram=3).collect()]
    assert sorted(got, key=repr) == _expected(docs, 10)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
