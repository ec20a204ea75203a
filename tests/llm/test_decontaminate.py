import re

from tidings.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(docs, items, window=13):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, body in items:
            v = words(body)
            n = min(window, len(v))
            grams = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if n and item_id is not None and tuple(w[i:i + n]) in grams:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out.append((doc_id, len(w), tuple(sorted(hit)), tuple(sorted(found))))
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.doc_id, r.n_words, tuple(i for s in r.hit_spans for i in range(s.start, s.end)), tuple(r["items"]))
                   for r in df.collect()), key=repr)


def invented():
    """Made-up documents and items with whole, cut, short, repeated and odd passages."""
    import random
    rng = random.Random(3)
    vocabulary = ["Été", "the", "of", "x1", "naïve", "日本", "zebra", "a"] + [f"w{i}" for i in range(30)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([3, 12, 13, 14, 40, 60])))) for i in range(12)]
    items += [(12, "the " * 20), (13, None), (14, ""), (15, "... !"), (None, "of the of the"), (3, items[5][1]), (16, "zebra")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "the " * 50), (4, "word")]
    for i in range(5, 60):
        body = say(rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            v = words(rng.choice(items)[1])
            a = rng.randrange(0, len(v) // 3 + 1)
            body += v[a:a + rng.choice([12, 13, 20, 60])] + say(rng.randrange(4))
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(body).upper()))
    return docs + docs[-3:] + [(None, items[4][1])], items


def test_matches_brute_force_in_one_and_many_blocks(spark):
    docs, items = invented()
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as n_words", "3 as doc")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "7 as doc_id")
    want = expected(docs, items)
    assert found(find_contamination(d, b)) == want
    assert found(find_contamination(d, b, item_block=200)) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    one = spark.createDataFrame([(1, "some words here", 2)], "doc_id long, text string, item_id long")
    assert find_contamination(none, one).count() == 0
    assert found(find_contamination(one, none)) == [(1, 3, (), ())]
