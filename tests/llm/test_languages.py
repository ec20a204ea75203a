"""The string kernel by its definition, languages of texts held out from learning, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from tidings.llm.languages import fit_languages, language_of, presence
from tidings.llm.samples import in_training_part

# Syllables of three made-up languages that share some of their letters.
SYLLABLES = {"aa": ["ka", "to", "mi", "né"], "bb": ["ta", "ko", "im", "en"], "cc": ["да", "не", "ок", "та"]}


def _texts(n):
    rng = random.Random(4)
    word = lambda own: "".join(rng.choice(own) for _ in range(rng.randrange(1, 5)))
    return [(i, " ".join(word(SYLLABLES[lang]) for _ in range(rng.randrange(8, 40))), lang)
            for i, lang in enumerate(rng.choice(sorted(SYLLABLES)) for _ in range(n))]


def _runs(text):
    classes = [b - 96 if 97 <= b <= 122 else 27 + (b - 128) % 37 if b >= 128 else 0 for b in
               bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())]
    return {tuple(classes[i:i + n]) for n in (1, 2, 3) for i in range(len(classes) - n + 1)}


def test_kernel_counts_the_runs_that_two_texts_share():
    texts = ["Kato mi", "", "a", "né né, 12", "katomi", "Да не та"]
    width = 64 + 64**2 + 64**3
    found = np.concatenate([block for _, block in presence(pa.array(texts), np.arange(width), width)]).astype(np.int64)
    assert (found @ found.T).tolist() == [[len(_runs(a) & _runs(b)) for b in texts] for a in texts]


def test_names_held_out_languages_and_odd_rows(spark):
    rows = _texts(400)
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 !?", "cc"), (1003, "kato mi " * 100_000, None), (None, rows[0][1], "aa"), rows[1]]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "1 as score", "2 as label", "3 as id")
    found = documents.select("doc_id", "lang", "text", (~in_training_part("doc_id")).alias("held_out"),
                             language_of(documents, fit_languages(documents)).alias("found")).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.found.score <= 1 for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 1000]
    assert len(held_out) > 50 and np.mean([r.found.lang == r.lang for r in held_out]) > 0.95
    by_id = {r.doc_id: r.found for r in found}
    assert [tuple(by_id[i]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert by_id[1003].lang == "aa" and by_id[None].lang == rows[0][2]


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "kato", None), (2, None, None)], "doc_id long, text string, lang string")
    assert fit_languages(documents) is None and fit_languages(documents.limit(0)) is None
    assert {tuple(r.found) for r in documents.select(language_of(documents, None).alias("found")).collect()} == {("und", 0.0)}
