"""Each stage of the corpus pipeline on small tables of made-up documents."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

ITEM = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar"


def _say(rng, words, kinds=400):
    return " ".join(f"{rng.choice(['ba', 'co', 'du', 'fe'])}{rng.randrange(kinds)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents in sentences, bad ones of symbols; near copies, a benchmark passage, a made-up password."""
    rng, path = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, _say(rng, 60) + "." if i % 4 else "$$ ## " * rng.randrange(20, 40)) for i in range(400)]
    text = _say(rng, 200)
    docs += [(1000, text), (1001, text + " more"), (1002, text), (1003, ITEM + " " + _say(rng, 20)), (1004, _say(rng, 40) + ' password = "Xk29dkf83m"'),
             (1005, None), (1006, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source", "cast(length(text) as bigint) as n_chars")
    df.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return {r.doc_id for r in df.collect()}


def test_bad_documents_go(spark, folder):
    kept = _ids(pipeline.keep_good(spark, _docs(spark, folder), folder))
    assert kept >= {i for i in range(400) if i % 4} | {1000, 1003} and not kept & {i for i in range(0, 400, 4)}


def test_one_of_each_group_stays(spark, folder):
    docs = _docs(spark, folder).where("doc_id >= 1000")
    assert _ids(pipeline.keep_one_of_each(spark, docs, folder)) == {1000, 1003, 1004, 1005, 1006}


def test_contaminated_documents_go(spark, folder):
    docs = _docs(spark, folder).where("doc_id >= 1000")
    assert _ids(docs) - _ids(pipeline.keep_uncontaminated(spark, docs, folder)) == {1003}


def test_secrets_are_hidden(spark, folder):
    docs = {r.doc_id: r for r in pipeline.hide_secrets(spark, _docs(spark, folder).where("doc_id >= 1000"), folder).collect()}
    assert "Xk29dkf83m" not in docs[1004].text and docs[1004].n_chars == len(docs[1004].text)
    assert docs[1005].text is None and docs[1000].text.startswith(("ba", "co", "du", "fe"))


def test_sequences_hold_the_documents_tokens(spark, folder):
    docs = _docs(spark, folder).where("doc_id >= 1000")
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted(coder.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect())
    sequences = defaultdict(list)
    for r in pipeline.pack_sequences(spark, docs, folder).collect():
        sequences[r.sequence_id].append((r.offset, r.ids))
    got = []
    for own in sequences.values():
        tokens = [t for _, ids in sorted(own) for t in ids]
        assert sorted(own)[0][0] == 0 and len(tokens) <= 4096
        while tokens:
            end = tokens.index(1) + 1
            got.append(tokens[:end])
            tokens = tokens[end:]
    assert sorted(got) == want


def test_whole_run_and_empty_table(spark, folder):
    packed = pipeline.run(spark, folder)
    ids = _ids(packed)
    assert {1000, 1004} <= ids and not ids & {0, 1001, 1002, 1003} and packed.where("size(ids) != length").count() == 0
    empty = _docs(spark, folder).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
