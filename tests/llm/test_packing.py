import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidings.llm.packing import pack, plan_places, token_pieces

TEXTS = [None, "", " \n", "It's <|endoftext|> 12 été́ Ünï code\x1c日本語 don't", "A" * 300, "́x é ΟΔΟΣ", "word " * 400]


@pytest.fixture()
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer):
    rng = random.Random(1)
    letters = "abcdeéß'-.!, \n\t1234 日"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(200)]
    coder = Tokenizer.from_file(tokenizer)
    want = {}
    for i, text in enumerate(texts):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 50):
            own = ids[at:at + 50]
            want[i, at // 50] = (at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()), own)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as doc", "2 as length")
    rows = pack(token_pieces(df, tokenizer, capacity=50, with_ids=True), 50).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in rows} == want
    _check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 50)


def _check_sequences(places, capacity):
    bins = defaultdict(list)
    for sequence, offset, length in places:
        bins[sequence].append((offset, length))
    for own in bins.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_plans_are_tight():
    rng = np.random.default_rng(4)
    for capacity, n in ((100, 3000), (4096, 20000), (10, 7), (7, 500)):
        lengths = np.clip(rng.lognormal(np.log(capacity / 6), 1, n).astype(int), 1, capacity)
        counts = {int(k): int(v) for k, v in zip(*np.unique(lengths, return_counts=True))}
        places, ranks = [], defaultdict(list)
        for length, rank, many, sequence, offset in plan_places(counts, capacity):
            places += [(sequence + i, offset, length) for i in range(many)]
            ranks[length] += range(rank, rank + many)
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in counts.items()}
        assert _check_sequences(places, capacity) <= np.ceil(lengths.sum() / capacity * 1.01) + 1


def test_repeated_rows_and_empty_table(spark, tokenizer):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = pack(token_pieces(df, tokenizer)).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert pack(token_pieces(df.limit(0), tokenizer)).count() == 0
